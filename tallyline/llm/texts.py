"""Running a function over the texts of a table, batch by batch."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from tallyline.llm.shipping import ship_package

#: ASCII white space, the separators between words.
SPACES = "\t\n\x0b\x0c\r "
#: Java and Python pattern of one word.
WORD = r"[^\x20\x09-\x0D]+"


#: Bytes of text that are worked on at a time, to bound a Python worker's memory.
CHUNK_BYTES = 4 << 20


def chunks(batch: pa.RecordBatch, column: int, most: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose values in ``column`` add up to about ``most``
    bytes, or list entries; a longer value is a slice of its own."""
    values = batch.column(column)
    kind = values.type
    if pa.types.is_string(kind) or pa.types.is_binary(kind):
        sizes = pc.binary_length(values)
    elif pa.types.is_list(kind):
        sizes = pc.list_value_length(values)
    else:
        yield batch
        return
    sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(sizes)]
    for begin, end in zip(cuts, cuts[1:]):
        yield batch.slice(begin, end - begin)


def per_text(docs: DataFrame, compute: Callable[[list], list], fields: list[StructField],
             text: str = "text", keep: list[str] | None = None,
             read: Callable = pa.Array.to_pylist, most: int = CHUNK_BYTES) -> DataFrame:
    """``docs`` with new columns that ``compute`` derives from each text.

    ``compute`` takes the values of some rows, as ``read`` makes them from an
    Arrow array, and returns one sequence or Arrow array per field.  It gets
    about ``most`` bytes at a time.  ``keep`` names the input columns to return
    (all by default); one that is named like a new field gives way to it.
    """
    ship_package(docs.sparkSession)
    made = {f.name for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c not in made]
    # A text that is returned as well is sent to Python once.
    at = kept.index(text) if text in kept else len(kept)
    source = docs.select(*[docs[c] for c in kept], *([] if text in kept else [docs[text].alias("_text")]))
    types = [to_arrow_type(f.dataType) for f in fields]
    names = kept + [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in chunks(whole, at, most)):
            values = compute(read(batch.column(at)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)],
                 *(v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(values, types))],
                names=names)

    return source.mapInArrow(run, StructType([*source.schema.fields[:len(kept)], *fields]))


def word_count(text):
    """Number of words in a text column, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


class TokenIndex(dict):
    """Numbers distinct tokens in the order they are first seen, so a batch of
    texts becomes arrays of small integers and each distinct token is worked on
    once."""

    def __missing__(self, token):
        self[token] = n = len(self)
        return n

    def numbers(self, tokens: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


#: How byte-level tokenizers cut a text before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")


def compiled_split():
    import regex

    return regex.compile(SPLIT_PATTERN)


def split_exactly(text: str, separators: re.Pattern | None) -> list[str]:
    return separators.split(text) if separators else [text]
