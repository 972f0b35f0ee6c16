"""Near-duplicate texts by SimHash fingerprints.

Two fingerprints that differ in at most ``distance`` bits agree in at least two
of ``distance + 2`` blocks of bits.  Distinct fingerprints therefore meet in a
join on every pair of blocks, and the join keeps the pairs whose bits really
are that close.  Copies share one fingerprint and take part once.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tallyline.llm.components import component_roots
from tallyline.llm.texts import per_text
from tallyline.session import working_dir
from tallyline.sources.tables import read_table

SHINGLE_WORDS = 3
DISTANCE = 2
SEED = 42
#: Hashes whose bits are counted at a time, to bound memory on very long texts.
_CHUNK = 1 << 16
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    A bit is set if over half the shingles' hashes have it.  A text of fewer
    words is one shingle; a text without words has fingerprint 0.
    """
    import xxhash

    parts = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not parts:
        return 0
    last = max(1, len(parts) - words + 1)
    counts = np.zeros(64, np.int64)
    for begin in range(0, last, _CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(parts[i:i + words]), SEED)
                           for i in range(begin, min(last, begin + _CHUNK))], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > last).tobytes(), "big", signed=True)


def close_fingerprints(fingerprints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Pairs ``a < b`` of the distinct values of ``fingerprint`` that differ in
    at most ``distance`` bits; a pair can come more than once."""
    edges = [64 * i // (distance + 2) for i in range(distance + 3)]
    blocks = [F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << (high - low)) - 1)
              for low, high in zip(edges, edges[1:])]
    keys = F.posexplode(F.array(*[F.struct(x.alias("x"), y.alias("y"))
                                  for x, y in combinations(blocks, 2)])).alias("blocks", "bits")
    keyed = fingerprints.select("fingerprint", keys)
    left = keyed.select(F.col("fingerprint").alias("a"), "blocks", "bits")
    right = keyed.select(F.col("fingerprint").alias("b"), "blocks", "bits")
    return (left.join(right, ["blocks", "bits"])
            .where((F.col("a") < F.col("b"))
                   & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Every document's id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id that can be reached over fingerprints at
    most ``distance`` bits apart.  NULL texts and texts without words have
    fingerprint 0 and are linked like any other.  Repeated rows come back as
    often as they came; a NULL id takes part but is never a component's id
    unless all ids of the component are NULL.
    """
    working_dir(docs.sparkSession)
    source = docs.select(docs[id_col].alias("id"), docs[text].alias("text"))
    prints = per_text(source, lambda texts: [[fingerprint(t, shingle_words) for t in texts]],
                      [StructField("fingerprint", LongType())], keep=["id"]).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    roots = component_roots(close_fingerprints(distinct, distance))
    rooted = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(firsts, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
