"""Finding stretches of text whose words repeat with a fixed period.

Broken exports and looping generators leave texts such as ``a b c a b c a b c``.
A *run* is a stretch of words with smallest period ``q``, at least two periods
long, that no neighbouring word extends.  Runs are found by matching a text with
itself:

1. Blocks whose length is a power of two get a name each, equal for equal blocks,
   by doubling; this also sorts the suffixes of the text.
2. A run holds an aligned block of about a quarter of its period that occurs again
   one period later.  So each aligned block is looked up in the windows that follow
   it: the suffix array lists its occurrences as one interval, and a wavelet tree
   gives those of the interval that lie in a window, in order.
3. Occurrences in a window no longer than the block form an arithmetic progression.
   If one repetition joins it with the block, its terms only repeat a shorter
   period and are passed over; otherwise each distance is a candidate period.
4. The names tell how far a candidate extends to both sides.

Many texts are worked on at once, with a separator of its own after each, which
keeps the work in a few array operations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tallyline.llm.texts import per_text, spread

#: Fewest words of a run.
MIN_LENGTH = 12
#: Bytes of text that are matched at a time; larger arrays leave the processor's cache.
TOGETHER = 1 << 20

RUN = StructType([StructField(c, LongType()) for c in ("start", "length", "period")])


class BlockNames:
    """Names of all blocks of 1, 2, 4, ... symbols, equal exactly for equal blocks.

    ``levels[k][i]`` is the name of the block of 2**k symbols at ``i``: the place of
    its first equal in the sorted order of all suffixes.  ``repeated[k]`` holds the
    places of blocks that occur more than once.  The last symbol, and each that ends
    a text, must occur only once.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.levels, self.repeated = [], []
        places, names, keys = np.arange(n), np.zeros(n, np.int64), symbols.astype(np.int64)
        latest = np.zeros(n, np.int32)
        while len(places):
            order = np.argsort(keys)
            places, names, keys = places[order], names[order], keys[order]
            new = np.r_[True, keys[1:] != keys[:-1]]
            first = np.flatnonzero(new)
            # A block's place among those that shared its name before.
            group = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
            sizes = np.diff(np.r_[first, len(keys)])
            at = names[first] + first - group[np.searchsorted(group, first, "right") - 1]
            names = np.repeat(at, sizes)
            latest = latest.copy()
            latest[places] = names
            again = np.repeat(sizes > 1, sizes)
            places, names = places[again], names[again]
            self.levels.append(latest)
            self.repeated.append(places)
            keys = names * n + latest[places + (1 << len(self.levels) - 1)]
        #: Places of all suffixes in sorted order.
        self.suffixes = np.empty(n, np.int32)
        self.suffixes[latest] = np.arange(n, dtype=np.int32)

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on."""
        total = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            same = self.levels[k][a + total] == self.levels[k][b + total]
            total += same.astype(np.int64) << k
        return total

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols before ``a`` equal those before ``b``."""
        total = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            i, j = a - total - (1 << k), b - total - (1 << k)
            inside = np.minimum(i, j) >= 0
            same = inside & (self.levels[k][np.where(inside, i, 0)] == self.levels[k][np.where(inside, j, 0)])
            total += same.astype(np.int64) << k
        return total


class WaveletTree:
    """Ordered access to the values in any interval of a sequence of numbers."""

    def __init__(self, values: np.ndarray):
        self.zeros, self.bits = [], int(values.max(initial=0)).bit_length()
        for bit in reversed(range(self.bits)):
            zero = (values >> bit & 1) == 0
            self.zeros.append(np.r_[0, np.cumsum(zero, dtype=np.int32)].astype(np.int32))
            values = np.concatenate([values[zero], values[~zero]])

    def below(self, begin: np.ndarray, end: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values of each interval are below its limit."""
        count = np.where(limit >> self.bits, end - begin, 0)
        begin, end = np.where(limit >> self.bits, 0, begin), np.where(limit >> self.bits, 0, end)
        for level, zeros in enumerate(self.zeros):
            one = limit >> (self.bits - 1 - level) & 1 == 1
            low, high = zeros[begin], zeros[end]
            count = count + np.where(one, high - low, 0)
            begin = np.where(one, zeros[-1] + begin - low, low)
            end = np.where(one, zeros[-1] + end - high, high)
        return count

    def ranked(self, begin: np.ndarray, end: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value of the given rank (from 0) in each interval."""
        value = np.zeros(len(begin), np.int64)
        for zeros in self.zeros:
            low, high = zeros[begin], zeros[end]
            one = rank >= high - low
            rank = np.where(one, rank - (high - low), rank)
            begin = np.where(one, zeros[-1] + begin - low, low)
            end = np.where(one, zeros[-1] + end - high, high)
            value = value << 1 | one
        return value


def search_plan(longest: int, min_length: int) -> list[tuple[int, int, int]]:
    """(k, least, most): periods that blocks of 2**k symbols find.

    A run of period q holds at least max(min_length, 2 q) - q places that match one
    period later, and so a whole aligned block if that is 2**(k+1) - 1 or more.
    """
    periods = np.arange(1, longest // 2 + 1)
    room = np.maximum(min_length - periods, periods)
    scale = np.array([int(r + 1).bit_length() - 2 for r in room], np.int64)
    return [(int(k), int(periods[scale == k][0]), int(periods[scale == k][-1])) for k in np.unique(scale)]


def _candidates(names: BlockNames, tree: WaveletTree, k: int, least: int, most: int):
    """Places of aligned blocks with the distances to later occurrences."""
    block = names.repeated[k]
    block = block[block % (1 << k) == 0]
    begin = names.levels[k][block].astype(np.int64)
    # Names are places in sorted order, so a block's occurrences end where the next name begins.
    end = begin + np.bincount(names.levels[k][names.repeated[k]], minlength=len(names.suffixes))[begin]
    before = tree.below(begin, end, block + least)
    for low in range(least, most + 1, (1 << k) + 1):
        high = min(low + (1 << k), most)
        upto = tree.below(begin, end, block + high + 1)
        some = np.flatnonzero(upto > before)
        at, count = block[some], (upto - before)[some]
        first = tree.ranked(begin[some], end[some], before[some])
        step = np.zeros(len(some), np.int64)
        more = np.flatnonzero(count > 1)
        step[more] = tree.ranked(begin[some][more], end[some][more], before[some][more] + 1) - first[more]
        # One repetition of the step from the block up to the progression: no new period.
        joined = np.zeros(len(some), bool)
        joined[more] = ((first[more] - at[more]) % step[more] == 0) & (step[more] < first[more] - at[more]) & (
            names.common_after(at[more], at[more] + step[more]) + step[more] >= first[more] - at[more] + (1 << k))
        at, first, step, count = at[~joined], first[~joined], step[~joined], count[~joined]
        terms = spread(np.zeros(len(count), np.int64), count)
        yield np.repeat(at, count), np.repeat(first - at, count) + np.repeat(step, count) * terms
        before = upto


def maximal_runs(symbols: np.ndarray, longest: int, min_length: int = MIN_LENGTH):
    """Start, end and smallest period of all runs, in order of start and period.

    ``symbols`` holds texts, each followed by a symbol that occurs once, after a
    first such symbol.  ``longest`` is the length of the longest text.
    """
    names = BlockNames(symbols)
    tree = WaveletTree(names.suffixes)
    found = [np.zeros((0, 3), np.int64)]
    for k, least, most in search_plan(longest, min_length):
        if k >= len(names.repeated) or not len(names.repeated[k]):
            continue
        for at, period in _candidates(names, tree, k, least, most):
            start = at - names.common_before(at, at + period)
            end = at + period + names.common_after(at, at + period)
            long = end - start >= np.maximum(min_length, 2 * period)
            found.append(np.stack([start, end, period], 1)[long])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Of equal stretches the smallest period counts; the others are its multiples.
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(1)][:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(texts: list[bytes | None], min_length: int = MIN_LENGTH) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without repetitions."""
    # Bytes are split at ASCII white space only.
    words = [(t or b"").split() for t in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    flat = [w for text in words for w in text]
    # The last place of each distinct word serves as its number.
    last = dict(zip(flat, range(len(flat))))
    ids = np.fromiter(map(last.__getitem__, flat), np.int64, len(flat))
    # Separators lie at the places in ``ends`` and before the first text.
    ends = np.cumsum(lengths + 1)
    begins = ends - lengths
    symbols = np.empty(int(ends[-1]) + 1 if len(ends) else 1, np.int64)
    places = spread(begins, lengths)
    texts_of = np.repeat(np.arange(len(texts)), lengths)
    # Equal words of different texts differ, so that only a text's own words are compared.
    symbols[places] = texts_of * (len(flat) + 1) + ids
    symbols[ends], symbols[0] = np.arange(len(texts)) * (len(flat) + 1) + len(flat), -1
    runs = maximal_runs(symbols, int(lengths.max(initial=0)), min_length)
    owner = np.searchsorted(ends, runs[:, 0], "right")
    # A word is repeated if it lies in a run, after the first period.
    edges = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 1], -1)
    kept = np.cumsum(edges)[places] == 0
    collapsed, bounds = [], np.r_[0, np.cumsum(lengths)]
    changed = set(owner.tolist())
    for i, text in enumerate(words):
        if i in changed:
            text = [text[j] for j in np.flatnonzero(kept[bounds[i]:bounds[i + 1]])]
        collapsed.append(b" ".join(text))
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    columns = [pa.array(c) for c in (runs[:, 0] - begins[owner], runs[:, 1] - runs[:, 0], runs[:, 2])]
    listed = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, [f.name for f in RUN]))
    return listed, pa.array(collapsed, pa.binary()).cast(pa.string())


def find_periodic_runs(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH,
                       keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``.

    ``runs`` lists every run of at least ``min_length`` words and two periods as
    ``(start, length, period)``, numbered in words from 0, by start and then period.
    ``collapsed`` is the text's words joined by single spaces, without those that a
    run repeats after its first period.  Words are parted by ASCII white space.

    A NULL, empty or blank text has no runs and an empty ``collapsed``; repeated
    rows each get their own; an empty table gives an empty one.  Columns named like
    the new ones are replaced.  ``keep`` names the columns to return (all by
    default).  A text is worked on whole, in memory that grows with its length: about
    200 bytes for each of its words.
    """
    return per_text(docs, lambda texts: runs_of_texts(texts, min_length),
                    [StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())],
                    text=text, keep=keep, read=lambda column: column.cast(pa.binary()).to_pylist(), most=TOGETHER)
