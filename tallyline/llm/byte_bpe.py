"""Byte-level BPE encoding and decoding of whole corpora.

Encoding replays the vocabulary's merges over many words at once.  The distinct
words of a batch of texts are laid out as one long row of byte symbols, linked
to their neighbours.  An inverted index leads from a pair's rank to the
positions that hold such a pair; ranks are taken in order, each is applied at
all its positions, and only the touched neighbours get new index entries.

Merging can put a pair of a lower rank beside the new token.  Such a pair must
go first within its word, so the word's later occurrences of the current pair
then wait for it.  A word of more than LONG_WORD bytes (a ruler, a run of one
letter) could make them wait once for each occurrence; such words are merged
one by one with a heap, in the same order.
"""

from __future__ import annotations

import base64
import os
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField

from tallyline.llm.texts import TokenIndex, compiled_split, per_text, spread
from tallyline.llm.token_counts import merge_symbols, read_bytes
from tallyline.sources.tables import read_table

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
#: Bytes beyond which a word is merged alone.
LONG_WORD = 128
#: Words whose ids a worker remembers before it starts anew.
KNOWN_WORDS = 600_000
_NONE = np.iinfo(np.int64).max


class Merges:
    """The ranks of a vocabulary, arranged for replaying merges in bulk."""

    def __init__(self, ranks: bytes):
        rows = (line.split() for line in ranks.splitlines() if line.strip())
        self.ids = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.size = max(self.ids.values()) + 1
        pairs, unsafe = {}, set()
        for token, rank in self.ids.items():
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
                    unsafe.update(part for part in (left, right) if part > rank)
        self.pairs = np.array(sorted(pairs), np.int64)
        self.results = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.by_pair = pairs
        self.forget()
        self.unsafe = unsafe
        self.first = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        self.split = compiled_split().findall
        tokens = [b""] * self.size
        for token, rank in self.ids.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols; symbols below 0 stand for no symbol."""
        keys = left * self.size + right
        at = np.searchsorted(self.pairs, keys)
        at[at == len(self.pairs)] = 0
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0),
                        self.results[at], _NONE)

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after the other, and each word's number of ids."""
        lengths = np.array([len(w) for w in words], np.int64)
        n = int(lengths.sum())
        word = np.repeat(np.arange(len(words)), lengths)
        # Position n closes the row: it holds no symbol and no pair.
        symbols = np.append(self.first[np.frombuffer(b"".join(words), np.uint8)], -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[n] = n
        ends, starts = np.cumsum(lengths), np.cumsum(lengths) - lengths
        after[ends[lengths > 0] - 1] = n
        before[starts[lengths > 0]] = n
        rank_at = self.ranks_of(symbols, symbols[after])

        positions: dict[int, list[np.ndarray]] = {}  # the inverted index
        waiting: list[int] = []

        def enter(ranks: np.ndarray, at: np.ndarray) -> None:
            found = ranks < _NONE
            order = np.argsort(ranks[found], kind="stable")
            ranks, at = ranks[found][order], at[found][order]
            begins = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])[:len(ranks)])
            cuts = [*begins.tolist(), len(ranks)]
            for rank, begin, end in zip(ranks[begins].tolist(), cuts, cuts[1:]):
                if rank not in positions:
                    positions[rank] = []
                    heappush(waiting, rank)
                positions[rank].append(at[begin:end])

        enter(rank_at, np.arange(n + 1))
        while waiting:
            rank = heappop(waiting)
            at = np.sort(np.concatenate(positions.pop(rank)))
            at = at[np.append(True, at[1:] != at[:-1])]
            at = at[rank_at[at] == rank]
            if not len(at):
                continue
            again = at[:0]
            if len(at) > 1:
                steps = np.arange(len(at))
                # In a run of overlapping pairs every second one is merged, from the left.
                overlaps = np.append(False, after[at[:-1]] == at[1:])
                if overlaps.any():
                    head = np.maximum.accumulate(np.where(overlaps, 0, steps))
                    at = at[(steps - head) % 2 == 0]
                    steps = steps[:len(at)]
                same_word = np.append(False, word[at[1:]] == word[at[:-1]])
                if rank in self.unsafe and same_word.any():
                    beyond = after[after[at]]
                    joined = np.append(False, same_word[1:] & (beyond[:-1] == at[1:]))
                    ahead = np.where(joined, rank, symbols[before[at]])
                    made = np.full(len(at), rank)
                    lower = (np.minimum(self.ranks_of(ahead, made),
                                        self.ranks_of(made, symbols[beyond])) < rank)
                    # Occurrences after the first such one of their word wait.
                    seen = np.cumsum(lower) - lower
                    head = np.maximum.accumulate(np.where(same_word, 0, steps))
                    waits = seen > seen[head]
                    at, again = at[~waits], at[waits]
            gone = after[at]
            beyond = after[gone]
            symbols[at], symbols[gone], rank_at[gone] = rank, -1, _NONE
            after[at] = beyond
            before[beyond] = at
            touched = np.concatenate([at, before[at]])
            touched = touched[touched < n]
            ranks = self.ranks_of(symbols[touched], symbols[after[touched]])
            rank_at[touched] = ranks
            enter(ranks, touched)
            enter(np.full(len(again), rank), again)
        live = symbols[:n] >= 0
        return symbols[:n][live], np.bincount(word[live], minlength=len(words))

    def merge_long(self, word: bytes) -> list[int]:
        symbols = self.first[np.frombuffer(word, np.uint8)].tolist()
        merge_symbols(symbols, self.by_pair, range(self.size), self.size)
        return [s for s in symbols if s >= 0]

    def learn(self, words: list[str]) -> None:
        """Work out the ids of words that were not seen before."""
        parts = [w.encode("utf-8", "surrogatepass") for w in words]
        # A word that is a token itself is that token, whichever merges lead to it.
        alone = {n: [self.ids[w]] if w in self.ids else self.merge_long(w)
                 for n, w in enumerate(parts) if w in self.ids or len(w) > LONG_WORD}
        merged, lengths = self.replay([b"" if n in alone else w for n, w in enumerate(parts)])
        bulk = lengths > 0
        lengths[list(alone)] = [len(i) for i in alone.values()]
        starts = np.cumsum(lengths) - lengths
        ids = np.empty(int(lengths.sum()), np.int32)
        ids[spread(starts[bulk], lengths[bulk])] = merged
        ids[spread(starts[~bulk], lengths[~bulk])] = [i for part in alone.values() for i in part]
        self.word_starts = np.concatenate([self.word_starts, starts + len(self.word_ids)])
        self.word_lengths = np.concatenate([self.word_lengths, lengths])
        self.word_ids = np.concatenate([self.word_ids, ids])

    def forget(self) -> None:
        self.index = TokenIndex()
        self.word_starts, self.word_lengths = np.empty(0, np.int64), np.empty(0, np.int64)
        self.word_ids = np.empty(0, np.int32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after the other, and each text's number of ids."""
        if len(self.index) > KNOWN_WORDS:
            self.forget()
        known = len(self.index)
        numbered = [self.index.numbers(self.split(t)) for t in texts]
        self.learn(list(islice(self.index, known, None)))
        ids = [self.word_ids[spread(self.word_starts[n], self.word_lengths[n])] for n in numbered]
        return np.concatenate(ids or [self.word_ids[:0]]), np.array([len(i) for i in ids], np.int64)

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """The bytes of consecutive arrays of ids that have these lengths."""
        data = self.bytes[spread(self.starts[ids], self.lengths[ids])]
        ends = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        offsets = ends[np.concatenate([[0], np.cumsum(lengths)])].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


_LOADED: dict[str, Merges] = {}


def _merges(docs: DataFrame, ranks: str | None):
    """A function that gives executors the vocabulary which the driver read."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    shared = docs.sparkSession.sparkContext.broadcast(read_bytes(path))

    def load() -> Merges:
        if path not in _LOADED:
            _LOADED[path] = Merges(shared.value)
        return _LOADED[path]

    return load


def encode_texts(docs: DataFrame, ranks: str | None = None, text: str = "text",
                 keep: list[str] | None = None, decoded: bool = False) -> DataFrame:
    """``docs`` with ``ids``, the token ids of every whole text.

    With ``decoded`` the same pass also decodes the ids again and adds their
    bytes in a column of that name, to prove that nothing was lost.

    ``ranks`` is the path of a rank file (base64 token, rank), by default
    ``byte_bpe_multi_50k.tiktoken`` in the folder TOKENIZER_DIR.  A NULL or
    empty text gives an empty array.  Every row gives one row, repeated rows
    too; a column already named ``ids`` is replaced.
    """
    load = _merges(docs, ranks)

    def compute(texts: list) -> list:
        ids, lengths = load().encode([t or "" for t in texts])
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
        return [lists, load().decode(ids, lengths)] if decoded else [lists]

    fields = [StructField("ids", ArrayType(IntegerType())), StructField("decoded", BinaryType())]
    return per_text(docs, compute, fields if decoded else fields[:1], text, keep)


def decode_ids(encoded: DataFrame, ranks: str | None = None, ids: str = "ids",
               keep: list[str] | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that each array of ids stands for.

    A NULL array gives empty bytes.  The bytes of a text are always returned
    exactly; an id that the vocabulary lacks raises an IndexError.
    """
    load = _merges(encoded, ranks)

    def compute(arrays: pa.ListArray) -> list:
        lengths = pc.fill_null(pc.list_value_length(arrays), 0).to_numpy(zero_copy_only=False)
        return [load().decode(arrays.flatten().to_numpy(zero_copy_only=False), lengths)]

    return per_text(encoded, compute, [StructField("decoded", BinaryType())], ids, keep,
                    read=lambda arrays: arrays, most=1 << 20)


def ids_text(ids: Column) -> Column:
    """Ids as decimal numbers joined by commas."""
    return F.concat_ws(",", ids.cast("array<string>"))


def document_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    encoded = encode_texts(read_table(spark, data_dir, "documents"), keep=["doc_id"], decoded=True)
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(ids_text(F.col("ids")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
