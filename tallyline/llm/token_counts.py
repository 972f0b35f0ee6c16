"""Counting the tokens of texts under a byte-pair vocabulary.

A word starts as its bytes; the adjacent pair of lowest merge rank is merged
until no pair has a rank.  A heap gives the next pair and a linked list its
neighbours, so a word of n bytes takes O(n log n) steps, also when it is one
run of a million letters.  Each merge removes one symbol, so the count is the
number of bytes minus the number of merges, and no token is ever written out.
"""

from __future__ import annotations

import json
import os
import re
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tallyline.llm.texts import compiled_split, per_text
from tallyline.sources.tables import read_table

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
#: Counts of at most this many words of at most this many characters are kept.
CACHED_WORDS = 500_000
CACHED_LENGTH = 64
_SHIFT = 40


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level
    vocabulary files: printable Latin-1 bytes stand for themselves, the others
    take the characters from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


def merge_symbols(symbols: list[int], ranks: dict[int, int], made, size: int) -> int:
    """Merge the symbols of one word in place and return the number of merges.

    ``ranks`` has the rank of each pair (left * size + right) and ``made`` the
    symbol that each rank makes.  A symbol merged into its left neighbour
    becomes -1.
    """
    rank_of, n, merges = ranks.get, len(symbols), 0
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = []
    for at in range(n - 1):
        rank = rank_of(symbols[at] * size + symbols[at + 1])
        if rank is not None:
            heap.append(rank << _SHIFT | at)
    heapify(heap)
    while heap:
        entry = heappop(heap)
        rank, at = entry >> _SHIFT, entry & ((1 << _SHIFT) - 1)
        follower = after[at]
        if (symbols[at] < 0 or follower >= n
                or rank_of(symbols[at] * size + symbols[follower]) != rank):
            continue  # one side was merged into another symbol meanwhile
        symbols[at], symbols[follower] = made[rank], -1
        merges += 1
        after[at] = beyond = after[follower]
        if beyond < n:
            before[beyond] = at
            rank = rank_of(symbols[at] * size + symbols[beyond])
            if rank is not None:
                heappush(heap, rank << _SHIFT | at)
        ahead = before[at]
        if ahead >= 0:
            rank = rank_of(symbols[ahead] * size + symbols[at])
            if rank is not None:
                heappush(heap, rank << _SHIFT | ahead)
    return merges


class WordCounts(dict):
    """Token counts by word, worked out when first asked for."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        vocab = spec["model"]["vocab"]
        self.size = max(vocab.values()) + 1
        self.first = [0] * 256
        for letter, byte in byte_letters().items():
            self.first[byte] = vocab[letter]
        self.ranks, self.made = {}, []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocab[left] * self.size + vocab[right]] = rank
            self.made.append(vocab[left + right])
        special = sorted((t["content"] for t in spec.get("added_tokens") or []),
                         key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.words = compiled_split().findall

    def __missing__(self, word: str) -> int:
        n = self.tokens_of(word.encode("utf-8", "surrogatepass"))
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = n
        return n

    def tokens_of(self, word: bytes) -> int:
        """Bytes of the word minus the merges that its pairs allow."""
        merges = merge_symbols([self.first[b] for b in word], self.ranks, self.made, self.size)
        return len(word) - merges

    def count(self, text: str) -> int:
        """Tokens of a text; a special token's string counts as that token."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.words(p))) for p in parts)


_COUNTERS: dict[str, WordCounts] = {}


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def count_tokens(docs: DataFrame, tokenizer: str | None = None, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    ``tokenizer`` is the path of a byte-level BPE file in JSON form, by default
    ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR; the Spark driver reads
    it.  A NULL text counts as empty (0 and 0).  Every row gives one row,
    repeated rows too; columns already named ``n_bytes`` or ``n_tokens`` are
    replaced.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    shared = docs.sparkSession.sparkContext.broadcast(read_bytes(path).decode())

    def compute(texts: list) -> list:
        if path not in _COUNTERS:
            _COUNTERS[path] = WordCounts(shared.value)
        counter = _COUNTERS[path]
        texts = [t or "" for t in texts]
        return [[len(t.encode("utf-8", "surrogatepass")) for t in texts],
                [counter.count(t) for t in texts]]

    return per_text(docs, compute, [StructField("n_bytes", LongType()),
                                    StructField("n_tokens", LongType())], text, keep)


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    counted = count_tokens(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
