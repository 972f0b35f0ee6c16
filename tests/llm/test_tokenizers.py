"""Token counts and ids equal those of the tokenizer libraries."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tallyline.llm.byte_bpe import Merges, decode_ids, encode_texts, ids_text
from tallyline.llm.texts import SPLIT_PATTERN
from tallyline.llm.token_counts import WordCounts, count_tokens, read_bytes

FOLDER = os.environ["TOKENIZER_DIR"]


def random_texts(n: int) -> list[str]:
    rnd = random.Random(5)
    ranges = [(32, 126), (32, 0x2FF), (9, 33), (0x4E00, 0x9FFF), (0x1F300, 0x1F6FF)]
    return ["".join(chr(rnd.randint(*rnd.choice(ranges))) for _ in range(rnd.randint(0, 300))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    import tiktoken

    ranks = Merges(read_bytes(f"{FOLDER}/byte_bpe_multi_50k.tiktoken")).ids
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_counts_of_random_texts():
    from tokenizers import Tokenizer

    texts = [*random_texts(300), "a" * 3000, "<|endoftext|> a<|endoftext|>"]
    ours = WordCounts(read_bytes(f"{FOLDER}/byte_bpe_50k.json").decode())
    theirs = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json").encode_batch(texts, add_special_tokens=False)
    assert [ours.count(t) for t in texts] == [len(e.ids) for e in theirs]


def test_ids_of_random_texts(library):
    texts = [*random_texts(300), "=" * 100, "ab" * 60, "a" * 127, "a" * 5000]
    merges = Merges(read_bytes(f"{FOLDER}/byte_bpe_multi_50k.tiktoken"))
    for part in (texts[:150], texts[150:]):  # the second part meets words that are known already
        ids, lengths = merges.encode(part)
        expected = library.encode_ordinary_batch(part)
        assert ids.tolist() == [i for e in expected for i in e]
        assert lengths.tolist() == [len(e) for e in expected]
        assert merges.decode(ids, lengths).to_pylist() == [t.encode() for t in part]


def test_odd_rows(documents, odd_rows, library):
    docs = documents(odd_rows)
    counted = count_tokens(docs).collect()
    assert len(counted) == len(odd_rows)
    assert {r["n_bytes"] for r in counted if not r["text"]} == {0}
    encoded = encode_texts(docs, keep=["doc_id", "text", "ids"], decoded=True).withColumnRenamed("decoded", "again")
    assert encoded.columns == ["doc_id", "text", "ids", "again"]  # the clashing column gives way
    rows = decode_ids(encoded).withColumn("joined", ids_text(F.col("ids"))).collect()
    assert len(rows) == len(odd_rows)
    for r in rows:
        assert bytes(r["decoded"]) == (r["text"] or "").encode()
        assert r["ids"] == library.encode_ordinary(r["text"] or "")
        assert bytes(r["again"]) == bytes(r["decoded"])
        assert r["joined"] == ",".join(map(str, r["ids"]))
    assert encode_texts(documents([])).count() == 0
