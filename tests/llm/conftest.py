"""Small document tables for the text operators, made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, ids string, kept string"


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from (doc_id, text[, lang[, source]]) rows; two further
    columns have names that operators use themselves."""
    def build(rows):
        full = [(*r, *(None,) * (4 - len(r)), len(r[1] or ""), "theirs", "theirs") for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_rows():
    """NULLs, empty and blank texts, repeated rows, a long word and rare characters."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "x" * 30_000), (5, "ab" * 4_000 + " 12"), (6, "Hello, wörld!"),
            (6, "Hello, wörld!"), (7, "日本語   👍🏽\r\n\r\n  it's <|endoftext|> 3.5"), (None, "no id")]
