"""Runs of repeated words against a search through all periods."""

from __future__ import annotations

import random

import pytest

from tallyline.llm.periodic_runs import find_periodic_runs, runs_of_texts


def every_run(words: list[str], min_length: int) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by trying every period."""
    smallest = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(min_length, 2 * period):
                smallest.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, e - s, q) for (s, e), q in smallest.items())


def without_repetitions(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


def made_up_words(rnd: random.Random) -> list[str]:
    """Random words, some stretches of which are overwritten by their own period."""
    words = [str(rnd.randrange(rnd.choice([1, 2, 3, 5, 50]))) for _ in range(rnd.choice([0, 1, 5, 30, 60, 200]))]
    for _ in range(rnd.randrange(4) if len(words) > 20 else 0):
        start, period = rnd.randrange(len(words)), rnd.randrange(1, len(words) // 3)
        for i in range(start + period, min(len(words), start + period * rnd.randrange(2, 6) + rnd.randrange(period))):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("min_length", [2, 4, 7, 12, 20])
def test_runs_equal_a_search_through_all_periods(min_length):
    rnd = random.Random(min_length)
    for _ in range(40):
        texts = [made_up_words(rnd) for _ in range(12)]
        runs, collapsed = runs_of_texts([" ".join(t).encode() for t in texts], min_length)
        for words, found, short in zip(texts, runs.to_pylist(), collapsed.to_pylist()):
            expected = every_run(words, min_length)
            assert sorted(tuple(r.values()) for r in found) == expected
            assert short == without_repetitions(words, expected)


def test_table_with_odd_rows(documents, odd_rows):
    rows = [*odd_rows, (8, "la " * 50_000), (9, "one two\u00a0three\t" * 9)]
    found = {r["doc_id"]: r for r in find_periodic_runs(documents(rows)).collect()}
    assert [tuple(r) for r in found[8]["runs"]] == [(0, 50_000, 1)] and found[8]["collapsed"] == "la"
    # Only ASCII white space parts words.
    assert [tuple(r) for r in found[9]["runs"]] == [(0, 18, 2)] and found[9]["collapsed"] == "one two\u00a0three"
    assert all(found[i]["runs"] == [] and found[i]["collapsed"] == "" for i in (1, 2, 3))
    assert found[6]["kept"] == "theirs" and found[6]["collapsed"] == "Hello, wörld!"


def test_empty_table_and_clashing_columns(documents):
    assert find_periodic_runs(documents([])).collect() == []
    named = documents([(1, "a b")]).withColumnRenamed("kept", "runs")
    assert find_periodic_runs(named, keep=["doc_id", "runs"]).columns == ["doc_id", "runs", "collapsed"]
