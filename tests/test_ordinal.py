"""Gapless numbering and paging: properties over small generated tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tallyline.operators.ordinal import row_ordinal
from tallyline.operators.paging import report_page, top_k


def _table(spark, seed, n=300, hot=0):
    rnd = random.Random(seed)
    rows = [(rnd.choice([None, "a", "b", "B", "é", "a "]), rnd.choice([None, 1, 2, 3]),
             rnd.choice(["x", "y", None])) for _ in range(n)]
    rows += [("hot", 7, "z")] * hot
    rnd.shuffle(rows)
    return rows, spark.createDataFrame(rows, "k string, v int, w string")


def _key(row):
    # NULL first, then ascending; strings by code point.
    return tuple((x is not None, x) for x in row)


@pytest.mark.parametrize("seed,chunk,hot", [(1, 1 << 20, 0), (2, 3, 0), (3, 5, 200), (4, 1, 50)])
def test_positions_are_gapless_and_ordered(spark, seed, chunk, hot):
    rows, df = _table(spark, seed, hot=hot)
    got = row_ordinal(df, ["k", "v", "w"], name="i", chunk_rows=chunk, num_ranges=4).collect()
    assert sorted(r.i for r in got) == list(range(len(rows)))
    by_pos = [tuple(r)[:3] for r in sorted(got, key=lambda r: r.i)]
    assert by_pos == sorted(rows, key=_key)


def test_positions_per_group(spark):
    rows, df = _table(spark, 5, hot=40)
    got = row_ordinal(df, ["v", "w"], name="i", group_by=("k",), chunk_rows=7, num_ranges=3).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.k, []).append(r)
    for k, members in groups.items():
        assert sorted(m.i for m in members) == list(range(len(members)))
        ordered = [(m.v, m.w) for m in sorted(members, key=lambda m: m.i)]
        assert ordered == sorted(ordered, key=_key)


@pytest.mark.parametrize("size", [1, 7, 50, 1000])
def test_pages_are_disjoint_and_complete(spark, size):
    rows, df = _table(spark, 9, n=40 if size == 1 else 300)
    order = ["k", "v", "w"]
    pages = []
    page = 1
    while True:
        got = report_page(df, order, page, size).collect()
        pages.append(got)
        if len(got) < size:
            break
        page += 1
    positions = [r.position for p in pages for r in p]
    assert sorted(positions) == list(range(len(rows)))
    flat = [tuple(r)[:3] for r in sorted((r for p in pages for r in p), key=lambda r: r.position)]
    assert flat == sorted(rows, key=_key)


def test_deep_and_shallow_pages_agree(spark, monkeypatch):
    import tallyline.operators.paging as paging

    _rows, df = _table(spark, 12)
    shallow = {r.position: (r.k, r.v, r.w) for r in report_page(df, ["k", "v", "w"], 3, 40).collect()}
    monkeypatch.setattr(paging, "SHALLOW_PAGE_ROWS", 0)
    deep = {r.position: (r.k, r.v, r.w) for r in report_page(df, ["k", "v", "w"], 3, 40).collect()}
    assert sorted(deep) == list(range(80, 120))
    assert deep == shallow


def test_page_size_zero_is_everything(spark):
    rows, df = _table(spark, 13)
    assert report_page(df, ["k"], 5, 0).count() == len(rows)


def test_top_k(spark):
    rows, df = _table(spark, 14)
    got = top_k(df, [F.col("v").desc_nulls_last(), F.col("k").asc_nulls_first(),
                     F.col("w").asc_nulls_first()], 25).collect()
    assert [r.rank for r in sorted(got, key=lambda r: r.rank)] == list(range(1, 26))
    expect = sorted(rows, key=lambda r: ((r[1] is None, -(r[1] or 0)), _key((r[0],)), _key((r[2],))))[:25]
    assert [tuple(r)[:3] for r in sorted(got, key=lambda r: r.rank)] == expect


def test_report_scan_filters_sorts_pages_and_projects(spark):
    from tallyline.operators.paging import report_scan

    rows, df = _table(spark, 21)
    got = report_scan(df, ["w", "k"], "v >= 2", ["k", "v", "w"], page_num=2, page_size=10).collect()
    kept = sorted([r for r in rows if r[1] is not None and r[1] >= 2], key=_key)
    assert sorted(r.position for r in got) == list(range(10, 20))
    assert {r.position: (r.k, r.w) for r in got} == {i: (kept[i][0], kept[i][2]) for i in range(10, 20)}
    assert got[0].__fields__ == ["position", "w", "k"]
    with pytest.raises(ValueError):
        report_scan(df, page_size=5)
