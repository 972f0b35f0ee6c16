"""Running totals, as-of joins and allocation against plain Python, with a key that
holds a third of all rows spread over many ranges."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tallyline.operators.allocation import allocate_in_order
from tallyline.operators.ordered import asof_join, running_total


@pytest.fixture
def many_ranges(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _keys(rnd, n):
    return [(None, "hot", "hot", "hot")[rnd.randrange(4)] if rnd.random() < 0.4 else f"k{rnd.randrange(40)}"
            for _ in range(n)]


def test_running_totals(spark, many_ranges):
    rnd = random.Random(1)
    rows = [(k, i, rnd.choice([None, -2, 1, 5])) for i, k in enumerate(_keys(rnd, 800))]
    df = spark.createDataFrame(rows, "k string, at int, n bigint")
    for within in ([], ["k"]):
        sums, expected = Counter(), {}
        for k, at, n in rows:
            expected[at] = sums[k if within else 0]
            sums[k if within else 0] += n or 0
        assert {r["at"]: r["total"] for r in running_total(df, {"total": "n"}, ["at"], within).collect()} == expected
    assert running_total(df.limit(0), {"total": "n"}, ["at"]).count() == 0


def test_asof_join(spark, many_ranges):
    rnd = random.Random(2)
    times = [None, *range(60)]
    left = [(k, rnd.choice(times), i) for i, k in enumerate(_keys(rnd, 500))]
    right = [(k, rnd.choice(times), rnd.randrange(5), "v") for k in _keys(rnd, 300)]
    found = asof_join(spark.createDataFrame(left, "k string, t int, id int"),
                      spark.createDataFrame(right, "k string, u int, a int, b string"), ["k"], "t", "u", ["u", "a"])
    assert found.columns == ["k", "t", "id", "u", "a"]
    expected = set()
    for k, t, i in left:
        earlier = [(u, a) for key, u, a, _ in right if None not in (k, t, u) and key == k and u <= t]
        expected.add((k, t, i, *max(earlier, default=(None, None))))
    assert {tuple(r) for r in found.collect()} == expected
    nothing = asof_join(spark.createDataFrame(left, "k string, t int, id int"),
                        spark.createDataFrame([], "k string, u int"), ["k"], "t", "u", ["u"])
    assert nothing.where("u is null").count() == len(left)


def test_units_are_allocated_one_by_one(spark, many_ranges):
    rnd = random.Random(3)
    wanted = [(k, i, rnd.choice([None, -1, 0, 1, 2, 7])) for i, k in enumerate(_keys(rnd, 300))]
    held = [(k, i, rnd.choice([None, -1, 0, 1, 3, 5])) for i, k in enumerate(_keys(rnd, 300))] + [("none", 0, 0)]
    wanted += [("none", 900, 4), ("unknown", 901, 4)]
    expected = Counter()
    for key in {k for k, _, _ in held} - {None}:
        takers = [i for k, i, n in wanted if k == key for _ in range(n or 0)]
        givers = [i for k, i, n in held if k == key for _ in range(n or 0)]
        expected.update((key, t, givers[j] if j < len(givers) else None) for j, t in enumerate(takers))
    found = allocate_in_order(spark.createDataFrame(wanted, "k string, w int, units bigint"),
                              spark.createDataFrame(held, "k string, h int, units bigint"), ["k"], "w", "h").collect()
    assert len(found) == len(expected) and {tuple(r)[:3]: r["units"] for r in found} == expected
