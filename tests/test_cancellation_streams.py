"""Streams of cancellations: the same result in any order of arrival and after a stop."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

import brute_force as R
from oracles import as_multiset, assert_matches_sql, duckdb_connection, sql_rows
from tallyline.plans import streams
from tallyline.streaming import cancellations, jobs
from tallyline.streaming.sources import stream_folder
from test_payloads import landed


@pytest.mark.parametrize("within", [None, "60 days"])
def test_refund_release_after_a_stop(spark, odd, tmp_path, within):
    orders, lines = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("store_orders", "outstanding_lines"))
    folders = {name: str(tmp_path / name) for name in ("orders", "lines")}
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def land(df, name):
        df.coalesce(1).write.mode("append").parquet(folders[name])

    def run():
        log = cancellations.refund_release_log(stream_folder(spark, folders["orders"], orders.schema, 1),
                                               stream_folder(spark, folders["lines"], lines.schema, 1), within, "5000 days")
        jobs.run_to_files(log, out, ckpt)

    some, other = lines.randomSplit([1.0, 1.0], seed=1)
    first, last = orders.randomSplit([1.0, 1.0], seed=2)
    land(some, "lines"), land(first, "orders")
    run()
    land(last, "orders"), land(other, "lines")
    run()
    got = cancellations.resolve_refund_release(spark.read.parquet(out)).collect()
    _, expected = sql_rows(odd, "stream_refund_release")
    if within is None:
        assert as_multiset(got) == as_multiset(expected)
    else:
        created = dict(duckdb_connection(odd).execute("SELECT entity_id, created_at FROM store_orders").fetchall())
        due = [r for r in expected if r[4] and dt.timedelta(0) <= r[4] - created[r[0]] <= dt.timedelta(days=60)]
        assert as_multiset(r for r in got if r["held"]) == as_multiset(due)


def test_refund_release_matches_sql(spark, sf001):
    assert assert_matches_sql(streams.stream_refund_release(spark, sf001), sf001, "stream_refund_release") > 0


@pytest.mark.parametrize("data", ["odd", "sf001"])
def test_ignored_cancellations(spark, request, data):
    folder = request.getfixturevalue(data)
    seen = defaultdict(set)
    for r in R.accepted(R.distinct_latest(landed(folder))):
        for rec in R.records(r[7]):
            if len(rec) == 4:
                seen[rec[0]].add((rec[3], r[6]))
    expected = set()
    for entity, number, changed in duckdb_connection(folder).execute(
            "SELECT entity_id, increment_id, updated_at FROM store_orders WHERE status IN ('canceled', 'closed')").fetchall():
        late = defaultdict(list)
        for sku, at in seen[number] if number is not None else ():
            if at >= changed + dt.timedelta(days=7):
                late[sku].append(at)
        expected |= {(entity, number, sku, changed, min(t), max(t)) for sku, t in late.items()}
    assert as_multiset(streams.stream_ignored_cancellations(spark, folder).collect()) == as_multiset(expected)
    assert expected
