"""Visits and funnels of store users against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import duckdb
import pytest

from tallyline.plans import events
from tallyline.streaming import visits
from tallyline.streaming.sources import stream_folder


def _log(folder):
    """Distinct (user, time, type) events with their number of distinct rows."""
    return duckdb.connect().execute(
        "SELECT user_id, ts, event_type, count(*) FROM (SELECT DISTINCT * FROM "
        f"read_parquet('{folder}/events.parquet')) WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL "
        "ORDER BY user_id, ts").fetchall()


def plain_visits(log, gap=dt.timedelta(minutes=30)):
    found, last = [], None
    for user, ts, kind, n in log:
        if last is None or last[0] != user or ts - last[2] >= gap:
            last = [user, ts, ts, 0, 0]
            found.append(last)
        last[2] = ts
        last[3] += n
        last[4] += n * (kind == "purchase")
    return {tuple(v) for v in found}


def plain_funnel(log, steps, limit=dt.timedelta(hours=24)):
    by_user, found = defaultdict(list), {}
    for user, ts, kind, _ in log:
        if kind is not None:
            by_user[user].append((ts, kind))
    for user, happened in by_user.items():
        best = {}
        for i, (began, kind) in enumerate(happened):
            if kind != steps[0]:
                continue
            # The earliest way through the steps from this beginning.
            at, step = began, 1
            best[1] = min(best.get(1, began), began)
            for ts, kind in happened[i:]:
                if step < len(steps) and kind == steps[step] and at < ts <= began + limit:
                    at, step = ts, step + 1
                    best[step] = min(best.get(step, at), at)
        if best:
            found[user] = (max(best), best[max(best)])
    return found


@pytest.mark.parametrize("steps", [events.FUNNEL, ("view", "view", "click", "view"), ("click",)])
def test_funnel(spark, odd, sf001, steps):
    for folder in (odd, sf001):
        expected = plain_funnel(_log(folder), steps)
        got = events.event_funnel(spark, folder, steps).collect()
        assert {r["user_id"]: (r["steps_reached"], r["reached_at"]) for r in got} == expected and len(got) == len(expected)
    assert max(step for step, _ in expected.values()) == len(steps)


def test_visits_of_a_finished_table_and_of_a_stream(spark, odd, tmp_path):
    expected = plain_visits(_log(odd))
    table = spark.read.parquet(f"{odd}/events.parquet")
    assert {tuple(r) for r in visits.visits_of(table.distinct()).collect()} == expected
    assert sorted(map(tuple, events.event_sessions(spark, odd).collect())) == sorted(expected)
    # Later events first, some of them twice; the run stops in between.
    landing, kept = str(tmp_path / "landing"), str(tmp_path / "kept")
    for part in (table.where("ts >= '2024-01-02'"), table.where("ts < '2024-01-02' or ts is null").union(table.limit(500))):
        part.coalesce(1).write.mode("append").parquet(landing)
        visits.run_visits(spark, stream_folder(spark, landing, table.schema, 1), kept)
    assert sorted(map(tuple, visits.read_visits(spark, kept).collect())) == sorted(expected)


def test_a_pause_of_exactly_the_gap_begins_a_visit(spark):
    start = dt.datetime(2024, 1, 1)
    times = [start, start + dt.timedelta(minutes=30), start + dt.timedelta(minutes=60, microseconds=-1)]
    log = spark.createDataFrame([(1, t, "view") for t in times], "user_id bigint, ts timestamp_ntz, event_type string")
    assert sorted(r["events"] for r in visits.visits_of(log).collect()) == [1, 2]
