"""Streaming jobs: results equal the batch jobs, and a restart from the
checkpoint neither loses nor repeats output."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from functools import partial

from pyspark.sql import functions as F

from oracles import as_multiset
from tallyline.plans import payloads, reconcile, streams
from tallyline.streaming import jobs
from tallyline.streaming.sources import stream_folder


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` separate files into a landing folder."""
    for i, chunk in enumerate(df.randomSplit([1.0] * parts, seed=3)):
        chunk.coalesce(1).write.mode("append").parquet(folder)
        # Each append adds a new file; streams pick them up in later batches.
        assert i >= 0


def test_payload_stream_restart_and_duplicates(spark, odd, tmp_path):
    pages = spark.read.parquet(f"{odd}/report_payloads.parquet")
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first, second = pages.randomSplit([0.5, 0.5], seed=5)
    first.coalesce(1).write.parquet(landing)
    stream = jobs.payload_records_stream(stream_folder(spark, landing, pages.schema, 1))
    jobs.run_to_files(stream, out, ckpt)
    # The stop: the second half, plus pages that landed before, arrive later.
    second.coalesce(1).write.mode("append").parquet(landing)
    first.limit(5).coalesce(1).write.mode("append").parquet(landing)
    stream = jobs.payload_records_stream(stream_folder(spark, landing, pages.schema, 1))
    jobs.run_to_files(stream, out, ckpt)
    got = jobs.resolve_payload_log(spark.read.parquet(out))
    assert as_multiset(got.collect()) == as_multiset(payloads.csv_payload_rows(spark, odd).collect())


def test_open_cancelled_lines_follow_the_store_between_batches(spark, sf01, tmp_path):
    lines = spark.read.parquet(f"{sf01}/outstanding_lines.parquet")
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    a, b, c = lines.randomSplit([1.0, 1.0, 1.0], seed=9)
    orders = spark.read.parquet(f"{sf01}/store_orders.parquet")
    items = spark.read.parquet(f"{sf01}/store_order_items.parquet")
    # Before the second run, every pending order is cancelled (made up for the test).
    status = F.when(F.col("status") == "pending", "canceled").otherwise(F.col("status"))
    later = orders.withColumn("status", status)
    start, end = dt.date(2022, 11, 1), dt.date(2022, 11, 30)

    def run(store_orders):
        flag = partial(jobs.flag_open_cancelled, read_store=lambda: (store_orders, items),
                       start=start, end=end)
        jobs.run_batches_to_files(stream_folder(spark, landing, lines.schema, 1), flag, out, ckpt)

    for part in (a, b):
        part.coalesce(1).write.mode("append").parquet(landing)
    run(orders)
    c.coalesce(1).write.mode("append").parquet(landing)
    run(later)
    got = as_multiset(spark.read.parquet(out).drop("batch_id").collect())
    first = reconcile.open_cancelled_rows(a.union(b), orders, items, start, end).collect()
    second = reconcile.open_cancelled_rows(c, later, items, start, end).collect()
    assert got == as_multiset(first) + as_multiset(second)
    assert len(second) > reconcile.open_cancelled_rows(c, orders, items, start, end).count()


def test_mistyped_far_date_does_not_end_the_counting(spark, tmp_path):
    landing = str(tmp_path / "landing")
    # Made-up lines: the first file holds a year typed wrongly.
    for days in (["'1/11/2022 0:00:00'", "'1/11/2922 0:00:00'"], ["'2/11/2022 0:00:00'"],
                 ["'30/12/2022 0:00:00'"], ["'31/12/2022 0:00:00'"]):
        spark.createDataFrame([(d,) for d in days], "requested_delivery_date string") \
            .coalesce(1).write.mode("append").parquet(landing)
    lines = stream_folder(spark, landing, spark.read.parquet(landing).schema, 1)
    jobs.run_to_files(jobs.daily_counts_watermarked(lines), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    got = {tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got == {(dt.date(2022, 11, 1), 1), (dt.date(2022, 11, 2), 1), (dt.date(2922, 11, 1), 1)}


def test_daily_counts_restart_counts_late_lines(spark, sf01, tmp_path):
    lines = spark.read.parquet(f"{sf01}/outstanding_lines.parquet")
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    early, late = lines.randomSplit([0.7, 0.3], seed=1)
    early.coalesce(1).write.parquet(landing)
    jobs.run_complete_to_table(jobs.daily_counts_stream(stream_folder(spark, landing, lines.schema)),
                               out, ckpt)
    late.coalesce(1).write.mode("append").parquet(landing)
    jobs.run_complete_to_table(jobs.daily_counts_stream(stream_folder(spark, landing, lines.schema)),
                               out, ckpt)
    got = Counter({r.requested_date: r.lines for r in spark.read.parquet(out).collect()})
    batch = streams.stream_daily_open_counts(spark, sf01).collect()
    assert got == Counter({r.requested_date: r.lines for r in batch})


def test_watermarked_counts_are_bounded_by_exact(spark, sf01):
    exact = {r.requested_date: r.lines for r in streams.stream_daily_open_counts(spark, sf01).collect()}
    windowed = streams.stream_daily_open_counts_watermarked(spark, sf01).collect()
    assert windowed
    for r in windowed:
        assert 0 < r.lines <= exact[r.requested_date]
    # Nearly every finalised day is complete: only lines later than the
    # allowance are dropped.
    complete = sum(r.lines == exact[r.requested_date] for r in windowed)
    assert complete >= 0.9 * len(windowed)


def test_watermarked_days_ignore_session_zone(spark, sf01):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(map(tuple, streams.stream_daily_open_counts_watermarked(spark, sf01).collect()))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = sorted(map(tuple, streams.stream_daily_open_counts_watermarked(spark, sf01).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert utc == ny


def test_alerts_per_batch_restart(spark, sf01, tmp_path):
    from oracles import sql_rows

    orders = spark.read.parquet(f"{sf01}/store_orders.parquet")
    items = spark.read.parquet(f"{sf01}/store_order_items.parquet")
    lines = spark.read.parquet(f"{sf01}/outstanding_lines.parquet")
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first, second = orders.randomSplit([0.6, 0.4], seed=4)

    def alerts(batch):
        return jobs.cancellation_alerts(batch, items, lines)

    first.coalesce(1).write.parquet(landing)
    jobs.run_batches_to_files(stream_folder(spark, landing, orders.schema, 1), alerts, out, ckpt)
    second.coalesce(1).write.mode("append").parquet(landing)
    jobs.run_batches_to_files(stream_folder(spark, landing, orders.schema, 1), alerts, out, ckpt)
    got = spark.read.parquet(out).drop("batch_id").collect()
    _cols, expected = sql_rows(sf01, "stream_cancellation_alerts")
    assert as_multiset(got) == as_multiset(expected)


def test_payload_stream_with_bounded_dedupe(spark, odd, tmp_path):
    pages = spark.read.parquet(f"{odd}/report_payloads.parquet")
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    pages.coalesce(1).write.parquet(landing)
    stream = jobs.payload_records_stream(stream_folder(spark, landing, pages.schema), "3650 days")
    jobs.run_to_files(stream, out, ckpt)
    got = jobs.resolve_payload_log(spark.read.parquet(out))
    assert as_multiset(got.collect()) == as_multiset(payloads.csv_payload_rows(spark, odd).collect())


def test_streams_read_tables_of_several_files(spark, sf001, tmp_path):
    for name in ("outstanding_lines", "store_orders", "store_order_items", "report_payloads"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (streams.stream_payload_rows, streams.stream_daily_open_counts):
        expected = as_multiset(job(spark, sf001).collect())
        assert expected and as_multiset(job(spark, str(tmp_path)).collect()) == expected
