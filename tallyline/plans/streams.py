"""Streaming jobs run over a data location until every landed row is read.

Each call streams the landed table's files into a fresh output folder under
the session's shared working folder, with its own checkpoint, and returns
what the sink holds.  To run continuously or resume a stopped run, use the
builders and runners of :mod:`tallyline.streaming.jobs` with a fixed
output and checkpoint.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import parse_window
from tallyline.plans import DEFAULT_END, DEFAULT_START
from tallyline.session import scratch_path
from tallyline.sources import tables
from tallyline.streaming import cancellations, jobs
from tallyline.streaming.sources import stream_table


def _paths(spark, purpose):
    base = scratch_path(spark, purpose)
    return f"{base}/out", f"{base}/checkpoint"


def stream_payload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records parsed as pages land; equals the batch parse at the end."""
    out, ckpt = _paths(spark, "stream-payload-rows")
    pages = stream_table(spark, data_dir, tables.REPORT_PAYLOADS)
    jobs.run_to_files(jobs.payload_records_stream(pages), out, ckpt)
    return jobs.resolve_payload_log(spark.read.parquet(out))


def stream_open_cancelled_lines(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                                end_date=DEFAULT_END) -> DataFrame:
    """Arriving lines of the window that belong to cancelled or closed orders."""
    start, end = parse_window(start_date, end_date)
    out, ckpt = _paths(spark, "stream-open-cancelled")
    lines = stream_table(spark, data_dir, tables.OUTSTANDING_LINES)

    def read_store():
        return tables.store_orders(spark, data_dir), tables.store_order_items(spark, data_dir)

    flag = partial(jobs.flag_open_cancelled, read_store=read_store, start=start, end=end)
    jobs.run_batches_to_files(lines, flag, out, ckpt)
    return spark.read.parquet(out).drop("batch_id")


def stream_cancellation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for held warehouse lines as store orders arrive or change."""
    out, ckpt = _paths(spark, "stream-alerts")
    orders = stream_table(spark, data_dir, tables.STORE_ORDERS)
    items = tables.store_order_items(spark, data_dir)
    lines = tables.outstanding_lines(spark, data_dir)
    alerts = partial(jobs.cancellation_alerts, items=items, lines=lines)
    jobs.run_batches_to_files(orders, alerts, out, ckpt)
    return spark.read.parquet(out).drop("batch_id")


def stream_daily_open_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-day line counts over the streamed export, late lines included."""
    out, ckpt = _paths(spark, "stream-daily-counts")
    lines = stream_table(spark, data_dir, tables.OUTSTANDING_LINES)
    jobs.run_complete_to_table(jobs.daily_counts_stream(lines), out, ckpt)
    return spark.read.parquet(out)


def stream_daily_open_counts_watermarked(spark: SparkSession, data_dir: str,
                                         lateness: str = "20 days") -> DataFrame:
    """Per-day counts with bounded state: days finalised after ``lateness``."""
    out, ckpt = _paths(spark, "stream-daily-counts-wm")
    lines = stream_table(spark, data_dir, tables.OUTSTANDING_LINES)
    jobs.run_to_files(jobs.daily_counts_watermarked(lines, lateness), out, ckpt)
    return spark.read.parquet(out).groupBy("requested_date").agg(F.sum("lines").alias("lines"))


def stream_refund_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cancelled or closed order, the warehouse lines to stop, or that its
    refund can go out, from orders and lines that both arrive as streams."""
    out, ckpt = _paths(spark, "stream-refund-release")
    log = cancellations.refund_release_log(stream_table(spark, data_dir, tables.STORE_ORDERS),
                                           stream_table(spark, data_dir, tables.OUTSTANDING_LINES))
    jobs.run_to_files(log, out, ckpt)
    return cancellations.resolve_refund_release(spark.read.parquet(out))


def stream_ignored_cancellations(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Lines of cancelled or closed orders that arriving reports still list ``days`` days or
    more after the order last changed."""
    out, ckpt = _paths(spark, "stream-ignored-cancellations")
    pages = stream_table(spark, data_dir, tables.REPORT_PAYLOADS)
    jobs.run_to_files(jobs.payload_records_stream(pages), out, ckpt)
    return cancellations.ignored_cancellations(jobs.latest_landings(spark.read.parquet(out)),
                                               tables.store_orders(spark, data_dir), days)
