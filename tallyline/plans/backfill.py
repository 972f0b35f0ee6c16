"""Backfill: the reconciliation for every requested run window in one job.

Run requests arrive as text.  Valid windows are expanded into their days, and
both sides of the reconciliation are joined to those days, so all windows are
computed in a single pass over the inputs instead of one job per window.
Overlapping windows (weekly and monthly, re-requests) each get their own
rows.  Publishing writes one report and one manifest per window and skips
windows already published, so a stopped backfill resumes where it stopped.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import derive_date, parse_iso_date_text, parse_report_ts
from tallyline.functions.keys import REFUND_STATUSES, status_in
from tallyline.functions.quantities import truncate_quantity
from tallyline.operators.joins import checked_broadcast, left_join_items, materialised, reconcile_join
from tallyline.plans.reconcile import RECONCILE_COLUMNS, number_rows
from tallyline.session import scratch_path
from tallyline.sinks.publish import REPORT_TITLE, manifest_name, publish_csv, write_manifest
from tallyline.sources import tables

log = logging.getLogger(__name__)


def checked_windows(windows: DataFrame) -> DataFrame:
    """window_id, parsed start_date and end_date (NULL unless exactly
    YYYY-MM-DD naming a real date), and whether the window can run."""
    start = parse_iso_date_text("start_date")
    end = parse_iso_date_text("end_date")
    valid = F.coalesce(start.isNotNull() & end.isNotNull() & (start <= end), F.lit(False))
    return windows.select("window_id", start.alias("start_date"), end.alias("end_date"),
                          valid.alias("valid"))


def run_window_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested run window with its parsed dates and validity."""
    return checked_windows(tables.run_windows(spark, data_dir))


def window_days(checked: DataFrame) -> DataFrame:
    """One row per (valid window, day of the window)."""
    return (checked.where("valid")
            .select("window_id", "start_date", "end_date",
                    F.explode(F.sequence("start_date", "end_date")).alias("day")))


def backfill_rows(lines: DataFrame, orders: DataFrame, items: DataFrame,
                  windows: DataFrame) -> DataFrame:
    """Unnumbered reconciliation rows of every valid window, with window_id.

    The store side (cancelled lines of every window) is built first; the
    warehouse lines are cut to its (order, SKU) keys before they are spread
    over the windows that contain their due day.
    """
    days = window_days(checked_windows(windows))
    refund = orders.where(status_in("status", REFUND_STATUSES)).select(
        "entity_id", "increment_id", derive_date("created_at").alias("created_day"))
    refund = refund.join(days.select("window_id", "day"), refund["created_day"] == days["day"]) \
        .select("window_id", "entity_id", "increment_id")
    item_cols = items.select(F.col("order_id").alias("_order_ref"), "sku", "qty_ordered")
    store = materialised(
        left_join_items(refund, item_cols, "entity_id", "_order_ref")
        .where(F.col("increment_id").isNotNull() & F.col("sku").isNotNull())
        .select("window_id", F.col("increment_id").alias("order_id"), "sku",
                truncate_quantity("qty_ordered").alias("qty_refunded")))
    store_keys = checked_broadcast(store.select("order_id", "sku").distinct())

    typed = lines.select(F.col("sales_order_no").alias("order_id"),
                         parse_report_ts("requested_delivery_date").alias("requested_ts"),
                         "item_name", F.col("item_code").alias("sku"))
    typed = (typed.join(store_keys, ["order_id", "sku"], "left_semi")
             .withColumn("requested_date", derive_date("requested_ts"))
             .where(F.col("requested_ts").isNotNull()))
    # The warehouse window ends at the first instant of its end day.
    in_window = (F.col("requested_date") < F.col("end_date")) | (
        F.col("requested_ts") == F.col("end_date").cast("timestamp_ntz"))
    warehouse = (typed.join(days, typed["requested_date"] == days["day"])
                 .where(in_window)
                 .select("window_id", *RECONCILE_COLUMNS[1:6]))
    return reconcile_join(warehouse, store, ("window_id", "order_id", "sku")) \
        .select("window_id", *RECONCILE_COLUMNS[1:])


def _inputs(spark, data_dir):
    return (tables.outstanding_lines(spark, data_dir), tables.store_orders(spark, data_dir),
            tables.store_order_items(spark, data_dir), tables.run_windows(spark, data_dir))


def reconcile_all_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered reconciliation rows of every valid run window; row_index
    restarts at 0 in each window."""
    rows = backfill_rows(*_inputs(spark, data_dir))
    return number_rows(rows, group_by=("window_id",))


def _csv_name(title: str) -> F.Column:
    return F.concat(F.lit(title + " "), F.col("start_date").cast("string"), F.lit(" - "),
                    F.col("end_date").cast("string"), F.lit(".csv"))


def backfill_manifests(spark: SparkSession, data_dir: str, title: str = REPORT_TITLE) -> DataFrame:
    """For every run request: whether it ran, its file name and row count."""
    lines, orders, items, windows = _inputs(spark, data_dir)
    counts = backfill_rows(lines, orders, items, windows).groupBy("window_id").agg(
        F.count(F.lit(1)).alias("_rows"))
    checked = checked_windows(windows)
    ran = checked["start_date"].isNotNull() & checked["end_date"].isNotNull()
    return (checked.join(counts, "window_id", "left")
            .select("window_id", "start_date", "end_date", ran.alias("ran"),
                    F.when(ran, _csv_name(title)).alias("csv_name"),
                    F.when(ran, F.coalesce("_rows", F.lit(0))).cast("bigint").alias("output_length")))


def publish_backfill(spark: SparkSession, data_dir: str, output_uri: str,
                     title: str = REPORT_TITLE, parallel_windows: int = 8) -> list[dict]:
    """Publish one report and one manifest per valid window under
    ``<output_uri>/<window_id>/``.

    All windows are computed in one job and staged once, partitioned by
    window, and counted in one aggregate.  Each window's report is then
    written from its own staged partition, ``parallel_windows`` windows at a
    time (concurrent Spark jobs), its manifest only after its report.  A
    window whose manifest exists is left as it is, so rerunning after a stop
    completes only the missing windows.  Windows whose arguments are not valid
    dates are logged as warnings.  Returns the manifests written.
    """
    base = output_uri.rstrip("/")
    lines, orders, items, windows = _inputs(spark, data_dir)
    # The name is NULL where a date is.
    plan = checked_windows(windows).select("window_id", _csv_name(title).alias("csv_name")).collect()
    done = _published_windows(spark, base)
    pending = []
    for window_id, csv_name in plan:
        if csv_name is None:
            log.warning("window %s is skipped: its arguments are not valid dates", window_id)
        elif window_id not in done:
            pending.append((window_id, csv_name))
    if not pending:
        return []
    windows = windows.where(F.col("window_id").isin([window_id for window_id, _ in pending]))
    staged_at = scratch_path(spark, "backfill")
    number_rows(backfill_rows(lines, orders, items, windows), group_by=("window_id",)) \
        .write.partitionBy("window_id").parquet(staged_at)
    staged = spark.read.parquet(staged_at)
    counts = {r["window_id"]: r["n"] for r in
              staged.groupBy("window_id").agg(F.count(F.lit(1)).alias("n")).collect()}

    def publish(window: tuple[int, str]) -> dict:
        window_id, csv_name = window
        folder = f"{base}/{window_id}"
        rows = staged.where(F.col("window_id") == window_id).select(*RECONCILE_COLUMNS)
        n = publish_csv(rows, f"{folder}/{csv_name}", count=counts.get(window_id, 0))
        return write_manifest(spark, f"{folder}/{manifest_name(csv_name)}", csv_name, n,
                              extra={"window_id": int(window_id)})

    with ThreadPoolExecutor(max_workers=max(1, parallel_windows)) as pool:
        return list(pool.map(publish, pending))


def _published_windows(spark: SparkSession, base: str) -> set[int]:
    """Window ids whose manifest has been written under ``base``."""
    try:
        found = spark.read.schema("csv_name STRING, output_length BIGINT, window_id BIGINT") \
            .json(f"{base}/*/*.manifest.json")
        return {r["window_id"] for r in found.select("window_id").distinct().collect()}
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return set()
        raise
