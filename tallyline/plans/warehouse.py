"""Warehouse side: the export of lines the warehouse has not shipped yet.

The export is landed as text exactly as the report delivers it.  These jobs
type it, window it, number it and quarantine what cannot be reconciled.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import date_literal, derive_date, parse_report_ts, parse_window, parse_window_argument
from tallyline.functions.keys import is_blank
from tallyline.operators.filters import report_text_months, timestamp_window
from tallyline.operators.joins import anti_join_small
from tallyline.operators.ordinal import row_ordinal
from tallyline.plans import DEFAULT_END, DEFAULT_START
from tallyline.sources import tables

EXPORT_COLUMNS = ("sales_order_no", "requested_delivery_date", "item_name", "item_code")

# Due order of the report: delivery instant, then order, SKU and name.
DUE_ORDER = ("requested_ts", "sales_order_no", "item_code", "item_name")


def with_requested_ts(lines: DataFrame) -> DataFrame:
    """Export rows plus ``requested_ts``, NULL where the text is not a valid instant."""
    return lines.withColumn("requested_ts", parse_report_ts("requested_delivery_date"))


def due_lines(lines: DataFrame, start: _dt.date, end: _dt.date,
              whole_end_day: bool = False) -> DataFrame:
    """Export rows due in the window, typed, under their export names."""
    candidates = lines.where(report_text_months("requested_delivery_date", start, end))
    typed = candidates.select("sales_order_no", "item_name", "item_code",
                         parse_report_ts("requested_delivery_date").alias("requested_ts"))
    return typed.where(timestamp_window("requested_ts", start, end, whole_end_day))


def window_lines(lines: DataFrame, start: _dt.date, end: _dt.date,
                 whole_end_day: bool = False) -> DataFrame:
    """Lines due in the window under the reconciliation's names:
    order_id, requested_ts, item_name, sku, requested_date."""
    due = due_lines(lines, start, end, whole_end_day)
    return due.select(F.col("sales_order_no").alias("order_id"), "requested_ts", "item_name",
                      F.col("item_code").alias("sku"),
                      derive_date("requested_ts").alias("requested_date"))


def parse_requested_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line with its delivery text parsed (NULL when invalid)."""
    return with_requested_ts(tables.outstanding_lines(spark, data_dir)).select(
        *EXPORT_COLUMNS, "requested_ts")


def outstanding_lines_window(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                             end_date=DEFAULT_END) -> DataFrame:
    """Lines due in ``[start 00:00:00, end 00:00:00]``, with their instant and date."""
    start, end = parse_window(start_date, end_date)
    return window_lines(tables.outstanding_lines(spark, data_dir), start, end)


def outstanding_lines_numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with a valid delivery instant, numbered 0..n-1 in due order."""
    typed = with_requested_ts(tables.outstanding_lines(spark, data_dir))
    valid = typed.where(F.col("requested_ts").isNotNull()).select(
        "sales_order_no", "requested_ts", "item_name", "item_code")
    numbered = row_ordinal(valid, list(DUE_ORDER), name="row_index")
    return numbered.select("row_index", "sales_order_no", "requested_ts", "item_name", "item_code")


def outstanding_lines_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be reconciled, with the first failing check:
    ``date`` (no valid instant), ``order`` (blank order number), ``sku`` (blank code)."""
    typed = with_requested_ts(tables.outstanding_lines(spark, data_dir))
    reason = (F.when(F.col("requested_ts").isNull(), "date")
              .when(is_blank("sales_order_no"), "order")
              .when(is_blank("item_code"), "sku"))
    return (typed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*EXPORT_COLUMNS, "reason"))


def repeated_outstanding_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines present more than once (NULLs equal), with their copy count."""
    lines = tables.outstanding_lines(spark, data_dir)
    return (lines.groupBy(*EXPORT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def unmatched_outstanding_lines(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                                end_date=DEFAULT_END) -> DataFrame:
    """Lines due in the window whose order number the store does not know at all.

    An anti-join on the exact order number; a NULL order number never matches,
    so such lines are always kept.
    """
    start, end = parse_window(start_date, end_date)
    due = due_lines(tables.outstanding_lines(spark, data_dir), start, end)
    known = tables.store_orders(spark, data_dir).select(F.col("increment_id").alias("sales_order_no"))
    return (anti_join_small(due, known, ["sales_order_no"])
            .select("sales_order_no", "requested_ts", "item_name", "item_code"))


def overdue_outstanding_lines(spark: SparkSession, data_dir: str, as_of=DEFAULT_END) -> DataFrame:
    """Lines still outstanding although their requested day is before ``as_of``,
    with how many days overdue they are: the warehouse's late backlog."""
    day = parse_window_argument(as_of, "as_of")
    typed = with_requested_ts(tables.outstanding_lines(spark, data_dir))
    requested_date = derive_date("requested_ts")
    return (typed.where(requested_date < date_literal(day))
            .select("sales_order_no", "requested_ts", "item_name", "item_code",
                    F.datediff(date_literal(day), requested_date).alias("days_overdue")))
