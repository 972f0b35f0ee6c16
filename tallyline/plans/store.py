"""Store side: cancelled and closed orders and their lines.

An order qualifies when its status is ``canceled`` or ``closed`` (exactly,
unless a forgiving test is asked for) and it was created on a day of the
window.  Its lines are the refund candidates; the quantity to refund is the
quantity *ordered*, truncated to a whole number -- the store holds no refund
quantities.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import parse_window
from tallyline.functions.keys import KNOWN_STATUSES
from tallyline.functions.quantities import is_fractional, truncate_quantity
from tallyline.operators.filters import day_window, status_filter
from tallyline.operators.joins import anti_join_small, left_join_items
from tallyline.plans import DEFAULT_END, DEFAULT_START
from tallyline.sources import tables


def refund_orders(orders: DataFrame, start: _dt.date | None, end: _dt.date | None,
                  forgiving: bool = False) -> DataFrame:
    """Qualifying orders; no date condition when ``start`` is None."""
    refund = status_filter(orders, forgiving=forgiving)
    return refund if start is None else refund.where(day_window("created_at", start, end))


def store_lines(orders: DataFrame, items: DataFrame, start: _dt.date | None,
                end: _dt.date | None, forgiving: bool = False) -> DataFrame:
    """Items of qualifying orders; an order without items gives one row with
    NULL item columns.  Columns: item_id, order_id (the order number), sku,
    qty_ordered, qty_refunded."""
    picked = refund_orders(orders, start, end, forgiving).select("entity_id", "increment_id")
    lines = items.select(F.col("order_id").alias("_order_ref"), "item_id", "sku", "qty_ordered")
    joined = left_join_items(picked, lines, order_key="entity_id", item_key="_order_ref")
    return joined.select("item_id", F.col("increment_id").alias("order_id"), "sku", "qty_ordered",
                         truncate_quantity("qty_ordered").alias("qty_refunded"))


def _window_store_lines(spark, data_dir, start_date, end_date, forgiving=False):
    start, end = parse_window(start_date, end_date)
    return store_lines(tables.store_orders(spark, data_dir),
                       tables.store_order_items(spark, data_dir), start, end, forgiving)


def cancelled_lines_window(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                           end_date=DEFAULT_END) -> DataFrame:
    """Lines of orders created in the window with status exactly canceled/closed."""
    return _window_store_lines(spark, data_dir, start_date, end_date).select(
        "order_id", "sku", "qty_refunded")


def cancelled_lines_any_case(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                             end_date=DEFAULT_END) -> DataFrame:
    """As :func:`cancelled_lines_window`, the status test ignoring case and
    trailing spaces (``Canceled``, ``canceled ``, ``CLOSED`` qualify)."""
    return _window_store_lines(spark, data_dir, start_date, end_date, forgiving=True).select(
        "order_id", "sku", "qty_refunded")


def cancelled_orders_without_items(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                                   end_date=DEFAULT_END) -> DataFrame:
    """Qualifying orders with no lines at all: refunds nobody will see."""
    start, end = parse_window(start_date, end_date)
    orders = refund_orders(tables.store_orders(spark, data_dir), start, end)
    items = tables.store_order_items(spark, data_dir).select(F.col("order_id").alias("entity_id"))
    return (anti_join_small(orders, items, ["entity_id"])
            .select("entity_id", F.col("increment_id").alias("order_id"), "status", "created_at"))


def status_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status values that are a known status only after trimming and lower-casing."""
    orders = tables.store_orders(spark, data_dir)
    canonical = F.lower(F.trim(F.col("status")))
    return (orders.where(F.col("status").isNotNull())
            .groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
            .where(~F.col("status").isin(list(KNOWN_STATUSES))
                   & canonical.isin(list(KNOWN_STATUSES)))
            .select("status", canonical.alias("canonical"), "orders"))


def truncated_quantities(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                         end_date=DEFAULT_END) -> DataFrame:
    """Cancelled lines whose fractional quantity loses value when made whole."""
    lines = _window_store_lines(spark, data_dir, start_date, end_date)
    lost = (F.col("qty_ordered") - F.col("qty_refunded").cast("decimal(20,0)")).cast("decimal(12,4)")
    return (lines.where(is_fractional("qty_ordered"))
            .select("item_id", "order_id", "sku", "qty_ordered", "qty_refunded",
                    lost.alias("qty_lost")))
