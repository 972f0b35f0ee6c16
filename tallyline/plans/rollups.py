"""Roll-ups of the reconciliation for the teams that act on it.

They aggregate the unnumbered reconciliation rows directly -- numbering is
only needed for the published file -- with partial aggregation before the
shuffle, so a hot SKU or day costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import derive_date, parse_report_ts
from tallyline.functions.keys import REFUND_STATUSES, status_in
from tallyline.functions.quantities import truncate_quantity
from tallyline.operators.joins import keys_present, reconcile_join
from tallyline.operators.paging import top_k
from tallyline.plans import DEFAULT_END, DEFAULT_START
from tallyline.plans.reconcile import window_rows
from tallyline.sources import tables


def _qty() -> F.Column:
    return F.coalesce(F.sum("qty_refunded"), F.lit(0)).cast("bigint").alias("qty")


def open_cancelled_by_day(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                          end_date=DEFAULT_END) -> DataFrame:
    """Per due day: open lines, distinct orders and units of cancelled orders."""
    rows = window_rows(spark, data_dir, start_date, end_date)
    return rows.groupBy("requested_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        _qty())


def open_cancelled_by_sku(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                          end_date=DEFAULT_END) -> DataFrame:
    """Per product: open lines, orders, units and the first due instant."""
    rows = window_rows(spark, data_dir, start_date, end_date)
    return rows.groupBy("sku").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        _qty(),
        F.min("requested_ts").alias("first_requested_ts"))


def open_cancelled_by_order(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                            end_date=DEFAULT_END) -> DataFrame:
    """Per cancelled or closed order: the refund team's worklist."""
    rows = window_rows(spark, data_dir, start_date, end_date)
    return rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("sku").alias("skus"),
        _qty(),
        F.min("requested_ts").alias("first_requested_ts"),
        F.max("requested_ts").alias("last_requested_ts"))


def open_cancelled_top_skus(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                            end_date=DEFAULT_END, k: int = 20) -> DataFrame:
    """The ``k`` products with the most units still due on cancelled orders."""
    rows = window_rows(spark, data_dir, start_date, end_date)
    per_sku = rows.groupBy("sku").agg(_qty(), F.count(F.lit(1)).alias("lines"))
    ranked = top_k(per_sku, [F.col("qty").desc(), F.col("lines").desc(),
                             F.col("sku").asc_nulls_first()], k)
    return ranked.select("rank", "sku", "qty", "lines")


def refund_backlog_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole refund backlog per store and due week: warehouse lines (any
    date, valid or not) of cancelled or closed orders, counted by the order's
    store and the Monday of the line's due week (NULL when the due date is
    invalid), with distinct orders and units."""
    orders = tables.store_orders(spark, data_dir).where(status_in("status", REFUND_STATUSES)) \
        .select("entity_id", F.col("increment_id").alias("order_id"), "store_id")
    items = keys_present(tables.store_order_items(spark, data_dir), orders, "order_id", "entity_id")
    store = orders.join(items.select(F.col("order_id").alias("entity_id"), "sku", "qty_ordered"),
                        "entity_id").select("order_id", "sku", "store_id",
                                            truncate_quantity("qty_ordered").alias("qty_refunded"))
    lines = tables.outstanding_lines(spark, data_dir).select(
        F.col("sales_order_no").alias("order_id"), F.col("item_code").alias("sku"),
        derive_date(parse_report_ts("requested_delivery_date")).alias("requested_date"))
    rows = reconcile_join(lines, store, ("order_id", "sku"))
    week = F.date_trunc("week", F.col("requested_date")).cast("date")
    return rows.groupBy(F.col("store_id").cast("int").alias("store_id"), week.alias("due_week")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        _qty())


#: What each level of the refund totals names.
TOTAL_LEVELS = ("store+week+sku", "store+week", "store+sku", "week+sku", "store", "week", "sku", "all")


def refund_totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items, units and money to refund at every level of store, due week and product.

    Counted are the items of cancelled or closed orders that the warehouse still holds,
    each once however many lines match it.  Its week is that of its first valid
    requested date.  ``level`` tells a column that the level leaves out from a store or
    week that is missing.  Items are added up by store, week and product first, so that
    the eight levels are made from these sums and not from all items.
    """
    orders = tables.store_orders(spark, data_dir).where(status_in("status", REFUND_STATUSES)) \
        .select("entity_id", F.col("increment_id").alias("order_no"), "store_id")
    items = tables.store_order_items(spark, data_dir)
    held = (tables.outstanding_lines(spark, data_dir)
            .groupBy(F.col("sales_order_no").alias("order_no"), F.col("item_code").alias("sku"))
            .agg(F.min(parse_report_ts("requested_delivery_date")).alias("due")))
    units = F.coalesce(truncate_quantity("qty_ordered"), F.lit(0))
    amount = units.cast("decimal(20,0)") * F.coalesce("unit_price", F.lit(0).cast("decimal(12,4)"))
    finest = (items.join(orders, items["order_id"] == orders["entity_id"]).join(held, ["order_no", "sku"])
              .join(tables.read_table(spark, data_dir, "store_item_prices"), "item_id", "left")
              .groupBy("store_id", F.date_trunc("week", "due").cast("date").alias("week"), "sku")
              .agg(F.count(F.lit(1)).alias("items"), F.sum(units).alias("units"),
                   F.sum(amount).cast("decimal(38,4)").alias("amount")))
    # grouping_id() has a bit for each column that a level leaves out, the first one highest.
    names = F.create_map(*[F.lit(x) for left_out, level in zip((0, 1, 2, 4, 3, 5, 6, 7), TOTAL_LEVELS)
                           for x in (left_out, level)])
    totals = finest.cube("store_id", "week", "sku").agg(
        F.grouping_id().alias("left_out"), F.sum("items").alias("items"), F.sum("units").alias("units"),
        F.sum("amount").cast("decimal(38,4)").alias("amount"))
    return totals.select(names[F.col("left_out").cast("int")].alias("level"), "store_id", "week", "sku",
                         "items", "units", "amount")
