"""Goods that left the warehouse although their order was cancelled or closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.quantities import truncate_quantity
from tallyline.operators.allocation import allocate_in_order
from tallyline.operators.filters import status_filter
from tallyline.operators.ordered import asof_join
from tallyline.plans.payloads import despatched_lines
from tallyline.sources import tables

PAIR = ["order_id", "sku"]


def refund_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Items of cancelled or closed orders, whenever created, by order number."""
    refund = status_filter(orders).select("entity_id", F.col("increment_id").alias("number"))
    return (items.join(refund, items["order_id"] == refund["entity_id"])
            .select(F.col("number").alias("order_id"), "sku", "item_id", truncate_quantity("qty_ordered").alias("units")))


def despatched_after_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the warehouse had been told: for every despatch of goods of a cancelled
    or closed order, the last published report before it that listed them.

    A report counts from the moment its run was requested; of two requested at the
    same moment, the one with the higher number.  Without a report before the despatch
    both notice columns are NULL.
    """
    pairs = refund_items(tables.store_orders(spark, data_dir), tables.store_order_items(spark, data_dir))
    despatched = (despatched_lines(tables.report_payloads(spark, data_dir))
                  .select(*PAIR, "despatched_ts").distinct().join(pairs, PAIR, "left_semi"))
    runs = tables.run_windows(spark, data_dir).select(F.col("window_id").cast("bigint"), "requested_at")
    notices = (tables.read_table(spark, data_dir, "published_lines").select(*PAIR, "window_id").distinct()
               .join(runs, "window_id"))
    told = asof_join(despatched, notices, PAIR, "despatched_ts", "requested_at", ["requested_at", "window_id"])
    return told.select(*PAIR, "despatched_ts", F.col("window_id").alias("notice_window_id"),
                       F.col("requested_at").alias("notice_at"))


def goods_to_recover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Despatched units of cancelled or closed orders, each matched with the ordered unit
    that it fulfils, first in first out, and valued at the price paid for that.

    Reports of neighbouring windows can hold the same despatch, so each counts as often
    as in the one report that holds it most often.  Units beyond those ordered have no
    item and no amount.
    """
    ordered = refund_items(tables.store_orders(spark, data_dir), tables.store_order_items(spark, data_dir))
    record = [*PAIR, "despatched_ts", "qty_despatched"]
    despatched = (despatched_lines(tables.report_payloads(spark, data_dir))
                  .groupBy("fetch_id", *record).agg(F.count(F.lit(1)).alias("times"))
                  .groupBy(*record).agg(F.max("times").alias("times"))
                  .groupBy(*PAIR, "despatched_ts").agg(F.sum(F.col("times") * F.col("qty_despatched")).alias("units")))
    matched = allocate_in_order(despatched, ordered, PAIR, "despatched_ts", "item_id")
    amount = (F.col("units").cast("decimal(20,0)") * F.col("unit_price")).cast("decimal(38,4)")
    return (matched.join(tables.read_table(spark, data_dir, "store_item_prices"), "item_id", "left")
            .select(*PAIR, "despatched_ts", "item_id", "units", amount.alias("amount")))
