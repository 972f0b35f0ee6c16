"""Sizing the warehouse backlog: over time exactly, and by sketches of bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import derive_date, parse_report_ts
from tallyline.functions.keys import REFUND_STATUSES, status_in
from tallyline.operators.ordered import running_total
from tallyline.plans.backfill import checked_windows, window_days
from tallyline.session import scratch_path
from tallyline.sources import tables

#: Logarithm of the values that a day's sketch keeps: a relative standard error of 0.6%.
SKETCH_SIZE = 15
QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_orders_by_day(spark: SparkSession, data_dir: str,
                                  relative_sd: float = 0.01) -> DataFrame:
    """Per due day: exact line count and a HyperLogLog++ estimate of distinct
    order numbers (relative standard deviation ``relative_sd``)."""
    lines = tables.outstanding_lines(spark, data_dir)
    dated = lines.select("sales_order_no",
                         derive_date(parse_report_ts("requested_delivery_date")).alias("requested_date"))
    return (dated.where(F.col("requested_date").isNotNull())
            .groupBy("requested_date").agg(
                F.count(F.lit(1)).alias("lines"),
                F.approx_count_distinct("sales_order_no", relative_sd).alias("orders_est")))


def approx_top_skus_outstanding(spark: SparkSession, data_dir: str,
                                share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of the backlog's lines.

    Counts per SKU are exact here: partial aggregation keeps one counter per
    SKU per task, which is smaller than any sketch that meets the error bound,
    and the threshold is a scalar subquery over the same lines.
    """
    lines = tables.outstanding_lines(spark, data_dir).where(F.col("item_code").isNotNull())
    per_sku = lines.groupBy(F.col("item_code").alias("sku")).agg(F.count(F.lit(1)).alias("lines_est"))
    total = lines.agg(F.count(F.lit(1))).scalar()
    return per_sku.where(F.col("lines_est") >= F.lit(share) * total)


def approx_qty_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Approximate quantiles of ordered quantities (Greenwald-Khanna, rank
    error about 1 / accuracy)."""
    items = tables.store_order_items(spark, data_dir).where(F.col("qty_ordered").isNotNull())
    probs = F.array(*[F.lit(p) for p in QUANTILES])
    sketch = items.agg(F.percentile_approx(F.col("qty_ordered").cast("double"), probs, accuracy)
                       .alias("_q"))
    return sketch.select(F.inline(F.arrays_zip(probs.alias("p"), F.col("_q").alias("qty"))))


def held_lines_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many order lines the warehouse had to hold at every moment, and how many
    of them belong to orders that are cancelled or closed by now.

    A line is held from its order's creation until its requested delivery.  The
    changes of each moment are added up first; a running total over the moments then
    gives the numbers.  Moments at which neither number changes give no row.
    """
    orders = tables.store_orders(spark, data_dir).groupBy(F.col("increment_id").alias("order_id")).agg(
        F.min("created_at").alias("created_at"),
        F.max(F.coalesce(status_in("status", REFUND_STATUSES), F.lit(False)).cast("bigint")).alias("cancelled"))
    held = (tables.outstanding_lines(spark, data_dir)
            .select(F.col("sales_order_no").alias("order_id"), parse_report_ts("requested_delivery_date").alias("due"))
            .join(orders, "order_id").where(F.col("due") > F.col("created_at")))
    changes = held.select(F.inline(F.array(
        F.struct(F.col("created_at").alias("at"), F.lit(1).alias("line"), F.col("cancelled").alias("of_cancelled")),
        F.struct(F.col("due").alias("at"), F.lit(-1).alias("line"), (-F.col("cancelled")).alias("of_cancelled")))))
    moments = (changes.groupBy("at").agg(F.sum("line").alias("line"), F.sum("of_cancelled").alias("of_cancelled"))
               .where("line <> 0 or of_cancelled <> 0"))
    before = running_total(moments, {"lines": "line", "cancelled_lines": "of_cancelled"}, ["at"])
    return before.select("at", (F.col("lines") + F.col("line")).alias("lines"),
                         (F.col("cancelled_lines") + F.col("of_cancelled")).alias("cancelled_lines"))


def daily_order_sketches(spark: SparkSession, data_dir: str, size: int = SKETCH_SIZE) -> DataFrame:
    """One theta sketch per day of the distinct orders that the warehouse holds for
    delivery on it, and one of the cancelled or closed orders created on it.

    Sketches of any days can be united and intersected, which counts cannot.
    """
    held = tables.outstanding_lines(spark, data_dir).select(
        derive_date(parse_report_ts("requested_delivery_date")).alias("day"), F.col("sales_order_no").alias("held"))
    cancelled = (tables.store_orders(spark, data_dir).where(status_in("status", REFUND_STATUSES))
                 .select(derive_date("created_at").alias("day"), F.col("increment_id").alias("cancelled")))
    return (held.unionByName(cancelled, allowMissingColumns=True).where("day is not null").groupBy("day")
            .agg(F.theta_sketch_agg("held", size).alias("held"), F.theta_sketch_agg("cancelled", size).alias("cancelled")))


def order_estimates(sketches: DataFrame, windows: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated orders of each valid run window from stored daily sketches alone."""
    checked = checked_windows(windows).where("valid").drop("valid")
    united = (window_days(checked_windows(windows)).select("window_id", "day").join(sketches, "day").groupBy("window_id")
              .agg(F.theta_union_agg("held", size).alias("held"), F.theta_union_agg("cancelled", size).alias("cancelled")))
    counts = {"held_orders": F.theta_sketch_estimate("held"), "cancelled_orders": F.theta_sketch_estimate("cancelled"),
              "both_orders": F.theta_sketch_estimate(F.theta_intersection("held", "cancelled"))}
    return checked.join(united, "window_id", "left").select(
        *checked.columns, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(name) for name, c in counts.items()])


def window_order_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every valid run window, how many distinct orders the warehouse holds, how many
    were cancelled, and how many are both.  The daily sketches are stored first, and
    then answer all windows without the orders and lines."""
    path = scratch_path(spark, "order-sketches")
    daily_order_sketches(spark, data_dir).write.parquet(path)
    return order_estimates(spark.read.parquet(path), tables.run_windows(spark, data_dir))
