"""Cancellations and warehouse lines that both arrive as streams.

* :func:`refund_release_log` joins two streams: each side waits in state for rows of
  the other, so they match whichever comes first.
* :func:`ignored_cancellations` escalates lines that reports go on listing after the
  order was cancelled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.dates import parse_report_ts
from tallyline.operators.filters import status_filter
from tallyline.streaming.jobs import as_utc_instant


def refund_release_log(orders: DataFrame, lines: DataFrame, within: str | None = None,
                       lateness: str = "20 days") -> DataFrame:
    """Log of cancelled or closed orders and of their warehouse lines, as either arrives.

    Each such order gives a row with ``held`` false when it arrives, and each of its
    lines one with ``held`` true; :func:`resolve_refund_release` reads the log.  By
    default both sides stay in state for good, so that nothing comes too late.  With
    ``within`` (for example ``"60 days"``) only lines due that long after the order was
    created are matched, and rows are forgotten once both streams have passed that
    time by ``lateness``; lines without a valid date are then left out.
    """
    refund = status_filter(orders).select("entity_id", F.col("increment_id").alias("order_id"), "status", "created_at")
    held = lines.select(F.col("sales_order_no").alias("number"),
                        parse_report_ts("requested_delivery_date").alias("requested_ts"), "item_name",
                        F.col("item_code").alias("sku"))
    same = F.col("order_id") == F.col("number")
    arrived = refund
    if within is not None:
        refund = refund.withColumn("created", as_utc_instant(F.col("created_at"))).withWatermark("created", lateness)
        held = held.withColumn("due", as_utc_instant(F.col("requested_ts"))).withWatermark("due", lateness)
        same = same & (F.col("due") >= F.col("created")) & (F.col("due") <= F.col("created") + F.expr(f"INTERVAL {within}"))
    columns = ["entity_id", "order_id", "status", "held", "requested_ts", "item_name", "sku"]
    found = refund.join(held, same).withColumn("held", F.lit(True)).select(*columns)
    waiting = arrived.select("entity_id", "order_id", "status", F.lit(False).alias("held"))
    return waiting.unionByName(found, allowMissingColumns=True).select(*columns)


def resolve_refund_release(log: DataFrame) -> DataFrame:
    """The lines to stop of each order, or its one row with ``held`` false if it has none."""
    held = log.where("held")
    return held.unionByName(log.where("not held").join(held, "entity_id", "left_anti").select(*log.columns))


def ignored_cancellations(records: DataFrame, orders: DataFrame, days: int = 7) -> DataFrame:
    """Order and item code of lines that reports list ``days`` times 24 hours or more after
    a cancelled or closed order last changed, with the first and last such report.

    ``records`` has ``sales_order_no``, ``item_code`` and ``fetched_at``.  A NULL item code
    is one of its own.  Records are reduced to their times before they meet the orders,
    as the same line is listed again and again.
    """
    seen = (records.where("sales_order_no is not null")
            .groupBy(F.col("sales_order_no").alias("order_id"), F.col("item_code").alias("sku"), "fetched_at").count())
    refund = status_filter(orders).select("entity_id", F.col("increment_id").alias("order_id"),
                                          F.col("updated_at").alias("cancelled_at"))
    late = F.col("fetched_at") >= F.col("cancelled_at") + F.make_dt_interval(days=F.lit(days))
    return (seen.join(refund, "order_id").where(late).groupBy("entity_id", "order_id", "sku", "cancelled_at")
            .agg(F.min("fetched_at").alias("first_ignored_at"), F.max("fetched_at").alias("last_ignored_at"))
            .select("entity_id", "order_id", "sku", "cancelled_at", "first_ignored_at", "last_ignored_at"))
