"""Refunds over time: what to pay, what changed, and what was already published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import derive_date, parse_report_ts, parse_window
from tallyline.functions.keys import REFUND_STATUSES, status_in
from tallyline.functions.quantities import truncate_quantity
from tallyline.operators.filters import status_filter
from tallyline.operators.joins import checked_broadcast
from tallyline.plans import DEFAULT_END, DEFAULT_START
from tallyline.plans.backfill import checked_windows, window_days
from tallyline.plans.payloads import despatch_records
from tallyline.plans.reconcile import RECONCILE_COLUMNS, window_rows
from tallyline.plans.store import store_lines
from tallyline.plans.warehouse import window_lines
from tallyline.sources import tables
from tallyline.sources.payloads import DESPATCHED_FIELDS, record_columns

PAIR = ["order_id", "sku"]


def refund_amounts_due(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                       end_date=DEFAULT_END) -> DataFrame:
    """Per cancelled or closed order, the amount to refund for items that the
    warehouse still means to ship in the window.

    An item counts once however many warehouse lines match it.  Items without a
    quantity or a price add nothing and are counted as ``unpriced_items``.
    """
    start, end = parse_window(start_date, end_date)
    held = window_lines(tables.outstanding_lines(spark, data_dir), start, end).select(*PAIR)
    items = store_lines(tables.store_orders(spark, data_dir), tables.store_order_items(spark, data_dir),
                        start, end).join(held, PAIR, "left_semi")
    prices = tables.read_table(spark, data_dir, "store_item_prices")
    amount = F.col("qty_refunded").cast("decimal(20,0)") * F.col("unit_price")
    return (items.join(prices, "item_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum("qty_refunded"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,4)").alias("amount"),
        F.count_if(amount.isNull()).alias("unpriced_items")))


def refund_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refund that any run published, once, with its runs, its units in the
    run that published most, and the lines that the warehouse still holds."""
    runs = (tables.read_table(spark, data_dir, "published_lines").groupBy(*PAIR, "window_id")
            .agg(F.sum(F.coalesce("qty_refunded", F.lit(0))).alias("units")))
    asked = tables.run_windows(spark, data_dir).select(F.col("window_id").cast("bigint"), "requested_at")
    refunds = runs.join(asked, "window_id", "left").groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("runs"), F.min("requested_at").alias("first_run_at"),
        F.max("requested_at").alias("last_run_at"), F.max("units").alias("units"))
    held = (tables.outstanding_lines(spark, data_dir)
            .groupBy(F.col("sales_order_no").alias("order_id"), F.col("item_code").alias("sku"))
            .agg(F.count(F.lit(1)).alias("lines_held")))
    return refunds.join(held, PAIR, "left").withColumn("lines_held", F.coalesce("lines_held", F.lit(0)))


def _run_days(windows: DataFrame) -> DataFrame:
    """Every day of every window that can run, with the window's end and last request."""
    days = window_days(checked_windows(windows)).join(windows.select("window_id", "requested_at"), "window_id")
    return days.groupBy("day", "end_date").agg(F.max("requested_at").alias("run_at"))


def refunds_never_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods still held for cancelled or closed orders that no published report listed,
    with the reason.

    ``no_run``: no run's window holds both the order's creation and a requested delivery.
    ``changed_later``: such runs were all requested before the order's last change.
    ``missed``: a later one should have listed it.

    Lines are reduced to one row per pair and requested day before they meet the
    store's orders, so a pair's repeated lines and items do not multiply.
    """
    orders = status_filter(tables.store_orders(spark, data_dir)).select(
        "entity_id", F.col("increment_id").alias("order_id"), derive_date("created_at").alias("created_day"), "updated_at")
    items = tables.store_order_items(spark, data_dir).select(
        F.col("order_id").alias("entity_id"), "sku", truncate_quantity("qty_ordered").alias("units"))
    order = ["entity_id", *PAIR, "created_day", "updated_at"]
    owed = orders.join(items, "entity_id").groupBy(*order).agg(F.sum(F.coalesce("units", F.lit(0))).alias("units"))

    day = derive_date("requested_ts")
    # A window ends at the first instant of its end day.
    least_end = F.when(F.col("requested_ts") > day.cast("timestamp_ntz"), F.date_add(day, 1)).otherwise(day)
    held = (tables.outstanding_lines(spark, data_dir)
            .select(F.col("sales_order_no").alias("order_id"), F.col("item_code").alias("sku"),
                    parse_report_ts("requested_delivery_date").alias("requested_ts"))
            .groupBy(*PAIR, day.alias("requested_day"), least_end.alias("least_end"))
            .agg(F.min("requested_ts").alias("requested_ts")))
    published = tables.read_table(spark, data_dir, "published_lines").select(*PAIR)
    unheard = owed.join(held, PAIR).join(published, PAIR, "left_anti")

    runs = checked_broadcast(_run_days(tables.run_windows(spark, data_dir)))
    # Without a valid requested date both sides of the comparison are NULL: no run.
    first_day = F.when(F.col("requested_day").isNotNull(), F.least("requested_day", "created_day"))
    covered = unheard.join(runs, (runs["day"] == first_day) & (runs["end_date"] >= F.greatest("least_end", "created_day")),
                           "left")
    by_order = covered.groupBy(*PAIR, "entity_id").agg(
        F.first("units").alias("units"), F.min("requested_ts").alias("requested_ts"),
        F.max(F.col("run_at").isNotNull()).alias("ran"), F.max(F.col("run_at") > F.col("updated_at")).alias("ran_later"))
    reason = F.when(F.max("ran_later"), "missed").when(F.max("ran"), "changed_later").otherwise("no_run")
    return by_order.groupBy(*PAIR).agg(reason.alias("reason"), F.sum("units").alias("units"),
                                       F.min("requested_ts").alias("first_requested_ts"))


def open_cancelled_lines_delta(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                               end_date=DEFAULT_END) -> DataFrame:
    """Lines that are in a window's reconciliation more or less often than in the
    last published run of the same window.

    Counting now as plus and before as minus leaves each line's difference, so
    repeated lines and NULLs need no join.
    """
    start, end = parse_window(start_date, end_date)
    columns = list(RECONCILE_COLUMNS[1:])
    latest = (tables.run_windows(spark, data_dir)
              .where((F.col("start_date") == start.isoformat()) & (F.col("end_date") == end.isoformat()))
              .orderBy(F.desc("requested_at"), F.desc("window_id")).limit(1)
              .select(F.col("window_id").cast("bigint")))
    before = tables.read_table(spark, data_dir, "published_lines").join(latest, "window_id", "left_semi")
    both = (window_rows(spark, data_dir, start_date, end_date).select(*columns, F.lit(1).alias("n"))
            .unionByName(before.select(*columns, F.lit(-1).alias("n"))))
    return (both.groupBy(*columns).agg(F.sum("n").alias("n")).where("n <> 0")
            .select(F.when(F.col("n") > 0, "new").otherwise("gone").alias("change"),
                    F.abs("n").alias("copies"), *columns))


def trace_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every order number and product anywhere: units ordered and cancelled,
    lines that the warehouse holds, and whether it despatched any.

    Each source adds its own measures to a shared row layout, and one
    aggregation by pair joins them, also where a source lacks the pair.
    """
    def measures(rows: DataFrame, order_id: str, sku: str, **given) -> DataFrame:
        return rows.select(F.col(order_id).alias("order_id"), F.col(sku).alias("sku"), *[
            F.coalesce(given.get(m, F.lit(0)), F.lit(0)).cast("bigint").alias(m)
            for m in ("units_ordered", "units_cancelled", "lines_outstanding", "despatched")])

    orders = tables.store_orders(spark, data_dir).select("entity_id", "increment_id", "status")
    items = tables.store_order_items(spark, data_dir)
    ordered = items.join(orders, items["order_id"] == orders["entity_id"])
    units = truncate_quantity("qty_ordered")
    despatched = record_columns(despatch_records(tables.report_payloads(spark, data_dir)), DESPATCHED_FIELDS)
    despatched = despatched.where(parse_report_ts("despatch_date").isNotNull()
                                  & F.col("qty_despatched").rlike(r"^[0-9]+\z"))
    found = (measures(ordered, "increment_id", "sku", units_ordered=units,
                      units_cancelled=F.when(status_in("status", REFUND_STATUSES), units))
             .union(measures(tables.outstanding_lines(spark, data_dir), "sales_order_no", "item_code",
                             lines_outstanding=F.lit(1)))
             .union(measures(despatched, "sales_order_no", "item_code", despatched=F.lit(1))))
    return found.where("order_id is not null and sku is not null").groupBy(*PAIR).agg(
        F.sum("units_ordered").alias("units_ordered"), F.sum("units_cancelled").alias("units_cancelled"),
        F.sum("lines_outstanding").alias("lines_outstanding"), (F.max("despatched") > 0).alias("despatched"))
