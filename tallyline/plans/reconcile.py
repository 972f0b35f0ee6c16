"""The reconciliation: warehouse lines still due for cancelled or closed orders.

Warehouse lines due in a window are paired with the lines of qualifying store
orders on (order number, SKU), exactly.  Every pair is a row: a key repeated
m times in the warehouse and n times in the store gives m * n rows, as the
refund team has always received them.  Rows are numbered 0..n-1 in due order
for the published file.

Variants widen one side (all of the end day, any creation date, no dates at
all) or diagnose why lines do not pair.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import derive_date, parse_report_ts, parse_window
from tallyline.functions.keys import normal_order_number, normal_sku
from tallyline.operators.joins import anti_join_small, checked_broadcast, materialised, reconcile_join
from tallyline.operators.ordinal import row_ordinal
from tallyline.plans import DEFAULT_END, DEFAULT_START
from tallyline.plans.store import store_lines
from tallyline.plans.warehouse import due_lines, window_lines
from tallyline.sources import tables

# Order of row_index in the published file.
RECONCILE_ORDER = ("requested_ts", "order_id", "sku", "qty_refunded", "item_name")

RECONCILE_COLUMNS = ("row_index", "order_id", "requested_ts", "item_name", "sku",
                     "requested_date", "qty_refunded")


def pair_lines(warehouse: DataFrame, store: DataFrame, small_store: bool = True) -> DataFrame:
    """Typed warehouse lines paired with refundable store lines, unnumbered.

    With ``small_store`` the store side is a window's cancelled lines: it is
    stored, counted and broadcast when it fits, so that the warehouse lines are
    not shuffled for it.  Otherwise it grows with the store's whole history and
    adaptive execution chooses the join.
    """
    # NULL keys never match, so they are dropped before the store side is
    # materialised (which also lets the order-to-item join run as inner).
    known = (store.where(F.col("order_id").isNotNull() & F.col("sku").isNotNull())
             .select("order_id", "sku", "qty_refunded"))
    paired = reconcile_join(warehouse, checked_broadcast(known) if small_store else known)
    return paired.select(*RECONCILE_COLUMNS[1:])


def open_cancelled_rows(lines: DataFrame, orders: DataFrame, items: DataFrame,
                        start: _dt.date | None, end: _dt.date | None, *,
                        whole_end_day: bool = False, store_dates: bool = True,
                        forgiving_status: bool = False) -> DataFrame:
    """Unnumbered reconciliation rows.

    ``start`` None drops the date condition on both sides (every line, valid
    date or not); ``store_dates`` False drops it on the store side only;
    ``forgiving_status`` ignores case and trailing spaces in the status test.
    """
    if start is None:
        warehouse = lines.select(
            F.col("sales_order_no").alias("order_id"),
            parse_report_ts("requested_delivery_date").alias("requested_ts"),
            "item_name", F.col("item_code").alias("sku"))
        warehouse = warehouse.withColumn("requested_date", derive_date("requested_ts"))
    else:
        warehouse = window_lines(lines, start, end, whole_end_day)
    store_start, store_end = (start, end) if store_dates else (None, None)
    store = store_lines(orders, items, store_start, store_end, forgiving_status)
    return pair_lines(warehouse, store, small_store=store_start is not None)


def number_rows(rows: DataFrame, group_by: tuple[str, ...] = ()) -> DataFrame:
    """Add the gapless ``row_index`` in the published order."""
    numbered = row_ordinal(rows, list(RECONCILE_ORDER), name="row_index", group_by=group_by)
    return numbered.select(*group_by, *RECONCILE_COLUMNS)


def _inputs(spark, data_dir):
    return (tables.outstanding_lines(spark, data_dir), tables.store_orders(spark, data_dir),
            tables.store_order_items(spark, data_dir))


def window_rows(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                end_date=DEFAULT_END, **options) -> DataFrame:
    """Unnumbered reconciliation rows of one window (input of the roll-ups)."""
    start, end = parse_window(start_date, end_date)
    return open_cancelled_rows(*_inputs(spark, data_dir), start, end, **options)


def open_cancelled_lines(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                         end_date=DEFAULT_END) -> DataFrame:
    """Lines the warehouse still means to ship although the store order was
    cancelled or closed, numbered for publication (see :mod:`tallyline.sinks`)."""
    return number_rows(window_rows(spark, data_dir, start_date, end_date))


def open_cancelled_lines_whole_end_day(spark: SparkSession, data_dir: str,
                                       start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """The reconciliation with every instant of the end day in the warehouse window."""
    return number_rows(window_rows(spark, data_dir, start_date, end_date, whole_end_day=True))


def open_cancelled_any_created(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                               end_date=DEFAULT_END) -> DataFrame:
    """Lines due in the window for cancelled or closed orders created at any time."""
    return number_rows(window_rows(spark, data_dir, start_date, end_date, store_dates=False))


def open_cancelled_lines_any_case(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                                  end_date=DEFAULT_END) -> DataFrame:
    """The reconciliation with the status test forgiving case and trailing
    spaces (``Canceled``, ``canceled ``, ``CLOSED``), as a case-insensitive
    store database would apply it: the refunds the exact test misses."""
    return number_rows(window_rows(spark, data_dir, start_date, end_date, forgiving_status=True))


def open_cancelled_lines_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole refund backlog: every line of every cancelled or closed order."""
    rows = open_cancelled_rows(*_inputs(spark, data_dir), None, None)
    return number_rows(rows)


def reconcile_fanout_keys(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                          end_date=DEFAULT_END) -> DataFrame:
    """Keys whose repeated lines multiply rows: m warehouse x n store lines.

    Both sides are counted per key before the join, so a hot key costs one
    row per side in the join.
    """
    start, end = parse_window(start_date, end_date)
    lines, orders, items = _inputs(spark, data_dir)
    warehouse = (window_lines(lines, start, end).groupBy("order_id", "sku")
                 .agg(F.count(F.lit(1)).alias("warehouse_lines")))
    store = (store_lines(orders, items, start, end).groupBy("order_id", "sku")
             .agg(F.count(F.lit(1)).alias("store_lines")))
    both = reconcile_join(warehouse, store, ("order_id", "sku"))
    rows = F.col("warehouse_lines") * F.col("store_lines")
    return (both.withColumn("rows", rows).where(F.col("rows") > 1)
            .select("order_id", "sku", "warehouse_lines", "store_lines", "rows"))


def key_mismatch_candidates(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                            end_date=DEFAULT_END) -> DataFrame:
    """Due lines that miss a cancelled store line only by spacing, case or
    lost leading zeros.

    Lines with an exact match are removed by an anti-join; the rest are joined
    to the distinct store keys on the normal forms.
    """
    start, end = parse_window(start_date, end_date)
    lines, orders, items = _inputs(spark, data_dir)
    due = due_lines(lines, start, end)
    store = checked_broadcast(
        store_lines(orders, items, start, end)
        .where(F.col("sku").isNotNull() & F.col("order_id").isNotNull())
        .select(F.col("order_id").alias("store_order_id"), F.col("sku").alias("store_sku"))
        .distinct())
    exact = store.select(F.col("store_order_id").alias("sales_order_no"),
                         F.col("store_sku").alias("item_code"))
    unmatched = due.join(exact, ["sales_order_no", "item_code"], "left_anti")
    left = unmatched.withColumn("_no", normal_order_number("sales_order_no")) \
        .withColumn("_sku", normal_sku("item_code"))
    right = store.withColumn("_no", normal_order_number("store_order_id")) \
        .withColumn("_sku", normal_sku("store_sku"))
    near = left.join(right, ["_no", "_sku"], "inner")
    return near.select("sales_order_no", "requested_ts", "item_name", "item_code",
                       "store_order_id", "store_sku")


def cancelled_lines_not_outstanding(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                                    end_date=DEFAULT_END) -> DataFrame:
    """Cancelled store lines the warehouse does not hold at all, at any date."""
    start, end = parse_window(start_date, end_date)
    lines, orders, items = _inputs(spark, data_dir)
    store = materialised(store_lines(orders, items, start, end).where(F.col("sku").isNotNull()))
    held = lines.select(F.col("sales_order_no").alias("order_id"), F.col("item_code").alias("sku"))
    return (anti_join_small(store, held, ["order_id", "sku"])
            .select("item_id", "order_id", "sku", "qty_refunded"))
