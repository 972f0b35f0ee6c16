"""The outstanding report served as the report service serves it: sorted,
paged, or its top k."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import parse_window
from tallyline.operators.ordinal import row_ordinal
from tallyline.operators.paging import page_numbers, report_scan, top_k
from tallyline.plans import DEFAULT_END, DEFAULT_START
from tallyline.plans.warehouse import DUE_ORDER, EXPORT_COLUMNS, due_lines, with_requested_ts
from tallyline.sources import tables

REPORT_COLUMNS = ("sales_order_no", "requested_ts", "item_name", "item_code")


def _due(spark, data_dir, start_date, end_date) -> DataFrame:
    start, end = parse_window(start_date, end_date)
    return due_lines(tables.outstanding_lines(spark, data_dir), start, end).select(*REPORT_COLUMNS)


def report_page(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                end_date=DEFAULT_END, page_num: int = 3, page_size: int = 1000) -> DataFrame:
    """One page of the window's lines in due order, with their positions.

    ``page_size`` 0 returns every line; a page past the end is empty.
    """
    page = report_scan(_due(spark, data_dir, start_date, end_date), list(REPORT_COLUMNS),
                       sort=list(DUE_ORDER), page_num=page_num, page_size=page_size)
    return page.select(F.col("position").cast("bigint").alias("position"), *REPORT_COLUMNS)


def report_top_k(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                 end_date=DEFAULT_END, k: int = 100) -> DataFrame:
    """The ``k`` lines due latest in the window, ranked 1..k."""
    order = [F.col("requested_ts").desc_nulls_last(), F.col("sales_order_no").asc_nulls_first(),
             F.col("item_code").asc_nulls_first(), F.col("item_name").asc_nulls_first()]
    ranked = top_k(_due(spark, data_dir, start_date, end_date), order, k, rank="rank")
    return ranked.select("rank", *REPORT_COLUMNS)


def page_through_report(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                        end_date=DEFAULT_END, page_size: int = 5000) -> DataFrame:
    """The whole report for a window as its pages of ``page_size``.

    Equivalent to fetching page 1, 2, ... until a short page, but computed as
    one distributed numbering: every line gets its position and
    ``page_num = position // page_size + 1``.  The pages are disjoint and
    together hold the window's lines exactly once.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    numbered = row_ordinal(_due(spark, data_dir, start_date, end_date), list(DUE_ORDER),
                           name="position")
    return page_numbers(numbered, page_size).select("page_num", "position", *REPORT_COLUMNS)


#: The standing request: furniture due in November 2022, newest first per product.
STANDING_FILTER = ("startswith(item_code, 'FA-') and requested_delivery_date "
                   "between timestamp_ntz'2022-11-01 00:00:00' and timestamp_ntz'2022-11-30 00:00:00'")
STANDING_SORT = (("item_code", True), ("requested_delivery_date", False))


def report_request(spark: SparkSession, data_dir: str, columns=EXPORT_COLUMNS, filters=STANDING_FILTER,
                   sort=STANDING_SORT, page_num: int = 1, page_size: int = 0) -> DataFrame:
    """Answer a request for ``columns`` of the outstanding report.

    ``filters`` is a Column or SQL text, ``sort`` pairs of a column and whether
    it ascends (NULL first; last when descending).  Both see the requested date
    as an instant; the answer has its text.  Ties follow the report's columns,
    so pages of one request are disjoint and complete.
    """
    text = {c: f"{c}_text" for c in EXPORT_COLUMNS}
    lines = with_requested_ts(tables.outstanding_lines(spark, data_dir)).select(
        *[F.col(c).alias(t) for c, t in text.items()],
        *[F.col("requested_ts" if c == "requested_delivery_date" else c).alias(c) for c in EXPORT_COLUMNS])
    order = [F.col(c).asc_nulls_first() if up else F.col(c).desc_nulls_last() for c, up in sort]
    ties = [F.col(t).asc_nulls_first() for t in text.values()]
    page = report_scan(lines, [text[c] for c in columns], filters, order + ties, page_num, page_size)
    return page.select(F.col("position").cast("bigint"), *[F.col(text[c]).alias(c) for c in columns])
