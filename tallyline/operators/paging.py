"""Sorting, paging and top-k over a report, as the report service serves it.

Pages count from 1 and ``page_size`` 0 means no paging.  A page is a slice of
the gapless positions of :func:`row_ordinal`; shallow pages and top-k take the
bounded ``TakeOrderedAndProject`` path instead, which keeps only the first
``page_num * page_size`` rows of each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.ordinal import row_ordinal

# Pages ending within this many rows are served by a bounded top-k: every task
# keeps at most this many rows and one task merges them, so the bound keeps
# that merge small even with thousands of tasks.
SHALLOW_PAGE_ROWS = 10_000


def total_order(df: DataFrame, order_by: list[Column | str]) -> list[Column]:
    """``order_by`` with the remaining columns as tie-breaks, as in
    :func:`row_ordinal`, so that only identical rows are equal."""
    named = {c for c in order_by if isinstance(c, str)}
    keys = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    return keys + [F.col(c).asc_nulls_first() for c in df.columns if c not in named]


def top_k(df: DataFrame, order_by: list[Column | str], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` with their 1-based ``rank``.

    The limit is the feature; it is page 1 of ``k`` rows, at any ``k``.
    """
    if k < 0:
        raise ValueError("k must be >= 0")
    head = report_page(df, order_by, 1, k, position=rank) if k else (
        df.limit(0).withColumn(rank, F.lit(0)))
    return head.withColumn(rank, (F.col(rank) + 1).cast("int"))


def report_page(df: DataFrame, order_by: list[Column | str], page_num: int = 1,
                page_size: int = 0, position: str = "position") -> DataFrame:
    """One page of ``df`` in ``order_by`` with each row's 0-based ``position``.

    A page past the end is empty; ``page_size`` 0 returns every row.
    """
    if page_num < 1 or page_size < 0:
        raise ValueError("page_num must be >= 1 and page_size >= 0")
    if page_size == 0:
        return row_ordinal(df, order_by, name=position)
    lo, hi = (page_num - 1) * page_size, page_num * page_size
    if hi <= SHALLOW_PAGE_ROWS:
        keys = total_order(df, order_by)
        head = df.orderBy(*keys).offset(lo).limit(page_size)
        return head.withColumn(
            position, F.row_number().over(Window.orderBy(*keys)) - 1 + F.lit(lo).cast("bigint"))
    numbered = row_ordinal(df, order_by, name=position)
    return numbered.where((F.col(position) >= lo) & (F.col(position) < hi))


def page_numbers(numbered: DataFrame, page_size: int, position: str = "position",
                 page: str = "page_num") -> DataFrame:
    """Page number of every numbered row for a page size (pages from 1)."""
    if page_size < 1:
        raise ValueError("page_size must be >= 1")
    return numbered.withColumn(page, (F.floor(F.col(position) / page_size) + 1).cast("int"))


def report_scan(df: DataFrame, columns: list[str] | None = None, filters=None,
                sort: list[Column | str] | None = None, page_num: int = 1, page_size: int = 0,
                position: str = "position") -> DataFrame:
    """Answer a report request: filter, then sort and page, then keep the
    requested columns.

    ``filters`` is a Column or Spark SQL text (None keeps every row).  With
    ``sort`` every row gets its 0-based ``position`` and ``page_size`` rows of
    page ``page_num`` are returned (0 means all).  Paging needs a sort: without
    a total order pages could overlap.
    """
    from tallyline.operators.filters import filter_predicate

    out = filter_predicate(df, filters)
    if sort:
        out = report_page(out, sort, page_num, page_size, position=position)
    elif page_size:
        raise ValueError("paging a report needs a sort order")
    if columns:
        keep = ([position] if sort else []) + [c for c in columns if c != position]
        out = out.select(*keep)
    return out
