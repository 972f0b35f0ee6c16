"""Row filters: date windows, status sets and caller predicates.

Bounds are typed zone-free literals, so the predicates are constant-folded,
pushed to the scan where the source can use them, and never depend on the
session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.dates import ts_literal
from tallyline.functions.keys import REFUND_STATUSES, status_in


def timestamp_window(ts: Column | str, start: _dt.date, end: _dt.date,
                     whole_end_day: bool = False) -> Column:
    """``start 00:00:00 <= ts <= end 00:00:00``.

    By default only the first instant of the end day is inside, as the
    warehouse report filter has always worked; ``whole_end_day`` makes it
    ``ts < (end + 1 day) 00:00:00``.  NULL is outside.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    if whole_end_day:
        return (ts >= ts_literal(start)) & (ts < ts_literal(end, plus_days=1))
    return (ts >= ts_literal(start)) & (ts <= ts_literal(end))


def day_window(ts: Column | str, start: _dt.date, end: _dt.date) -> Column:
    """The calendar day of ``ts`` lies in ``[start, end]``: all of the end day counts.

    Written as a half-open range on the timestamp itself rather than a cast,
    so a source can prune on it.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= ts_literal(start)) & (ts < ts_literal(end, plus_days=1))


def status_filter(df: DataFrame, column: str = "status", statuses=REFUND_STATUSES,
                  forgiving: bool = False) -> DataFrame:
    """Rows whose status is in ``statuses`` (exact unless ``forgiving``)."""
    return df.where(status_in(column, statuses, forgiving))


def filter_predicate(df: DataFrame, predicate: Column | str | None) -> DataFrame:
    """Apply a caller's predicate (a Column or Spark SQL text); None keeps all rows."""
    if predicate is None:
        return df
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def report_text_months(text: Column | str, start: _dt.date, end: _dt.date,
                       max_months: int = 36) -> Column:
    """Cheap necessary condition for report text ``'d/m/yyyy H:M:S'`` to fall
    in a window from ``start`` to ``end`` (either end rule): the text holds
    ``/m/yyyy `` or ``/0m/yyyy `` for a month of the window.

    Substring tests are far cheaper than parsing, so rows of other months are
    dropped before the parse.  It never drops a row of the window; long
    windows (more than ``max_months``) skip it.
    """
    text = F.col(text) if isinstance(text, str) else text
    if start > end:
        return F.lit(False)
    months = []
    y, m = start.year, start.month
    while (y, m) <= (end.year, end.month):
        months.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        if len(months) > max_months:
            return F.lit(True)
    cond = F.lit(False)
    for y, m in months:
        cond = cond | text.contains(f"/{m}/{y} ") | text.contains(f"/{m:02d}/{y} ")
    return cond
