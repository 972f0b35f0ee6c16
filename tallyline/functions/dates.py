"""Timestamp and date handling for report text and run arguments.

All values here are zone-free (``TIMESTAMP_NTZ`` / ``DATE``): a requested
delivery of 01:30 stays 01:30 whatever the session time zone is.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text shape of a warehouse timestamp: 'd/m/yyyy H:M:S' with the single
# quotes included, day first, one or two digits for every part but the year
# (four digits, not 0000).  A trailing '#' is matched too: see parse_report_ts.
REPORT_TS_PATTERN = r"^'(\d{1,2})/(\d{1,2})/((?!0000)\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})'#$"

# Whole-text shape of a run argument: YYYY-MM-DD, nothing around it.
ISO_DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})\z"

_ISO_DATE_RE = re.compile(r"\d{4}-\d{2}-\d{2}")


def parse_report_ts(text: Column | str) -> Column:
    """Parse ``'d/m/yyyy H:M:S'`` (quotes included) into ``TIMESTAMP_NTZ``.

    Anything else -- NULL, missing quotes, ISO text, an impossible calendar
    date such as 31 February, hour 24, a 60th second -- gives NULL.  Parsing
    never raises, so one bad line cannot fail a whole job.

    One regular-expression rewrite turns valid text into ``yyyy-m-d H:M:S``
    and a zone-free cast checks the calendar.  Text that does not match keeps
    a trailing ``#``, which no timestamp cast accepts, so it becomes NULL
    without a second pass.
    """
    text = F.col(text) if isinstance(text, str) else text
    iso = F.regexp_replace(F.concat(text, F.lit("#")), REPORT_TS_PATTERN, "$3-$2-$1 $4:$5:$6")
    return iso.try_cast("timestamp_ntz")


def _numbers(text: Column, count: int) -> list[Column]:
    """The first ``count`` digit runs of ``text`` as integers.

    Only used behind a whole-text ``rlike`` guard, so the runs are exactly the
    date parts; one extraction pass instead of one per part.
    """
    runs = F.regexp_extract_all(text, F.lit(r"(\d+)"), 1)
    return [F.get(runs, i).try_cast("int") for i in range(count)]


def parse_iso_date_text(text: Column | str) -> Column:
    """Parse text that is exactly ``YYYY-MM-DD`` naming a real date, else NULL."""
    text = F.col(text) if isinstance(text, str) else text
    year, month, day = _numbers(text, 3)
    # make_timestamp_ntz validates the calendar (29 February, 31 April ...).
    as_ts = F.try_make_timestamp_ntz(
        years=year, months=month, days=day, hours=F.lit(0), mins=F.lit(0), secs=F.lit(0)
    )
    return F.when(text.rlike(ISO_DATE_PATTERN) & (year >= 1), as_ts.cast("date"))


def derive_date(ts: Column | str) -> Column:
    """Calendar date of a zone-free timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts.cast("date")


def ts_literal(day: _dt.date, plus_days: int = 0) -> Column:
    """``TIMESTAMP_NTZ`` literal for midnight at the start of ``day``."""
    d = day + _dt.timedelta(days=plus_days)
    return F.expr(f"TIMESTAMP_NTZ '{d.isoformat()} 00:00:00'")


def date_literal(day: _dt.date) -> Column:
    return F.expr(f"DATE '{day.isoformat()}'")


def parse_window_argument(value: str | _dt.date, name: str = "date") -> _dt.date:
    """Validate one run argument: a ``date`` or text exactly ``YYYY-MM-DD``.

    Raises ``ValueError`` for anything else, including surrounding spaces,
    day-first text and dates that do not exist.
    """
    if isinstance(value, _dt.datetime):
        raise ValueError(f"{name} must be a date, not a timestamp: {value!r}")
    if isinstance(value, _dt.date):
        return value
    if not isinstance(value, str) or not _ISO_DATE_RE.fullmatch(value):
        raise ValueError(f"{name} must be YYYY-MM-DD, got {value!r}")
    try:
        return _dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"{name} is not a real date: {value!r}") from exc


def parse_window(start_date, end_date) -> tuple[_dt.date, _dt.date]:
    """Validate a run window's two arguments; a start after the end is allowed
    (it selects nothing), as the job has always accepted it."""
    return (parse_window_argument(start_date, "start_date"),
            parse_window_argument(end_date, "end_date"))
