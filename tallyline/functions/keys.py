"""Join-key handling.

Reconciliation matches order numbers and SKUs *exactly*: case, spaces and
leading zeros all count, and NULL never matches.  The normal forms below are
only for diagnosing near misses, never for the reconciliation itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses the store database uses, as stored.
KNOWN_STATUSES = (
    "complete", "processing", "pending", "holded",
    "payment_review", "fraud", "canceled", "closed",
)

# Statuses whose orders are refunded by hand.
REFUND_STATUSES = ("canceled", "closed")


def as_key(value: Column | str) -> Column:
    """A join key as text, unchanged: no trimming, no case folding."""
    value = F.col(value) if isinstance(value, str) else value
    return value.cast("string")


def is_blank(value: Column | str) -> Column:
    """NULL, empty, or only spaces."""
    value = F.col(value) if isinstance(value, str) else value
    return value.isNull() | (F.trim(value) == "")


def normal_order_number(value: Column | str) -> Column:
    """Order number without surrounding spaces, then without leading zeros."""
    value = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(F.trim(value), r"^0+", "")


def normal_sku(value: Column | str) -> Column:
    """SKU without surrounding spaces, upper-cased."""
    value = F.col(value) if isinstance(value, str) else value
    return F.upper(F.trim(value))


def status_in(status: Column | str, statuses=REFUND_STATUSES, forgiving: bool = False) -> Column:
    """Status membership test.

    Exact by default; NULL never qualifies.  ``forgiving`` drops trailing
    spaces and ignores case, as a case-insensitive database collation would.
    """
    status = F.col(status) if isinstance(status, str) else status
    if forgiving:
        return F.lower(F.rtrim(status)).isin([s.lower() for s in statuses])
    return status.isin(list(statuses))
