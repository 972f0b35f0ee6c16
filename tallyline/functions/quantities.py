"""Quantity conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_quantity(qty: Column | str) -> Column:
    """Whole refund quantity: truncate toward zero (2.75 -> 2, -1.5 -> -1).

    NULL stays NULL.  Decimal to integer casts truncate in Spark, and a
    ``DECIMAL(12,4)`` always fits a ``BIGINT``.  Text quantities are read
    through a decimal first, since ANSI mode refuses ``'2.7500'`` -> BIGINT.
    """
    qty = F.col(qty) if isinstance(qty, str) else qty
    return qty.cast("decimal(38,6)").cast("bigint")


def is_fractional(qty: Column | str) -> Column:
    """True when a non-NULL quantity is not a whole number."""
    qty = F.col(qty) if isinstance(qty, str) else qty
    return qty.isNotNull() & (qty != F.floor(qty))
