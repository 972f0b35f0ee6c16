"""First-in-first-out allocation of units.

Wanted and held units of a key are lined up: the first wanted unit takes the first
held one, and so on.  Each row then covers an interval of units, from the running
total before it, and two rows share the units in which their intervals overlap.  An
overlap begins where one of the two rows begins, so two as-of joins find them all: at
most one row for each wanted and each held row, never every pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.ordered import asof_join, running_total


def allocate_in_order(wanted: DataFrame, held: DataFrame, on: Sequence[str], wanted_by: str, held_by: str,
                      units: str = "units") -> DataFrame:
    """Who gets which units: ``on``, ``wanted_by``, ``held_by`` and their shared ``units``.

    Both tables have the ``on`` keys, a whole number of ``units``, and a column that
    gives their order and tells the rows of a key apart.  Rows without units, or with
    NULL, take and give nothing.  Wanted units beyond the held ones have a NULL
    ``held_by``; wanted rows whose key ``held`` lacks altogether are left out.
    """
    def intervals(df: DataFrame, by: str, begin: str, end: str) -> DataFrame:
        some = df.select(*on, by, units).where(F.col(units) > 0)
        return (running_total(some, {begin: units}, [by], within=on)
                .select(*on, by, begin, (F.col(begin) + F.col(units)).alias(end)))

    takes = intervals(wanted, wanted_by, "_from", "_to")
    gives = intervals(held, held_by, "_begin", "_end")
    # Behind all held units of a key lies an endless row that nobody holds.
    nobody = (held.groupBy(*on).agg(F.coalesce(F.sum(F.greatest(F.col(units), F.lit(0))), F.lit(0)).alias("_begin"))
              .withColumn("_end", F.lit((1 << 63) - 1)))
    gives = gives.unionByName(nobody, allowMissingColumns=True)
    shared = F.least("_to", "_end") - F.greatest("_from", "_begin")
    columns = [*on, wanted_by, held_by, shared.alias(units)]
    first_taken = asof_join(takes, gives, on, "_from", "_begin", ["_begin", "_end", held_by]).where("_end > _from")
    later_taken = asof_join(gives, takes, on, "_begin", "_from", ["_from", "_to", wanted_by]).where(
        "_from < _begin and _begin < _to")
    return first_taken.select(*columns).unionByName(later_taken.select(*columns))
