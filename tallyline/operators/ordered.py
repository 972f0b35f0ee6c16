"""Running totals and as-of joins over rows in order, at any skew.

A window function needs all rows of a group in one task, however many they are, and
a window without groups needs all rows there.  Here rows are dealt out by range of
their order instead, so that a large group spreads over several tasks.  Each range is
worked on by itself, and what it hands on to the next one, a single row, is joined
back to it.  Cost: a shuffle by range with its sampling pass, one write to the shared
working folder, and a shuffle of ranges to tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.joins import materialised

_PART = "_range"


def in_ranges(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` with the number of the range that each row falls in; ranges follow ``order``."""
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialised(df.repartitionByRange(ranges, *order).withColumn(_PART, F.spark_partition_id()))


def _before(ranges: DataFrame, value: Column) -> Column:
    # One row for each range, so a window over all of them is small.
    return value.over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))


def running_total(df: DataFrame, totals: Mapping[str, str], order: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """``df`` with the sums over all earlier rows in ``order``, of the same ``within``
    group if given.

    ``totals`` names each new column and the column that it sums up, where NULL adds
    nothing.  No two rows may be equal in ``within`` and ``order``.
    """
    dealt = in_ranges(df, [*within, *order])
    group = F.struct(F.lit(0).alias("_"), *within)
    earlier = Window.partitionBy(_PART, *within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # A group that goes on in the next range is the last of this one.
    sums = dealt.groupBy(_PART, group.alias("_group")).agg(*[F.sum(c).alias(name) for name, c in totals.items()])
    edges = sums.groupBy(_PART).agg(F.min("_group").alias("_first"), F.max(F.struct("_group", *totals)).alias("_last"))
    same = Window.partitionBy("_last._group").orderBy(_PART).rowsBetween(Window.unboundedPreceding, 0)
    handed = F.struct("_last._group", *[F.sum(f"_last.{name}").over(same).alias(name) for name in totals])
    edges = edges.withColumn("_handed", handed)
    edges = edges.select(_PART, "_first", F.lag("_handed").over(Window.orderBy(_PART)).alias("_handed"))
    edges = F.broadcast(edges.where("_handed._group <=> _first"))
    inside = dealt.withColumns({name: F.coalesce(F.sum(c).over(earlier), F.lit(0)) for name, c in totals.items()})
    carried = {name: F.coalesce(F.when(group.eqNullSafe(F.col("_first")), F.col(f"_handed.{name}")), F.lit(0))
               for name in totals}
    return (inside.join(edges, _PART, "left")
            .select(*df.columns, *[(F.col(f"{name}") + carried[name]).alias(name) for name in totals]))


def asof_join(left: DataFrame, right: DataFrame, on: Sequence[str], left_time: str, right_time: str,
              values: Sequence[str]) -> DataFrame:
    """``left`` with ``values`` of the last ``right`` row of the same ``on`` keys whose
    ``right_time`` is at or before ``left_time``.

    Of several right rows of that moment the one with the greatest values counts.
    Every left row gives one row, with NULL values if there is no such right row; NULL
    keys and times never match.
    """
    kept = left.columns
    clear = right.dropna(subset=[*on, right_time])
    found = F.struct(*on, F.col(right_time).alias("_time"), *values)
    rows = (left.select(*on, F.col(left_time).alias("_time"), F.lit(1).alias("_side"), F.struct(*kept).alias("_row"))
            .unionByName(clear.select(*on, F.col(right_time).alias("_time"), F.lit(0).alias("_side"),
                                      found.alias("_found")), allowMissingColumns=True))
    dealt = in_ranges(rows, [*on, "_time", "_side", "_found", "_row"])
    # The last right row before a range counts for its rows with the same keys.
    tops = dealt.groupBy(_PART).agg(F.max("_found").alias("_top"))
    handed = tops.select(_PART, _before(tops, F.last("_top", ignorenulls=True)).alias("_handed"))
    so_far = (Window.partitionBy(_PART, *on).orderBy("_time", "_side", "_found")
              .rowsBetween(Window.unboundedPreceding, 0))
    same = F.lit(True)
    for key in on:
        same = same & (F.col(f"_handed.{key}") == F.col(key))
    return (dealt.withColumn("_inside", F.last("_found", ignorenulls=True).over(so_far)).where("_side = 1").join(F.broadcast(handed), _PART, "left")
            .withColumn("_match", F.coalesce("_inside", F.when(same & F.col("_time").isNotNull(), F.col("_handed"))))
            .select("_row.*", *[F.col(f"_match.{v}").alias(v) for v in values]))
