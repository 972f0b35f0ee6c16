"""Gapless 0-based row numbers in a total order, computed in parallel.

A global ``row_number()`` would move every row into one task.  Here:

1. identical rows are collapsed into one row with a copy count (partial
   aggregation absorbs even a group of copies holding a third of the data);
2. large copy counts are cut into chunks of at most ``chunk_rows``;
3. the (row, chunk) units, now unique, are range-partitioned on the order,
   which spreads them evenly over tasks;
4. a running sum of unit lengths within each range, and the ranges' totals
   -- one row per range -- give every unit its first number;
5. units are expanded back into their copies with consecutive numbers.

The numbered units are checkpointed before the offsets are taken, so the
offsets and the rows they apply to come from one materialisation, and a lost
executor cannot make them disagree.

Cost: an aggregation shuffle (after map-side partial aggregation), a range
shuffle with its sampling pass, a shuffle of the units to their range's
window, one checkpoint write, and a broadcast of one row per range.  The
copies of one row travel as chunks of at most ``chunk_rows``, which the range
partitioner can place in different ranges like any other distinct units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.session import working_dir

_HELPERS = ("_copies", "_chunk", "_len", "_part", "_before", "_offset", "_start")


def _sort_key(c: Column | str) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def _name_of(c: Column | str) -> str | None:
    return c if isinstance(c, str) else None


def row_ordinal(df: DataFrame, order_by: list[Column | str], name: str = "row_index",
                group_by: tuple[str, ...] = (), chunk_rows: int = 1 << 20,
                num_ranges: int | None = None) -> DataFrame:
    """Add ``name``: position 0..n-1 of each row in ``order_by`` (per ``group_by``).

    String keys sort ascending with NULL first, by code point.  Columns not
    named in ``order_by`` break remaining ties, so rows equal on every sort key
    are identical and their relative order does not matter.
    """
    spark = df.sparkSession
    working_dir(spark)
    cols = df.columns
    named = {_name_of(c) for c in order_by} | set(group_by)
    order = ([F.col(g).asc_nulls_first() for g in group_by]
             + [_sort_key(c) for c in order_by]
             + [F.col(c).asc_nulls_first() for c in cols if c not in named]
             + [F.col("_chunk").asc()])
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))

    units = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
             .withColumn("_chunk", F.explode(F.sequence(
                 F.lit(0).cast("bigint"), F.floor((F.col("_copies") - 1) / F.lit(chunk_rows)))))
             .withColumn("_len", F.least(F.lit(chunk_rows).cast("bigint"),
                                         F.col("_copies") - F.col("_chunk") * chunk_rows)))

    ranged = units.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    in_task = (Window.partitionBy("_part", *group_by).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    ranged = ranged.withColumn("_before", F.coalesce(F.sum("_len").over(in_task), F.lit(0)))
    ranged = ranged.checkpoint(eager=True)

    totals = ranged.groupBy("_part", *group_by).agg(F.sum("_len").alias("_plen"))
    earlier = (Window.partitionBy(*group_by).orderBy("_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("_part", *group_by,
                            F.coalesce(F.sum("_plen").over(earlier), F.lit(0)).alias("_offset"))
    if not group_by:
        # One row per range partition: bounded by the partition count.
        offsets = F.broadcast(offsets)

    numbered = (ranged.join(offsets, ["_part", *group_by])
                .withColumn("_start", F.col("_offset") + F.col("_before"))
                .withColumn(name, F.explode(F.sequence(
                    F.col("_start"), F.col("_start") + F.col("_len") - 1))))
    return numbered.select(*[c for c in numbered.columns if c not in _HELPERS])
