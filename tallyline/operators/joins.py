"""Joins of the reconciliation.

No join is hinted: adaptive execution measures each side at run time and
broadcasts one only when it is below ``spark.sql.autoBroadcastJoinThreshold``,
otherwise it sort-merges, splitting skewed partitions.

Outer and anti joins can only build their hash table on the right side, so a
small filtered side on the left would force the large table on the right to
be shuffled whole.  The helpers here first cut the large table down to the
keys of the small side with a semi-join -- whose small build side *can* be
broadcast, filtering the large table map-side -- and join what is left.

The planner's size estimate of a filtered side ignores the filter, so on
large tables it would plan that semi-join as a shuffle.  The key side is
therefore counted first and broadcast only when its counted size is under
``spark.sql.autoBroadcastJoinThreshold``; above it, the join is left to the
planner (a shuffle join), so nothing unbounded is ever broadcast.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.session import working_dir

# Bytes per value assumed when sizing a key table for broadcast.
_WIDTH = {"string": 48, "decimal": 16}
_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
          "g": 1 << 30, "gb": 1 << 30}


def broadcast_limit(spark) -> int:
    """The session's broadcast threshold in bytes (-1 when broadcasts are off)."""
    text = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB")).strip().lower()
    match = re.fullmatch(r"(-?\d+)\s*([a-z]*)", text)
    if not match or match.group(2) not in _UNITS:
        return 10 << 20
    value = int(match.group(1))
    return -1 if value < 0 else value * _UNITS[match.group(2)]


def materialised(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared working folder, for results
    that a job uses several times."""
    working_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def checked_broadcast(keys: DataFrame) -> DataFrame:
    """``keys`` marked for broadcast if, counted now, it fits the session's
    broadcast threshold; otherwise returned unmarked.

    The (small) side is checkpointed before it is counted, so counting reads
    stored rows and the join uses the same rows without recomputing them.
    """
    limit = broadcast_limit(keys.sparkSession)
    if limit < 0:
        return keys
    stored = materialised(keys)
    width = sum(_WIDTH.get(t.split("(")[0], 8) for _, t in stored.dtypes)
    return F.broadcast(stored) if stored.count() * width <= limit else stored


def keys_present(large: DataFrame, small: DataFrame, large_key: str, small_key: str) -> DataFrame:
    """Rows of ``large`` whose ``large_key`` occurs as ``small_key`` in ``small``."""
    keys = checked_broadcast(small.select(F.col(small_key).alias(large_key)).distinct())
    return large.join(keys, large_key, "left_semi")


def left_join_items(orders: DataFrame, items: DataFrame,
                    order_key: str = "entity_id", item_key: str = "order_id") -> DataFrame:
    """Every order with each of its items; an order without items keeps one
    row with NULL item columns.  Items are first reduced to those of these
    orders, so the outer join only meets relevant items."""
    relevant = keys_present(items, orders, item_key, order_key)
    return orders.join(relevant, orders[order_key] == relevant[item_key], "left")


def anti_join_small(small: DataFrame, large: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``small`` with no match in ``large`` on ``keys`` (equi-join
    semantics: a NULL key never matches, so such rows are kept).  ``large`` is
    reduced to the keys present in ``small`` before the anti-join."""
    probe = checked_broadcast(small.select(*keys).distinct())
    present = large.select(*keys).join(probe, keys, "left_semi")
    return small.join(present, keys, "left_anti")


def reconcile_join(left: DataFrame, right: DataFrame, keys=("order_id", "sku")) -> DataFrame:
    """Inner equi-join on text keys, exact and case-sensitive.

    A key repeated m times on the left and n on the right gives m * n rows;
    nothing is de-duplicated.  NULL keys never match.
    """
    return left.join(right, list(keys), "inner")
