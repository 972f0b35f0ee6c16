"""Rendering logged conversations as training texts, each only once.

Chat systems log a conversation anew after every turn, so a log holds many
snapshots that are the beginning of a longer one.  Every turn gets a rolling
hash of all turns up to it.  A conversation whose last hash occurs before the
end of another is a snapshot of that other one and is left out, by an anti-join
on the hashes; only maximal conversations are put together and rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.session import working_dir
from tallyline.sources.tables import read_table

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
#: Role of a turn that has none.
NO_ROLE = "unknown"


def turn_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``at`` (position from 1), ``role``, ``text`` and ``prefix``, the
    hash of the conversation up to this turn.

    The hash combines those of position, role and text of each turn by
    exclusive or, twice with different arguments, which makes 128 bits.
    """
    order = Window.partitionBy("conv_id").orderBy(*[F.col(c).asc_nulls_first() for c in ("turn", "role", "text")])
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = turns.select("conv_id", "turn", "role", "text").withColumn("at", F.row_number().over(order))
    # NULL and empty differ: xxhash64 passes over a NULL, so its absence is hashed too.
    parts = [F.col("at"), F.isnull("role").cast("int"), F.col("role"), F.isnull("text").cast("int"), F.col("text")]
    return numbered.select("conv_id", "at", "role", "text", F.struct(
        F.bit_xor(F.xxhash64(*parts)).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64(F.lit(1), *parts)).over(so_far).alias("b")).alias("prefix"))


def maximal_conversations(hashed: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_turns`` of the conversations that begin no longer one.

    Of conversations with the same turns the one of the smallest id stays.
    """
    ends = hashed.groupBy("conv_id").agg(F.max(F.struct("at", "prefix")).alias("end"))
    # Copies become one row, so that a conversation logged a million times is no hot key.
    whole = ends.groupBy("end").agg(F.min("conv_id").alias("conv_id"))
    last = Window.partitionBy("conv_id")
    inner = (hashed.select("at", "prefix", F.max("at").over(last).alias("n"))
             .where("at < n").select(F.struct("at", "prefix").alias("end")).distinct())
    return whole.join(inner, "end", "left_anti").select("conv_id", F.col("end.at").cast("bigint").alias("n_turns"))


def _rendered(turn: Column) -> Column:
    # Marks inside a message or role are broken up, so that neither can end its own turn.
    role, text = (F.replace(F.coalesce(turn[c], F.lit(default)), F.lit("<|"), F.lit("< |"))
                  for c, default in (("role", NO_ROLE), ("text", "")))
    # A line break ends the role.
    return F.concat(F.lit(TURN_START), F.regexp_replace(role, r"[\r\n]+", " "), F.lit("\n"), text,
                    F.lit(f"{TURN_END}\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``text`` of every maximal conversation.

    ``turns`` has columns ``conv_id``, ``turn``, ``role`` and ``text``; others are
    ignored.  Turns are ordered by ``turn``, then role and text, NULL first, and
    repeated turns all count.  A turn without a text is rendered empty, one
    without a role as ``unknown``.  Turns without a ``conv_id`` belong to no
    conversation and are left out.
    """
    working_dir(turns.sparkSession)
    hashed = turn_hashes(turns.where("conv_id is not null"))
    kept = maximal_conversations(hashed.drop("role", "text").checkpoint())
    turn = F.struct("at", "role", "text")
    return (hashed.join(kept, "conv_id").groupBy("conv_id", "n_turns")
            .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", "n_turns", F.array_join(F.transform("turns", _rendered), "").alias("text")))


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal conversation as one training text."""
    return format_conversations(read_table(spark, data_dir, "conversations"))
