"""What users of the web store do, from its event log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.ordered import asof_join
from tallyline.session import scratch_path
from tallyline.sources import tables
from tallyline.streaming import visits
from tallyline.streaming.sources import stream_table

FUNNEL = ("signup", "view", "click", "purchase")


def furthest_steps(events: DataFrame, steps: Sequence[str] = FUNNEL, limit: str = "24 hours") -> DataFrame:
    """How far each user follows a series of steps: ``user_id``, ``steps_reached`` and
    ``reached_at``, the first time that any series gets that far.

    Each step needs a later event than the one before, the last at most ``limit`` after
    the first; other events may lie between, and a type may recur.  Of all series that
    reach a step before some moment, the one that reached it last also began last, and
    so leaves the most time for the rest.  Each step is therefore one as-of join of its
    events with those that reached the step before; no user's events are gathered.
    """
    known = events.select("user_id", "ts", "event_type").dropna().distinct()

    def of_type(step: str) -> DataFrame:
        return known.where(F.col("event_type") == step).select("user_id", "ts")

    reached = of_type(steps[0]).withColumn("began", F.col("ts"))
    furthest = reached.groupBy("user_id").agg(F.min("ts").alias("at")).withColumn("step", F.lit(1))
    for number, step in enumerate(steps[1:], 2):
        earlier = F.col("ts") - F.expr("INTERVAL 1 MICROSECOND")
        before = reached.select("user_id", F.col("ts").alias("last_ts"), "began")
        reached = (asof_join(of_type(step).withColumn("earlier", earlier), before, ["user_id"], "earlier", "last_ts", ["began"])
                   .where(F.col("ts") <= F.col("began") + F.expr(f"INTERVAL {limit}")).select("user_id", "ts", "began"))
        furthest = furthest.unionByName(
            reached.groupBy("user_id").agg(F.min("ts").alias("at")).withColumn("step", F.lit(number)))
    return furthest.groupBy("user_id").agg(F.max("step").alias("steps_reached"), F.max_by("at", "step").alias("reached_at"))


def event_funnel(spark: SparkSession, data_dir: str, steps: Sequence[str] = FUNNEL, limit: str = "24 hours") -> DataFrame:
    """How far each user gets on the way to a purchase."""
    return furthest_steps(tables.read_table(spark, data_dir, "events"), steps, limit)


def event_sessions(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Every user's visits, from the event log read as a stream until its end."""
    base = scratch_path(spark, "visits")
    visits.run_visits(spark, stream_table(spark, data_dir, "events"), base, gap)
    return visits.read_visits(spark, base)
