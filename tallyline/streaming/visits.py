"""Visits of web store users: events without a long pause between them.

A visit is a session window that each event extends; a late event can join two visits
into one, which Spark's session state does.  The same aggregation serves a finished
table and a stream.  As rows can land twice, a first streaming query passes each
distinct event on once, and a second one keeps the visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.streaming.jobs import run_complete_to_table, run_to_files
from tallyline.streaming.sources import stream_folder


def visits_of(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """``user_id``, ``visit_start``, ``visit_end``, ``events`` and ``purchases`` of each visit.

    ``events`` holds distinct rows, finished or as a stream.  An event at ``gap`` or more
    after the one before begins a new visit; events without a user or time are left out.
    """
    # A session window takes in an event exactly at its end, so it ends a moment earlier.
    window = F.session_window("ts", f"{gap} -1 microseconds")
    return (events.where("user_id is not null and ts is not null").groupBy("user_id", window)
            .agg(F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"), F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("event_type") == "purchase").alias("purchases"))
            .drop("session_window"))


def run_visits(spark: SparkSession, events: DataFrame, folder: str, gap: str = "30 minutes") -> None:
    """Read the stream ``events`` to its present end and keep the visits under ``folder``.

    Events may arrive in any order and any number of times.  A later run with the same
    ``folder`` goes on from the two checkpoints there.  State holds a key for each
    distinct event and the visits of all users; use the RocksDB state store for many.
    """
    run_to_files(events.dropDuplicates(), f"{folder}/distinct", f"{folder}/distinct-checkpoint")
    distinct = stream_folder(spark, f"{folder}/distinct", events.schema)
    run_complete_to_table(visits_of(distinct, gap), f"{folder}/visits", f"{folder}/visits-checkpoint")


def read_visits(spark: SparkSession, folder: str) -> DataFrame:
    """The visits as they stood at the end of the last run."""
    return spark.read.parquet(f"{folder}/visits")
