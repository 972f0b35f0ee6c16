"""Streaming inputs: new Parquet files landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.sources.tables import read_table


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``<name>.parquet`` in ``folder``, be it one file
    or a folder of them.

    The schema is taken from the files already there, so a stream never
    infers types from whichever file happens to arrive first.
    """
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream takes a folder or a pattern, so a single file is named by a pattern.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def stream_folder(spark: SparkSession, folder: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file that lands in ``folder`` with a given schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
