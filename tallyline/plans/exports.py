"""Tables handed on as CSV files, and what a reader can tell about their types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.session import scratch_path
from tallyline.sources import tables
from tallyline.sources.csv_files import csv_scan, rows_for_files, write_csv

EXPORTED = (tables.OUTSTANDING_LINES, tables.STORE_ORDERS, tables.STORE_ORDER_ITEMS, "published_lines")
_FILES = 4  # at least, for a table of as many rows


def exported_and_read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table after a way through several CSV files, with inferred types."""
    path = scratch_path(spark, f"csv-{name}")
    table = tables.read_table(spark, data_dir, name)
    # As text a timestamp has a fraction only where it needs one.
    write_csv(table.select(*[F.col(c).cast("string") for c in table.columns]), path,
              file_rows=rows_for_files(table.count(), _FILES))
    return csv_scan(spark, path, infer_types=True)


def csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type that all values of each exported column fit, one row per table and column."""
    found = []
    for name in EXPORTED:
        for column, kind in exported_and_read(spark, data_dir, name).dtypes:
            found.append((name, column, {"timestamp_ntz": "TIMESTAMP"}.get(kind, kind.split("(")[0].upper())))
    return spark.createDataFrame(found, "table_name string, column_name string, type string")
