"""Landed tables.

Every job reads its inputs by name from a *data location*: a folder (any
Hadoop-compatible URI) holding one Parquet dataset per table, named
``<table>.parquet``.  Reading through ``spark.read.parquet`` keeps column
pruning and filter pushdown in the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STORE_ORDERS = "store_orders"
STORE_ORDER_ITEMS = "store_order_items"
OUTSTANDING_LINES = "outstanding_lines"
REPORT_PAYLOADS = "report_payloads"
RUN_WINDOWS = "run_windows"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table of ``data_dir`` as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def store_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORE_ORDERS)


def store_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORE_ORDER_ITEMS)


def outstanding_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OUTSTANDING_LINES)


def report_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REPORT_PAYLOADS)


def run_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RUN_WINDOWS)
