"""The reconciliation over store and warehouse tables derived with Spark from
the generic order tables (orders, lineitem, part) of the test data.

The derived rows add hours and fractional quantities, so a wrong window bound
or a rounding cast changes the counts.  Delivery instants are rendered as the
warehouse's quoted day-first text and parsed back by the job.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyline.plans.reconcile import number_rows, open_cancelled_rows

# (rows, sum of qty_refunded) for 1996-01-01 .. 1998-12-31.
EXPECTED = {"sf0.001": (410, 10_122), "sf0.01": (3_988, 101_504)}


def derived_tables(spark, folder):
    orders = spark.read.parquet(f"{folder}/orders.parquet")
    lineitem = spark.read.parquet(f"{folder}/lineitem.parquet")
    part = spark.read.parquet(f"{folder}/part.parquet")
    store_orders = orders.select(
        F.col("o_orderkey").alias("entity_id"),
        (F.lit(100000000) + F.col("o_orderkey")).cast("string").alias("increment_id"),
        (F.col("o_orderdate").cast("timestamp_ntz")
         + F.make_dt_interval(hours=(F.col("o_orderkey") % 24).cast("int"))).alias("created_at"),
        F.when(F.col("o_orderstatus") == "F", "closed").when(F.col("o_orderstatus") == "P", "canceled")
        .otherwise("processing").alias("status"))
    items = lineitem.select(
        (F.col("l_orderkey") * 10 + F.col("l_linenumber")).alias("item_id"),
        F.col("l_orderkey").alias("order_id"),
        F.concat(F.lit("SKU-"), F.col("l_partkey").cast("string")).alias("sku"),
        (F.col("l_quantity") + (F.col("l_linenumber") % 4) * F.lit(0.25)).cast("decimal(12,4)")
        .alias("qty_ordered"))
    due = (F.col("l_shipdate").cast("timestamp_ntz")
           + F.make_dt_interval(hours=((F.col("l_linenumber") - 1) * 3).cast("int")))
    lines = (lineitem.where(F.col("l_linestatus") == "O")
             .join(part, F.col("p_partkey") == F.col("l_partkey"))
             .select((F.lit(100000000) + F.col("l_orderkey")).cast("string").alias("sales_order_no"),
                     F.concat(F.lit("'"), F.date_format(due, "dd/MM/yyyy HH:mm:ss"), F.lit("'"))
                     .alias("requested_delivery_date"),
                     F.col("p_name").alias("item_name"),
                     F.concat(F.lit("SKU-"), F.col("l_partkey").cast("string")).alias("item_code")))
    return lines, store_orders, items


@pytest.mark.parametrize("scale", sorted(EXPECTED))
def test_counts_over_derived_tables(spark, data_root, scale):
    lines, orders, items = derived_tables(spark, str(data_root / scale))
    rows = open_cancelled_rows(lines, orders, items, dt.date(1996, 1, 1), dt.date(1998, 12, 31))
    numbered = number_rows(rows)
    got = numbered.agg(F.count(F.lit(1)).alias("n"), F.sum("qty_refunded").alias("q"),
                       F.max("row_index").alias("top")).collect()[0]
    assert (got.n, got.q) == EXPECTED[scale]
    assert got.top == got.n - 1
