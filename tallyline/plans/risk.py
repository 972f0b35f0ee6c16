"""Cancellation risk: which new orders are likely to be cancelled.

A logistic regression (Spark MLlib) learns from orders created before a cut-off
date.  Features describe only what is known when an order is placed: its
store, hour and weekday, and its lines (count, distinct SKUs, units, bulk and
fractional quantities).  Status and update times never enter the features.
Orders from the cut-off on are scored with the probability of cancellation,
so their lines can be held before shipping.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import ts_literal
from tallyline.operators.joins import materialised
from tallyline.sources import tables

TRAIN_BEFORE = _dt.date(2022, 7, 1)
BULK_UNITS = 10
# Orders and lines that one task groups and joins, about; bounds its memory.
ROWS_PER_TASK = 500_000

_NUMERIC = ("lines", "skus", "units", "max_units", "bulk_lines", "fractional_lines",
            "log_units", "no_lines")


def order_features(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per order with a non-NULL status: features and the label
    (1.0 when the status is exactly ``canceled``).

    Lines and orders are dealt out by order once, to as many tasks as their number asks
    for, and each task groups and joins its own orders.
    """
    tasks = max(orders.sparkSession.sparkContext.defaultParallelism,
                (orders.count() + items.count()) // ROWS_PER_TASK + 1)
    qty = F.col("qty_ordered").cast("double")
    per_order = items.select("order_id", "sku", "qty_ordered").repartition(tasks, "order_id").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("sku").alias("skus"),
        F.coalesce(F.sum(qty), F.lit(0.0)).alias("units"),
        F.coalesce(F.max(qty), F.lit(0.0)).alias("max_units"),
        F.sum((qty >= BULK_UNITS).cast("int")).alias("bulk_lines"),
        F.sum((qty != F.floor(qty)).cast("int")).alias("fractional_lines"))
    base = orders.where(F.col("status").isNotNull()).select(
        "entity_id", "created_at",
        F.col("store_id").cast("int").alias("store_id"),
        F.hour("created_at").alias("hour"),
        (F.dayofweek("created_at") - 1).alias("weekday"),
        (F.col("status") == "canceled").cast("double").alias("label")).repartition(tasks, "entity_id")
    joined = base.join(per_order, base["entity_id"] == per_order["order_id"], "left").drop("order_id")
    filled = joined.fillna(0, subset=["lines", "skus", "units", "max_units", "bulk_lines",
                                      "fractional_lines"])
    return (filled.withColumn("log_units", F.log1p("units"))
            .withColumn("no_lines", (F.col("lines") == 0).cast("double"))
            .withColumn("store_id", F.coalesce("store_id", F.lit(0))))


def risk_pipeline() -> Pipeline:
    onehot = OneHotEncoder(inputCols=["store_id", "hour", "weekday"],
                           outputCols=["store_vec", "hour_vec", "weekday_vec"],
                           handleInvalid="keep")
    numeric = VectorAssembler(inputCols=list(_NUMERIC), outputCol="numeric_raw")
    scaled = StandardScaler(inputCol="numeric_raw", outputCol="numeric_vec")
    features = VectorAssembler(inputCols=["store_vec", "hour_vec", "weekday_vec", "numeric_vec"],
                               outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[onehot, numeric, scaled, features, model])


def score_orders(orders: DataFrame, items: DataFrame, cutoff: _dt.date = TRAIN_BEFORE) -> DataFrame:
    """Train on orders created before ``cutoff``; score those created from it."""
    feats = materialised(order_features(orders, items))  # every pipeline stage reads them
    before = F.col("created_at") < ts_literal(cutoff)
    model = risk_pipeline().fit(feats.where(before))
    scored = model.transform(feats.where(~before))
    return scored.select("entity_id",
                         vector_to_array("probability").getItem(1).cast("double").alias("score"))


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk score in [0, 1] of every order created from 1 July 2022."""
    return score_orders(tables.store_orders(spark, data_dir), tables.store_order_items(spark, data_dir))
