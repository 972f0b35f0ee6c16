"""The cancellation-risk model: trained on the past, judged on later orders."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tallyline.plans import risk


def test_scores_later_orders_with_useful_ranking(spark, sf01):
    scored = risk.cancellation_risk(spark, sf01)
    orders = spark.read.parquet(f"{sf01}/store_orders.parquet")
    later = orders.where(F.col("status").isNotNull() & (F.col("created_at") >= F.lit("2022-07-01").cast("timestamp_ntz")))
    labelled = later.select("entity_id", (F.col("status") == "canceled").cast("double").alias("label"))
    joined = scored.join(labelled, "entity_id")
    assert scored.count() == later.count() == joined.count()
    assert joined.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    if joined.where("label = 1").count() >= 200:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
        assert auc >= 0.60


def test_features_never_use_status_or_updates():
    stages = risk.risk_pipeline().getStages()
    used = set()
    for stage in stages:
        for param in ("inputCols", "inputCol", "featuresCol"):
            if stage.hasParam(param) and stage.isDefined(param):
                value = stage.getOrDefault(param)
                used.update(value if isinstance(value, list) else [value])
    assert not {"status", "updated_at", "label"} & used


def test_features_of_more_orders_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(risk, "ROWS_PER_TASK", 100)
    orders = spark.range(2000).selectExpr("id entity_id", "timestamp_ntz'2022-01-01 10:00:00' created_at", "1S store_id", "'closed' status")
    items = spark.range(6000).selectExpr("id item_id", "id % 1500 order_id", "string(id % 2) sku", "decimal(id % 3) qty_ordered")
    features = risk.order_features(orders, items)
    sizes = [r["count"] for r in features.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and max(sizes) <= 100
    assert {tuple(r) for r in features.select("lines", "skus").collect()} == {(4, 1), (0, 0)}
