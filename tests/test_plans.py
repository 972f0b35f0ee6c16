"""Physical-plan checks: filters reach the scans, only needed columns are
read, and no Python runs inside the reconciliation."""

from __future__ import annotations

import contextlib
import io
import re

from tallyline.plans import reconcile, rollups


import pytest


@pytest.fixture()
def full_metadata(spark):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def _plan(df) -> str:
    """The physical plan as ``explain()`` prints it (final plan once executed)."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def _scan_lines(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and f"{table}.parquet" in line]


def test_filters_reach_scans_and_columns_are_pruned(spark, sf01, full_metadata):
    from tallyline.plans import store, warehouse

    plan = _plan(store.cancelled_lines_window(spark, sf01))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|PythonRunner", plan)
    orders_scans = _scan_lines(plan, "store_orders")
    assert orders_scans
    for orders in orders_scans:
        assert "In(status, [canceled,closed])" in orders
        assert "GreaterThanOrEqual(created_at," in orders and "LessThan(created_at," in orders
        assert "store_id" not in orders.split("ReadSchema:")[1]
    (items,) = _scan_lines(plan, "store_order_items")
    assert "item_id" not in items.split("ReadSchema:")[1]
    lines_plan = _plan(warehouse.outstanding_lines_window(spark, sf01))
    (lines,) = _scan_lines(lines_plan, "outstanding_lines")
    assert "StringContains(requested_delivery_date,/11/2022 )" in lines


def test_reconciliation_runs_without_python(spark, sf01):
    plan = _plan(reconcile.window_rows(spark, sf01))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|PythonRunner", plan)
    assert "LeftOuter" not in plan


def test_rollups_aggregate_partially_before_shuffle(spark, sf01):
    plan = _plan(rollups.open_cancelled_by_sku(spark, sf01))
    assert plan.count("HashAggregate") >= 2
    assert "RowNumber" not in plan and "Window" not in plan


def test_large_tables_are_never_shuffled_for_small_windows(spark, sf01):
    """Items, the largest table, are filtered map-side by the window's orders:
    no exchange sits above its scan."""
    from tallyline.plans import store

    for df in (reconcile.window_rows(spark, sf01), store.cancelled_lines_window(spark, sf01),
               store.cancelled_orders_without_items(spark, sf01)):
        df.write.format("noop").mode("overwrite").save()
        final = _plan(df).split("== Initial Plan ==")[0]
        lines = final.splitlines()
        for i, line in enumerate(lines):
            if "FileScan" in line and "store_order_items" in line:
                above = lines[max(0, i - 3):i]
                assert not any("Exchange hashpartitioning" in a for a in above), final


def test_key_side_is_broadcast_only_under_the_threshold(spark):
    from tallyline.operators.joins import keys_present

    large = spark.range(0, 5000).withColumnRenamed("id", "k")
    small = spark.range(0, 50).withColumnRenamed("id", "key")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        joined = keys_present(large, small, "k", "key")
        assert "BroadcastExchange" in _plan(joined)
        assert joined.count() == 50
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100b")
        joined = keys_present(large, small, "k", "key")
        assert "BroadcastExchange" not in _plan(joined)
        assert joined.count() == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
