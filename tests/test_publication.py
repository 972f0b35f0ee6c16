"""Publishing: CSV files, manifests, reruns, the export round trip and backfills."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
from collections import Counter

import pytest
from tallyline.plans import backfill, reconcile


def _read_text(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*.csv")))
    out = []
    for p in parts:
        with open(p, newline="", encoding="utf-8") as fh:
            out.append(fh.read())
    return out


def _copy_tables(spark, source, target, windows_where=None):
    for name in ("outstanding_lines", "store_orders", "store_order_items", "run_windows"):
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "run_windows" and windows_where is not None:
            df = df.where(windows_where)
        df.write.mode("overwrite").parquet(f"{target}/{name}.parquet")


def test_backfill_rows_equal_single_windows(spark, sf001):
    rows = backfill.reconcile_all_windows(spark, sf001).where("window_id IN (12, 135)").collect()
    for wid, (start, end) in {12: ("2021-03-01", "2021-03-07"), 135: ("2022-11-01", "2022-11-30")}.items():
        single = reconcile.open_cancelled_lines(spark, sf001, start, end).collect()
        mine = [tuple(r)[1:] for r in rows if r.window_id == wid]
        assert Counter(mine) == Counter(map(tuple, single))


def test_backfill_names_windows_without_valid_dates(spark, sf001, tmp_path, caplog):
    _copy_tables(spark, sf001, str(tmp_path / "data"), "end_date is null or start_date like '%02-29'")
    assert backfill.publish_backfill(spark, str(tmp_path / "data"), str(tmp_path / "out")) == []
    skipped = spark.read.parquet(str(tmp_path / "data" / "run_windows.parquet")).count()
    assert skipped and len([r for r in caplog.records if "not valid dates" in r.message]) == skipped
