"""Types inferred from CSV files: every value decides, and none changes."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from oracles import as_multiset
from tallyline.plans import exports


def _fits(value: str) -> list[str]:
    number = re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?", value)
    found = ["BIGINT"] if number and "." not in value and abs(int(value)) < 1 << 63 else []
    found += ["DECIMAL"] if number and sum(map(str.isdigit, value)) <= 38 else []
    for kind, form, shape in (("DATE", "%Y-%m-%d", r"\d{4}-\d\d-\d\d"),
                              ("TIMESTAMP", "%Y-%m-%d %H:%M:%S", r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?")):
        try:
            if re.fullmatch(shape, value) and dt.datetime.strptime(value.split(".")[0], form):
                found.append(kind)
        except ValueError:
            pass
    return found


def test_types_of_exported_tables(spark, odd):
    got = {(r["table_name"], r["column_name"]): r["type"] for r in exports.csv_inferred_types(spark, odd).collect()}
    for name in exports.EXPORTED:
        table = spark.read.parquet(f"{odd}/{name}.parquet")
        for column in table.columns:
            values = [r[0] for r in table.select(table[column].cast("string")).distinct().collect() if r[0]]
            kinds = ["BIGINT", "DECIMAL", "DATE", "TIMESTAMP"]
            kinds = [k for k in kinds if values and all(k in _fits(v) for v in values)]
            assert got[name, column] == (kinds + ["STRING"])[0], (name, column)
    orders = spark.read.parquet(f"{odd}/store_orders.parquet")
    again = exports.exported_and_read(spark, odd, "store_orders").select(*[c for c in orders.columns])
    assert as_multiset(again.collect()) == as_multiset(orders.collect())
