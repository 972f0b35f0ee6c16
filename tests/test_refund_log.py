"""Order numbers one typing slip apart, and refunds settled by them.

All order numbers and refunds here are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import product

from tallyline.plans import refund_log


def _one_slip(a: str, b: str) -> bool:
    shorter = {b[:i] + b[i + 1:] for i in range(len(b))}
    longer = {a[:i] + a[i + 1:] for i in range(len(a))}
    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    swapped = any(a[:i] + a[i + 1] + a[i] + a[i + 2:] == b for i in range(len(a) - 1))
    return a != b and (a in shorter or b in longer or replaced or swapped)


def test_slips_equal_a_plain_comparison(spark):
    typed = ["12", "012", "0012", "21", " 120", "0", "", "1", "3012", "0102"]
    stored = ["".join(d) for n in range(4) for d in product("012", repeat=n)] + ["0012 ", None]
    got = refund_log.numbers_one_slip_apart(
        spark.createDataFrame([(v,) for v in typed * 2], "order_no string"),
        spark.createDataFrame([(v,) for v in stored * 2], "increment_id string")).collect()
    expected = {(a, b) for a in typed for b in stored if b is not None and (
        _one_slip(a.strip(), b.strip()) or _one_slip(a.strip().lstrip("0"), b.strip().lstrip("0")))}
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_a_number_is_spread_over_its_forms_once(spark):
    numbers = spark.createDataFrame([("1234",)] * 50 + [("012",)], "increment_id string")
    # 1234 has one spelling; 012 has two, of three and two characters.
    assert refund_log.number_forms(numbers, "other").count() == (1 + 4) + (1 + 3) + (1 + 2)


def test_mistyped_refund_counts_for_the_order_meant(spark, tmp_path):
    day = dt.datetime(2022, 11, 1)
    for name, schema, rows in (
            ("store_orders", "entity_id bigint, increment_id string, status string", [(1, "1001", "canceled"), (2, "1002", "canceled"), (3, "1777", "complete")]),
            ("store_order_items", "item_id bigint, order_id bigint, sku string, qty_ordered decimal(12,4)",
             [(n, 1, f"S{n}", Decimal(2)) for n in range(9)] + [(10, 2, "T", Decimal(1)), (11, 3, "T", Decimal(1))]),
            ("manual_refunds", "refund_id bigint, order_no string, sku string, units int, amount decimal(12,4), refunded_at timestamp_ntz",
             [(1, "1010", "s3", 2, Decimal(5), day), (2, "101", "S4", 1, Decimal(5), day), (3, "1777", "T", 1, Decimal(5), day)]),
            ("published_lines", "order_id string, sku string", [("1001", "S3"), ("1001", "S4")])):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    near = refund_log.mistyped_refunds(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, near)) == [(1, "1010", "1001", 1), (2, "101", "1001", 1)]
    settled = refund_log.refund_settlement(spark, str(tmp_path)).select("order_id", "sku", "state").collect()
    assert sorted(map(tuple, settled)) == [("1001", "S3", "settled"), ("1001", "S4", "short"), ("1777", "T", "unasked")]
