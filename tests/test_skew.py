"""A hot key holding most of the rows goes through the reconciliation, its
numbering and roll-ups with exact results.

All orders, SKUs and names are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from tallyline.operators.ordinal import row_ordinal
from tallyline.plans.reconcile import RECONCILE_ORDER, open_cancelled_rows

START, END = dt.date(2022, 11, 1), dt.date(2022, 11, 30)


def test_hot_key_is_exact(spark):
    hot = [("9001", "'05/11/2022 10:00:00'", "Hot mug", "HOT-1")] * 900
    cold = [(f"{9100 + i}", f"'{1 + i % 28}/11/2022 0{i % 10}:00:00'", f"Item {i}", f"SKU-{i % 7}")
            for i in range(300)]
    lines = spark.createDataFrame(hot + cold, "sales_order_no string, requested_delivery_date string, "
                                              "item_name string, item_code string")
    orders = [(1, "9001", 1, "canceled", dt.datetime(2022, 11, 2, 9))] + [
        (10 + i, f"{9100 + i}", 1, "closed" if i % 2 else "complete", dt.datetime(2022, 11, 3))
        for i in range(300)]
    items = [(1, 1, "HOT-1", Decimal("1.5")), (2, 1, "HOT-1", Decimal("2"))] + [
        (10 + i, 10 + i, f"SKU-{i % 7}", Decimal("1")) for i in range(300)]
    o = spark.createDataFrame(orders, "entity_id bigint, increment_id string, store_id smallint, "
                                      "status string, created_at timestamp_ntz")
    i = spark.createDataFrame(items, "item_id bigint, order_id bigint, sku string, qty_ordered decimal(12,4)")
    rows = open_cancelled_rows(lines, o, i, START, END)
    numbered = row_ordinal(rows, list(RECONCILE_ORDER), chunk_rows=64, num_ranges=8).collect()

    expected = Counter()
    for (no, _text, name, sku) in hot + cold:
        for (_iid, oid, isku, qty) in items:
            order = next(x for x in orders if x[0] == oid)
            if order[1] == no and isku == sku and order[3] in ("canceled", "closed"):
                expected[(no, sku, int(qty))] += 1
    assert Counter((r.order_id, r.sku, r.qty_refunded) for r in numbered) == expected
    assert sorted(r.row_index for r in numbered) == list(range(sum(expected.values())))
    assert sum(expected.values()) >= 1800

    per_sku = rows.groupBy("sku").agg(F.count(F.lit(1)).alias("n")).collect()
    assert {r.sku: r.n for r in per_sku}["HOT-1"] == 1800
