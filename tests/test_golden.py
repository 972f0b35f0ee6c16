"""A hand-made week of orders whose published file is known exactly.

All order numbers, names and SKUs below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

import pytest
from tallyline.plans.reconcile import open_cancelled_rows

START, END = dt.date(2021, 3, 1), dt.date(2021, 3, 7)

WAREHOUSE = [
    ("1001", "'01/03/2021 00:00:00'", "Mug", "A1"),
    ("1001", "'02/03/2021 09:30:00'", 'Vase, "tall"', "B2"),
    ("1001", "'28/02/2021 23:59:59'", "Mug", "A1"),
    ("1002", "'03/03/2021 12:00:00'", "Lamp", "C3"),
    ("1002", "'03/03/2021 12:00:00'", "Lamp", "C3"),
    ("1003", "'07/03/2021 00:00:00'", "Rug", "D4"),
    ("1003", "'07/03/2021 00:00:01'", "Tray", "E5"),
    ("1004", "'04/03/2021 08:00:00'", "Mug", "A1"),
    ("1005", "'04/03/2021 08:00:00'", "Mug", "A1"),
    ("1006", "'05/03/2021 08:00:00'", "Mug", "a1"),
    ("1007", "'05/03/2021 08:00:00'", "Mug", "A1"),
]
ORDERS = [
    (1, "1001", 1, "canceled", dt.datetime(2021, 3, 1, 0, 0, 0)),
    (2, "1002", 1, "closed", dt.datetime(2021, 3, 2, 10, 0, 0)),
    (3, "1003", 1, "closed", dt.datetime(2021, 3, 7, 23, 59, 59)),
    (4, "1004", 1, "processing", dt.datetime(2021, 3, 3, 10, 0, 0)),
    (5, "1005", 1, "canceled", dt.datetime(2021, 2, 28, 23, 59, 59)),
    (6, "1006", 1, "closed", dt.datetime(2021, 3, 4, 10, 0, 0)),
]
ITEMS = [
    (1, 1, "A1", "1.0000"), (2, 1, "B2", "2.7500"), (3, 2, "C3", "1.0000"), (4, 2, "C3", "3.0000"),
    (5, 3, "D4", "1.0000"), (6, 3, "E5", "1.0000"), (7, 4, "A1", "1.0000"), (8, 5, "A1", "1.0000"),
    (9, 6, "A1", "1.0000"),
]
EXPECTED = "".join(line + "\n" for line in [
    "row_index,order_id,requested_ts,item_name,sku,requested_date,qty_refunded",
    "0,1001,2021-03-01 00:00:00,Mug,A1,2021-03-01,1",
    '1,1001,2021-03-02 09:30:00,"Vase, ""tall""",B2,2021-03-02,2',
    "2,1002,2021-03-03 12:00:00,Lamp,C3,2021-03-03,1",
    "3,1002,2021-03-03 12:00:00,Lamp,C3,2021-03-03,1",
    "4,1002,2021-03-03 12:00:00,Lamp,C3,2021-03-03,3",
    "5,1002,2021-03-03 12:00:00,Lamp,C3,2021-03-03,3",
    "6,1003,2021-03-07 00:00:00,Rug,D4,2021-03-07,1",
])
HEADER = EXPECTED.splitlines()[0] + "\n"


def frames(spark, warehouse=WAREHOUSE, orders=ORDERS, items=ITEMS):
    lines = spark.createDataFrame(warehouse, "sales_order_no string, requested_delivery_date string, "
                                             "item_name string, item_code string")
    o = spark.createDataFrame(orders, "entity_id bigint, increment_id string, store_id smallint, "
                                      "status string, created_at timestamp_ntz")
    i = spark.createDataFrame([(a, b, c, Decimal(d) if d is not None else None) for a, b, c, d in items],
                              "item_id bigint, order_id bigint, sku string, qty_ordered decimal(12,4)")
    return lines, o, i


def test_whole_end_day_option(spark):
    lines, o, i = frames(spark)
    rows = open_cancelled_rows(lines, o, i, START, END, whole_end_day=True)
    assert rows.count() == 8
