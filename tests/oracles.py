"""Compare a Spark job with the SQL stated beside it, run on DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

PLANS = Path(__file__).resolve().parent.parent / "tallyline" / "plans"
TABLES = ("store_orders", "store_order_items", "outstanding_lines", "report_payloads", "run_windows",
          "store_item_prices", "published_lines", "manual_refunds", "events")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duckdb_connection(data_dir: str, tables=TABLES):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def sql_rows(data_dir: str, name: str, con=None):
    con = con or duckdb_connection(data_dir)
    cur = con.execute((PLANS / f"{name}.sql").read_text())
    return [d[0] for d in cur.description], cur.fetchall()


def assert_matches_sql(df, data_dir: str, name: str, con=None) -> int:
    cols, expected = sql_rows(data_dir, name, con)
    assert df.columns == cols
    got = df.collect()
    a, b = as_multiset(got), as_multiset(expected)
    if a != b:
        raise AssertionError(
            f"{name}: {len(got)} rows vs {len(expected)} expected; "
            f"extra {list((a - b).items())[:3]}; missing {list((b - a).items())[:3]}")
    return len(got)
