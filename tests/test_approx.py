"""Approximate backlog jobs stay within their stated error bounds."""

from __future__ import annotations

from collections import Counter

import duckdb

from brute_force import parse_ts
from tallyline.plans import backlog


def _lines(data_dir):
    return duckdb.connect().execute(
        f"SELECT sales_order_no, requested_delivery_date, item_code "
        f"FROM read_parquet('{data_dir}/outstanding_lines.parquet')").fetchall()


def test_distinct_orders_by_day(spark, sf01):
    exact_lines, exact_orders = Counter(), {}
    for order, text, _sku in _lines(sf01):
        ts = parse_ts(text)
        if ts is None:
            continue
        exact_lines[ts.date()] += 1
        if order is not None:
            exact_orders.setdefault(ts.date(), set()).add(order)
    got = backlog.approx_distinct_orders_by_day(spark, sf01).collect()
    assert {r.requested_date: r.lines for r in got} == dict(exact_lines)
    for r in got:
        exact = len(exact_orders.get(r.requested_date, ()))
        assert abs(r.orders_est - exact) <= max(1, 0.05 * exact)


def test_heavy_hitter_skus(spark, sf01):
    counts = Counter(sku for _o, _t, sku in _lines(sf01) if sku is not None)
    n = sum(counts.values())
    got = {r.sku: r.lines_est for r in backlog.approx_top_skus_outstanding(spark, sf01).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[s] >= 0.005 * n for s in got)
    assert all(abs(got[s] - counts[s]) <= 0.0025 * n for s in got)


def test_quantity_quantiles(spark, sf01):
    values = sorted(float(q) for (q,) in duckdb.connect().execute(
        f"SELECT qty_ordered FROM read_parquet('{sf01}/store_order_items.parquet') "
        "WHERE qty_ordered IS NOT NULL").fetchall())
    n = len(values)
    got = {r.p: r.qty for r in backlog.approx_qty_quantiles(spark, sf01).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for p, q in got.items():
        assert sum(v <= q for v in values) >= (p - 0.001) * n
        assert sum(v >= q for v in values) >= (1 - p - 0.001) * n


def test_orders_of_windows_from_daily_sketches(spark, sf01):
    con = duckdb.connect()
    held, cancelled = {}, {}
    for order, text, _sku in _lines(sf01):
        if order is not None and parse_ts(text) is not None:
            held.setdefault(parse_ts(text).date(), set()).add(order)
    for order, created in con.execute(f"SELECT increment_id, created_at FROM read_parquet('{sf01}/store_orders.parquet') "
                                      "WHERE status IN ('canceled', 'closed') AND increment_id IS NOT NULL").fetchall():
        cancelled.setdefault(created.date(), set()).add(order)

    def exact(days, start, end):
        return set().union(*(orders for day, orders in days.items() if start <= day <= end))

    got = backlog.window_order_estimates(spark, sf01).collect()
    for r in got:
        a, b = (exact(days, r["start_date"], r["end_date"]) for days in (held, cancelled))
        assert abs(r["held_orders"] - len(a)) <= max(1, 0.05 * len(a))
        assert abs(r["cancelled_orders"] - len(b)) <= max(1, 0.05 * len(b))
        assert abs(r["both_orders"] - len(a & b)) <= max(1, 0.05 * len(a | b))
    assert len(got) > 100 and any(r["both_orders"] for r in got)
