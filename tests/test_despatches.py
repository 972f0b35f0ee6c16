"""Despatches of cancelled orders against plain Python over the same pages."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

import brute_force as R
from oracles import as_multiset, duckdb_connection
from tallyline.plans import despatches
from test_payloads import landed


@pytest.fixture(params=["odd", "sf01"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _records(data_dir):
    """(fetch_id, order, sku, instant, quantity) of every readable despatch record."""
    rows = R.distinct_latest(landed(data_dir))
    keep = R.latest_fetch_ids(rows, "Despatched sales orders")
    for r in R.accepted(rows, "Despatched sales orders", {R.DESPATCHED_HEADER}):
        for rec in R.records(r[7]) if r[0] in keep else ():
            if len(rec) == 4 and R.parse_ts(rec[1]) and (rec[3] or "").isdigit() and rec[3].isascii():
                yield r[0], rec[0], rec[2], R.parse_ts(rec[1]), int(rec[3])


def _items(data_dir):
    """Items of cancelled orders by (order, sku), in order of item_id."""
    found = defaultdict(list)
    for order, sku, item, units in duckdb_connection(data_dir).execute(
            "SELECT increment_id, sku, item_id, CAST(trunc(qty_ordered) AS BIGINT) FROM store_orders "
            "JOIN store_order_items ON order_id = entity_id WHERE status IN ('canceled', 'closed') ORDER BY item_id").fetchall():
        found[order, sku].append((item, units))
    return found


def test_last_notice_before_each_despatch(spark, data_dir):
    items, notices = _items(data_dir), defaultdict(list)
    for order, sku, at, window in duckdb_connection(data_dir).execute(
            "SELECT order_id, sku, requested_at, window_id FROM published_lines JOIN run_windows USING (window_id)").fetchall():
        notices[order, sku].append((at, window))
    expected = set()
    for _, order, sku, ts, _ in _records(data_dir):
        if (order, sku) in items and None not in (order, sku):
            at, window = max((n for n in notices[order, sku] if n[0] <= ts), default=(None, None))
            expected.add((order, sku, ts, window, at))
    got = despatches.despatched_after_notice(spark, data_dir).collect()
    assert as_multiset(got) == as_multiset(expected)
    assert any(r["notice_at"] for r in got)


def test_every_despatched_unit_is_matched_once(spark, data_dir):
    items, per_fetch = _items(data_dir), Counter(_records(data_dir))
    times = defaultdict(int)
    for (_, *record), n in per_fetch.items():
        times[tuple(record)] = max(times[tuple(record)], n)
    wanted = defaultdict(list)
    for (order, sku, ts, units), n in sorted(times.items(), key=lambda kv: kv[0][2]):
        if (order, sku) in items and None not in (order, sku):
            wanted[order, sku] += [ts] * units * n
    prices = dict(duckdb_connection(data_dir).execute("SELECT item_id, unit_price FROM store_item_prices").fetchall())
    expected = Counter()
    for pair, despatched in wanted.items():
        held = [item for item, units in items[pair] for _ in range(units or 0)]
        expected.update((*pair, ts, held[i] if i < len(held) else None) for i, ts in enumerate(despatched))
    got = despatches.goods_to_recover(spark, data_dir).collect()
    assert {tuple(r)[:4]: r["units"] for r in got} == expected and len(got) == len(expected)
    for r in got:
        price = prices.get(r["item_id"])
        assert r["amount"] == (None if price is None else Decimal(price) * r["units"])
