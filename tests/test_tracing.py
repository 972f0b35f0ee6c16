"""Order tracing and the assembled backlog equal brute-force readings."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

import brute_force as bf
from oracles import as_multiset
from tallyline.plans import payloads, reconcile, refunds
from tallyline.sources import tables


def _rows(spark, data_dir, table, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{data_dir}/{table}.parquet").select(*columns).collect()]


def _latest(pages, report):
    fetches = bf.latest_fetch_ids(pages, report)
    return bf.distinct_latest([p for p in pages if p[0] in fetches])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backlog_holds_each_line_as_often_as_its_fullest_report(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    held = defaultdict(Counter)
    for page in bf.accepted(_latest(_rows(spark, data_dir, "report_payloads", *bf.COLUMNS),
                                    "Outstanding sales orders")):
        for fields in bf.records(page[7]):
            if len(fields) == 4:
                held[page[0]][tuple(f and f.replace("\r\n", "\n") for f in fields)] += 1
    expected = Counter()
    for counts in held.values():
        expected |= counts
    assert expected and as_multiset(payloads.backlog_from_reports(spark, data_dir).collect()) == expected


def test_reconciliation_reads_the_written_backlog(spark, sf001, tmp_path):
    payloads.backlog_from_reports(spark, sf001, str(tmp_path))
    for table in ("store_orders", "store_order_items"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{sf001}/{table}.parquet")
    held = {(r["sales_order_no"], r["item_code"]) for r in tables.outstanding_lines(spark, str(tmp_path)).collect()}
    paired = reconcile.open_cancelled_lines_all(spark, str(tmp_path)).collect()
    assert paired and {(r["order_id"], r["sku"]) for r in paired} <= held


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_trace_counts_every_pair_of_order_and_product(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    found = defaultdict(lambda: [0, 0, 0, False])
    orders = defaultdict(list)
    for entity_id, number, status in _rows(spark, data_dir, "store_orders", "entity_id", "increment_id", "status"):
        orders[entity_id].append((number, status))
    for entity_id, sku, quantity in _rows(spark, data_dir, "store_order_items", "order_id", "sku", "qty_ordered"):
        for number, status in orders[entity_id]:
            found[number, sku][0] += int(quantity or 0)
            found[number, sku][1] += int(quantity or 0) if status in ("canceled", "closed") else 0
    for pair in _rows(spark, data_dir, "outstanding_lines", "sales_order_no", "item_code"):
        found[pair][2] += 1
    report = "Despatched sales orders"
    pages = _latest(_rows(spark, data_dir, "report_payloads", *bf.COLUMNS), report)
    for page in bf.accepted(pages, report, {bf.DESPATCHED_HEADER}):
        for fields in bf.records(page[7]):
            if len(fields) == 4 and bf.parse_ts(fields[1]) and (fields[3] or "").isdecimal():
                found[fields[0], fields[2]][3] = True
    expected = Counter((*pair, *values) for pair, values in found.items() if None not in pair)
    assert as_multiset(refunds.trace_order_lines(spark, data_dir).collect()) == expected
