"""Jobs over landed report pages, against a brute-force reading with
Python's csv module (see brute_force)."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
from collections import Counter, defaultdict

import duckdb
import pytest

import brute_force as R
from oracles import as_multiset
from tallyline.sources.payloads import page_records, record_columns
from tallyline.plans import payloads as P
from tallyline.sources.payloads import csv_payload_rows as parse_pages

DATASETS = ["odd", "sf01"]


def landed(data_dir):
    con = duckdb.connect()
    return [tuple(r) for r in con.execute(
        "SELECT fetch_id, report_name, page_num, page_size, window_start, window_end, fetched_at, "
        f"payload FROM read_parquet('{data_dir}/report_payloads.parquet')").fetchall()]


@pytest.fixture(params=DATASETS)
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_csv_payload_rows(spark, data_dir):
    got = as_multiset(P.csv_payload_rows(spark, data_dir).collect())
    assert got == R.payload_rows(landed(data_dir))


def test_page_check(spark, data_dir):
    got = as_multiset(P.payload_page_check(spark, data_dir).collect())
    assert got == R.page_check(landed(data_dir))


def test_record_rejects(spark, data_dir):
    expected = Counter()
    for r in R.accepted(R.distinct_latest(landed(data_dir))):
        for no, (raw, fields) in enumerate(zip(R.raw_records(r[7]), R.records(r[7])), start=1):
            if len(fields) != 4:
                reason = "fields"
            elif R.parse_ts(fields[1]) is None:
                reason = "date"
            elif fields[0] is None or fields[0].strip(" ") == "":
                reason = "order"
            elif fields[3] is None or fields[3].strip(" ") == "":
                reason = "sku"
            else:
                continue
            expected[(r[0], r[2], no, reason, raw)] += 1
    got = as_multiset(P.payload_record_rejects(spark, data_dir).collect())
    assert got == expected


def test_fetch_summary(spark, data_dir):
    rows = landed(data_dir)
    checks = R.page_check(rows)
    ok_pages, records = defaultdict(int), defaultdict(int)
    for (fid, _pno, _name, verdict, n, _copies) in checks:
        if verdict == "ok":
            ok_pages[fid] += 1
            records[fid] += n
    first = {}
    pages = defaultdict(set)
    for r in rows:
        pages[r[0]].add(r[2])
        if r[0] not in first or r[6] < first[r[0]][3]:
            first[r[0]] = (r[1], r[4], r[5], r[6])
    expected = Counter()
    for fid, (name, ws, we, t) in first.items():
        later = any(v[:3] == (name, ws, we) and v[3] > t for f, v in first.items() if f != fid)
        expected[(fid, name, ws, we, t, len(pages[fid]), ok_pages[fid], records[fid], later)] += 1
    assert as_multiset(P.payload_fetch_summary(spark, data_dir).collect()) == expected


def _random_value(rnd):
    # Made-up field values covering the CSV quoting cases.
    pool = ["plain", "a,b", 'say "hi"', '12" frame', "two\nlines", "crlf\r\nline", " edge ", " ",
            "Crème brûlée", '"Blue" lamp', ",", '""', "x" * 300, None]
    return rnd.choice(pool)


def test_random_pages_round_trip(spark):
    """Pages written by Python's csv writer with either line end come back exactly."""
    rnd = random.Random(11)
    header = "Sales order no.,Requested delivery date,Item_Name,Item code"
    pages, expected = [], Counter()
    for fid in range(1, 41):
        sep = rnd.choice(["\n", "\r\n"])
        buf = io.StringIO()
        writer = csv.writer(buf, lineterminator=sep)
        body = [[_random_value(rnd) for _ in range(4)] for _ in range(rnd.randint(0, 30))]
        for rec in body:
            writer.writerow(["" if v is None else v for v in rec])
        text = header + sep + buf.getvalue()
        if rnd.random() < 0.3:
            text = text[: -len(sep)] if body else text
        pages.append((fid, "Outstanding sales orders", 1, 0, dt.date(2022, 1, 1), dt.date(2022, 1, 2),
                      dt.datetime(2022, 1, 3), text))
        for no, rec in enumerate(body, start=1):
            # A record of one empty field is written as "" and read as NULL.
            expected[(fid, 1, no, *[v if v not in ("", None) else None for v in rec])] += 1
    df = spark.createDataFrame(pages, "fetch_id bigint, report_name string, page_num int, page_size int, "
                                      "window_start date, window_end date, fetched_at timestamp_ntz, "
                                      "payload string")
    got = as_multiset(parse_pages(df).collect())
    assert got == Counter({k: v for k, v in expected.items()})


def test_export_page_mismatches(spark, data_dir):
    lo, hi = dt.datetime(2022, 11, 1), dt.datetime(2022, 11, 30)
    export = Counter()
    for (no, text, name, code) in duckdb.connect().execute(
            f"SELECT * FROM read_parquet('{data_dir}/outstanding_lines.parquet')").fetchall():
        ts = R.parse_ts(text)
        if ts is not None and lo <= ts <= hi:
            export[(no, ts, name, code)] += 1
    rows = R.distinct_latest(landed(data_dir))
    keep = R.latest_fetch_ids(rows, "Outstanding sales orders")
    pages = Counter()
    for r in R.accepted(rows):
        if r[0] in keep:
            for rec in R.records(r[7]):
                ts = R.parse_ts(rec[1]) if len(rec) == 4 else None
                if ts is not None and lo <= ts <= hi:
                    pages[(rec[0], ts, rec[2], rec[3])] += 1
    expected = Counter({(*k, export[k], pages[k]): 1 for k in set(export) | set(pages)
                        if export[k] != pages[k]})
    got = as_multiset(P.export_page_mismatches(spark, data_dir).collect())
    assert got == expected


def test_quarantined_pages(spark, data_dir):
    rows = landed(data_dir)
    heads = {}
    for r in rows:
        if r[7] is not None:
            line = R.first_line(r[7])
            key = (r[0], r[2])
            heads[key] = max(heads.get(key, line), line)
    expected = Counter()
    for (fid, pno, name, verdict, _n, copies) in R.page_check(rows):
        if verdict != "ok":
            expected[(fid, pno, name, verdict, copies, heads.get((fid, pno)))] += 1
    assert as_multiset(P.quarantined_pages(spark, data_dir).collect()) == expected


def test_fetch_gaps(spark, data_dir):
    rows = landed(data_dir)
    checks = {(fid, pno): (verdict, n) for (fid, pno, _name, verdict, n, _c) in R.page_check(rows)}
    fetches = defaultdict(list)
    for r in rows:
        fetches[r[0]].append(r)
    expected = Counter()
    for fid, rs in fetches.items():
        pages = {r[2] for r in rs}
        last = max(pages)
        size = min(r[3] for r in rs)
        verdict, n = checks[(fid, last)]
        last_records = n if verdict in ("ok", "header_only") else None
        short = (last == 1) if size == 0 else (last_records is not None and last_records < size)
        missing = last - len(pages)
        complete = missing == 0 and last_records is not None and short
        expected[(fid, min(r[1] for r in rs), size, len(pages), last, missing, last_records,
                  complete)] += 1
    assert as_multiset(P.payload_fetch_gaps(spark, data_dir).collect()) == expected


def test_long_fields_lone_returns_and_blank_lines(spark):
    """A page made up of fields that are valid but rare."""
    name = 'x"' * 50_000
    quoted = name.replace('"', '""')
    page = f'h\na,b,"{quoted}",d\n\ne\rf,g,,h\r\ni,j,"k\r\nl",m'
    df = spark.createDataFrame([(1, 1, page)], "fetch_id int, page_num int, payload string")
    rows = record_columns(page_records(df)).orderBy("record_no").collect()
    assert [tuple(r)[2:] for r in rows] == [
        (1, "a", "b", name, "d"), (3, "e\rf", "g", None, "h"), (4, "i", "j", "k\r\nl", "m")]
