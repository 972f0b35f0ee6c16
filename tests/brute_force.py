"""Brute-force, single-process readings of landed report pages.

Used only by the tests as an independent statement of what the Spark jobs
must return: Python's ``csv`` module parses each page, plain dictionaries do
the rest.
"""

from __future__ import annotations

import csv
import io
import re
from collections import Counter, defaultdict
from datetime import datetime

OUTSTANDING_HEADERS = {
    "Sales order no.,Requested delivery date,Item_Name,Item code",
    "Sales order no.,Requested delivery date,Item Name,Item code",
}
DESPATCHED_HEADER = "Sales order no.,Despatch date,Item code,Qty despatched"
_TS = re.compile(r"'(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})'")

COLUMNS = ("fetch_id", "report_name", "page_num", "page_size", "window_start", "window_end",
           "fetched_at", "payload")


def parse_ts(text):
    m = _TS.fullmatch(text) if isinstance(text, str) else None
    if not m:
        return None
    d, mo, y, h, mi, s = map(int, m.groups())
    try:
        return datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def first_line(payload):
    line = payload.split("\n", 1)[0]
    return line[:-1] if line.endswith("\r") else line


def records(payload):
    """Raw fields of every record after the header (empty field -> None)."""
    rows = list(csv.reader(io.StringIO(payload, newline="")))
    return [[f if f != "" else None for f in r] for r in rows[1:]]


def raw_records(payload):
    """Raw text of every record after the header, without its line end.

    A field that starts with a quote runs to the closing quote (doubled
    quotes inside); any other field runs to the next comma or line end.
    """
    out, i, n = [], 0, len(payload)
    while i < n:
        if payload[i] in "\r\n":
            i += 1
            continue
        start = i
        while True:
            if i < n and payload[i] == '"':
                i += 1
                while i < n:
                    if payload[i] == '"':
                        if payload[i + 1:i + 2] == '"':
                            i += 2
                            continue
                        i += 1
                        break
                    i += 1
            while i < n and payload[i] not in ",\r\n":
                i += 1
            if i < n and payload[i] == ",":
                i += 1
                continue
            break
        out.append(payload[start:i])
    return out[1:]


def distinct_latest(rows):
    """Identical rows once; per (fetch_id, page_num) only the latest fetched_at."""
    uniq = set(rows)
    latest = {}
    for r in uniq:
        k = (r[0], r[2])
        latest[k] = max(latest.get(k, r[6]), r[6])
    return [r for r in uniq if r[6] == latest[(r[0], r[2])]]


def accepted(rows, report="Outstanding sales orders", headers=OUTSTANDING_HEADERS):
    return [r for r in rows if r[1] == report and r[7] is not None and first_line(r[7]) in headers]


def payload_rows(rows):
    out = Counter()
    for r in accepted(distinct_latest(rows)):
        for no, rec in enumerate(records(r[7]), start=1):
            if len(rec) == 4:
                out[(r[0], r[2], no, *rec)] += 1
    return out


def page_check(rows):
    by_page = defaultdict(list)
    for r in rows:
        by_page[(r[0], r[2])].append(r)
    out = Counter()
    for (fid, pno), rs in by_page.items():
        payload = rs[0][7]
        if len(set(rs)) > 1:
            verdict = "conflict"
        elif payload is None:
            verdict = "null"
        elif first_line(payload) not in OUTSTANDING_HEADERS | {DESPATCHED_HEADER}:
            verdict = "foreign"
        elif not records(payload):
            verdict = "header_only"
        else:
            verdict = "ok"
        n = len(records(payload)) if verdict == "ok" else 0
        out[(fid, pno, rs[0][1], verdict, n, len(rs))] += 1
    return out


def latest_fetch_ids(rows, report):
    fetch_time = {}
    for r in rows:
        if r[1] == report:
            key = (r[4], r[5])
            cur = fetch_time.get(r[0])
            fetch_time[r[0]] = (key, max(cur[1], r[6]) if cur else r[6])
    best = {}
    for fid, (key, t) in fetch_time.items():
        if key not in best or (t, fid) > best[key]:
            best[key] = (t, fid)
    return {fid for _, fid in best.values()}
