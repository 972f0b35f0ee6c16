"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
from decimal import Decimal

import pytest

from brute_force import parse_ts
from tallyline.functions.csvtext import quote_field
from tallyline.functions.dates import parse_iso_date_text, parse_report_ts, parse_window
from tallyline.functions.keys import normal_order_number, normal_sku, status_in
from tallyline.functions.quantities import is_fractional, truncate_quantity


def _one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_contract_examples(spark):
    rows = _one_column(spark, ["'05/03/2021 08:00:00'", "'5/3/2021 8:00:00'", "05/03/2021 08:00:00",
                               "2021-03-05T08:00:00", "'31/02/2021 10:00:00'", None]) \
        .select(parse_report_ts("v").alias("t")).collect()
    assert [r.t for r in rows] == [dt.datetime(2021, 3, 5, 8), dt.datetime(2021, 3, 5, 8),
                                   None, None, None, None]


def _near_miss_texts(n: int, seed: int = 7) -> list[str]:
    """Random texts close to the report format: valid ones, impossible dates,
    wrong digit counts, missing quotes, stray spaces and junk."""
    rnd = random.Random(seed)

    def num(lo, hi, pad):
        v = rnd.randint(lo, hi)
        return f"{v:0{pad}d}" if rnd.random() < 0.5 else str(v)

    out = []
    for _ in range(n):
        parts = [num(0, 32, 2), num(0, 13, 2), num(0, 10000, 4) if rnd.random() < 0.1
                 else str(rnd.randint(1990, 2030)), num(0, 25, 2), num(0, 61, 2), num(0, 61, 2)]
        seps = ["/", "/", " ", ":", ":"]
        if rnd.random() < 0.05:
            seps[rnd.randrange(5)] = rnd.choice(["-", "  ", "", "T"])
        body = parts[0]
        for s, p in zip(seps, parts[1:]):
            body += s + p
        q1 = "'" if rnd.random() < 0.95 else ""
        q2 = "'" if rnd.random() < 0.95 else ""
        text = q1 + body + q2
        if rnd.random() < 0.03:
            text = " " + text
        if rnd.random() < 0.03:
            text += rnd.choice([" ", "#", "Z", "x"])
        out.append(text)
    return out


def test_parse_matches_python_reader(spark):
    texts = _near_miss_texts(3000)
    got = _one_column(spark, texts).select("v", parse_report_ts("v").alias("t")).collect()
    mismatches = [(r.v, r.t, parse_ts(r.v)) for r in got if r.t != parse_ts(r.v)]
    assert not mismatches, mismatches[:5]
    assert sum(parse_ts(t) is not None for t in texts) > 1000


@pytest.mark.parametrize("zone", ["UTC", "Europe/London", "America/New_York", "Asia/Kolkata"])
def test_parse_ignores_session_zone(spark, zone):
    # 01:30 on the day the clocks go forward in London, 02:30 in New York.
    texts = ["'28/03/2021 01:30:00'", "'14/03/2021 02:30:00'"]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = [r.t for r in _one_column(spark, texts).select(parse_report_ts("v").alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [dt.datetime(2021, 3, 28, 1, 30), dt.datetime(2021, 3, 14, 2, 30)]


def test_iso_date_text(spark):
    values = ["2021-01-04", "2021-02-29", "2024-02-29", " 2022-10-03", "2022-10-09 ", "01/03/2022",
              "2022-1-03", "0000-01-01", None]
    got = [r.d for r in _one_column(spark, values).select(parse_iso_date_text("v").alias("d")).collect()]
    assert got == [dt.date(2021, 1, 4), None, dt.date(2024, 2, 29), None, None, None, None, None, None]


def test_window_arguments_are_checked():
    assert parse_window("2022-11-01", "2022-11-30") == (dt.date(2022, 11, 1), dt.date(2022, 11, 30))
    assert parse_window(dt.date(2022, 12, 1), "2022-11-30")[0] == dt.date(2022, 12, 1)
    for bad in ["2021-02-29", " 2022-10-03", "01/03/2022", "2022-1-3", "", None, 20221101]:
        with pytest.raises(ValueError):
            parse_window(bad, "2022-11-30")


def test_truncation_toward_zero(spark):
    values = [Decimal("2.7500"), Decimal("-1.5000"), Decimal("3.0000"), Decimal("0.2500"), None]
    got = _one_column(spark, values, "decimal(12,4)").select(
        truncate_quantity("v").alias("q"), is_fractional("v").alias("f")).collect()
    assert [r.q for r in got] == [2, -1, 3, 0, None]
    assert [r.f for r in got] == [True, True, False, True, False]


def test_status_tests(spark):
    values = ["canceled", "closed", "Canceled", "canceled ", "CLOSED", " closed", None, "complete"]
    got = _one_column(spark, values).select(status_in("v").alias("exact"),
                                            status_in("v", forgiving=True).alias("loose")).collect()
    assert [bool(r.exact) for r in got] == [True, True, False, False, False, False, False, False]
    assert [bool(r.loose) for r in got] == [True, True, True, True, True, False, False, False]


def test_normal_forms(spark):
    df = spark.createDataFrame([(" 00100013393 ", " gf-22660-iv "), ("100013393", "GF-22660-IV")],
                               "o string, s string")
    got = df.select(normal_order_number("o").alias("o"), normal_sku("s").alias("s")).collect()
    assert got[0] == got[1]


def _python_quoted(value: str) -> str:
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\n", quoting=csv.QUOTE_MINIMAL).writerow([value])
    text = buf.getvalue()[:-1]
    # Python's writer also quotes a lone carriage return, as does the rule here.
    return text


def test_quote_field_matches_csv_rules(spark):
    values = ["plain", "a,b", 'say "hi"', '12" frame', "two\nlines", "cr\rhere", "crlf\r\nx",
              " edge ", " ", "Crème", '"Blue"']
    got = [r.q for r in _one_column(spark, values + [None]).select(quote_field("v").alias("q")).collect()]
    assert got[:-1] == [_python_quoted(v) for v in values]
    assert got[-1] == ""


@pytest.mark.parametrize("start,end", [
    (dt.date(2021, 12, 20), dt.date(2022, 1, 10)),
    (dt.date(2022, 11, 1), dt.date(2022, 11, 30)),
    (dt.date(2021, 1, 1), dt.date(2024, 6, 30)),
    (dt.date(2022, 3, 5), dt.date(2022, 3, 1)),
])
def test_month_prefilter_never_drops_window_rows(spark, start, end):
    from tallyline.operators.filters import report_text_months, timestamp_window

    texts = _near_miss_texts(3000, seed=23)
    rnd = random.Random(5)
    texts += [f"'{d}/{m}/{y} {rnd.randint(0, 23)}:00:00'" for d in (1, 9, 28) for m in range(1, 13)
              for y in (2021, 2022)]
    df = _one_column(spark, texts).select("v", parse_report_ts("v").alias("t"))
    for whole in (False, True):
        lost = df.where(timestamp_window("t", start, end, whole)
                        & ~report_text_months("v", start, end)).count()
        assert lost == 0
