"""Jobs over landed report responses (one row per page of CSV text).

They validate pages before reading them, turn accepted pages into warehouse
lines, and run the reconciliation from those lines as the daily job does
when it asks the report service directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.csvtext import first_line, unquote_field
from tallyline.functions.dates import parse_report_ts, parse_window
from tallyline.functions.keys import is_blank
from tallyline.operators.filters import report_text_months, timestamp_window
from tallyline.operators.joins import reconcile_join
from tallyline.plans import DEFAULT_END, DEFAULT_START
from tallyline.plans.reconcile import number_rows, open_cancelled_rows
from tallyline.plans.store import store_lines
from tallyline.plans.warehouse import due_lines
from tallyline.session import scratch_path
from tallyline.sources import tables
from tallyline.sources.payloads import (
    DESPATCHED_FIELDS, DESPATCHED_HEADER, DESPATCHED_REPORT, OUTSTANDING_FIELDS,
    OUTSTANDING_REPORT, PAGE_KEY, accepted_pages, csv_payload_rows as payload_rows,
    distinct_pages, latest_fetches, page_records, page_verdicts, record_columns,
)


def csv_payload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every accepted outstanding-report page, one row each."""
    return payload_rows(tables.report_payloads(spark, data_dir))


def payload_page_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict, record count and landing count of every landed page."""
    return page_verdicts(tables.report_payloads(spark, data_dir))


def payload_fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per report request: window, pages, usable pages and records,
    and whether a later request for the same report and window replaced it."""
    payloads = tables.report_payloads(spark, data_dir)
    fetches = payloads.groupBy("fetch_id").agg(
        F.min("report_name").alias("report_name"),
        F.min("window_start").alias("window_start"),
        F.min("window_end").alias("window_end"),
        F.min("fetched_at").alias("fetched_at"),
        F.count_distinct("page_num").cast("int").alias("pages"))
    ok = F.col("verdict") == "ok"
    usable = page_verdicts(payloads).groupBy("fetch_id").agg(
        F.sum(ok.cast("int")).cast("int").alias("ok_pages"),
        F.sum(F.when(ok, F.col("records")).otherwise(0)).cast("bigint").alias("records"))
    same_request = Window.partitionBy("report_name", "window_start", "window_end")
    return (fetches.join(usable, "fetch_id")
            .withColumn("superseded", F.col("fetched_at") < F.max("fetched_at").over(same_request))
            .select("fetch_id", "report_name", "window_start", "window_end", "fetched_at",
                    "pages", "ok_pages", "records", "superseded"))


def _field(i: int) -> F.Column:
    return unquote_field(F.get("fields", i))


def payload_record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of accepted outstanding pages that cannot be reconciled, with
    the first failing check: ``fields``, ``date``, ``order`` or ``sku``."""
    pages = accepted_pages(distinct_pages(tables.report_payloads(spark, data_dir)))
    records = page_records(pages)
    four = F.size("fields") == len(OUTSTANDING_FIELDS)
    reason = (F.when(~four, "fields")
              .when(parse_report_ts(_field(1)).isNull(), "date")
              .when(is_blank(_field(0)), "order")
              .when(is_blank(_field(3)), "sku"))
    return (records.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*PAGE_KEY, "record_no", "reason", "record"))


def lines_from_payloads(payloads: DataFrame, start=None, end=None) -> DataFrame:
    """Warehouse lines of the latest fetch of each outstanding-report window,
    shaped like the flat export.

    Given a window, records whose raw text cannot hold a date of its months
    are dropped before their fields are split (a date's ``/m/yyyy `` text is
    never broken by CSV quoting), so only candidate records are parsed.
    """
    report = latest_fetches(payloads.where(F.col("report_name") == OUTSTANDING_REPORT))
    pages = accepted_pages(distinct_pages(report))
    records = page_records(pages)
    if start is not None:
        records = records.where(report_text_months("record", start, end))
    return record_columns(records).select(*OUTSTANDING_FIELDS)


def open_cancelled_lines_from_payloads(spark: SparkSession, data_dir: str,
                                       start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """The reconciliation with warehouse lines parsed from landed report pages."""
    start, end = parse_window(start_date, end_date)
    lines = lines_from_payloads(tables.report_payloads(spark, data_dir), start, end)
    rows = open_cancelled_rows(lines, tables.store_orders(spark, data_dir),
                               tables.store_order_items(spark, data_dir), start, end)
    return number_rows(rows)


def despatch_records(payloads: DataFrame) -> DataFrame:
    """Records of the latest despatch fetch of each window, still quoted."""
    report = latest_fetches(payloads.where(F.col("report_name") == DESPATCHED_REPORT))
    return page_records(accepted_pages(distinct_pages(report), DESPATCHED_REPORT, (DESPATCHED_HEADER,)))


def despatched_lines(payloads: DataFrame, start=None, end=None) -> DataFrame:
    """Despatched lines of the latest despatch fetch of each window, with a
    valid despatch instant in ``[start 00:00:00, end 00:00:00]`` (any without
    ``start``) and a quantity of decimal digits: fetch_id, order_id, sku,
    despatched_ts, qty_despatched."""
    records = despatch_records(payloads)
    if start is not None:
        records = records.where(report_text_months("record", start, end))
    due = (F.col("despatched_ts").isNotNull() if start is None
           else timestamp_window("despatched_ts", start, end))
    return (record_columns(records, DESPATCHED_FIELDS)
            .select("fetch_id", F.col("sales_order_no").alias("order_id"), F.col("item_code").alias("sku"),
                    parse_report_ts("despatch_date").alias("despatched_ts"), "qty_despatched")
            .where(due & F.col("qty_despatched").rlike(r"^[0-9]+\z"))
            .withColumn("qty_despatched", F.col("qty_despatched").try_cast("bigint")))


def despatched_lines_window(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                            end_date=DEFAULT_END) -> DataFrame:
    """Every despatched line of the window from the latest despatch fetches,
    parsed and typed: the despatch counterpart of the outstanding export."""
    start, end = parse_window(start_date, end_date)
    return despatched_lines(tables.report_payloads(spark, data_dir), start, end).drop("fetch_id")


def despatched_cancelled_lines(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                               end_date=DEFAULT_END) -> DataFrame:
    """Lines already despatched in the window for cancelled or closed orders:
    goods to recover."""
    start, end = parse_window(start_date, end_date)
    despatched = despatched_lines(tables.report_payloads(spark, data_dir), start, end)
    store = store_lines(tables.store_orders(spark, data_dir),
                        tables.store_order_items(spark, data_dir), start, end)
    return (reconcile_join(despatched, store.select("order_id", "sku", "qty_refunded"),
                           ("order_id", "sku"))
            .select("order_id", "sku", "despatched_ts", "qty_despatched", "qty_refunded"))


def export_page_mismatches(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                           end_date=DEFAULT_END) -> DataFrame:
    """Lines due in the window that the flat export and the landed report
    pages (latest fetch of each window) hold a different number of times:
    where the warehouse's two feeds disagree.

    Both sides are counted per line before a full outer join on all four
    columns (NULL equal to NULL); lines missing on one side count 0 there.
    """
    start, end = parse_window(start_date, end_date)
    cols = ["sales_order_no", "requested_ts", "item_name", "item_code"]
    export = (due_lines(tables.outstanding_lines(spark, data_dir), start, end)
              .groupBy(*cols).agg(F.count(F.lit(1)).alias("export_lines")))
    pages = (due_lines(lines_from_payloads(tables.report_payloads(spark, data_dir), start, end),
                       start, end)
             .groupBy(*cols).agg(F.count(F.lit(1)).alias("page_lines")))
    e, p = export.alias("e"), pages.alias("p")
    cond = None
    for c in cols:
        term = F.col(f"e.{c}").eqNullSafe(F.col(f"p.{c}"))
        cond = term if cond is None else cond & term
    both = e.join(p, cond, "full")
    counts = [F.coalesce(F.col("e.export_lines"), F.lit(0)).alias("export_lines"),
              F.coalesce(F.col("p.page_lines"), F.lit(0)).alias("page_lines")]
    keys = [F.when(F.col("e.export_lines").isNotNull(), F.col(f"e.{c}"))
            .otherwise(F.col(f"p.{c}")).alias(c) for c in cols]
    return both.select(*keys, *counts).where(F.col("export_lines") != F.col("page_lines"))


def quarantined_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pages set aside instead of read, with why and what they start
    with (the error text, HTML or foreign header an operator needs to see).
    Pages that are only empty after their header are reported too."""
    payloads = tables.report_payloads(spark, data_dir)
    verdicts = page_verdicts(payloads).where(F.col("verdict") != "ok")
    heads = payloads.groupBy(*PAGE_KEY).agg(F.max(first_line("payload")).alias("first_line"))
    return verdicts.join(heads, list(PAGE_KEY)).select(
        *PAGE_KEY, "report_name", "verdict", "copies", "first_line")


def payload_fetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of every landed report request, as a client paging
    through the report would see it: pages must run from 1 without gaps, and
    a paged request is only known to be complete when its last page is short
    (fewer records than the page size).

    Columns: fetch_id, report_name, page_size, pages (distinct pages landed),
    last_page, missing_pages (gaps below last_page), last_page_records (NULL
    when the last page is not usable CSV), complete.
    """
    payloads = tables.report_payloads(spark, data_dir)
    verdicts = page_verdicts(payloads)
    per_fetch = payloads.groupBy("fetch_id").agg(
        F.min("report_name").alias("report_name"),
        F.min("page_size").alias("page_size"),
        F.count_distinct("page_num").cast("int").alias("pages"),
        F.max("page_num").alias("last_page"))
    last = verdicts.select(
        "fetch_id", F.col("page_num").alias("last_page"),
        F.when(F.col("verdict").isin("ok", "header_only"), F.col("records"))
        .cast("bigint").alias("last_page_records"))
    joined = per_fetch.join(last, ["fetch_id", "last_page"], "left")
    missing = (F.col("last_page") - F.col("pages")).cast("int")
    short = F.when(F.col("page_size") == 0, F.col("last_page") == 1).otherwise(
        F.col("last_page_records") < F.col("page_size"))
    return joined.select(
        "fetch_id", "report_name", "page_size", "pages", "last_page",
        missing.alias("missing_pages"), "last_page_records",
        F.coalesce((missing == 0) & F.col("last_page_records").isNotNull() & short,
                   F.lit(False)).alias("complete"))


def current_backlog(payloads: DataFrame) -> DataFrame:
    """One current backlog from the latest fetch of every report window, with the
    columns of the flat export.

    Neighbouring windows share a moment and so can hold the same line; each
    distinct line appears as often as in the one fetch that holds it most often.
    A line break inside a field counts and comes out as ``\\n``.
    """
    report = latest_fetches(payloads.where(F.col("report_name") == OUTSTANDING_REPORT))
    lines = record_columns(page_records(accepted_pages(distinct_pages(report))))
    lines = lines.select("fetch_id", *[F.replace(F.col(c), F.lit("\r\n"), F.lit("\n")).alias(c)
                                       for c in OUTSTANDING_FIELDS])
    held = lines.groupBy("fetch_id", *OUTSTANDING_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    most = held.groupBy(*OUTSTANDING_FIELDS).agg(F.max("n").alias("n"))
    return most.select(*OUTSTANDING_FIELDS, F.explode(F.sequence(F.lit(1), F.col("n"))).alias("_copy")).drop("_copy")


def backlog_from_reports(spark: SparkSession, data_dir: str, output_uri: str | None = None) -> DataFrame:
    """Write the current backlog as table ``outstanding_lines`` of a data location, which the
    reconciliation can read in place of the flat export, and read it back.

    Without ``output_uri`` it goes to a new folder under the session's shared working folder.
    """
    folder = output_uri or scratch_path(spark, "backlog")
    current_backlog(tables.report_payloads(spark, data_dir)).write.parquet(
        tables.table_path(folder, tables.OUTSTANDING_LINES), mode="overwrite")
    return tables.outstanding_lines(spark, folder)
