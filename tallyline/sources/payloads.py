"""Report responses landed as CSV text, one row per page.

A report request (``fetch_id``) returns one or more pages; each page's
``payload`` is a whole CSV document with its header.  Pages can land twice,
hold an error message instead of CSV, or be re-requested later under a new
fetch.  This module checks each page before reading it and turns accepted
pages into one row per CSV record, all inside Spark expressions: pages are
spread over tasks and a page never leaves its task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.csvtext import first_line, split_fields, split_records, unquote_field
from tallyline.operators.joins import checked_broadcast

OUTSTANDING_REPORT = "Outstanding sales orders"
DESPATCHED_REPORT = "Despatched sales orders"

# Header lines the report service sends for the two reports.  The outstanding
# report names its third column either way.
OUTSTANDING_HEADERS = (
    "Sales order no.,Requested delivery date,Item_Name,Item code",
    "Sales order no.,Requested delivery date,Item Name,Item code",
)
DESPATCHED_HEADER = "Sales order no.,Despatch date,Item code,Qty despatched"

# Our names for the four fields of each report, in header order.
OUTSTANDING_FIELDS = ("sales_order_no", "requested_delivery_date", "item_name", "item_code")
DESPATCHED_FIELDS = ("sales_order_no", "despatch_date", "item_code", "qty_despatched")

PAGE_KEY = ("fetch_id", "page_num")


def distinct_pages(payloads: DataFrame) -> DataFrame:
    """Landed pages with exact duplicates removed.

    Should one (fetch_id, page_num) still carry different rows, only those
    with its latest ``fetched_at`` count.  Which pages landed more than once
    is found from their keys; only those pages' texts are shuffled, after
    partial aggregation has collapsed copies, and all others stay in place.
    """
    repeated = checked_broadcast(payloads.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("_n"))
                                 .where("_n > 1").select(*PAGE_KEY))
    latest = F.max("fetched_at").over(Window.partitionBy(*PAGE_KEY))
    several = (payloads.join(repeated, list(PAGE_KEY), "left_semi").dropDuplicates()
               .withColumn("_latest", latest).where(F.col("fetched_at") == F.col("_latest")))
    return payloads.join(repeated, list(PAGE_KEY), "left_anti").unionByName(several.drop("_latest"))


def accepted_pages(payloads: DataFrame, report_name: str = OUTSTANDING_REPORT,
                   headers=OUTSTANDING_HEADERS) -> DataFrame:
    """Pages of one report whose payload is CSV under an expected header.

    NULL payloads, error text and pages with another header are quarantined
    (see :func:`page_verdicts`), never parsed.
    """
    return payloads.where(
        (F.col("report_name") == report_name)
        & F.col("payload").isNotNull()
        & first_line("payload").isin(list(headers))
    )


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Only the pages of the latest fetch of each (report, window).

    A window requested again replaces the earlier answer; the latest fetch is
    the one holding the latest ``fetched_at``.
    """
    fetch_time = pages.groupBy("fetch_id", "report_name", "window_start", "window_end").agg(
        F.max("fetched_at").alias("_fetched"))
    newest = Window.partitionBy("report_name", "window_start", "window_end").orderBy(
        F.col("_fetched").desc(), F.col("fetch_id").desc())
    keep = (fetch_time.withColumn("_rank", F.row_number().over(newest))
            .where(F.col("_rank") == 1).select("fetch_id"))
    return pages.join(keep, "fetch_id", "left_semi")


def page_records(pages: DataFrame, keep: tuple[str, ...] = PAGE_KEY) -> DataFrame:
    """One row per CSV record after the header of each page.

    ``record_no`` is the 1-based position in the page, ``record`` the raw text
    without its line end, ``fields`` the raw (still quoted) fields.
    """
    exploded = pages.select(*keep, F.posexplode(split_records("payload")).alias("_pos", "record"))
    return (exploded.where(F.col("_pos") > 0)
            .select(*keep, F.col("_pos").cast("int").alias("record_no"), "record",
                    split_fields("record").alias("fields")))


def record_columns(records: DataFrame, names=OUTSTANDING_FIELDS,
                   keep: tuple[str, ...] = PAGE_KEY) -> DataFrame:
    """Records with exactly as many fields as ``names``, unquoted into columns."""
    values = [unquote_field(F.get("fields", i)).alias(n) for i, n in enumerate(names)]
    return (records.where(F.size("fields") == len(names))
            .select(*keep, "record_no", *values))


def csv_payload_rows(payloads: DataFrame) -> DataFrame:
    """Records of accepted outstanding-report pages, one row each.

    Every fetch counts, superseded or not; identical landed rows count once.
    """
    pages = accepted_pages(distinct_pages(payloads))
    return record_columns(page_records(pages))


def page_verdicts(payloads: DataFrame) -> DataFrame:
    """Verdict, record count and landing count of every landed page.

    verdict is the first of: ``conflict`` (the page landed with different
    contents), ``null`` (no payload), ``foreign`` (not one of the known
    headers: an error message, HTML, another report), ``header_only``, ``ok``.

    Each landed row is reduced in place to a digest of its text, its kind of
    header and its record count; only those small values are shuffled.
    """
    others = [c for c in payloads.columns if c != "payload"]
    known = first_line("payload").isin([*OUTSTANDING_HEADERS, DESPATCHED_HEADER])
    summary = payloads.select(
        *others, F.sha2("payload", 256).alias("_digest"),
        F.coalesce(known, F.lit(False)).alias("_known"),
        F.when(known, F.size(split_records("payload")) - 1).cast("bigint").alias("_records"))
    summarised = summary.groupBy(*summary.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_page = summarised.groupBy(*PAGE_KEY).agg(
        F.sum("_n").cast("int").alias("copies"),
        F.count(F.lit(1)).alias("_variants"),
        F.first("report_name").alias("report_name"),
        F.first(F.col("_digest").isNull()).alias("_null"),
        F.first("_known").alias("_known"),
        F.first("_records").alias("_records"))
    verdict = (F.when(F.col("_variants") > 1, "conflict")
               .when(F.col("_null"), "null")
               .when(~F.col("_known"), "foreign")
               .when(F.col("_records") == 0, "header_only")
               .otherwise("ok"))
    return (per_page.withColumn("verdict", verdict)
            .select(*PAGE_KEY, "report_name", "verdict",
                    F.when(F.col("verdict") == "ok", F.col("_records")).otherwise(F.lit(0))
                    .cast("bigint").alias("records"),
                    "copies"))
