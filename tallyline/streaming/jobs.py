"""Streaming reconciliation jobs.

* :func:`payload_records_stream` parses report pages as they land.  Page rows
  identical to one already seen are dropped with state keyed by the page's
  identity and a SHA-256 of its text, not the text itself.  The sink is a log
  that also records every page's landing time; :func:`resolve_payload_log`
  reads it back keeping, per page, only the latest landing, so a page that
  landed again with other contents replaces the earlier one.
* :func:`flag_open_cancelled` flags arriving warehouse lines against the
  store's cancelled lines as they stand when the micro-batch runs.
* :func:`cancellation_alerts` flags held warehouse lines of arriving store
  orders.  It runs once per micro-batch (:func:`run_batches_to_files`): the
  batch's order keys are counted and broadcast to filter the large static
  tables map-side, which a streaming join (planned without adaptive
  execution) would otherwise shuffle in every batch.
* :func:`daily_counts_stream` keeps exact per-day counts; state holds one
  counter per day, so it grows with the calendar, not with the data.
* :func:`daily_counts_watermarked` finalises each day once the event-time
  watermark passes it and drops lines later than the allowance.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.csvtext import first_line, split_fields, split_records, unquote_field
from tallyline.functions.dates import derive_date, parse_report_ts
from tallyline.functions.keys import REFUND_STATUSES, status_in
from tallyline.functions.quantities import truncate_quantity
from tallyline.operators.joins import checked_broadcast, keys_present, reconcile_join
from tallyline.plans.reconcile import open_cancelled_rows
from tallyline.sources.payloads import (
    OUTSTANDING_FIELDS, OUTSTANDING_HEADERS, OUTSTANDING_REPORT, PAGE_KEY,
)

PAGE_IDENTITY = ("fetch_id", "page_num", "report_name", "page_size", "window_start",
                 "window_end", "fetched_at")


def payload_records_stream(pages: DataFrame, dedupe_horizon: str | None = None) -> DataFrame:
    """Log rows for arriving report pages.

    One marker row per new page row (``record_no`` 0) and one row per record
    with four fields of an accepted outstanding page, each carrying the page
    row's ``fetched_at``.

    By default a page row identical to any earlier one is dropped, with one
    state entry per distinct page row kept for the life of the stream.  With
    ``dedupe_horizon`` (for example ``"7 days"``) state is kept only for page
    rows landed within that horizon of the latest ``fetched_at`` seen, so a
    copy landing later than that is no longer recognised.
    """
    digest = F.sha2(F.coalesce(F.col("payload"), F.lit("")), 256)
    tagged = pages.withColumn("_digest", F.concat(digest, F.col("payload").isNull().cast("string")))
    if dedupe_horizon is None:
        fresh = tagged.dropDuplicates([*PAGE_IDENTITY, "_digest"])
    else:
        fresh = (tagged.withColumn("_landed", as_utc_instant(F.col("fetched_at")))
                 .withWatermark("_landed", dedupe_horizon)
                 .dropDuplicatesWithinWatermark([*PAGE_IDENTITY, "_digest"])
                 .drop("_landed"))
    accepted = ((F.col("report_name") == OUTSTANDING_REPORT) & F.col("payload").isNotNull()
                & first_line("payload").isin(list(OUTSTANDING_HEADERS)))
    records = F.when(accepted, split_records("payload")).otherwise(F.array(F.lit(None)))
    exploded = fresh.select(*PAGE_KEY, "fetched_at",
                            F.posexplode(records).alias("_pos", "_record"))
    fields = split_fields("_record")
    values = [F.when(F.col("_pos") > 0, unquote_field(F.get(fields, i))).alias(n)
              for i, n in enumerate(OUTSTANDING_FIELDS)]
    keep = (F.col("_pos") == 0) | (F.size(fields) == len(OUTSTANDING_FIELDS))
    return (exploded.where(keep)
            .select(*PAGE_KEY, "fetched_at", F.col("_pos").cast("int").alias("record_no"), *values))


def latest_landings(log: DataFrame) -> DataFrame:
    """Rows of the payload log that hold records, each page at its latest landing."""
    latest = log.groupBy(*PAGE_KEY).agg(F.max("fetched_at").alias("fetched_at"))
    return log.where(F.col("record_no") > 0).join(latest, [*PAGE_KEY, "fetched_at"], "left_semi")


def resolve_payload_log(log: DataFrame) -> DataFrame:
    """Records of the payload log, each page at its latest landing."""
    return latest_landings(log).select(*PAGE_KEY, "record_no", *OUTSTANDING_FIELDS)


def flag_open_cancelled(lines: DataFrame, read_store: Callable[[], tuple[DataFrame, DataFrame]],
                        start: _dt.date, end: _dt.date) -> DataFrame:
    """Warehouse lines of one micro-batch due in the window, paired with cancelled
    store lines.

    ``read_store`` opens the store's orders and items anew for every batch, so
    that orders cancelled while the stream runs count from the next batch on.
    """
    orders, items = read_store()
    return open_cancelled_rows(lines, orders, items, start, end)


def cancellation_alerts(orders: DataFrame, items: DataFrame, lines: DataFrame) -> DataFrame:
    """Held warehouse lines of the given orders that are cancelled or closed."""
    refund = orders.where(status_in("status", REFUND_STATUSES)).select(
        "entity_id", F.col("increment_id").alias("order_id"), "status")
    order_items = keys_present(items, refund, "order_id", "entity_id").select(
        F.col("order_id").alias("entity_id"), "sku", "qty_ordered")
    with_items = refund.join(order_items, "entity_id")
    keys = checked_broadcast(with_items.select("order_id", "sku").distinct())
    held = (lines.select(F.col("sales_order_no").alias("order_id"), F.col("item_code").alias("sku"),
                         "requested_delivery_date", "item_name")
            .join(keys, ["order_id", "sku"], "left_semi")
            .select("order_id", "sku",
                    parse_report_ts("requested_delivery_date").alias("requested_ts"), "item_name"))
    return (reconcile_join(with_items, held, ("order_id", "sku"))
            .select("order_id", "sku", "status",
                    truncate_quantity("qty_ordered").alias("qty_refunded"),
                    "requested_ts", "item_name"))


def daily_counts_stream(lines: DataFrame) -> DataFrame:
    """Running count of dated warehouse lines per due day (complete results)."""
    dated = lines.select(derive_date(parse_report_ts("requested_delivery_date"))
                         .alias("requested_date"))
    return (dated.where(F.col("requested_date").isNotNull())
            .groupBy("requested_date").agg(F.count(F.lit(1)).alias("lines")))


def as_utc_instant(ntz: F.Column) -> F.Column:
    """The instant whose UTC wall clock reads ``ntz``: event time for
    watermarks (which need a zoned timestamp) without any session zone."""
    days = F.datediff(ntz.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = days * 86400 + F.hour(ntz) * 3600 + F.minute(ntz) * 60 + F.second(ntz)
    return F.timestamp_seconds(seconds)


def daily_counts_watermarked(lines: DataFrame, lateness: str = "20 days",
                             horizon_days: int = 60) -> DataFrame:
    """Per-day counts finalised once the watermark (latest due instant seen
    minus ``lateness``) passes the day's end; later lines are dropped.

    Days are calendar days of the wall-clock due time, whatever the session
    time zone.  A line due more than ``horizon_days`` after the current time may have
    a mistyped date, which must not end the counting of every earlier day: it gives a
    count of its own at once.  A day can thus have several rows, to be added up.
    """
    horizon = F.current_timestamp() + F.make_dt_interval(days=F.lit(horizon_days))
    timed = (lines.select(parse_report_ts("requested_delivery_date").alias("requested_ts"))
             .where(F.col("requested_ts").isNotNull())
             .select(as_utc_instant(F.col("requested_ts")).alias("event_time"), derive_date("requested_ts").alias("day")))
    far_off = timed.where(F.col("event_time") > horizon).select(
        F.col("day").alias("requested_date"), F.lit(1).cast("bigint").alias("lines"))
    counts = (timed.where(F.col("event_time") <= horizon).withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 day")).agg(F.count(F.lit(1)).alias("lines")))
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int"))
    return counts.select(day.alias("requested_date"), "lines").union(far_off)


def run_to_files(stream: DataFrame, output: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append a stream to Parquet files at ``output`` (exactly once per
    checkpoint) and, by default, process what is available and stop."""
    writer = stream.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start(output)
    if available_now:
        query.awaitTermination()
    return query


def run_batches_to_files(stream: DataFrame, transform, output: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Apply ``transform`` to every micro-batch as a batch DataFrame and write
    its result to ``output/batch_id=<id>``.

    A batch replayed after a failure overwrites its own folder, so the output
    holds every batch exactly once; read it with ``spark.read.parquet(output)``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_complete_to_table(stream: DataFrame, output: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the complete result of an aggregating stream at ``output``.

    Every micro-batch rewrites the whole (small) result, so replaying a batch
    after a failure gives the same files.
    """
    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = stream.writeStream.outputMode("complete").foreachBatch(publish) \
        .option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
