"""Running aggregates over the order-line stages.

* Order totals: the exact sum of line prices per order over the enriched
  stage, re-emitted whenever it changes, as a typed changelog and as
  quoted-text messages for downstream consumers.
* Destination counts: internal lines with a product per destination.
* Watermarked order totals: totals per (order, order time) whose state is
  evicted once the watermark passes, dropping lines that arrive too late.

Totals and counts read stages that the order flow has written (see
:mod:`retailflow.streaming.flow`), so their own streams join nothing and hold
only sums. Each trigger reports how many rows changed and shows some of them.
With
``availableNow`` a job drains what is there and stops, with a processing-time
trigger it runs as a service. State lives in the checkpoint, so a stopped job
restarts with its totals. Running totals keep one state row per order, which
suits the RocksDB state store (see :mod:`retailflow.session`).
"""

from __future__ import annotations

import time as _time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions import codec
from retailflow.functions.event_time import parse_event_time
from retailflow.functions.money import MONEY, money_sum
from retailflow.operators import lines as L
from retailflow.operators.lookups import Lookups
from retailflow.session import job_dir
from retailflow.sources.tables import stream_source, stream_table
from retailflow.streaming.flow import stage_stream, start_stages
from retailflow.streaming.previews import preview
from retailflow.streaming.sinks import (AVAILABLE_NOW, ChangelogWriter, current_view, latest_by_key, path_exists, read_changelog,
                                        run_to_end, snapshot_current)

TOTAL_COLUMNS = f"order_id long, total_amount {MONEY}, time string, value string"
COUNT_COLUMNS = "to_location int, total_product long, time string"


def valid_stream(spark: SparkSession, source: str, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw-stage lines from ``source`` minus blocked addresses from ``folder``'s blocklist."""
    lines = stream_table(spark, source, "raw_order_lines", files_per_trigger)
    return L.drop_blocked(lines, Lookups(spark, folder).blocked_addresses())


def order_totals_stream(valid: DataFrame) -> DataFrame:
    return (valid.filter(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(money_sum("product_price").alias("total_amount")))


def _with_payload(rows: DataFrame) -> DataFrame:
    """Adds the quoted-text message for each changed total, stamped with the batch time."""
    return rows.withColumn("value", codec.total_message(F.col("time"), F.col("order_id"), F.col("total_amount")))


def start_order_totals(lines: DataFrame, out: str, trigger: dict | None = None, clock=None):
    """Start the running order totals over a stream of valid lines; changelog under ``out``.

    ``out`` holds ``changelog/`` (time, order_id, total_amount, value,
    batch_id, event_date) and ``checkpoint/``. Restarting with the same
    ``out`` resumes from the checkpoint. Each trigger reports its
    ``changed_totals`` (see :mod:`retailflow.streaming.previews`).
    """
    totals = preview(order_totals_stream(L.order_prices(lines)), "changed_totals")
    writer = ChangelogWriter(f"{out}/changelog", transform=_with_payload, clock=clock)
    return (totals.writeStream.outputMode("update").foreachBatch(writer)
            .option("checkpointLocation", f"{out}/checkpoint")
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def write_stages(spark: SparkSession, folder: str) -> str:
    """Take the raw stage of a folder through the order flow's stages, drained; returns where they are."""
    out = job_dir(spark, "stages")
    run_to_end(start_stages(spark, stream_source(folder, "raw_order_lines"), folder, out))
    return out


def current_totals(spark: SparkSession, out: str) -> DataFrame:
    """Current total per order: its latest changelog row (after the newest snapshot, if any)."""
    return current_view(spark, f"{out}/changelog", ["order_id"], ["total_amount"], f"{out}/snapshots",
                        columns=TOTAL_COLUMNS)


def compact_totals(spark: SparkSession, out: str) -> int | None:
    """Snapshot the current totals so that readers skip the older changelog."""
    return snapshot_current(spark, f"{out}/changelog", f"{out}/snapshots", ["order_id"], ["total_amount"])


def _drain_totals(spark: SparkSession, folder: str) -> str:
    out = job_dir(spark, "order-totals")
    run_to_end(start_order_totals(stage_stream(spark, write_stages(spark, folder), "enriched"), out))
    return out


def order_price_aggregator(spark: SparkSession, folder: str) -> DataFrame:
    """Running order totals over the enriched stage, drained; the final total per order."""
    return current_totals(spark, _drain_totals(spark, folder)).select("order_id", "total_amount")


def order_total_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Every emitted total with its batch stamp and published message."""
    out = _drain_totals(spark, folder)
    return read_changelog(spark, f"{out}/changelog", TOTAL_COLUMNS).select(
        "batch_id", "time", "order_id", "total_amount", "value", "event_date")


def land_order_price_table(spark: SparkSession, folder: str) -> DataFrame:
    """The landed changelog's current view: latest total per order with its batch id."""
    return current_totals(spark, _drain_totals(spark, folder))


def resume_order_totals_after_stop(spark: SparkSession, folder: str, stop_after: int = 1,
                                   source: str | None = None, files_per_trigger: int = 1) -> DataFrame:
    """Stop the order-total stream after ``stop_after`` micro-batches, restart it, drain it.

    The final totals equal those of an uninterrupted run wherever it stops.
    ``files_per_trigger`` holds until the stop. The restarted stream takes all
    that has gathered since at once: a micro-batch for each file would take
    its fixed time, and write an order's total, over and over.
    """
    source = source or stream_source(folder, "raw_order_lines")
    out = job_dir(spark, "order-totals-resume")
    first = start_order_totals(valid_stream(spark, source, folder, files_per_trigger), out, trigger={"processingTime": "0 seconds"})
    while first.isActive:
        progress = first.lastProgress
        if progress and progress.get("batchId", -1) >= stop_after - 1:
            break
        if progress and not first.status["isTriggerActive"] and not first.status["isDataAvailable"]:
            break  # all input is read
        _time.sleep(0.2)
    first.stop()
    run_to_end(start_order_totals(valid_stream(spark, source, folder), out))
    return current_totals(spark, out).select("order_id", "total_amount")


def destination_counts_stream(internal: DataFrame) -> DataFrame:
    return internal.groupBy("to_location").agg(F.count("product_id").alias("total_product"))


def start_destination_counts(internal: DataFrame, out: str, trigger: dict | None = None):
    """Start the running count per destination over a stream of internal lines.

    Each trigger reports the ``destination_rows`` it counts.
    """
    rows = preview(L.destinations(internal), "destination_rows")
    return (destination_counts_stream(rows).writeStream.outputMode("update").foreachBatch(ChangelogWriter(f"{out}/changelog"))
            .option("checkpointLocation", f"{out}/checkpoint").trigger(**(trigger or AVAILABLE_NOW)).start())


def destination_aggregator(spark: SparkSession, folder: str) -> DataFrame:
    """Running line counts per destination over the internal stage, drained; the final count per destination."""
    out = job_dir(spark, "destination-counts")
    run_to_end(start_destination_counts(stage_stream(spark, write_stages(spark, folder), "internal"), out))
    return latest_by_key(read_changelog(spark, f"{out}/changelog", COUNT_COLUMNS), ["to_location"], ["total_product"]) \
        .select("to_location", "total_product")


def start_watermarked_totals(spark: SparkSession, source: str, folder: str, out: str,
                             delay: str = "1 hour", trigger: dict | None = None,
                             files_per_trigger: int | None = None):
    """Totals per (order, order time) in append mode with a watermark of ``delay``.

    A group is written once the watermark passes its order time; its state is
    then dropped, and lines arriving after that are ignored.
    """
    valid = valid_stream(spark, source, folder, files_per_trigger)
    timed = (valid.withColumn("event_time", parse_event_time("time"))
             .filter(F.col("order_id").isNotNull() & F.col("event_time").isNotNull())
             .withWatermark("event_time", delay))
    totals = timed.groupBy("order_id", "event_time").agg(
        money_sum().alias("total_amount"), F.count(F.lit(1)).alias("line_count"))
    return (totals.writeStream.outputMode("append").format("parquet")
            .option("path", f"{out}/totals").option("checkpointLocation", f"{out}/checkpoint")
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def watermarked_order_totals_stream(spark: SparkSession, folder: str, delay: str = "1 hour") -> DataFrame:
    """Watermarked totals per order and order time, drained.

    Groups newer than the watermark are still open and not returned, so the
    last ``delay`` before the newest order time is missing.
    """
    out = job_dir(spark, "watermarked-totals")
    run_to_end(start_watermarked_totals(spark, stream_source(folder, "raw_order_lines"), folder, out, delay))
    columns = f"order_id long, event_time timestamp, total_amount {MONEY}, line_count long"
    if not path_exists(spark, f"{out}/totals"):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(f"{out}/totals")
