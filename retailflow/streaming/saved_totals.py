"""Look into the totals that a stopped stream has saved in its checkpoint."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.money import MONEY
from retailflow.operators.lookups import Lookups
from retailflow.operators import lines as L
from retailflow.session import job_dir
from retailflow.sources.tables import read_table, stream_table
from retailflow.streaming.aggregators import current_totals, start_order_totals
from retailflow.streaming.sinks import run_to_end

STOP_AT = dt.datetime(2026, 2, 9, tzinfo=dt.timezone.utc)
COLUMNS = ["order_id", "time", "ip_address", "product_price", "arrived_at"]


def saved_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``(order_id, saved_total)`` as the order-total stream's last finished batch left them in its state."""
    state = spark.read.format("statestore").load(checkpoint)
    total = F.col("value.sum").cast(MONEY)
    if "isEmpty" in state.schema["value"].dataType.names:  # nothing but null prices so far
        total = F.when(~F.col("value.isEmpty"), total)
    return state.select("key.order_id", total.alias("saved_total"))


def stage_in_two_parts(lines: DataFrame, stage: str, stop_at: dt.datetime) -> int:
    """Append the lines that arrived before ``stop_at`` to a stage, then all others; returns the first part's number of files."""
    early = F.coalesce(F.col("arrived_at") < F.lit(stop_at), F.lit(False))
    lines.filter(early).write.mode("append").parquet(stage)
    files = len(lines.sparkSession.read.schema(lines.schema).parquet(stage).inputFiles())
    time.sleep(1)  # files are read in the order of their times, which some stores keep in seconds
    lines.filter(~early).write.mode("append").parquet(stage)
    return files


def saved_order_totals(spark: SparkSession, folder: str, stop_at: dt.datetime = STOP_AT) -> DataFrame:
    """Stop the order totals with all lines from ``stop_at`` on unread, read the saved totals, resume.

    One row per order with its total when the stream stopped, taken from the
    stream's own state, and its final total.
    """
    out = job_dir(spark, "saved-totals")
    first_files = stage_in_two_parts(read_table(spark, folder, "raw_order_lines").select(*COLUMNS), f"{out}/stage", stop_at)

    def start(trigger: dict | None, files: int | None = None):
        lines = stream_table(spark, f"{out}/stage", "raw_order_lines", files)
        return start_order_totals(L.drop_blocked(lines, Lookups(spark, folder).blocked_addresses()), out, trigger)

    # The next trigger is far off, so the stream stops after one batch, which has the first part's files.
    first = start({"processingTime": "1 day"}, first_files)
    while first.isActive and not (first.lastProgress and first.lastProgress.batchId >= 0 and not first.status["isTriggerActive"]):
        time.sleep(0.2)
    first.stop()
    if first.exception() is not None:
        raise RuntimeError(str(first.exception()))
    saved = saved_totals(spark, f"{out}/checkpoint").checkpoint()  # the state moves on
    run_to_end(start(None))
    final = current_totals(spark, out).select("order_id", F.col("total_amount").alias("final_total"))
    return final.join(saved, "order_id", "left").select("order_id", "saved_total", "final_total")
