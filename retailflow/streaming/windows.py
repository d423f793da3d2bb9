"""Line counts per one-hour event-time window, as a stream.

No watermark is set, so a line counts in its window however late it
arrives; the state holds one row per hour seen, which stays small. Changed
windows are stored per micro-batch and the latest row per window is the
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.event_time import parse_event_time
from retailflow.functions.money import MONEY, money_sum
from retailflow.session import job_dir
from retailflow.sources.tables import stream_source, stream_table
from retailflow.streaming.aggregators import AVAILABLE_NOW
from retailflow.streaming.sinks import ChangelogWriter, latest_by_key, read_changelog, run_to_end

WINDOW_COLUMNS = f"window_start timestamp, window_end timestamp, line_count long, amount {MONEY}, time string"


def windowed_counts(lines: DataFrame, width: str = "1 hour") -> DataFrame:
    timed = lines.withColumn("event_time", parse_event_time("time")).filter(F.col("event_time").isNotNull())
    return (timed.groupBy(F.window("event_time", width).alias("w"))
            .agg(F.count(F.lit(1)).alias("line_count"), money_sum().alias("amount"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "line_count", "amount"))


def start_windowed_counts(spark: SparkSession, source: str, out: str, width: str = "1 hour",
                          trigger: dict | None = None, files_per_trigger: int | None = None):
    counts = windowed_counts(stream_table(spark, source, "raw_order_lines", files_per_trigger), width)
    return (counts.writeStream.outputMode("update").foreachBatch(ChangelogWriter(f"{out}/changelog"))
            .option("checkpointLocation", f"{out}/checkpoint").trigger(**(trigger or AVAILABLE_NOW)).start())


def current_windows(spark: SparkSession, out: str) -> DataFrame:
    return latest_by_key(read_changelog(spark, f"{out}/changelog", WINDOW_COLUMNS), ["window_start"],
                         ["window_end", "line_count", "amount"]).drop("batch_id")


def windowed_line_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines and amount per UTC hour of order time, streamed and drained."""
    out = job_dir(spark, "hourly-lines")
    run_to_end(start_windowed_counts(spark, stream_source(folder, "raw_order_lines"), out))
    return current_windows(spark, out)
