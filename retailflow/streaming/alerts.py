"""Alerts on lines let through shortly before their buyer's address was blocklisted.

Lines and listings both stream in. Each side waits in state for the other
until the watermark says that no match can come any more, so it doesn't
matter which of them runs ahead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators.lookups import Lookups
from retailflow.session import job_dir
from retailflow.sources.tables import stream_source, stream_table
from retailflow.streaming.sinks import AVAILABLE_NOW, read_changelog, run_to_end, write_batch

ALERT_COLUMNS = "order_id long, ip_address string, product_id long, product_price double, arrived_at timestamp, listed_at timestamp"


class AlertBatch:
    """``foreachBatch`` function storing the matches that name an address's first listing.

    An address can be listed again later, and its first listing may be older
    than all of its waiting lines. The blocklist is read afresh to tell.
    """

    def __init__(self, folder: str, out: str):
        self.folder, self.out = folder, out

    def __call__(self, matches: DataFrame, batch_id: int) -> None:
        first = Lookups(matches.sparkSession, self.folder).first_listings()
        earliest = matches.join(first, "ip_address").filter(F.col("listed_at") == F.col("first_listed"))
        write_batch(earliest.select(*matches.columns), f"{self.out}/alerts", batch_id)


def start_late_listing_alerts(spark: SparkSession, lines: str, listings: str, folder: str, out: str, look_back: str = "72 hours",
                              late: str = "30 days", trigger: dict | None = None, files_per_trigger: int | None = None):
    """Report lines from ``lines`` whose address is listed after they arrived, at most ``look_back`` later.

    Alerts are stored under ``out`` as soon as both sides are there, each
    once. Lines and listings may be read up to ``late`` after newer ones;
    older ones are ignored. A line waits in state for ``look_back`` and
    ``late``.
    """
    sold = stream_table(spark, lines, "raw_order_lines", files_per_trigger).select(
        "order_id", F.col("ip_address").alias("buyer"), "product_id", "product_price", "arrived_at").withWatermark("arrived_at", late)
    listed = stream_table(spark, listings, "fraud_ips", files_per_trigger).select("ip_address", "listed_at") \
        .withWatermark("listed_at", late).dropDuplicates(["ip_address", "listed_at"])
    soon = (F.col("listed_at") > F.col("arrived_at")) & (F.col("listed_at") <= F.col("arrived_at") + F.expr(f"INTERVAL {look_back}"))
    matches = sold.join(listed, (F.col("buyer") == F.col("ip_address")) & soon).select(
        "order_id", "ip_address", "product_id", "product_price", "arrived_at", "listed_at")
    return (matches.writeStream.outputMode("append").foreachBatch(AlertBatch(folder, out))
            .option("checkpointLocation", f"{out}/checkpoint").trigger(**(trigger or AVAILABLE_NOW)).start())


def alerts(spark: SparkSession, out: str) -> DataFrame:
    """All lines reported so far."""
    return read_changelog(spark, f"{out}/alerts", ALERT_COLUMNS).drop("batch_id", "event_date")


def late_listing_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines and blocklist entries until drained; the lines let through up to three days before their address was listed."""
    out = job_dir(spark, "late-listings")
    run_to_end(start_late_listing_alerts(spark, stream_source(folder, "raw_order_lines"), stream_source(folder, "fraud_ips"), folder, out))
    return alerts(spark, out)
