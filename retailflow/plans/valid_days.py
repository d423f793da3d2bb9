"""The valid stage by event day, kept up to date as the blocklist grows.

A day's lines lie in a folder of their own. A small list says which folder
holds each day; it is written anew, as its next version, when days change.
So a change rewrites only the days that lose lines, an emptied day is no
longer listed, and readers see all changes at once.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.functions.event_time import with_event_time
from retailflow.operators import lines as L
from retailflow.operators.lookups import sized_lookup
from retailflow.session import job_dir, unsorted_writes
from retailflow.sources.tables import RAW_COLUMNS, RAW_LINE_SCHEMA, read_table
from retailflow.streaming.sinks import path_exists

LISTED_BEFORE = dt.datetime(2026, 2, 9, tzinfo=dt.timezone.utc)
DAYS = "event_date date, folder string, line_count long"


def listed_days(spark: SparkSession, root: str) -> tuple[int, DataFrame]:
    """The newest version of the list of days, and its number; -1 and no days if there is none."""
    version = -1
    while path_exists(spark, f"{root}/days/version={version + 1}/_SUCCESS"):
        version += 1
    return version, spark.read.schema(DAYS).parquet(f"{root}/days/version={version}") if version >= 0 else spark.createDataFrame([], DAYS)


def valid_lines(spark: SparkSession, root: str, days: DataFrame | None = None) -> DataFrame:
    """The landed valid lines, of all days or of the given ones, with their event_date."""
    folders = [r.folder for r in (listed_days(spark, root)[1] if days is None else days).select("folder").collect()]  # one row a day
    schema = T.StructType([*RAW_LINE_SCHEMA.fields, T.StructField("event_date", T.DateType())])
    rows = spark.read.schema(schema).option("basePath", f"{root}/lines").parquet(*folders) if folders else spark.createDataFrame([], schema)
    return rows.select(schema.names)


def _write_days(rows: DataFrame, root: str) -> DataFrame:
    """Write dated lines, which should lie by day, into new folders, one for each day; returns them as listed days."""
    run = f"{root}/lines/run={uuid.uuid4().hex[:12]}"
    spark = rows.sparkSession
    with unsorted_writes(spark):
        rows.select(*RAW_COLUMNS, "event_date").write.partitionBy("event_date").parquet(run)
    written = spark.read.schema(f"order_id long, event_date date").parquet(run)
    folder = F.concat(F.lit(f"{run}/event_date="), F.col("event_date").cast("string"))
    return written.groupBy("event_date").agg(F.count(F.lit(1)).alias("line_count")).select("event_date", folder.alias("folder"), "line_count")


def land_valid_days(lines: DataFrame, blocked: DataFrame, root: str) -> None:
    """Land all lines with an order id and a readable time whose address isn't blocked."""
    spark = lines.sparkSession
    dated = with_event_time(L.drop_blocked(lines, blocked)).filter(F.col("order_id").isNotNull() & F.col("event_date").isNotNull())
    _write_days(dated.select(*RAW_COLUMNS, "event_date").hint("rebalance", "event_date"), root).write.parquet(f"{root}/days/version={listed_days(spark, root)[0] + 1}")


def remove_blocked(spark: SparkSession, root: str, blocked: DataFrame) -> DataFrame:
    """Take the lines of blocked addresses out of the landed days.

    One row per day with its lines before and after, and whether it was
    'unchanged', 'rewritten' or 'removed'. Without lines to take out nothing
    is written.
    """
    version, days = listed_days(spark, root)
    lost = L.keep_blocked(valid_lines(spark, root).select("ip_address", "event_date"), blocked).groupBy("event_date").agg(F.count(F.lit(1)).alias("lost"))
    after = F.col("line_count") - F.coalesce("lost", F.lit(0))
    change = F.when(F.col("lost").isNull(), "unchanged").when(after == 0, "removed").otherwise("rewritten")
    report = days.join(F.broadcast(lost), "event_date", "left").select(
        "event_date", F.col("line_count").alias("lines_before"), after.alias("lines_after"), change.alias("change")).checkpoint()  # one row a day
    if report.filter("change <> 'unchanged'").limit(1).count():
        same = days.join(report.filter("change = 'unchanged'"), "event_date", "left_semi")
        rewritten = days.join(report.filter("change = 'rewritten'"), "event_date", "left_semi")
        new = _write_days(L.drop_blocked(valid_lines(spark, root, rewritten), blocked), root)
        same.union(new).write.parquet(f"{root}/days/version={version + 1}")
    return report


def apply_blocklist_changes(spark: SparkSession, folder: str, listed_before: dt.datetime = LISTED_BEFORE, root: str | None = None) -> DataFrame:
    """Land the valid stage with the blocklist of an earlier time, then bring it up to date with the whole blocklist."""
    root = root or job_dir(spark, "valid-days")
    listings = read_table(spark, folder, "fraud_ips")
    lookup = lambda rows: sized_lookup(rows.select("ip_address").distinct(), rows.select("ip_address"))
    land_valid_days(read_table(spark, folder, "raw_order_lines"), lookup(listings.filter(F.col("listed_at") < F.lit(listed_before))), root)
    return remove_blocked(spark, root, lookup(listings))
