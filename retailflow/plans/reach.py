"""Distinct orders and buyers per destination over any range of days, from stored daily summaries.

Lines are read once, into one summary per event day and destination. It
holds sketches of the order ids and addresses seen, which can be merged, so an
order seen on several days counts once, whatever days are asked for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.event_time import with_event_time
from retailflow.plans.flow import OrderFlow
from retailflow.session import job_dir

SKETCH_BITS = 14  # a standard error of 0.7% in at most 16 KB
SUMMARY = "event_date date, to_location int, line_count long, orders binary, ips binary"


def store_daily_reach(lines: DataFrame, path: str) -> DataFrame:
    """Summarise valid lines per event day and destination; days present in ``lines`` are replaced."""
    dated = with_event_time(lines).filter(F.col("event_date").isNotNull())
    daily = dated.groupBy("event_date", "to_location").agg(
        F.count(F.lit(1)).alias("line_count"), F.hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"),
        F.hll_sketch_agg("ip_address", SKETCH_BITS).alias("ips"))
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path)
    return read_daily_reach(lines.sparkSession, path)


def read_daily_reach(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(path)


def _merged(*extra) -> list:
    distinct = lambda c: F.hll_sketch_estimate(F.hll_union_agg(c))
    return [F.sum("line_count").alias("line_count"), distinct("orders").alias("approx_orders"), distinct("ips").alias("approx_ips"), *extra]


def reach_between(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each destination's lines, distinct orders and distinct buyer addresses from ``first`` to ``last``."""
    return daily.filter(F.col("event_date").between(F.lit(first), F.lit(last))).groupBy("to_location").agg(*_merged())


def trailing_reach(daily: DataFrame, days: int = 7) -> DataFrame:
    """The reach over the ``days`` dates that end with each date on which a destination has lines."""
    ends = F.explode(F.sequence("event_date", F.date_add("event_date", days - 1))).alias("end")
    spans = daily.select("*", ends).groupBy("end", "to_location").agg(*_merged(F.max(F.col("event_date") == F.col("end")).alias("_has_lines")))
    return spans.filter("_has_lines").drop("_has_lines").withColumnRenamed("end", "event_date")


def weekly_destination_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Store a summary per event day and destination, then answer seven-day spans from the summaries alone."""
    return trailing_reach(store_daily_reach(OrderFlow(spark, folder).valid(), f"{job_dir(spark, 'destination-reach')}/daily"))
