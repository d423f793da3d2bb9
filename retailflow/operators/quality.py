"""Data-quality checks on the raw stage, the message stage and the lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions.event_time import parse_event_time, utc_date


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be ingested: no order id, or an order time that does not parse."""
    reason = (F.when(F.col("order_id").isNull(), F.lit("missing_order_id"))
              .when(parse_event_time("time").isNull(), F.lit("bad_time")))
    return lines.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def ingestible_lines(lines: DataFrame) -> DataFrame:
    """The complement of :func:`malformed_lines`."""
    return lines.filter(F.col("order_id").isNotNull() & parse_event_time("time").isNotNull())


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Sets of identical lines (nulls equal) with two or more members, with ``copies``.

    Most lines are unique. A first count by a hash of the line, which takes
    little memory, leaves them out; whole lines are then compared.
    """
    cols = lines.columns
    hashed = lines.withColumn("_hash", F.xxhash64(*cols))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_lines")).filter(F.col("_lines") >= 2).select("_hash")
    return (hashed.join(repeated, "_hash", "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def reused_order_ids(lines: DataFrame) -> DataFrame:
    """Order ids carrying two or more distinct order times."""
    return (lines.filter(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.count_distinct("time").alias("time_values"), F.count(F.lit(1)).alias("line_count"))
            .filter(F.col("time_values") >= 2))


def late_arrivals(lines: DataFrame, delay_seconds: float = 3600.0) -> DataFrame:
    """Per event day: lines, lines arriving more than ``delay_seconds`` late, largest lag."""
    event_time = parse_event_time("time")
    timed = lines.select("arrived_at", event_time.alias("event_time")).filter(F.col("event_time").isNotNull())
    lag = (F.unix_micros("arrived_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (timed.select(utc_date("event_time").alias("event_date"), lag.alias("lag"))
            .groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count(F.when(F.col("lag") > delay_seconds, True)).alias("late_lines"),
                 F.max("lag").cast("double").alias("max_lag_seconds")))


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Payloads seen under two or more message ids."""
    return (messages.groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("msg_id").alias("first_msg_id"),
                 F.min("arrived_at").alias("first_arrival"), F.max("arrived_at").alias("last_arrival"))
            .filter(F.col("copies") >= 2))


def key_conflicts(dim: DataFrame, key: str, label: str, order_col: str = "load_seq") -> DataFrame:
    """Keys present in two or more rows of a lookup, and whether the copies disagree."""
    others = F.struct(*[F.col(f"`{c}`") for c in dim.columns if c not in (key, order_col)])
    return (dim.groupBy(key)
            .agg(F.count(F.lit(1)).alias("copies"), F.min(order_col).alias("winner_load_seq"),
                 F.min(others).alias("_lo"), F.max(others).alias("_hi"))
            .filter(F.col("copies") >= 2)
            .select(F.lit(label).alias("dimension"), F.col(key).cast("long").alias("id"), "copies",
                    "winner_load_seq", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("values_differ")))


def location_misses(valid: DataFrame, location_ids: DataFrame) -> DataFrame:
    """Per role ('to', 'from') and location id with no location document: line count."""
    roles = F.explode(F.array(
        F.struct(F.lit("to").alias("role"), F.col("to_location").alias("location_id")),
        F.struct(F.lit("from").alias("role"), F.col("from_location").alias("location_id"))))
    used = valid.select(roles.alias("_r")).select("_r.role", "_r.location_id") \
        .filter(F.col("location_id").isNotNull())
    return (used.join(location_ids, "location_id", "left_anti")
            .groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("line_count")))
