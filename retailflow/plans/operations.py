"""Reports for those who run the order flow and its warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from retailflow.functions.event_time import utc_date, with_event_time
from retailflow.operators.status import STATUS_RANKS
from retailflow.plans.flow import OrderFlow
from retailflow.sources.tables import read_table

SPAN = 1 << 16  # messages whose order is compared in one step
FADING = 0.97  # what a day's sales count for, of those of the day after it


def value_at_share(rows: DataFrame, keys: list[str], value: str, share: float) -> DataFrame:
    """For each group the smallest ``value`` that at least ``share`` of its values don't exceed, as column ``at_share``.

    Values are whole numbers. Counts by their leading digits tell where the
    wanted one lies, so only values near it are sorted, however large a group is.
    """
    near = rows.withColumn("_near", F.floor(F.col(value) / 1_000_000))
    counts = near.groupBy(*keys, "_near").agg(F.count(F.lit(1)).alias("_n"))
    group = W.partitionBy(*keys)
    placed = counts.withColumn("_upto", F.sum("_n").over(group.orderBy("_near"))).withColumn("_all", F.sum("_n").over(group))
    wanted = F.ceil(F.col("_all") * F.lit(share).cast("decimal(6,5)"))
    found = placed.withColumn("_place", wanted - (F.col("_upto") - F.col("_n"))).filter("_place BETWEEN 1 AND _n").select(*keys, "_near", "_place")
    times = near.join(found, [*keys, "_near"]).groupBy(*keys, "_near", "_place", value).agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(W.partitionBy(*keys).orderBy(value))
    return times.withColumn("_upto", upto).filter(F.col("_upto") >= F.col("_place")).groupBy(*keys).agg(F.min(value).alias("at_share"))


def order_stage_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Per status and the day orders reached it: how long they had waited since the status before it."""
    log, stages = read_table(spark, folder, "status_log"), list(STATUS_RANKS)
    reached = log.filter(F.col("order_id").isNotNull() & F.col("status").isin(stages)).groupBy("order_id").agg(
        *(F.min(F.when(F.col("status") == s, F.unix_micros("changed_at"))).alias(s) for s in stages))
    steps = F.array(*(F.struct(F.lit(b).alias("status"), F.col(b).alias("at"), (F.col(b) - F.col(a)).alias("wait")) for a, b in zip(stages, stages[1:])))
    waits = reached.select(F.inline(steps)).filter("wait IS NOT NULL").select(utc_date(F.timestamp_micros("at")).alias("event_date"), "status", "wait")
    keys = ["event_date", "status"]
    summed = waits.groupBy(*keys).agg(F.count(F.lit(1)).alias("order_count"), (F.avg("wait") / 1e6).alias("avg_seconds"), (F.max("wait") / 1e6).alias("max_seconds"))
    return summed.join(value_at_share(waits, keys, "wait", 0.95), keys).select(
        *keys, "order_count", "avg_seconds", (F.col("at_share") / 1e6).alias("p95_seconds"), "max_seconds")


def message_replay_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition of the source log: whether its messages are complete, read once and in order.

    Messages are compared in spans of their ids: a span knows the highest
    offset of all spans before it, so no task needs a whole partition.
    """
    messages = read_table(spark, folder, "order_messages").select("msg_id")
    placed = messages.join(read_table(spark, folder, "message_offsets"), "msg_id", "left")
    known = placed.filter("source_partition IS NOT NULL").withColumn("span", F.floor(F.col("msg_id") / SPAN))
    before = known.groupBy("source_partition", "span").agg(F.max("source_offset").alias("top")).withColumn(
        "before", F.max("top").over(W.partitionBy("source_partition").orderBy("span").rowsBetween(W.unboundedPreceding, -1))).drop("top")
    in_span = W.partitionBy("source_partition", "span").orderBy("msg_id").rowsBetween(W.unboundedPreceding, -1)
    first_read = known.groupBy("source_partition", "source_offset").agg(F.min("msg_id").alias("first_id"))
    judged = known.withColumn("earlier", F.max("source_offset").over(in_span)).join(before, ["source_partition", "span"]) \
        .join(first_read, ["source_partition", "source_offset"]).withColumn("again", F.col("msg_id") > F.col("first_id"))
    late = ~F.col("again") & (F.col("source_offset") < F.greatest("earlier", "before"))
    missing = F.max("source_offset") - F.min("source_offset") + 1 - F.count_if(~F.col("again"))
    found = judged.groupBy("source_partition").agg(
        F.count(F.lit(1)).alias("message_count"), F.min("source_offset").alias("first_offset"), F.max("source_offset").alias("last_offset"),
        missing.alias("missing_offsets"), F.count_if("again").alias("reread_messages"), F.count_if(late).alias("disordered_messages"))
    unknown = placed.filter("source_partition IS NULL").groupBy("source_partition").agg(F.count(F.lit(1)).alias("message_count"))
    return found.unionByName(unknown, allowMissingColumns=True)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products within one order: how many orders hold them, and how much more than by chance (lift)."""
    lines = OrderFlow(spark, folder).valid().filter("order_id IS NOT NULL AND product_id IS NOT NULL")
    held = lines.select("order_id", "product_id").distinct()
    # An order's products are few, and pairs are made within an order only.
    baskets = held.groupBy("order_id").agg(F.sort_array(F.collect_list("product_id")).alias("products"))
    first = baskets.select("products", F.posexplode("products").alias("at", "product_a"))
    pairs = first.select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_orders"))
    single = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    all_orders = baskets.count()
    for side in ("a", "b"):
        counted = counted.join(single.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"{side}_orders")), f"product_{side}")
    lift = F.col("pair_orders") * F.lit(float(all_orders)) / (F.col("a_orders").cast("double") * F.col("b_orders"))
    return counted.select("product_a", "product_b", "pair_orders", "a_orders", "b_orders", lift.alias("lift"))


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units of each product expected for the last known day, with what was ordered then, and for the day after it.

    The forecast is the mean of the daily units before, in which recent days
    count a little more and days without sales count as none.
    """
    dated = with_event_time(OrderFlow(spark, folder).valid()).filter("product_id IS NOT NULL AND event_date IS NOT NULL")
    daily = dated.groupBy("product_id", "event_date").agg(F.sum(F.coalesce("order_qty", F.lit(0))).alias("units"))
    first, last = dated.agg(F.min("event_date"), F.max("event_date")).first()
    if first is None:
        return daily.select("product_id", "event_date", F.lit(0.0).alias("forecast_units"), F.col("units").alias("actual_units"))
    forecasts = []
    for day in (last, last + dt.timedelta(days=1)):
        age = F.date_diff(F.lit(day), F.col("event_date"))
        all_weights = sum(FADING ** i for i in range((day - first).days))
        expected = F.sum(F.when(age > 0, F.pow(F.lit(FADING), age - 1) * F.col("units"))) / F.lit(max(all_weights, 1.0))
        actual = F.coalesce(F.sum(F.when(age == 0, F.col("units"))), F.lit(0)) if day == last else F.lit(None)
        forecasts.append(daily.groupBy("product_id").agg(
            F.lit(day).alias("event_date"), F.greatest(expected, F.lit(0.0)).alias("forecast_units"), actual.cast("long").alias("actual_units"),
            F.min("event_date").alias("_from")))
    return forecasts[0].union(forecasts[1]).filter(F.col("_from") < F.lit(last)).drop("_from")
