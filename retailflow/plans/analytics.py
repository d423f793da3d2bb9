"""Analytics over the stages: cube, time series, funnel and lane reports.

Measures follow one convention: ``line_count`` counts lines (repeats
included), ``order_count`` counts distinct non-null order ids, ``qty_sum``
sums units and ``amount`` sums prices exactly as ``DECIMAL(18,2)``.
Aggregations run partial-then-final, so hot keys (a best-selling product, a
shared gateway address) are combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.functions.event_time import parse_event_time, truncate_utc, utc_date
from retailflow.functions.money import MONEY, money_sum
from retailflow.operators import lines as L
from retailflow.operators.sketches import heavy_hitters
from retailflow.plans.flow import OrderFlow

STAGES = ["raw", "blocked", "valid", "enriched", "internal", "external"]
# Relative standard deviation asked of distinct-count sketches; estimates stay
# within 3% with a wide margin.
DISTINCT_RSD = 0.005


def measures_by(lines: DataFrame, keys: list[str], with_qty: bool = True) -> DataFrame:
    """The standard measures per ``keys``, exact, without an expand step.

    Lines are first summed per (keys, order id), which spreads a hot key over
    its orders; the second aggregation then counts each order once.
    """
    partial = [F.count(F.lit(1)).alias("_lines"), money_sum().alias("_amount")]
    if with_qty:
        partial.append(F.sum("order_qty").cast("long").alias("_qty"))
    per_order = lines.groupBy(*keys, "order_id").agg(*partial)
    final = [F.sum("_lines").alias("line_count"), F.count("order_id").alias("order_count")]
    if with_qty:
        final.append(F.sum("_qty").cast("long").alias("qty_sum"))
    final.append(F.sum("_amount").cast(MONEY).alias("amount"))
    return per_order.groupBy(*keys).agg(*final)


def _timed_valid(flow: OrderFlow) -> DataFrame:
    valid = flow.valid().withColumn("event_time", parse_event_time("time"))
    return valid.filter(F.col("order_id").isNotNull() & F.col("event_time").isNotNull())


CUBE_DIMENSIONS = ["event_date", "to_location", "uom_type"]


def stage_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched stage by event day, destination and unit type, with every subtotal.

    Lines are shuffled once, by order id. Next to each other, an order's lines
    give the distinct cells of each of the eight groupings, in which the order
    counts once. Lines, units and amounts are first summed in its finest cells.
    """
    lines = _timed_valid(OrderFlow(spark, folder)).withColumn("event_date", utc_date("event_time"))
    keys, measures = [*CUBE_DIMENSIONS, "grouping_id"], ["order_count", "line_count", "qty_sum", "amount"]
    finest, *coarser = [F.struct(*[F.when(F.lit(not g & 4 >> i), F.col(c)).alias(c) for i, c in enumerate(CUBE_DIMENSIONS)], F.lit(g).alias("grouping_id"))
                        for g in range(2 ** len(CUBE_DIMENSIONS))]
    summed = lines.select("order_id", *CUBE_DIMENSIONS, "order_qty", "product_price").repartition("order_id").groupBy("order_id", *CUBE_DIMENSIONS).agg(
        F.lit(1).cast("long").alias("order_count"), F.count(F.lit(1)).alias("line_count"), F.sum("order_qty").cast("long").alias("qty_sum"), money_sum().alias("amount"))
    cells = summed.groupBy("order_id").agg(F.collect_list(F.struct(finest.alias("cell"), *measures)).alias("_finest"),
                                           *[F.collect_set(cell).alias(f"_{g}") for g, cell in enumerate(coarser)])
    no_sums = [F.lit(None).cast(kind).alias(m) for m, kind in zip(measures[1:], ("long", "long", MONEY))]
    counted = F.transform(F.flatten(F.array(*[f"_{g}" for g in range(len(coarser))])), lambda cell: F.struct(cell.alias("cell"), F.lit(1).cast("long").alias("order_count"), *no_sums))

    rows = cells.select(F.inline(F.concat("_finest", counted))).select("cell.*", *measures)
    rolled_up = [F.struct(cell.alias("cell"), F.lit(None).cast("long").alias("order_count"), *measures[1:]) for cell in coarser]
    itself = F.struct(F.struct(*keys).alias("cell"), *measures)
    every = rows.select(F.inline(F.when(F.col("grouping_id") == 0, F.array(itself, *rolled_up)).otherwise(F.array(itself))))
    return every.select("cell.*", *measures).groupBy(*keys).agg(
        F.sum("line_count").alias("line_count"), F.sum("order_count").alias("order_count"),
        F.sum("qty_sum").alias("qty_sum"), F.sum("amount").cast(MONEY).alias("amount"))


def stage_timeseries(spark: SparkSession, folder: str, grain: str = "hour") -> DataFrame:
    """Enriched-stage measures per time bucket of ``grain`` ('hour' or 'day') and destination."""
    if grain not in ("hour", "day"):
        raise ValueError("grain must be 'hour' or 'day'")
    lines = _timed_valid(OrderFlow(spark, folder)).withColumn("bucket", truncate_utc("event_time", grain))
    return measures_by(lines, ["bucket", "to_location"])


def _funnel(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Measures of all six stages per ``keys``, from one row per order instead of one per line and stage."""
    valid, internal = ~F.col("blocked"), F.col("route") == "internal"
    reached = {"raw": F.lit(True), "blocked": ~valid, "valid": valid, "internal": valid & internal, "external": valid & ~internal}
    per_order, total = [], []
    for stage, here in reached.items():
        count, amount = f"{stage}_lines", f"{stage}_amount"
        per_order += [F.count_if(here).alias(count), money_sum(F.when(here, F.col("product_price"))).alias(amount)]
        total += [F.sum(count).alias(count), F.count(F.when(F.col(count) > 0, F.col("order_id"))).alias(f"{stage}_orders"),
                  F.sum(amount).cast(MONEY).alias(amount)]
    sums = lines.groupBy(*keys, "order_id").agg(*per_order).groupBy(*keys).agg(*total)
    # Every valid line is enriched.
    rows = [F.struct(F.lit(stage).alias("stage"), *[F.col(f"{of}_{x}").alias(name) for x, name in
                                                   (("lines", "line_count"), ("orders", "order_count"), ("amount", "amount"))])
            for stage in STAGES for of in ["valid" if stage == "enriched" else stage]]
    return sums.select(*keys, F.inline(F.array(*rows)))


def stage_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, orders and amount at each of the six stages; every stage present."""
    counts = _funnel(OrderFlow(spark, folder).screened_routed(), [])
    return counts.select("stage", F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"), "order_count",
                         F.coalesce("amount", F.lit(0).cast(MONEY)).alias("amount"))


def daily_stage_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """The stage funnel per event day (null day for unreadable times)."""
    dated = OrderFlow(spark, folder).screened_routed().withColumn("event_date", utc_date(parse_event_time("time")))
    return _funnel(dated, ["event_date"]).filter("line_count > 0")


def top_destinations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` destinations receiving the most internal lines, ranked."""
    internal = OrderFlow(spark, folder).internal().filter(F.col("to_location").isNotNull())
    counts = internal.groupBy("to_location").agg(F.count(F.lit(1)).alias("line_count"))
    top = counts.orderBy(F.col("line_count").desc(), F.col("to_location").asc()).limit(k)
    order = Window.orderBy(F.col("line_count").desc(), F.col("to_location").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "to_location", "line_count")


def category_day_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines, units and amount per product category and event day."""
    flow = OrderFlow(spark, folder)
    valid = flow.valid().withColumn("event_time", parse_event_time("time")).filter(F.col("event_time").isNotNull())
    cats = flow.lookups.product_routes(("category",)).select(F.col("product_id").alias("_pid"), "category")
    joined = valid.join(cats, F.col("product_id") == F.col("_pid"), "left")
    return (joined.withColumn("event_date", utc_date("event_time")).groupBy("event_date", "category")
            .agg(F.count(F.lit(1)).alias("line_count"), F.sum("order_qty").cast("long").alias("qty_sum"),
                 money_sum().alias("amount")))


def split_route_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose valid lines went both to internal and to partner fulfilment."""
    routed = OrderFlow(spark, folder).routed_valid().filter(F.col("order_id").isNotNull())
    internal = F.col("route") == "internal"
    agg = routed.groupBy("order_id").agg(
        F.count(F.when(internal, True)).alias("internal_lines"),
        F.count(F.when(~internal, True)).alias("external_lines"),
        money_sum(F.when(internal, F.col("product_price"))).alias("internal_amount"),
        money_sum(F.when(~internal, F.col("product_price"))).alias("external_amount"))
    return agg.filter((F.col("internal_lines") > 0) & (F.col("external_lines") > 0))


def route_lane_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Internal lanes: lines and units from each source to each destination."""
    internal = OrderFlow(spark, folder).internal()
    return internal.groupBy("from_location", "to_location").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("order_qty").cast("long").alias("qty_sum"))


def destination_counts(internal: DataFrame) -> DataFrame:
    """Internal lines with a product, per destination (a null destination is its own row)."""
    return internal.groupBy("to_location").agg(F.count("product_id").alias("total_product"))


def destination_counts_named(spark: SparkSession, folder: str) -> DataFrame:
    """Internal line counts per destination, with the destination's name."""
    flow = OrderFlow(spark, folder)
    counts = destination_counts(flow.internal())
    names = flow.lookups.location_names().select(F.col("location_id").alias("_lid"), F.col("name").alias("to_location_name"))
    return (counts.join(names, F.col("to_location") == F.col("_lid"), "left")
            .select("to_location", "to_location_name", "total_product"))


def approx_daily_distinct_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and approximate distinct buyer addresses per event day."""
    raw = OrderFlow(spark, folder).raw()
    timed = raw.select("ip_address", utc_date(parse_event_time("time")).alias("event_date")) \
        .filter(F.col("event_date").isNotNull())
    return timed.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.approx_count_distinct("ip_address", DISTINCT_RSD).alias("approx_ips"))


def approx_distinct_orders_per_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Internal lines and approximate distinct orders per destination."""
    internal = OrderFlow(spark, folder).internal().filter(F.col("to_location").isNotNull())
    return internal.groupBy("to_location").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.approx_count_distinct("order_id", DISTINCT_RSD).alias("approx_orders"))


def heavy_hitter_products(spark: SparkSession, folder: str, support: float = 0.01,
                          tolerance: float = 0.005) -> DataFrame:
    """Products holding at least ``support`` of raw lines, found in one pass."""
    raw = OrderFlow(spark, folder).raw()
    hh = heavy_hitters(raw, "product_id", support, tolerance)
    return hh.select("product_id", F.col("est_count").alias("est_lines"))


def daily_fraud_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: lines, blocked lines and the blocked share."""
    screened = OrderFlow(spark, folder).screened()
    timed = screened.select("blocked", utc_date(parse_event_time("time")).alias("event_date")) \
        .filter(F.col("event_date").isNotNull())
    agg = timed.groupBy("event_date").agg(F.count(F.lit(1)).alias("line_count"),
                                          F.count(F.when(F.col("blocked"), True)).alias("blocked_lines"))
    return agg.withColumn("blocked_share", F.col("blocked_lines").cast("double") / F.col("line_count"))


def blocked_ip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per blocked address seen in orders: lines, orders, amount and first listing.

    Lines are summed per address before the join, so a gateway address with
    many lines is one row of it.
    """
    flow = OrderFlow(spark, folder)
    seen = measures_by(flow.raw().filter("ip_address IS NOT NULL"), ["ip_address"], with_qty=False)
    return seen.join(flow.lookups.first_listings(), "ip_address")


def unknown_product_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines whose product is not in the catalogue, per product id."""
    flow = OrderFlow(spark, folder)
    sold = measures_by(flow.valid().filter("product_id IS NOT NULL"), ["product_id"], with_qty=False)
    return sold.join(flow.lookups.product_routes(()).select("product_id"), "product_id", "left_anti")


def location_lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Location ids used by valid lines that have no document, per role."""
    from retailflow.operators.quality import location_misses

    flow = OrderFlow(spark, folder)
    ids = flow.lookups.location_names(()).select("location_id")
    return location_misses(flow.valid(), ids)


def internal_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The internal stage: valid lines routed to internal fulfilment."""
    return L.internal_lines(OrderFlow(spark, folder).routed(OrderFlow(spark, folder).enriched()))


def busiest_buyer_addresses(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` buyer addresses with the most distinct orders, ranked.

    Shared gateways and fraud candidates stand out here; ``blocked`` tells
    whether the address is on the blocklist. Ties go to the smaller address.
    """
    flow = OrderFlow(spark, folder)
    per_ip = measures_by(flow.raw().filter("ip_address IS NOT NULL"), ["ip_address"], with_qty=False)
    top = flow.screened(per_ip.orderBy(F.col("order_count").desc(), F.col("ip_address").asc()).limit(k))
    order = Window.orderBy(F.col("order_count").desc(), F.col("ip_address").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "ip_address", "order_count",
                      "line_count", "amount", "blocked")


# The dimensions of a stage table; the names are known from the enriched stage on.
PROFILED = ["product_id", "order_id", "order_qty", "from_location", "to_location", "unit_of_measures", "uom_type", "product_price", "ip_address"]
PROFILED_NAMES = ["to_location_name", "from_location_name"]


def stage_dimension_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, nulls and distinct values of every dimension at the raw, valid, enriched and internal stage.

    Each value is counted once for all stages, and combined before the
    shuffle, so a value that most lines share is no burden.
    """
    flow = OrderFlow(spark, folder)
    lines = L.add_location_names(flow.screened_routed(), flow.lookups.location_names())
    valid = ~F.col("blocked")
    # Adding 0.0 makes -0.0 and 0.0 one price.
    values = [F.struct(F.lit(c).alias("dimension"), (F.col(c) + 0.0 if c == "product_price" else F.col(c)).cast("string").alias("value"))
              for c in PROFILED + PROFILED_NAMES]
    stages = {"raw": F.lit(1), "valid": valid, "internal": valid & (F.col("route") == "internal")}
    per_value = lines.select(*[x.cast("int").alias(s) for s, x in stages.items()], F.inline(F.array(*values))) \
        .groupBy("dimension", "value").agg(*[F.sum(s).alias(s) for s in stages])
    counted = per_value.groupBy("dimension").agg(*[
        F.struct(F.sum(s).alias("lines"), F.sum(F.when(F.col("value").isNull(), F.col(s))).alias("nulls"),
                 F.count_if(F.col("value").isNotNull() & (F.col(s) > 0)).alias("kinds")).alias(s) for s in stages])
    wanted = [(stage, "valid" if stage == "enriched" else stage, c) for stage in ("raw", "valid", "enriched", "internal")
              for c in PROFILED + (PROFILED_NAMES if stage in ("enriched", "internal") else [])]
    rows = spark.createDataFrame(wanted, "stage string, of string, dimension string")
    found = F.when(F.col("of") == "raw", F.col("raw")).when(F.col("of") == "valid", F.col("valid")).otherwise(F.col("internal"))
    return F.broadcast(rows).join(counted, "dimension", "left").select("stage", "dimension", *[
        F.coalesce(found[x], F.lit(0)).alias(name) for x, name in (("lines", "line_count"), ("nulls", "null_count"), ("kinds", "distinct_count"))])
