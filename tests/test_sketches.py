"""Approximate queries against exact answers computed by brute force."""

import math

from pyspark.sql import functions as F

from retailflow.operators.sketches import heavy_hitters
from retailflow.plans import analytics, orders
from tests.conftest import data_folder

FOLDER = data_folder("sf0.01")


def test_heavy_hitters_bounds_on_skewed_keys(spark):
    # A hot key with a third of the rows, a key near 1%, keys near 0.5% and a long tail,
    # spread over several partitions.
    rows = [(1,)] * 3400 + [(2,)] * 110 + [(3,)] * 45 + [(None,)] * 50
    rows += [(1000 + i % 2000,) for i in range(6400)]
    df = spark.createDataFrame(rows, "k long").repartition(7)
    exact = {r.k: r.n for r in df.filter("k IS NOT NULL").groupBy("k").agg(F.count("*").alias("n")).collect()}
    n = sum(exact.values())
    got = {r.k: r.est_count for r in heavy_hitters(df, "k", 0.01, 0.005).collect()}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
        if count < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.005 * n


def test_heavy_hitter_products_on_table(spark):
    raw = spark.read.parquet(f"{FOLDER}/raw_order_lines.parquet").filter("product_id IS NOT NULL")
    n = raw.count()
    exact = {r.product_id: r.n for r in raw.groupBy("product_id").agg(F.count("*").alias("n")).collect()}
    got = {r.product_id: r.est_lines for r in analytics.heavy_hitter_products(spark, FOLDER).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert not {k for k in got if exact[k] < 0.005 * n}
    assert all(abs(got[k] - exact[k]) <= 0.005 * n for k in got)


def test_approx_distinct_within_three_percent(spark):
    raw = spark.read.parquet(f"{FOLDER}/raw_order_lines.parquet")
    approx = analytics.approx_daily_distinct_ips(spark, FOLDER)
    from retailflow.functions.event_time import parse_event_time, utc_date

    exact = (raw.withColumn("event_date", utc_date(parse_event_time("time"))).filter("event_date IS NOT NULL")
             .groupBy("event_date").agg(F.count("*").alias("n"), F.count_distinct("ip_address").alias("ips")))
    joined = approx.join(exact, "event_date").collect()
    assert len(joined) == approx.count() == exact.count()
    for r in joined:
        assert r.line_count == r.n and abs(r.approx_ips - r.ips) <= 0.03 * r.ips
    per_dest = analytics.approx_distinct_orders_per_destination(spark, FOLDER)
    internal = analytics.OrderFlow(spark, FOLDER).internal().filter("to_location IS NOT NULL")
    exact = internal.groupBy("to_location").agg(F.count("*").alias("n"), F.count_distinct("order_id").alias("o"))
    for r in per_dest.join(exact, "to_location").collect():
        assert r.line_count == r.n and abs(r.approx_orders - r.o) <= 0.03 * r.o


def test_order_total_quantiles_within_rank_tolerance(spark):
    totals = sorted(float(r.total_amount) for r in orders.valid_order_totals(spark, FOLDER).collect()
                    if r.total_amount is not None)
    n = len(totals)
    got = orders.approx_order_total_quantiles(spark, FOLDER).first()
    assert got.order_count == n
    for q, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(totals) if v == value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
