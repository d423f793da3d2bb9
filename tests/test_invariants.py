"""Laws that tie the stages together, over whole tables."""

import pytest
from pyspark.sql import functions as F

from retailflow.plans import analytics, orders, quality, status
from tests.conftest import data_folder


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stage_laws(spark, name):
    folder = data_folder(name)
    raw = spark.read.parquet(f"{folder}/raw_order_lines.parquet")
    valid, blocked = orders.validate_stage(spark, folder), orders.fraud_lines(spark, folder)
    # Valid plus blocked lines are the raw lines as multisets.
    assert valid.unionByName(blocked).exceptAll(raw).count() == 0
    assert raw.exceptAll(valid.unionByName(blocked)).count() == 0
    enriched = orders.enrich_stage(spark, folder)
    assert enriched.count() == valid.count()
    routed = orders.route_stage(spark, folder)
    counts = {r.route: r.n for r in routed.groupBy("route").agg(F.count("*").alias("n")).collect()}
    assert sum(counts.values()) == enriched.count()
    dest = analytics.destination_counts_named(spark, folder).agg(F.sum("total_product")).first()[0]
    internal_with_product = routed.filter((F.col("route") == "internal") & F.col("product_id").isNotNull()).count()
    assert dest == internal_with_product
    funnel = {r.stage: r for r in analytics.stage_funnel(spark, folder).collect()}
    assert funnel["raw"].line_count == funnel["valid"].line_count + funnel["blocked"].line_count
    assert funnel["valid"].line_count == funnel["internal"].line_count + funnel["external"].line_count
    assert funnel["raw"].amount == funnel["valid"].amount + funnel["blocked"].amount
    # Ingestible and malformed lines are the whole table, as multisets.
    from retailflow.operators.quality import ingestible_lines

    malformed = orders.malformed_lines(spark, folder).drop("reason")
    assert malformed.unionByName(ingestible_lines(raw)).exceptAll(raw).count() == 0
    assert malformed.count() + ingestible_lines(raw).count() == raw.count()
    statuses = status.status_counts(spark, folder).agg(F.sum("orders")).first()[0]
    assert statuses == orders.distinct_orders(spark, folder).count()


def test_message_laws(spark):
    folder = data_folder("sf0.01")
    messages = spark.read.parquet(f"{folder}/order_messages.parquet")
    accepted = orders.decode_order_messages(spark, folder)
    rejected = orders.rejected_messages(spark, folder)
    assert accepted.count() + rejected.count() == messages.count()
    assert accepted.select("msg_id").intersect(rejected.select("msg_id")).count() == 0
    dup = quality.redelivered_messages(spark, folder).agg(F.sum(F.col("copies") - 1)).first()[0]
    assert messages.count() - messages.select("value").distinct().count() == dup
