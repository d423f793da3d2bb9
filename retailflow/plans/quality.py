"""Data-quality jobs over the raw stage, the message stage and the lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.operators import quality as Q
from retailflow.operators.lookups import first_match
from retailflow.plans.flow import OrderFlow


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that arrived more than once, identical in every column."""
    return Q.duplicate_lines(OrderFlow(spark, folder).raw())


def reused_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids carrying several order times."""
    return Q.reused_order_ids(OrderFlow(spark, folder).raw())


def late_arrivals(spark: SparkSession, folder: str, delay_seconds: float = 3600.0) -> DataFrame:
    """Per event day, lines that reached the raw stage more than ``delay_seconds`` late."""
    return Q.late_arrivals(OrderFlow(spark, folder).raw(), delay_seconds)


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads delivered more than once to the message stage."""
    return Q.redelivered_messages(OrderFlow(spark, folder).table("order_messages"))


def dimension_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids repeated in the catalogue or the location documents."""
    flow = OrderFlow(spark, folder)
    products = Q.key_conflicts(flow.table("products"), "product_id", "product")
    locations = Q.key_conflicts(flow.table("locations"), "location_id", "location")
    return products.unionByName(locations)


def location_names_first_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each location id resolved to its first-loaded document."""
    return first_match(OrderFlow(spark, folder).table("locations"), "location_id", ["name", "logistic_id"])


def product_routes_first_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each product id resolved to its first-loaded catalogue entry."""
    return first_match(OrderFlow(spark, folder).table("products"), "product_id",
                       ["product_name", "route_id", "category"])


def stage_rejects_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the stage tables reject, per stage, event day and reason.

    A line is rejected at every stage it reaches when it lacks an order id
    ('missing_order_id') or a readable order time ('bad_time'); the day is
    null when the time is unreadable.
    """
    from pyspark.sql import functions as F

    from retailflow.plans.stages import stage_rows

    rows = stage_rows(OrderFlow(spark, folder)).filter(F.col("outcome") == "rejected")
    reason = F.when(F.col("order_id").isNull(), F.lit("missing_order_id")).otherwise(F.lit("bad_time"))
    return rows.groupBy("stage", "event_date", reason.alias("reason")).agg(F.count(F.lit(1)).alias("line_count"))
