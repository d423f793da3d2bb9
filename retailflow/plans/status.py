"""Order status jobs: the event log, the current status and its reports.

An order is 'generated' once published, 'validated', 'enriched' and 'routed'
once it has a line that passed the blocklist, and 'external_routed' once one
of those lines goes to partner fulfilment. One aggregation per order id
yields both the events and the current status.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators import status as S
from retailflow.plans import delivery
from retailflow.plans.flow import OrderFlow
from retailflow.session import job_dir


def _reach(flow: OrderFlow) -> DataFrame:
    return S.order_reach(flow.screened_routed())


def order_status_events(spark: SparkSession, folder: str, root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Append one event per order id and stage reached to the status log and return them.

    Repeating a run under its ``run_id`` replaces that run's events; without
    one, each call is a new run.
    """
    events = S.reach_events(_reach(OrderFlow(spark, folder)))
    return delivery.write_run(events, root or job_dir(spark, "order-status"), "status_log/status_of=all", run_id or uuid.uuid4().hex)


def order_status_current(spark: SparkSession, folder: str, root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Log the orders' status events and bring the status table up to date; the furthest stage of each order."""
    root = root or job_dir(spark, "order-status")
    return delivery.upsert_status(order_status_events(spark, folder, root, run_id), root)


def furthest_stages(spark: SparkSession, folder: str) -> DataFrame:
    """The furthest stage each order reached, without writing anything."""
    return S.reach_current(_reach(OrderFlow(spark, folder)))


def status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Current status of every order."""
    return furthest_stages(spark, folder).select("order_id", "status")


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of orders per current status."""
    return furthest_stages(spark, folder).groupBy("status").agg(F.count(F.lit(1)).alias("orders"))


def status_lookup(spark: SparkSession, folder: str, order_id: int | None = None) -> DataFrame:
    """Current status of one order id; no row for an id never seen.

    0 is an ordinary id. Without ``order_id`` the smallest published order id
    is looked up.

    Only that order's lines are read (the filter reaches the Parquet scan),
    since an order's status depends on its own lines alone.
    """
    flow = OrderFlow(spark, folder)
    if order_id is None:
        order_id = flow.raw().agg(F.min("order_id")).first()[0]
    lines = flow.raw().filter(F.col("order_id") == F.lit(order_id).cast("long"))
    reach = S.order_reach(flow.routed(flow.screened(lines)))
    return S.reach_current(reach).select("order_id", "status")
