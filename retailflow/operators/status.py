"""Order status.

Each stage an order reaches is an event: generated (1), validated (2),
enriched (3), routed (4) and external_routed (5). The current status is the
furthest stage reached, so events may arrive in any order and a status never
moves back. Events are an append-only log; the current status is a view over
it (or a streaming aggregation of it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATUS_RANKS = {"generated": 1, "validated": 2, "enriched": 3, "routed": 4, "external_routed": 5}


def rank_to_status(rank: F.Column) -> F.Column:
    expr = None
    for name, r in STATUS_RANKS.items():
        expr = (F.when(rank == r, F.lit(name)) if expr is None else expr.when(rank == r, F.lit(name)))
    return expr


def stage_events(lines: DataFrame, status: str) -> DataFrame:
    """One event per distinct order id among ``lines`` (one stage's output)."""
    return (lines.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
            .select("order_id", F.lit(status).alias("status"),
                    F.lit(STATUS_RANKS[status]).alias("stage_rank")))


def order_reach(routed: DataFrame, blocked: str = "blocked", route: str = "route") -> DataFrame:
    """Per order id: whether it has a valid line and an external line.

    ``routed`` holds every raw line with its ``blocked`` flag and its
    ``route`` (meaningful for unblocked lines).
    """
    valid = ~F.col(blocked)
    external = valid & (F.col(route) == "external")
    return (routed.filter(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.max(valid.cast("int")).alias("_valid"), F.max(external.cast("int")).alias("_external")))


def reach_events(reach: DataFrame) -> DataFrame:
    """Status events implied by an order's reach."""
    ranks = F.array(
        F.lit(1),
        *[F.when(F.col("_valid") == 1, F.lit(r)) for r in (2, 3, 4)],
        F.when(F.col("_external") == 1, F.lit(5)),
    )
    events = reach.select("order_id", F.explode(ranks).alias("stage_rank")).filter(F.col("stage_rank").isNotNull())
    return events.select("order_id", rank_to_status(F.col("stage_rank")).alias("status"),
                         F.col("stage_rank").cast("int").alias("stage_rank"))


def reach_current(reach: DataFrame) -> DataFrame:
    """Current status implied by an order's reach."""
    rank = (F.when(F.col("_external") == 1, F.lit(5)).when(F.col("_valid") == 1, F.lit(4))
            .otherwise(F.lit(1)))
    return reach.select("order_id", rank_to_status(rank).alias("status"), rank.cast("int").alias("stage_rank"))


def current_status(events: DataFrame) -> DataFrame:
    """Furthest stage per order over a status log (``order_id``, ``stage_rank``)."""
    best = events.groupBy("order_id").agg(F.max("stage_rank").alias("stage_rank"))
    return best.select("order_id", rank_to_status(F.col("stage_rank")).alias("status"),
                       F.col("stage_rank").cast("int").alias("stage_rank"))


def last_written_status(events: DataFrame, seq: str = "seq") -> DataFrame:
    """Alternative view: the status written last (highest ``seq``) per order."""
    last = events.groupBy("order_id").agg(F.max_by(F.struct("status", "stage_rank"), F.col(seq)).alias("_l"))
    return last.select("order_id", "_l.status", "_l.stage_rank")
