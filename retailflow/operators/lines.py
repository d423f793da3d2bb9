"""The order-line stages: validate, enrich and route.

``raw -> valid`` drops lines whose ``ip_address`` exactly equals a blocked
address (case and spaces count; a null address passes). ``valid -> enriched``
adds the destination and source location names. ``enriched -> internal /
external`` routes each line by its product: route 1 is internal fulfilment,
everything else (other routes, null routes, unknown products) goes to the
partner. Decisions are per line, so an order can split across routes.

All joins are against de-duplicated lookups and never drop or multiply a
line; extra columns on the lines pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTERNAL_ROUTE_ID = 1


def drop_blocked(lines: DataFrame, blocked: DataFrame) -> DataFrame:
    """Lines whose address is not blocked (the valid stage)."""
    return lines.join(blocked, on="ip_address", how="left_anti").select(*lines.columns)


def keep_blocked(lines: DataFrame, blocked: DataFrame) -> DataFrame:
    """Lines whose address is blocked."""
    return lines.join(blocked, on="ip_address", how="left_semi").select(*lines.columns)


def mark_blocked(lines: DataFrame, blocked: DataFrame, flag: str = "blocked") -> DataFrame:
    """All lines with a boolean ``flag`` telling whether the address is blocked."""
    marks = blocked.select(F.col("ip_address").alias("_blocked_ip"), F.lit(True).alias("_hit"))
    joined = lines.join(marks, F.col("ip_address") == F.col("_blocked_ip"), "left")
    return joined.withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False))).drop("_blocked_ip", "_hit")


def add_location_names(lines: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``to_location_name`` and ``from_location_name`` (null on a miss).

    ``locations`` holds ``location_id`` and ``name``, one row per id.
    """
    out = lines
    for role in ("to", "from"):
        names = locations.select(F.col("location_id").alias(f"_{role}_id"),
                                 F.col("name").alias(f"{role}_location_name"))
        out = out.join(names, F.col(f"{role}_location") == F.col(f"_{role}_id"), "left").drop(f"_{role}_id")
    return out


def add_route(lines: DataFrame, routes: DataFrame, name: str = "route") -> DataFrame:
    """Add ``route``: 'internal' for catalogue route 1, else 'external'.

    ``routes`` holds ``product_id`` and ``route_id``, one row per product.
    The route id itself is not kept.
    """
    r = routes.select(F.col("product_id").alias("_route_pid"), F.col("route_id").alias("_route_id"))
    joined = lines.join(r, F.col("product_id") == F.col("_route_pid"), "left")
    route = F.when(F.col("_route_id") == INTERNAL_ROUTE_ID, F.lit("internal")).otherwise(F.lit("external"))
    return joined.withColumn(name, route).drop("_route_pid", "_route_id")


def internal_lines(routed: DataFrame, name: str = "route") -> DataFrame:
    return routed.filter(F.col(name) == "internal").drop(name)


def external_lines(routed: DataFrame, name: str = "route") -> DataFrame:
    return routed.filter(F.col(name) == "external").drop(name)


# Projections that feed the running aggregates and stage tables.
ORDER_PRICE_COLUMNS = ["time", "order_id", "product_price"]
DESTINATION_COLUMNS = ["product_id", "to_location"]


def order_prices(enriched: DataFrame) -> DataFrame:
    """The columns the order totals need: ``time``, ``order_id``, ``product_price``."""
    return enriched.select(*ORDER_PRICE_COLUMNS)


def destinations(internal: DataFrame) -> DataFrame:
    """The columns the destination counts need: ``product_id``, ``to_location``."""
    return internal.select(*DESTINATION_COLUMNS)
