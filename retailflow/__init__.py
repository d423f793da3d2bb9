"""Retail order processing and analytics on Spark.

Orders arrive nested or as flat order lines. The library screens lines
against an IP blocklist, adds location names, routes each line to internal
or partner fulfilment, tracks every order's status, keeps running totals per
order and counts per destination, and lands each stage in day-partitioned
tables for cube and time-series queries. Every operator is a
``DataFrame -> DataFrame`` function, so the same code serves batch jobs and
Structured Streaming micro-batches.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
