"""Land the stages continuously: raw lines in, day-partitioned stage tables out.

The stream uses the Parquet file sink, whose commit log makes every
micro-batch land exactly once (readers of the table see only committed
files). Rows have the layout of :mod:`retailflow.plans.stages`, so
:func:`retailflow.plans.stages.stage_table` reads either.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from retailflow.plans.flow import OrderFlow
from retailflow.plans.stages import PARTITION_COLUMNS, stage_rows
from retailflow.sources.tables import stream_table
from retailflow.streaming.aggregators import AVAILABLE_NOW


def start_stage_landing(spark: SparkSession, source: str, folder: str, root: str, checkpoint: str,
                        trigger: dict | None = None, files_per_trigger: int | None = None):
    """Start landing raw lines from ``source`` into the stage tables under ``root``.

    Lookups are read when the query starts; restart the query to pick up
    lookup changes (the order flow re-reads them per micro-batch instead).
    """
    lines = stream_table(spark, source, "raw_order_lines", files_per_trigger)
    rows = stage_rows(OrderFlow(spark, folder, raw=lines))
    return (rows.writeStream.format("parquet").partitionBy(*PARTITION_COLUMNS)
            .option("path", root).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())
