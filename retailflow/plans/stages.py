"""Stage tables: the raw, valid, enriched and internal stages by event day.

All four stages land in one Parquet dataset partitioned by ``outcome``
('landed' or 'rejected'), ``stage`` and ``event_date``, written in a single
pass over the raw lines: each line is emitted once per stage it reaches.
Rows without an order id or a readable order time are rejected, with their
stage. Writes overwrite only the partitions present in the new rows, so
landing the same input again replaces rows instead of doubling them, and a
rebuilt day leaves every other day untouched. :func:`stage_table` gives the
view of one stage, pruned to its partitions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.functions.event_time import parse_event_time, utc_date
from retailflow.operators import lines as L
from retailflow.plans.flow import OrderFlow
from retailflow.session import job_dir, unsorted_writes
from retailflow.sources.tables import RAW_COLUMNS, RAW_LINE_SCHEMA

STAGE_NAMES = ["raw", "valid", "enriched", "internal"]
NAME_COLUMNS = ["to_location_name", "from_location_name"]
PARTITION_COLUMNS = ["outcome", "stage", "event_date"]


def stage_rows(flow: OrderFlow, lines: DataFrame | None = None, by_day: bool = False) -> DataFrame:
    """Every line once per stage it reaches, with ``event_time`` and the partition columns.

    With ``by_day`` the lines of a day are brought together, each line once,
    before they are multiplied: adaptive execution then writes few, evenly
    sized files per partition and splits a hot day over several tasks. Small
    location names are added afterwards, so that they don't travel with the
    lines; a join that moves the lines itself comes before.
    """
    def together(rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", "event_date") if by_day else rows

    raw, names = flow.raw() if lines is None else lines, flow.lookups.location_names()
    routed = flow.routed(flow.screened(raw)).withColumn("event_time", parse_event_time("time")).withColumn("event_date", utc_date("event_time"))
    if flow.lookups.names_leave_lines_in_place():
        named = L.add_location_names(together(routed), names)
    else:
        named = together(L.add_location_names(routed, names))
    ok = ~F.col("blocked")
    tags = F.array_compact(F.array(
        F.lit("raw"), F.when(ok, F.lit("valid")), F.when(ok, F.lit("enriched")),
        F.when(ok & (F.col("route") == "internal"), F.lit("internal"))))
    tagged = named.withColumn("stage", F.explode(tags))
    has_names = F.col("stage").isin("enriched", "internal")
    landed = F.col("order_id").isNotNull() & F.col("event_time").isNotNull()
    return tagged.select(
        *RAW_COLUMNS, *[F.when(has_names, F.col(c)).alias(c) for c in NAME_COLUMNS], "event_time",
        F.when(landed, F.lit("landed")).otherwise(F.lit("rejected")).alias("outcome"),
        "stage", "event_date")


def write_stage_rows(rows: DataFrame, root: str) -> None:
    """Replace the partitions present in ``rows`` and keep all others.

    Each task writes a file to every partition it has rows of, so ``rows``
    should lie by day (see :func:`stage_rows`).
    """
    with unsorted_writes(rows.sparkSession):
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PARTITION_COLUMNS).parquet(root))


def read_stages(spark: SparkSession, root: str) -> DataFrame:
    """All landed and rejected rows, also where there are none."""
    fields = [*RAW_LINE_SCHEMA.fields, *(T.StructField(c, T.StringType()) for c in NAME_COLUMNS), T.StructField("event_time", T.TimestampType()),
              T.StructField("outcome", T.StringType()), T.StructField("stage", T.StringType()), T.StructField("event_date", T.DateType())]
    return spark.read.schema(T.StructType(fields)).parquet(root)


def stage_table(spark: SparkSession, root: str, stage: str, outcome: str = "landed") -> DataFrame:
    """One landed stage (or its rejects) as a table with ``event_time`` and ``event_date``."""
    if stage not in STAGE_NAMES:
        raise ValueError(f"stage must be one of {STAGE_NAMES}")
    rows = read_stages(spark, root).filter((F.col("outcome") == outcome) & (F.col("stage") == stage))
    names = NAME_COLUMNS if stage in ("enriched", "internal") else []
    return rows.select(*RAW_COLUMNS, *names, "event_time", "event_date")


# Dimension columns kept by each stage table next to event_time.
STAGE_DIMENSIONS = {
    "raw": ["ip_address", "order_id", "product_id", "order_qty", "from_location", "to_location",
            "unit_of_measures", "uom_type", "product_price"],
    "enriched": ["ip_address", "order_id", "product_id", "order_qty", "from_location", "to_location",
                 "unit_of_measures", "uom_type", "product_price", "to_location_name", "from_location_name"],
}
STAGE_DIMENSIONS["valid"] = STAGE_DIMENSIONS["raw"]
STAGE_DIMENSIONS["internal"] = STAGE_DIMENSIONS["enriched"]


def stage_dimensions(spark: SparkSession, root: str, stage: str) -> DataFrame:
    """A stage table narrowed to ``event_time`` and its listed dimensions."""
    return stage_table(spark, root, stage).select("event_time", *STAGE_DIMENSIONS[stage], "event_date")


def stage_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows of every stage, with their ``stage``."""
    return read_stages(spark, root).filter(F.col("outcome") == "rejected").drop("outcome", "event_date")


def land_stage_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land all four stages from ``folder`` under ``root``; return landed lines per stage and day.

    ``root`` defaults to a new folder under the session's shared folder.
    """
    root = root or job_dir(spark, "stage-tables")
    write_stage_rows(stage_rows(OrderFlow(spark, folder), by_day=True), root)
    landed = read_stages(spark, root).filter(F.col("outcome") == "landed")
    return landed.groupBy("stage", "event_date").agg(F.count(F.lit(1)).alias("line_count"))


def rebuild_stage_day(spark: SparkSession, folder: str, day: _dt.date | str | None = None,
                      root: str | None = None) -> DataFrame:
    """Rebuild one event day of the valid stage table and return its rows.

    Only partition ``day`` of the valid stage is replaced; running it twice
    leaves the same table. ``day`` defaults to the earliest event day with a
    valid line.
    """
    root = root or job_dir(spark, "stage-tables")
    flow = OrderFlow(spark, folder)
    raw = flow.raw()
    dated = raw.withColumn("_day", utc_date(parse_event_time("time")))
    if day is None:
        day = flow.valid(dated).filter(F.col("order_id").isNotNull()).agg(F.min("_day")).first()[0]
    if day is None:  # no valid line, so no day to rebuild
        return stage_table(spark, root, "valid").drop("event_date")
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    chosen = dated.filter((F.col("_day") == F.lit(day)) & F.col("order_id").isNotNull()).drop("_day")
    no_names = [F.lit(None).cast("string").alias(c) for c in NAME_COLUMNS]
    rows = flow.valid(chosen).select(*RAW_COLUMNS, *no_names, parse_event_time("time").alias("event_time"))
    partition = f"{root.rstrip('/')}/outcome=landed/stage=valid/event_date={day}"
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(partition)
    return stage_table(spark, root, "valid").filter(F.col("event_date") == F.lit(day)).drop("event_date")
