"""The continuous order flow: validate, enrich, route and export as chained streams.

The first stream takes raw lines. For each micro-batch, :class:`StageBatch`

1. reads the blocklist, catalogue and locations afresh, so entries added
   while the stream runs take effect on the next batch;
2. gives every line its location names and its ``fate`` ('blocked',
   'internal' or 'external') and stores it under ``lines/``, partitioned by
   batch, fate and event day; the valid, enriched, internal and external
   stages are views of it, in batch and as streams (:func:`stage_stream`);
3. appends status events (generated, validated, enriched, routed).

The second stream reads the external stage and keeps each order's external
lines in its state. An order that gets lines has its partner document written
anew and complete, without reading stored lines, however many batches the
order spans; then the status event external_routed is appended.

Every output is written under ``batch_id=N`` and a finished batch is
skipped, so a batch replayed after a failure is stored once; together with
the checkpoints this makes a stop and restart lose or double nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.functions.event_time import parse_event_time, utc_date
from retailflow.operators import documents, lines as L
from retailflow.operators import status as S
from retailflow.operators.document_files import deliver_all
from retailflow.operators.lookups import Lookups
from retailflow.plans.status import order_status_events
from retailflow.session import job_dir
from retailflow.sources.tables import RAW_COLUMNS, RAW_LINE_SCHEMA, stream_source, stream_table
from retailflow.streaming.sinks import (AVAILABLE_NOW, ChangelogWriter, batch_committed, current_view, latest_by_key, make_folder,
                                        newest_complete_batch, path_exists, read_changelog, run_to_end,
                                        snapshot_current, write_batch)

NAME_COLUMNS = ["to_location_name", "from_location_name"]


def line_fates(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Each line with its location names (null when blocked) and its ``fate``."""
    marked = L.mark_blocked(lines, lookups.blocked_addresses())
    named = L.add_location_names(marked, lookups.location_names())
    routed = L.add_route(named, lookups.product_routes())
    blocked = F.col("blocked")
    keep = [c for c in lines.columns]
    return routed.select(
        *keep, *[F.when(~blocked, F.col(c)).alias(c) for c in NAME_COLUMNS],
        F.when(blocked, F.lit("blocked")).otherwise(F.col("route")).alias("fate"))


class StageBatch:
    """``foreachBatch`` function taking one micro-batch of raw lines through the stages."""

    def __init__(self, folder: str, out: str):
        self.folder = folder
        self.out = out.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_committed(spark, f"{self.out}/status", batch_id):
            return
        # Streams run without adaptive execution for the sake of their state. This one has none, and its joins need skew splitting.
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        fates = line_fates(batch, Lookups(spark, self.folder)).withColumn("event_date", utc_date(parse_event_time("time")))
        write_batch(fates, f"{self.out}/lines", batch_id, ["fate", "event_date"], sort_by=["order_id"])
        # A replayed batch finds its lines written; the status follows those lines, whatever the lookups say by now.
        written = spark.read.schema(fates.schema).parquet(f"{self.out}/lines/batch_id={batch_id}")
        reach = (written.filter(F.col("order_id").isNotNull()).groupBy("order_id")
                 .agg(F.max((F.col("fate") != "blocked").cast("int")).alias("_valid"), F.lit(0).alias("_external")))
        write_batch(S.reach_events(reach).withColumn("seq", F.lit(batch_id).cast("long")), f"{self.out}/status", batch_id)


class DocumentBatch:
    """``foreachBatch`` function delivering the documents that changed, then logging their orders as exported."""

    def __init__(self, out: str, document_folder: str | None = None):
        """``document_folder`` (a shared mount) also receives each written document as ``<order_id>.json``.

        Orders are logged once all files of their batch are in place; if one can't be written, the stream fails and none is.
        """
        self.out = out.rstrip("/")
        self.document_folder = document_folder

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_committed(batch.sparkSession, f"{self.out}/exported", batch_id):
            return
        write_batch(batch, f"{self.out}/documents", batch_id)
        written = batch.sparkSession.read.schema(batch.schema).parquet(f"{self.out}/documents/batch_id={batch_id}")
        if self.document_folder:
            deliver_all(written, self.document_folder)
        write_batch(S.stage_events(written, "external_routed"), f"{self.out}/exported", batch_id)


class ChainedQueries:
    """Two streams of which the second reads what the first writes, handled as one.

    With ``drain`` the second is started when the first has read all its
    input; else both run at once.
    """

    def __init__(self, first, start_second, drain: bool):
        self.first, self.start_second = first, start_second
        self.second = None if drain else start_second()

    def awaitTermination(self) -> None:
        self.first.awaitTermination()
        if self.second is None and self.first.exception() is None:
            self.second = self.start_second()
        if self.second is not None:
            self.second.awaitTermination()

    def exception(self):
        return self.first.exception() or (self.second.exception() if self.second else None)

    def stop(self) -> None:
        for query in (self.first, self.second):
            if query is not None:
                query.stop()


def start_stages(spark: SparkSession, source: str, folder: str, out: str, trigger: dict | None = None,
                 files_per_trigger: int | None = None):
    """Start taking raw lines from ``source`` through the stages, stored under ``out``."""
    lines = stream_table(spark, source, "raw_order_lines", files_per_trigger)
    return (lines.writeStream.foreachBatch(StageBatch(folder, out))
            .option("checkpointLocation", f"{out}/checkpoint").trigger(**(trigger or AVAILABLE_NOW)).start())


def start_documents(spark: SparkSession, out: str, trigger: dict | None = None, files_per_trigger: int | None = None,
                    document_folder: str | None = None):
    """Start keeping one partner document for each order with external lines in the stages under ``out``."""
    docs = documents.partner_documents(stage_stream(spark, out, "external", files_per_trigger))
    return (docs.writeStream.outputMode("update").foreachBatch(DocumentBatch(out, document_folder))
            .option("checkpointLocation", f"{out}/document-checkpoint").trigger(**(trigger or AVAILABLE_NOW)).start())


def start_order_flow(spark: SparkSession, source: str, folder: str, out: str,
                     trigger: dict | None = None, files_per_trigger: int | None = None,
                     document_folder: str | None = None) -> ChainedQueries:
    """Start the whole order flow over raw lines from ``source``; outputs under ``out``."""
    stages = start_stages(spark, source, folder, out, trigger, files_per_trigger)
    return ChainedQueries(stages, lambda: start_documents(spark, out, trigger, document_folder=document_folder),
                          drain="availableNow" in (trigger or AVAILABLE_NOW))


STORED_SCHEMA = T.StructType(
    [*RAW_LINE_SCHEMA.fields, *(T.StructField(c, T.StringType()) for c in [*NAME_COLUMNS, "fate"]),
     T.StructField("batch_id", T.LongType()), T.StructField("event_date", T.DateType())])


def stored_lines(spark: SparkSession, out: str) -> DataFrame:
    """All lines the flow has stored, also where there are none."""
    if not path_exists(spark, f"{out}/lines"):
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(f"{out}/lines")


def stage_stream(spark: SparkSession, out: str, stage: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stage that the flow writes under ``out``, as a stream for the next job."""
    reader = spark.readStream.format("parquet").schema(STORED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return _stage_view(reader.load(make_folder(spark, f"{out}/lines")), stage)


def flow_lines(spark: SparkSession, out: str) -> DataFrame:
    """Every line the flow has seen, with names and fate."""
    return stored_lines(spark, out).select(*RAW_COLUMNS, *NAME_COLUMNS, "fate")


def flow_stage(spark: SparkSession, out: str, stage: str) -> DataFrame:
    """A stage view: 'valid', 'enriched', 'internal', 'external' or 'blocked'."""
    return _stage_view(stored_lines(spark, out), stage)


def _stage_view(lines: DataFrame, stage: str) -> DataFrame:
    if stage == "valid":
        return lines.filter(F.col("fate") != "blocked").select(*RAW_COLUMNS)
    if stage == "enriched":
        return lines.filter(F.col("fate") != "blocked").select(*RAW_COLUMNS, *NAME_COLUMNS)
    if stage in ("internal", "external"):
        return lines.filter(F.col("fate") == stage).select(*RAW_COLUMNS, *NAME_COLUMNS)
    if stage == "blocked":
        return lines.filter(F.col("fate") == "blocked").select(*RAW_COLUMNS)
    raise ValueError(f"unknown stage {stage!r}")


def flow_documents(spark: SparkSession, out: str) -> DataFrame:
    """Current partner document per order: the latest one written (after the newest snapshot)."""
    return current_view(spark, f"{out}/documents", ["order_id"], ["document", "line_count"], f"{out}/document-snapshots")


def compact_documents(spark: SparkSession, out: str) -> int | None:
    """Snapshot the current documents so that readers skip older document batches."""
    return snapshot_current(spark, f"{out}/documents", f"{out}/document-snapshots", ["order_id"],
                            ["document", "line_count"])


def flow_status(spark: SparkSession, out: str, upto: int | None = None) -> DataFrame:
    """Current status per order: the newest status snapshot plus the log after it.

    The current status is a maximum, so a snapshot combines with later events
    by taking the maximum again. ``upto`` limits the log to batches up to it.
    """
    log = read_changelog(spark, f"{out}/status").select("order_id", "stage_rank", "batch_id")
    if upto is not None:
        log = log.filter(F.col("batch_id") <= upto)
    exported = read_changelog(spark, f"{out}/exported", "order_id long, stage_rank int").select("order_id", "stage_rank")
    snaps = f"{out}/status-snapshots"
    if path_exists(spark, snaps):
        snapshot = spark.read.parquet(snaps)
        if upto is not None:
            # Only older snapshots: a snapshot at ``upto`` may be the one being written.
            snapshot = snapshot.filter(F.col("upto") < upto)
        newest = snapshot.select(F.max("upto")).first()[0]
        if newest is not None:
            base = snapshot.filter(F.col("upto") == newest).select("order_id", "stage_rank",
                                                                   F.lit(newest).cast("long").alias("batch_id"))
            log = base.unionByName(log.filter(F.col("batch_id") > newest))
    return S.current_status(log.select("order_id", "stage_rank").union(exported))


def compact_status(spark: SparkSession, out: str) -> int | None:
    """Snapshot the current status per order up to the newest finished batch."""
    upto = newest_complete_batch(spark, f"{out}/status")
    if upto is None:
        return None
    snapshot = flow_status(spark, out, upto=upto).select("order_id", "stage_rank")
    snapshot.write.mode("overwrite").parquet(f"{out}/status-snapshots/upto={upto}")
    return upto


def continuous_order_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Run the order flow over the raw stage until drained; each line with its fate."""
    out = job_dir(spark, "order-flow")
    run_to_end(start_order_flow(spark, stream_source(folder, "raw_order_lines"), folder, out))
    return flow_lines(spark, out)


STATUS_LOG_SCHEMA = "order_id long, status string, stage_rank int"


def start_status_current(spark: SparkSession, out: str, trigger: dict | None = None,
                         files_per_trigger: int | None = None, log: str | None = None):
    """Keep the current status per order as a stream over a status log, by default the flow's.

    The current status is the highest stage rank seen, so an event read twice
    (a replayed batch) changes nothing. Changed orders are stored per
    micro-batch under ``status-current/``.
    """
    def read(path: str) -> DataFrame:
        reader = spark.readStream.format("parquet").schema(STATUS_LOG_SCHEMA)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
        return reader.load(path)

    events = read(log) if log else read(f"{out}/status").union(read(make_folder(spark, f"{out}/exported")))
    best = events.groupBy("order_id").agg(F.max("stage_rank").alias("stage_rank"))
    return (best.writeStream.outputMode("update").foreachBatch(ChangelogWriter(f"{out}/status-current"))
            .option("checkpointLocation", f"{out}/status-current-checkpoint")
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def streamed_status(spark: SparkSession, out: str) -> DataFrame:
    """Current status per order as kept by :func:`start_status_current`."""
    latest = latest_by_key(read_changelog(spark, f"{out}/status-current", "order_id long, stage_rank int"), ["order_id"], ["stage_rank"])
    return latest.select("order_id", S.rank_to_status(F.col("stage_rank")).alias("status"),
                         F.col("stage_rank").cast("int").alias("stage_rank"))


def status_stream_current(spark: SparkSession, folder: str) -> DataFrame:
    """Log the status events of all orders and stream the log, drained; the current status of every order."""
    out = job_dir(spark, "order-status")
    order_status_events(spark, folder, out)
    run_to_end(start_status_current(spark, out, log=f"{out}/status_log"))
    return streamed_status(spark, out)
