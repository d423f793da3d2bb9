"""Idempotent micro-batch outputs.

A running aggregate in update mode emits the keys whose value changed in a
micro-batch. :class:`ChangelogWriter` stores those rows under
``<root>/batch_id=<N>/event_date=<day of the batch stamp>``. A batch whose
output is already complete is skipped, and an incomplete one is overwritten,
so a batch replayed after a failure is stored once. The current value per key
is the row of the highest batch id; the changelog is never summed.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.event_time import format_clock, utc_date

AVAILABLE_NOW = {"availableNow": True}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def publish_folder(spark: SparkSession, written: str, path: str) -> None:
    """Move a finished folder into place in one step, so that readers see all of it or nothing."""
    new, old = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (path, written))
    store = new.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(new.getParent())
    if not store.rename(old, new):
        raise OSError(f"could not move {written} to {path}")


def make_folder(spark: SparkSession, path: str) -> str:
    """Make a folder on the cluster's file system, so that a stream can start before its first file."""
    new = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    new.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(new)
    return path


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def batch_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    return path_exists(spark, f"{batch_path(root, batch_id)}/_SUCCESS")


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None) -> bool:
    """Write one micro-batch's rows under ``batch_id=N``; skip if already complete.

    The rows are written aside and then moved into place as a whole, so a
    stream that reads ``root`` gets each file once, also after a failure.
    ``sort_by`` orders rows within each file, so that filters on those
    columns skip row groups when the files are read back.
    """
    if batch_committed(df.sparkSession, root, batch_id):
        return False
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*(partition_by or []), *sort_by)
    # What a failed attempt left aside is replaced as a whole (static overwrite);
    # the _SUCCESS marker tells a finished batch.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    aside = batch_path(f"{root.rstrip('/')}/_unfinished", batch_id)
    writer.parquet(aside)
    publish_folder(df.sparkSession, aside, batch_path(root, batch_id))
    return True


class ChangelogWriter:
    """``foreachBatch`` function storing each micro-batch's changed rows.

    Rows get ``time`` (the batch stamp as ISO text) and ``event_date`` (its UTC
    day). ``transform`` may add columns (such as a message payload) before the
    write.
    """

    def __init__(self, root: str, transform: Callable[[DataFrame], DataFrame] | None = None, clock=None):
        self.root = root
        self.transform = transform
        self.clock = clock

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("time", format_clock(self.clock))
        if self.transform is not None:
            rows = self.transform(rows)
        rows = rows.withColumn("event_date", utc_date(F.to_timestamp(F.concat(F.col("time"), F.lit("Z")))))
        write_batch(rows, self.root, batch_id, ["event_date"])


def read_changelog(spark: SparkSession, root: str, columns: str | None = None) -> DataFrame:
    """All stored micro-batch rows, with ``batch_id`` as a 64-bit id.

    With ``columns`` (names and types) a changelog without rows, or not yet
    begun, reads as an empty table.
    """
    if columns:
        schema = f"{columns}, batch_id long, event_date date"
        return spark.read.schema(schema).parquet(root) if path_exists(spark, root) else spark.createDataFrame([], schema)
    return spark.read.parquet(root).withColumn("batch_id", F.col("batch_id").cast("long"))


def latest_by_key(changelog: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Current value per key: the row with the highest ``batch_id``."""
    latest = F.max_by(F.struct(*values, F.col("batch_id").cast("long").alias("batch_id")), F.col("batch_id")).alias("_l")
    return changelog.groupBy(*keys).agg(latest).select(*keys, *[f"_l.{v}" for v in values], "_l.batch_id")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def newest_complete_batch(spark: SparkSession, root: str) -> int | None:
    """Highest batch id under ``root`` whose output is complete."""
    ids = read_changelog(spark, root).select(F.max("batch_id")).first()[0]
    batch = ids
    while batch is not None and batch >= 0 and not batch_committed(spark, root, batch):
        batch -= 1
    return batch if batch is not None and batch >= 0 else None


def snapshot_current(spark: SparkSession, root: str, snapshot_root: str, keys: list[str],
                     values: list[str], upto: int | None = None) -> int | None:
    """Store the current view up to batch ``upto`` (default: newest complete) as ``upto=<B>``.

    A long-running changelog grows by one row per changed key and batch;
    readers of :func:`current_view` then read only the snapshot and the
    batches after it. Returns the snapshot's batch id.
    """
    upto = newest_complete_batch(spark, root) if upto is None else upto
    if upto is None:
        return None
    view = current_view(spark, root, keys, values, snapshot_root, upto=upto)
    view.write.mode("overwrite").parquet(f"{snapshot_root.rstrip('/')}/upto={upto}")
    return upto


def current_view(spark: SparkSession, root: str, keys: list[str], values: list[str],
                 snapshot_root: str | None = None, upto: int | None = None, columns: str | None = None) -> DataFrame:
    """Latest row per key: the newest snapshot (if any) plus the changelog after it."""
    log = read_changelog(spark, root, columns).select(*keys, *values, "batch_id")
    if upto is not None:
        log = log.filter(F.col("batch_id") <= upto)
    if snapshot_root and path_exists(spark, snapshot_root):
        snaps = spark.read.parquet(snapshot_root)
        if upto is not None:
            snaps = snaps.filter(F.col("upto") < upto)
        newest = snaps.select(F.max("upto")).first()[0]
        if newest is not None:
            base = snaps.filter(F.col("upto") == newest).select(*keys, *values, "batch_id")
            log = base.unionByName(log.filter(F.col("batch_id") > newest))
    return latest_by_key(log, keys, values)
