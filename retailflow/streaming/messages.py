"""The message stage: decode JSON payloads as a stream, then total them.

Decoding writes one exactly-once file-sink dataset partitioned by
``outcome``: 'accepted' rows are typed order lines with their event time,
'rejected' rows keep the payload and the reason. Bad messages never stop the
stream. Downstream jobs read the accepted partition as a stream; the sink's
commit log guarantees they see each committed file once. Order totals take two
streams: one drops blocked lines and holds no state, the other only sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.functions import codec
from retailflow.operators import lines as L
from retailflow.operators.lookups import Lookups
from retailflow.session import job_dir
from retailflow.sources.tables import LINE_FIELD_TYPES, stream_source, stream_table
from retailflow.streaming.aggregators import AVAILABLE_NOW, TOTAL_COLUMNS, order_totals_stream
from retailflow.streaming.flow import ChainedQueries
from retailflow.streaming.sinks import ChangelogWriter, latest_by_key, make_folder, read_changelog, run_to_end, write_batch

DECODED_SCHEMA = T.StructType(
    [T.StructField("msg_id", T.LongType()), T.StructField("arrived_at", T.TimestampType())]
    + [T.StructField(c, LINE_FIELD_TYPES[c]) for c in codec.TYPED_LINE_ORDER]
    + [T.StructField("event_time", T.TimestampType()), T.StructField("value", T.StringType()),
       T.StructField("reason", T.StringType()), T.StructField("outcome", T.StringType())])


def message_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Messages (msg_id, arrived_at, value) from a Parquet stage folder or file."""
    return stream_table(spark, source, "order_messages", files_per_trigger)


def start_decode(spark: SparkSession, source: str, out: str, trigger: dict | None = None,
                 files_per_trigger: int | None = None, once: bool = False):
    """Decode messages from ``source`` into ``out/decoded`` (accepted and rejected).

    With ``once``, a payload delivered again is left out, however much later
    it comes; the stream keeps a digest of each payload for that.
    """
    messages = message_stream(spark, source, files_per_trigger)
    if once:
        messages = messages.withColumn("digest", F.sha2("value", 256)).dropDuplicates(["digest"]).drop("digest")
    classified = codec.classify_messages(messages)
    accepted = F.col("reason").isNull()
    rows = classified.select(
        "msg_id", "arrived_at", *codec.TYPED_LINE_ORDER, "event_time",
        F.when(~accepted, F.col("value")).alias("value"), "reason",
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"))
    return (rows.writeStream.format("parquet").partitionBy("outcome")
            .option("path", f"{out}/decoded").option("checkpointLocation", f"{out}/decode-checkpoint")
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def decoded_lines(spark: SparkSession, out: str) -> DataFrame:
    """Accepted messages as typed order lines (batch view)."""
    rows = spark.read.schema(DECODED_SCHEMA).parquet(f"{out}/decoded").filter(F.col("outcome") == "accepted")
    return rows.select("msg_id", "arrived_at", *codec.TYPED_LINE_ORDER, "event_time")


def decoded_rejects(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.schema(DECODED_SCHEMA).parquet(f"{out}/decoded").filter(F.col("outcome") == "rejected")
    return rows.select("msg_id", "arrived_at", "value", "reason")


def decode_order_messages_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the message stage as a stream, drained; the accepted lines."""
    out = job_dir(spark, "decoded-messages")
    run_to_end(start_decode(spark, stream_source(folder, "order_messages"), out))
    return decoded_lines(spark, out)


def ingest_messages_once(spark: SparkSession, folder: str) -> DataFrame:
    """Fill a raw stage from the message stage, each distinct payload once; the stored lines."""
    out = job_dir(spark, "ingested-messages")
    run_to_end(start_decode(spark, stream_source(folder, "order_messages"), out, once=True))
    return decoded_lines(spark, out).drop("msg_id", "arrived_at")


class ValidPrices:
    """``foreachBatch`` function storing the order id and price of each line whose address isn't blocked."""

    def __init__(self, folder: str, out: str):
        self.folder, self.out = folder, out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # One address may have most of the lines; adaptive execution, which streams switch off for their state, splits it.
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        valid = L.drop_blocked(batch, Lookups(spark, self.folder).blocked_addresses())
        write_batch(L.order_prices(valid), f"{self.out}/valid-prices", batch_id)


def start_message_totals(spark: SparkSession, out: str, folder: str, trigger: dict | None = None,
                         files_per_trigger: int | None = None) -> ChainedQueries:
    """Running order totals over the accepted messages in ``out/decoded``."""
    trigger, files = trigger or AVAILABLE_NOW, str(files_per_trigger or 1000)
    read = lambda schema, path: spark.readStream.schema(schema).format("parquet").option("maxFilesPerTrigger", files).load(path)
    accepted = read(DECODED_SCHEMA, f"{out}/decoded").filter(F.col("outcome") == "accepted")
    prices = L.order_prices(accepted).schema
    screened = (accepted.writeStream.foreachBatch(ValidPrices(folder, out))
                .option("checkpointLocation", f"{out}/valid-prices-checkpoint").trigger(**trigger).start())

    def start_totals():
        return (order_totals_stream(read(prices, make_folder(spark, f"{out}/valid-prices"))).writeStream.outputMode("update")
                .foreachBatch(ChangelogWriter(f"{out}/totals"))
                .option("checkpointLocation", f"{out}/totals-checkpoint").trigger(**trigger).start())

    return ChainedQueries(screened, start_totals, drain="availableNow" in trigger)


def message_stream_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the message stage and keep running order totals, drained; the final totals."""
    out = job_dir(spark, "message-totals")
    run_to_end(start_decode(spark, stream_source(folder, "order_messages"), out))
    run_to_end(start_message_totals(spark, out, folder))
    return latest_by_key(read_changelog(spark, f"{out}/totals", TOTAL_COLUMNS), ["order_id"], ["total_amount"]) \
        .select("order_id", "total_amount")
