"""Order-line stages and order totals as batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions import codec
from retailflow.functions.event_time import parse_event_time, with_event_time
from retailflow.functions.money import money_sum
from retailflow.operators import documents, flatten, lines as L, quality
from retailflow.plans import delivery
from retailflow.plans.flow import OrderFlow
from retailflow.session import job_dir


def order_totals(valid: DataFrame) -> DataFrame:
    """Exact sum of line prices per order id (quantity is not applied)."""
    return (valid.filter(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(money_sum("product_price").alias("total_amount")))


def valid_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total of each order over its lines that passed the fraud check."""
    return order_totals(OrderFlow(spark, folder).valid())


def order_run_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total per order occurrence: reused order ids are kept apart by their order time."""
    valid = OrderFlow(spark, folder).valid()
    timed = valid.select("order_id", "product_price", parse_event_time("time").alias("event_time"))
    return (timed.filter(F.col("order_id").isNotNull() & F.col("event_time").isNotNull())
            .groupBy("order_id", "event_time")
            .agg(money_sum().alias("total_amount"), F.count(F.lit(1)).alias("line_count")))


def order_total_payloads(spark: SparkSession, folder: str, clock=None) -> DataFrame:
    """Each valid order total formatted as the published message, stamped with ``clock``."""
    return codec.total_payloads(valid_order_totals(spark, folder), clock)


def approx_order_total_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid order totals.

    Rank error is at most n / ``accuracy``; partial summaries are merged, so
    no task holds all totals.
    """
    totals = valid_order_totals(spark, folder).filter(F.col("total_amount").isNotNull())
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return totals.agg(F.count(F.lit(1)).alias("order_count"), q.alias("_q")).select(
        "order_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order ids published on the raw stage."""
    raw = OrderFlow(spark, folder).raw()
    return raw.select("order_id").filter(F.col("order_id").isNotNull()).distinct()


def validate_stage(spark: SparkSession, folder: str, root: str | None = None, run_id: str = "0") -> DataFrame:
    """Write raw lines to the valid stage or, if blocked, to its side output; return the valid ones.

    Orders with a valid line are logged as validated. ``root`` holds the
    outputs and defaults to a new folder under the shared folder.
    """
    root = root or job_dir(spark, "order-flow")
    screened = OrderFlow(spark, folder).screened()
    written = delivery.write_split(screened, root, "validated", "blocked", run_id)
    valid = written.filter(~F.col("blocked")).drop("blocked")
    delivery.record_status(valid, root, "validated", run_id)
    return valid


def fraud_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines blocked by the IP blocklist."""
    return OrderFlow(spark, folder).blocked()


def validate_as_of_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line with ``blocked``: listed at or before the line arrived."""
    flow = OrderFlow(spark, folder)
    raw = flow.raw()
    listed = flow.lookups.first_listings().select(F.col("ip_address").alias("_ip"), "first_listed")
    joined = raw.join(listed, F.col("ip_address") == F.col("_ip"), "left")
    blocked = F.coalesce(F.col("first_listed") <= F.col("arrived_at"), F.lit(False))
    return joined.select(*raw.columns, blocked.alias("blocked"))


def orders_to_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with lines that were let through before their buyer's address was first listed.

    Per order: such lines, those that partners fulfil, their amount and the
    earliest listing.
    """
    flow = OrderFlow(spark, folder)
    late = flow.raw().join(flow.lookups.first_listings(), "ip_address").filter("order_id IS NOT NULL AND first_listed > arrived_at")
    return flow.routed(late).groupBy("order_id").agg(
        F.count("*").alias("line_count"), F.count_if(F.col("route") == "external").alias("partner_lines"),
        money_sum().alias("amount"), F.min("first_listed").alias("listed_at"))


def enrich_stage(spark: SparkSession, folder: str, root: str | None = None, run_id: str = "0") -> DataFrame:
    """Write valid lines with their location names to the enriched stage and log their orders as enriched."""
    root = root or job_dir(spark, "order-flow")
    written = delivery.write_run(OrderFlow(spark, folder).enriched(), root, "enriched", run_id)
    delivery.record_status(written, root, "enriched", run_id)
    return written


def route_stage(spark: SparkSession, folder: str, root: str | None = None, run_id: str = "0") -> DataFrame:
    """Write enriched lines to the internal or the external stage and log their orders as routed."""
    root = root or job_dir(spark, "order-flow")
    flow = OrderFlow(spark, folder)
    written = delivery.write_split(flow.routed(flow.enriched()), root, "routed", "route", run_id)
    delivery.record_status(written, root, "routed", run_id)
    return written


def export_external_orders(spark: SparkSession, folder: str, root: str | None = None, run_id: str = "0") -> DataFrame:
    """Write one partner document per order with externally routed lines.

    Orders are logged as external_routed once their documents are written.
    """
    root = root or job_dir(spark, "order-flow")
    flow = OrderFlow(spark, folder)
    external = L.external_lines(flow.routed(flow.enriched()))
    written = delivery.write_run(documents.partner_documents(external), root, "partner_documents", run_id)
    delivery.record_status(written, root, "external_routed", run_id)
    return written


def partner_document_files(spark: SparkSession, folder: str, root: str | None = None, run_id: str = "0") -> DataFrame:
    """Deliver each order's partner document as a file named after the order and read the files back.

    Orders are logged as external_routed once their file is in place; an
    order whose file could not be written is neither logged nor returned.
    """
    root = root or job_dir(spark, "order-flow")
    flow = OrderFlow(spark, folder)
    written = documents.write_document_files(documents.partner_documents(L.external_lines(flow.routed(flow.enriched()))), f"{root}/partner_files")
    delivered = written.filter("file_name IS NOT NULL")
    delivery.record_status(delivered, root, "external_routed", run_id)
    files = documents.read_document_files(delivered, f"{root}/partner_files")
    return files.withColumn("line_count", F.json_array_length("document").cast("long"))


def flatten_publish_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten nested orders, publish the lines to a raw stage and log their orders as generated."""
    root = job_dir(spark, "order-flow")
    return publish_orders(spark, folder, f"{root}/raw", f"{root}/status_log/status_of=generated")


def publish_orders(spark: SparkSession, folder: str, raw_stage: str, status_log: str,
                   run_id: str = "0") -> DataFrame:
    """Flatten nested orders, publish the lines to the raw stage and log 'generated'.

    Each distinct order id that produced a line gets one 'generated' event;
    orders without lines get none. Lines and events land under
    ``run_id=<run_id>``: publishing the same run again replaces that run's
    rows instead of doubling them. Returns the published lines (computed
    from the nested orders, not read back, so a later rerun cannot pull
    files from under the result).
    """
    from retailflow.operators import status as S

    lines = flatten.flatten_orders(OrderFlow(spark, folder).table("nested_orders"))
    run = F.lit(str(run_id)).alias("run_id")
    for rows, path in ((lines, raw_stage), (S.stage_events(lines, "generated"), status_log)):
        (rows.select("*", run).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(path))
    return lines


def process_nested_orders(spark: SparkSession, folder: str, root: str | None = None, run_id: str = "0") -> DataFrame:
    """Take nested orders through all stages, each reading what the one before it wrote.

    Under ``root`` are then the stages, the partner documents, the status log
    and the order totals as messages. Returns how each order ended: its lines
    by fate, the total of those that passed the fraud check, and its status.
    """
    root = root or job_dir(spark, "order-flow")
    flow = OrderFlow(spark, folder)
    raw = delivery.write_run(flatten.flatten_orders(flow.table("nested_orders")), root, "raw", run_id)
    delivery.record_status(raw, root, "generated", run_id)
    screened = delivery.write_split(flow.screened(raw), root, "validated", "blocked", run_id)
    valid = screened.filter(~F.col("blocked")).drop("blocked")
    delivery.record_status(valid, root, "validated", run_id)
    enriched = delivery.write_run(L.add_location_names(valid, flow.lookups.location_names()), root, "enriched", run_id)
    delivery.record_status(enriched, root, "enriched", run_id)
    routed = delivery.write_split(flow.routed(enriched), root, "routed", "route", run_id)
    delivery.record_status(routed, root, "routed", run_id)
    exported = delivery.write_run(documents.partner_documents(L.external_lines(routed)), root, "partner_documents", run_id)
    delivery.record_status(exported, root, "external_routed", run_id)
    messages = codec.total_payloads(order_totals(valid)).filter("value IS NOT NULL")
    delivery.write_run(messages, root, "order_total_messages", run_id)

    fate = ["order_id", "product_price", "route"]
    ended = routed.select(fate).union(screened.filter("blocked").withColumn("route", F.lit("blocked")).select(fate))
    passed = F.when(F.col("route") != "blocked", F.col("product_price"))
    counts = ended.groupBy("order_id").agg(
        F.count("*").alias("line_count"), *[F.count_if(F.col("route") == r).alias(f"{r}_lines") for r in ("blocked", "internal", "external")],
        money_sum(passed).alias("total_amount"))
    status = F.when(F.col("external_lines") > 0, "external_routed").when(F.col("internal_lines") > 0, "routed").otherwise("generated")
    return counts.withColumn("status", status)


def partner_documents_from_messages(spark: SparkSession, folder: str, root: str | None = None, run_id: str = "0") -> DataFrame:
    """Take stage messages through the whole flow to one partner document per order.

    A document holds its messages as they were sent, also members that the
    flow doesn't know, with the location names added. Unreadable messages go
    to ``rejected_messages``. Orders are logged as external_routed once their
    documents are written.
    """
    root = root or job_dir(spark, "order-flow")
    flow = OrderFlow(spark, folder)
    classified = delivery.write_run(codec.classify_messages(flow.table("order_messages")), root, "classified_messages", run_id)
    delivery.write_run(codec.rejected(classified), root, "rejected_messages", run_id)
    external = L.external_lines(flow.routed(flow.enriched(classified.filter(F.col("reason").isNull()))))
    objects = documents.sent_objects(external, "value", ["to_location_name", "from_location_name"])
    written = delivery.write_run(documents.bundle_objects(objects), root, "partner_documents", run_id)
    delivery.record_status(written, root, "external_routed", run_id)
    return written


def nested_order_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Nested orders that give no line, with the reason."""
    return flatten.order_rejects(OrderFlow(spark, folder).table("nested_orders"))


def parse_event_time_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines with ``event_time`` and ``event_date``."""
    return with_event_time(OrderFlow(spark, folder).raw())


def malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that lack an order id or a readable order time, with the reason."""
    return quality.malformed_lines(OrderFlow(spark, folder).raw())


def encode_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines as the JSON payloads a stage sends."""
    return codec.encode_lines(OrderFlow(spark, folder).raw())


def decode_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stage messages decoded into typed order lines; unreadable ones are left out."""
    return codec.decoded_lines(codec.classify_messages(OrderFlow(spark, folder).table("order_messages")))


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stage messages that cannot become typed order lines, with the reason."""
    return codec.rejected(codec.classify_messages(OrderFlow(spark, folder).table("order_messages")))
