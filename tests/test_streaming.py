"""Streams equal their batch results, across batch boundaries and restarts."""

import datetime as dt
import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from retailflow.plans import analytics, orders, status
from retailflow.sources.tables import RAW_LINE_SCHEMA
from retailflow.streaming import aggregators, flow, messages, previews, windows
from retailflow.streaming.sinks import ChangelogWriter, latest_by_key, read_changelog, run_to_end
from tests.compare import assert_same, spark_rows
from tests.conftest import data_folder
from tests.small_tables import line, product, write_tables

FOLDER = data_folder("sf0.01")


def replay(spark, df, stage_dir, parts=3, tie="order_id"):
    """Append ``df`` to ``stage_dir`` as ``parts`` files in arrival order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("arrived_at", tie)))
    for p in range(1, parts + 1):
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(stage_dir)
    return stage_dir


@pytest.fixture(scope="module")
def stage(spark, tmp_path_factory):
    raw = spark.read.parquet(f"{FOLDER}/raw_order_lines.parquet")
    return replay(spark, raw, str(tmp_path_factory.mktemp("stage") / "raw"))


def fresh(tmp_path_factory, name):
    return str(tmp_path_factory.mktemp(name))


def test_order_totals_stream_equals_batch(spark, stage, tmp_path_factory):
    out = fresh(tmp_path_factory, "totals")
    run_to_end(aggregators.start_order_totals(aggregators.valid_stream(spark, stage, FOLDER, 1), out))
    changelog = read_changelog(spark, f"{out}/changelog")
    assert changelog.select("batch_id").distinct().count() == 3
    current = aggregators.current_totals(spark, out).select("order_id", "total_amount")
    assert_same(spark_rows(current), spark_rows(orders.valid_order_totals(spark, FOLDER)), "totals")
    sample = changelog.filter(F.col("value").isNotNull()).first()
    message = json.loads(sample.value)
    assert set(message) == {"time", "order_id", "total_amount"} and all(isinstance(v, str) for v in message.values())


@pytest.mark.parametrize("stop_after", [1, 2])
def test_restart_from_checkpoint_loses_and_doubles_nothing(spark, stage, stop_after):
    got = aggregators.resume_order_totals_after_stop(spark, FOLDER, stop_after=stop_after, source=stage)
    assert_same(spark_rows(got), spark_rows(orders.valid_order_totals(spark, FOLDER)), "resumed totals")


def test_repeated_batch_is_stored_once(spark, tmp_path_factory):
    root = fresh(tmp_path_factory, "changelog")
    writer = ChangelogWriter(root, clock=dt.datetime(2026, 2, 2))
    batch = spark.createDataFrame([(1, 10), (2, 20)], "order_id long, total long")
    writer(batch, 0)
    writer(batch, 0)
    writer(spark.createDataFrame([(1, 15)], "order_id long, total long"), 1)
    stored = read_changelog(spark, root)
    assert stored.count() == 3
    from retailflow.streaming.sinks import batch_committed, write_batch

    assert batch_committed(spark, root, 0)
    assert write_batch(batch, root, 0, ["order_id"]) is False
    assert sorted(tuple(r) for r in latest_by_key(stored, ["order_id"], ["total"]).collect()) == [(1, 15, 1), (2, 20, 0)]


def test_snapshot_then_more_batches_keeps_the_current_view(spark, stage, tmp_path_factory):
    out = fresh(tmp_path_factory, "compact")
    run_to_end(aggregators.start_order_totals(aggregators.valid_stream(spark, stage, FOLDER, 1), out, trigger={"availableNow": True}))
    assert aggregators.compact_totals(spark, out) == 2
    # The view now reads the snapshot; a later batch updates on top of it.
    from retailflow.streaming.sinks import ChangelogWriter

    some = aggregators.current_totals(spark, out).select("order_id", "total_amount").limit(3)
    ChangelogWriter(f"{out}/changelog")(some.withColumn("total_amount", F.lit(1).cast("decimal(18,2)")), 3)
    view = aggregators.current_totals(spark, out)
    assert view.filter(F.col("batch_id") == 3).count() == 3
    expected = orders.valid_order_totals(spark, FOLDER)
    assert view.count() == expected.count()
    assert view.filter(F.col("batch_id") < 3).select("order_id", "total_amount").exceptAll(expected).count() == 0


def test_destination_and_window_streams_equal_batch(spark, stage, tmp_path_factory):
    out = fresh(tmp_path_factory, "dest")
    run_to_end(flow.start_stages(spark, stage, FOLDER, f"{out}/stages", files_per_trigger=1))
    counted = aggregators.start_destination_counts(flow.stage_stream(spark, f"{out}/stages", "internal", 20), out)
    run_to_end(counted)
    got = latest_by_key(read_changelog(spark, f"{out}/changelog"), ["to_location"], ["total_product"]).drop("batch_id")
    expected = analytics.destination_counts(analytics.OrderFlow(spark, FOLDER).internal())
    assert_same(spark_rows(got), spark_rows(expected), "destinations")
    # Every internal line was reported by the trigger that counted it, and a few were shown.
    seen = previews.reports(counted, "destination_rows")
    assert len(seen) > 1 and sum(r["row_count"] for r in seen) == analytics.OrderFlow(spark, FOLDER).internal().count()
    assert all(0 < len(json.loads(r["some_rows"])) <= 20 and set(json.loads(r["some_rows"])[0]) <= {"product_id", "to_location"} for r in seen)
    out = fresh(tmp_path_factory, "windows")
    run_to_end(windows.start_windowed_counts(spark, stage, out, files_per_trigger=1))
    batch = windows.windowed_counts(spark.read.parquet(f"{FOLDER}/raw_order_lines.parquet"))
    assert_same(spark_rows(windows.current_windows(spark, out)), spark_rows(batch), "windows")


def test_order_flow_stream_equals_batch(spark, stage, tmp_path_factory):
    out = fresh(tmp_path_factory, "flow")
    files = fresh(tmp_path_factory, "partner-files")
    run_to_end(flow.start_order_flow(spark, stage, FOLDER, out, files_per_trigger=1, document_folder=files))
    batch_lines = flow.line_fates(spark.read.parquet(f"{FOLDER}/raw_order_lines.parquet"),
                                  flow.Lookups(spark, FOLDER))
    assert_same(spark_rows(flow.flow_lines(spark, out)), spark_rows(batch_lines), "fates")
    # One complete document per order, even for orders whose lines span batches.
    docs = flow.flow_documents(spark, out).select("order_id", "line_count", "document")
    expected = orders.export_external_orders(spark, FOLDER)
    got = {r.order_id: (r.line_count, sorted(map(json.dumps, map(_canon, json.loads(r.document))))) for r in docs.collect()}
    want = {r.order_id: (r.line_count, sorted(map(json.dumps, map(_canon, json.loads(r.document))))) for r in expected.collect()}
    assert got == want
    # Delivered files hold the latest document of every order.
    import pathlib

    delivered = {int(p.stem): p.read_text(encoding="utf-8") for p in pathlib.Path(files).glob("*.json")}
    assert delivered == {r.order_id: r.document for r in docs.collect()}
    current = flow.flow_status(spark, out).select("order_id", "status", "stage_rank")
    assert_same(spark_rows(current), spark_rows(status.order_status_current(spark, FOLDER)), "status")
    # Compacting the documents leaves the current view unchanged.
    assert flow.compact_documents(spark, out) is not None
    compacted = flow.flow_documents(spark, out).select("order_id", "line_count", "document")
    assert_same(spark_rows(compacted), spark_rows(docs), "compacted documents")
    assert flow.compact_status(spark, out) == 2
    assert flow.compact_status(spark, out) == 2
    assert_same(spark_rows(flow.flow_status(spark, out)), spark_rows(current), "compacted status")
    run_to_end(flow.start_status_current(spark, out, files_per_trigger=1))
    assert_same(spark_rows(flow.streamed_status(spark, out)), spark_rows(current), "streamed status")
    # A repeated micro-batch changes nothing.
    before = flow.flow_lines(spark, out).count()
    flow.StageBatch(FOLDER, out)(spark.read.parquet(stage).limit(5), 0)
    assert flow.flow_lines(spark, out).count() == before


def test_documents_stay_complete_over_many_batches_and_a_restart(spark, tmp_path_factory):
    base = fresh(tmp_path_factory, "many")
    lines = [line(i % 4, product_id=2, price=float(i), arrived=dt.datetime(2026, 2, 2, 10, i)) for i in range(24)] + [line(None, product_id=2)]
    folder = write_tables(spark, base, products=[product(2, route=2)])
    stage, out = f"{base}/raw", f"{base}/out"
    plans = []
    for start in range(0, 25, 5):  # five files, and a new start of both streams for each
        spark.createDataFrame(lines[start:start + 5], RAW_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(stage)
        run_to_end(flow.start_stages(spark, stage, folder, out))
        query = flow.start_documents(spark, out)
        run_to_end(query)
        plans.append(query.lastProgress)
    docs = {r.order_id: json.loads(r.document) for r in flow.flow_documents(spark, out).collect()}
    assert {k: sorted(x["product_price"] for x in v) for k, v in docs.items()} == {k: [float(i) for i in range(k, 24, 4)] for k in range(4)}
    # Earlier lines come from the state: a trigger reads only the new ones.
    assert [p.numInputRows for p in plans] == [5, 5, 5, 5, 5]
    assert {r.status for r in flow.flow_status(spark, out).collect()} == {"external_routed"}


def test_a_restarted_stream_takes_what_has_gathered_at_once(spark, tmp_path_factory):
    base = fresh(tmp_path_factory, "gathered")
    for i in range(16):
        spark.createDataFrame([line(1, price=1.0), line(i + 2)], RAW_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/raw")
    totals = aggregators.resume_order_totals_after_stop(spark, write_tables(spark, base), source=f"{base}/raw")
    assert len({name.split("batch_id=")[1].split("/")[0] for name in totals.inputFiles()}) < 16
    assert {r.order_id: float(r.total_amount) for r in totals.collect()} == {1: 16.0} | {i + 2: 10.0 for i in range(16)}


def test_changed_totals_are_previewed_once_per_trigger(spark, tmp_path_factory):
    base = fresh(tmp_path_factory, "preview")
    stage, said = f"{base}/raw", []
    for lines in ([line(1, price=1.0), line(2, price=2.0)], [line(2, price=3.0)]):
        spark.createDataFrame(lines, RAW_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(stage)
    listener = previews.PreviewListener(said.append)
    spark.streams.addListener(listener)
    try:
        query = aggregators.start_order_totals(aggregators.valid_stream(spark, stage, write_tables(spark, base), 1), f"{base}/out")
        run_to_end(query)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    finally:
        spark.streams.removeListener(listener)
    seen = previews.reports(query, "changed_totals")
    assert [r["row_count"] for r in seen] == [2, 1]
    assert json.loads(seen[1]["some_rows"]) == [{"order_id": 2, "total_amount": 5.0}]
    assert len(said) == 2 and "changed_totals: 2 rows" in said[0]


def _canon(obj):
    return {k: (round(v, 6) if isinstance(v, float) else v) for k, v in obj.items()}


def test_message_stream_totals(spark, tmp_path_factory):
    msgs = spark.read.parquet(f"{FOLDER}/order_messages.parquet")
    src = replay(spark, msgs, fresh(tmp_path_factory, "msgs") + "/stage", tie="msg_id")
    out = fresh(tmp_path_factory, "msgtotals")
    run_to_end(messages.start_decode(spark, src, out, files_per_trigger=1))
    run_to_end(messages.start_message_totals(spark, out, FOLDER, files_per_trigger=1))
    got = latest_by_key(read_changelog(spark, f"{out}/totals"), ["order_id"], ["total_amount"]).drop("batch_id")
    assert_same(spark_rows(got), spark_rows(messages.message_stream_order_totals(spark, FOLDER)), "message totals")
    decoded, rejected = messages.decoded_lines(spark, out), messages.decoded_rejects(spark, out)
    blocked = spark.read.parquet(f"{FOLDER}/fraud_ips.parquet")
    assert spark.read.parquet(f"{out}/valid-prices").count() == decoded.join(blocked, "ip_address", "left_anti").count()
    assert decoded.count() + rejected.count() == msgs.count()
    assert_same(spark_rows(rejected), spark_rows(orders.rejected_messages(spark, FOLDER)), "rejects")


def test_watermark_drops_lines_past_it(spark, tmp_path_factory):
    base = fresh(tmp_path_factory, "wm")
    folder = write_tables(spark, base)
    stage = f"{base}/stage"
    early = [line(1, time="2026-02-02T10:00:00"), line(2, time="2026-02-02T12:00:00")]
    late = [line(1, time="2026-02-02T10:00:00"), line(3, time="2026-02-02T12:30:00")]
    spark.createDataFrame(early, RAW_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(stage)
    out = f"{base}/out"
    run_to_end(aggregators.start_watermarked_totals(spark, stage, folder, out, delay="1 hour", files_per_trigger=1))
    spark.createDataFrame(late, RAW_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(stage)
    run_to_end(aggregators.start_watermarked_totals(spark, stage, folder, out, delay="1 hour", files_per_trigger=1))
    got = {(r.order_id, r.line_count) for r in spark.read.parquet(f"{out}/totals").collect()}
    # Order 1 (10:00) was finalised once the watermark passed 11:00; its late line is dropped.
    assert (1, 1) in got and (1, 2) not in got
