"""Outputs that jobs write, payloads that look whole, and tables without rows."""

import datetime as dt
import json

import pytest

from retailflow.functions import codec
from retailflow.plans import orders, stages, status
from retailflow.sources.tables import SCHEMAS
from retailflow.streaming import aggregators, flow, messages, windows


def write_tables(spark, folder, lines=(), blocked=()):
    rows = {"raw_order_lines": lines, "fraud_ips": [(ip, dt.datetime(2026, 2, 1), "manual") for ip in blocked]}
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(list(rows.get(name, ())), schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def line(order, ip, time="2026-02-02T10:00:00"):
    return (order, time, ip, 7, 1, 10, 50, 1, "E", 2.5, dt.datetime(2026, 2, 2, 10, 0, 0, 123456), None)


@pytest.mark.parametrize("text", ["{}{}", "{}}", "{} x }", '{"a":1},{"a":2}', "{}],[{}", "[{}]", "", None])
def test_only_one_whole_object_is_a_message(spark, text):
    row = codec.classify_messages(spark.createDataFrame([(text,)], "value string")).first()
    assert row.reason == "not_json_object"


def test_status_table_never_moves_back(spark, tmp_path):
    root = str(tmp_path / "out")
    first = write_tables(spark, tmp_path / "a", [line(1, "a"), line(2, "b")], blocked=["b"])
    later = write_tables(spark, tmp_path / "b", [line(1, "b"), line(3, "a")], blocked=["b"])
    status.order_status_current(spark, first, root, run_id="1")
    table = status.order_status_current(spark, later, root, run_id="2")
    assert {r.order_id: r.stage_rank for r in table.collect()} == {1: 5, 2: 1, 3: 5}


def test_a_day_that_became_empty_is_replaced(spark, tmp_path):
    root = str(tmp_path / "out")
    lines = [line(1, "a"), line(2, "b", "2026-02-03T10:00:00")]
    stages.land_stage_tables(spark, write_tables(spark, tmp_path / "a", lines), root)
    folder = write_tables(spark, tmp_path / "b", lines, blocked=["a"])
    assert stages.rebuild_stage_day(spark, folder, "2026-02-02", root).count() == 0
    assert [r.order_id for r in stages.stage_table(spark, root, "valid").collect()] == [2]


@pytest.mark.parametrize("job", [
    flow.continuous_order_flow, aggregators.order_price_aggregator, aggregators.order_total_changelog, aggregators.land_order_price_table,
    aggregators.resume_order_totals_after_stop, aggregators.destination_aggregator, aggregators.watermarked_order_totals_stream,
    windows.windowed_line_counts_stream, messages.message_stream_order_totals, stages.land_stage_tables, stages.rebuild_stage_day,
    orders.validate_stage, orders.route_stage, orders.export_external_orders, status.order_status_current], ids=lambda j: j.__name__)
def test_empty_and_blocked_tables_give_no_error(spark, tmp_path, job):
    assert job(spark, write_tables(spark, tmp_path / "none")).count() == 0
    job(spark, write_tables(spark, tmp_path / "blocked", [line(1, "a")], blocked=["a"])).collect()
