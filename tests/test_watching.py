"""Streams that watch the flow, and tables that follow a changing blocklist or answer any range of days."""

import datetime as dt
import json
from unittest import mock

from pyspark.sql import Row
from pyspark.sql import functions as F

from retailflow.functions.event_time import with_event_time
from retailflow.plans import operations, orders, reach, valid_days
from retailflow.plans.flow import OrderFlow
from retailflow.sources.tables import FRAUD_IP_SCHEMA, RAW_LINE_SCHEMA, STATUS_LOG_SCHEMA
from retailflow.streaming import alerts, saved_totals, stuck
from retailflow.streaming.sinks import run_to_end
from tests.conftest import data_folder
from tests.small_tables import fraud, line, product, write_tables

FOLDER = data_folder("sf0.01")


def at(hour, minute=0):
    return dt.datetime(2026, 2, 2) + dt.timedelta(hours=hour, minutes=minute)


def test_stuck_orders_are_reported_once_and_withdrawn(spark, tmp_path):
    log, out = f"{tmp_path}/log", f"{tmp_path}/out"
    steps = [
        ([(1, "generated", at(0)), (2, "generated", at(0)), (2, "routed", at(0, 5))], set()),
        ([(3, "generated", at(2))], {(1, "generated")}),  # nothing is heard of order 1, yet the clock moves on
        ([(3, "validated", at(2, 10)), (1, "generated", at(1))], {(1, "generated")}),  # a repeated event
        ([(1, "validated", at(0, 30)), (3, "routed", at(2, 20))], {(1, "validated")}),  # logged late: order 1 had moved on
        ([(4, "on_hold", at(90)), (None, "generated", at(95)), (5, "generated", at(80))], {(1, "validated")}),
    ]
    for events, expected in steps:  # each step is a restart from the checkpoint
        spark.createDataFrame([(0, *e) for e in events], STATUS_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)
        run_to_end(stuck.start_stuck_orders(spark, log, out, kept=dt.timedelta(hours=24)))
        assert {(r.order_id, r.status) for r in stuck.reported_orders(spark, out).collect()} == expected
    said = spark.read.parquet(f"{out}/reports").filter("since IS NOT NULL").groupBy("order_id", "status", "since").count()
    assert said.filter("count > 1").count() == 0
    kept = spark.read.format("statestore").option("stateVarName", "times").load(f"{out}/checkpoint")
    assert {r[0] for r in kept.select("key.order_id").collect()} == {1, 5}  # orders 2 and 3 ended over a day ago


def test_timers_of_a_new_order_are_not_looked_up():
    watch, handle = stuck.StuckOrders(stuck.LIMIT, stuck.KEPT), mock.Mock()
    handle.getValueState.return_value.get.return_value = None
    handle.listTimers.return_value = iter(())
    watch.init(handle)
    now = mock.Mock(getCurrentWatermarkInMs=lambda: 0)
    assert list(watch.handleInputRows((1,), iter([Row(stage=0, at=5)]), now)) == []
    assert handle.registerTimer.call_count == 1 and handle.listTimers.call_count == 0


def test_alerts_do_not_depend_on_which_stream_runs_ahead(spark, tmp_path):
    lines = [line(1, ip="a", arrived=at(5)), line(1, ip="a", arrived=at(5)), line(2, ip="a", arrived=at(20)), line(3, ip="b", arrived=at(5)),
             line(4, ip="c", arrived=at(0)), line(5, ip=None, arrived=at(5))]
    listings = [fraud("a", at(10)), fraud("a", at(10)), fraud("a", at(30)), fraud("b", at(1)), fraud("b", at(9)), fraud("c", at(73))]
    folder = write_tables(spark, str(tmp_path), fraud_ips=listings)
    for turn, first in enumerate(("lines", "listings")):
        base = f"{tmp_path}/{first}"
        tables = {"lines": (lines, RAW_LINE_SCHEMA), "listings": (listings, FRAUD_IP_SCHEMA)}
        for name, (_, schema) in tables.items():
            spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{base}/{name}")
        for name in sorted(tables, reverse=bool(turn)):
            rows, schema = tables[name]
            for part in (rows[:3], rows[3:]):
                spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{base}/{name}")
                run_to_end(alerts.start_late_listing_alerts(spark, f"{base}/lines", f"{base}/listings", folder, f"{base}/out"))
        assert [(r.order_id, r.listed_at) for r in alerts.alerts(spark, f"{base}/out").collect()] == [(1, at(10))] * 2


def test_saved_totals_are_those_of_the_lines_read(spark, tmp_path):
    rows = [line(1, price=1.5, arrived=at(0)), line(1, price=2.0, arrived=at(9)), line(2, price=3.0, arrived=at(9)), line(3, price=None, arrived=at(0)),
            line(4, price=9.0, ip="x", arrived=at(0))]
    folder = write_tables(spark, str(tmp_path), raw_order_lines=rows, fraud_ips=[fraud("x")])
    found = saved_totals.saved_order_totals(spark, folder, stop_at=at(5)).orderBy("order_id").collect()
    assert [(r.order_id, r.saved_total and float(r.saved_total), r.final_total and float(r.final_total)) for r in found] == [(1, 1.5, 3.5), (2, None, 3.0), (3, None, None)]


def test_reach_of_any_days_comes_from_the_summaries(spark, tmp_path):
    lines = OrderFlow(spark, FOLDER).valid()
    daily = reach.store_daily_reach(lines, f"{tmp_path}/daily")
    first, last = dt.date(2026, 2, 4), dt.date(2026, 2, 8)
    exact = with_event_time(lines).filter(F.col("event_date").between(first, last)).groupBy("to_location").agg(
        F.count("*").alias("lines"), F.countDistinct("order_id").alias("orders"), F.countDistinct("ip_address").alias("ips"))
    found = {r.to_location: r for r in reach.reach_between(daily, first, last).collect()}
    rows = exact.collect()
    assert len(found) == len(rows) > 10
    for r in rows:
        got = found[r.to_location]
        assert got.line_count == r.lines and abs(got.approx_orders - r.orders) <= 0.05 * r.orders and abs(got.approx_ips - r.ips) <= 0.05 * r.ips


def test_blocklist_changes_touch_only_days_that_lose_lines(spark, tmp_path):
    day = lambda n: f"2026-02-0{n}T10:00:00"
    rows = [line(1, ip="a", time=day(2)), line(2, ip="b", time=day(2)), line(3, ip="b", time=day(3)), line(4, ip="c", time=day(4)), line(5, ip=None, time=day(4)),
            line(None, time=day(5)), line(6, time="bad")]
    root = f"{tmp_path}/table"
    block = lambda *ips: spark.createDataFrame([(ip,) for ip in ips], "ip_address string")
    valid_days.land_valid_days(spark.createDataFrame(rows, RAW_LINE_SCHEMA), block("z"), root)
    folders = lambda: {r.event_date.day: r.folder for r in valid_days.listed_days(spark, root)[1].collect()}
    before = folders()
    report = lambda: [(r.event_date.day, r.lines_before, r.lines_after, r.change) for r in valid_days.remove_blocked(spark, root, block("b")).orderBy("event_date").collect()]
    assert report() == [(2, 2, 1, "rewritten"), (3, 1, 0, "removed"), (4, 2, 2, "unchanged")]
    assert sorted(r.order_id for r in valid_days.valid_lines(spark, root).collect()) == [1, 4, 5]
    after = folders()
    assert set(after) == {2, 4} and after[4] == before[4] and after[2] != before[2]
    assert report() == [(2, 1, 1, "unchanged"), (4, 2, 2, "unchanged")] and folders() == after


def test_unknown_message_fields_reach_the_partner(spark, tmp_path):
    # Invented messages; the second has a field of its own, the third is cut short, the fourth is blocked.
    values = ['{"order_id": 1, "time": "2026-02-02T10:00:00", "product_id": 9, "to_location": 60}',
              '{"order_id": 1, "time": "2026-02-02T10:00:00", "device": {"os": "x", "ids": [1, 2.50]}} \n', '{"order_id": 2, "ti',
              '{"order_id": 3, "time": "2026-02-02T10:00:00", "ip_address": "x"}']
    folder = write_tables(spark, str(tmp_path), order_messages=[(i, at(1), v) for i, v in enumerate(values)], fraud_ips=[fraud("x")],
                          products=[product(9, route=2)], locations=[(60, None, "LG", 'Site "6"', 1)])
    (found,) = orders.partner_documents_from_messages(spark, folder, f"{tmp_path}/out").collect()
    names = [{"to_location_name": 'Site "6"', "from_location_name": None}, {"to_location_name": None, "from_location_name": None}]
    expected = [{**json.loads(v), **n} for v, n in zip(values, names)]
    assert (found.order_id, found.line_count) == (1, 2) and sorted(json.loads(found.document), key=str) == sorted(expected, key=str)
    assert spark.read.parquet(f"{tmp_path}/out/rejected_messages").count() == 1


def test_forecast_is_about_as_good_as_the_mean(spark):
    found = operations.product_demand_forecast(spark, FOLDER).collect()
    last = min(r.event_date for r in found)
    daily = with_event_time(OrderFlow(spark, FOLDER).valid()).filter(F.col("event_date") < last).groupBy("product_id").agg(F.sum("order_qty").alias("n")).collect()
    mean = {r.product_id: (r.n or 0) / (last - dt.date(2026, 2, 2)).days for r in daily if r.product_id is not None}
    known = [r for r in found if r.event_date == last]
    assert len(found) == 2 * len(known) == 2 * len(mean)
    assert sum(abs(r.forecast_units - r.actual_units) for r in known) <= 1.1 * sum(abs(mean[r.product_id] - r.actual_units) for r in known)
