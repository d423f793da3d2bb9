"""Hand-made cases for the semantic decisions of the order flow."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailflow.functions import codec
from retailflow.functions.event_time import parse_event_time, truncate_utc, utc_date
from retailflow.operators import flatten
from retailflow.operators import lines as L
from retailflow.operators.lookups import first_match
from retailflow.plans import analytics, orders, quality, status
from tests.small_tables import T0, fraud, line, location, product, write_tables


@pytest.fixture(scope="module")
def base(tmp_path_factory):
    return str(tmp_path_factory.mktemp("small"))


def _order(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def rows(df, *cols):
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()), key=_order)


def test_blocklist_exact_text_null_and_duplicates(spark, base):
    folder = write_tables(spark, base, raw_order_lines=[
        line(1, ip="10.1.2.3"), line(2, ip=" 10.1.2.3"), line(3, ip=None), line(4, ip="10.1.2.3"),
        line(5, ip="10.9.9.9 "),
    ], fraud_ips=[fraud("10.1.2.3"), fraud("10.1.2.3"), fraud("10.9.9.9")])
    assert rows(orders.fraud_lines(spark, folder), "order_id") == [(1,), (4,)]
    assert rows(orders.validate_stage(spark, folder), "order_id") == [(2,), (3,), (5,)]


def test_extra_columns_pass_through_every_stage(spark, base):
    folder = write_tables(spark, base, products=[product(1, route=1)], locations=[location(60)])
    from retailflow.plans.flow import OrderFlow

    flow = OrderFlow(spark, folder)
    lines = spark.createDataFrame([line(7)], flow.raw().schema).withColumn("channel", F.lit("web"))
    routed = flow.routed(L.add_location_names(flow.valid(lines), flow.lookups.location_names()))
    assert rows(routed, "order_id", "channel", "to_location_name", "route") == [(7, "web", "Site 60", "internal")]


def test_first_loaded_copy_wins_even_with_null_name(spark, base):
    folder = write_tables(spark, base, locations=[
        location(60, name=None, load_seq=1), location(60, name="Later", load_seq=5),
        location(61, name="Depot  ", load_seq=2),
    ], products=[product(1, route=2, load_seq=3), product(1, route=1, load_seq=9)],
        raw_order_lines=[line(1, product_id=1, to_loc=60, from_loc=61), line(2, to_loc=99)])
    enriched = orders.enrich_stage(spark, folder)
    assert rows(enriched, "order_id", "to_location_name", "from_location_name") == [
        (1, None, "Depot  "), (2, None, None)]
    assert rows(orders.route_stage(spark, folder), "order_id", "route") == [(1, "external"), (2, "external")]
    named = first_match(spark.read.parquet(f"{folder}/locations.parquet"), "location_id", ["name"])
    assert rows(named) == [(60, None), (61, "Depot  ")]


def test_routes_other_than_one_go_external(spark, base):
    folder = write_tables(spark, base, products=[
        product(1, route=1), product(2, route=2), product(3, route=3), product(4, route=None)],
        raw_order_lines=[line(i, product_id=i) for i in (1, 2, 3, 4, 5)] + [line(6, product_id=None)])
    got = rows(orders.route_stage(spark, folder), "order_id", "route")
    assert got == [(1, "internal")] + [(i, "external") for i in (2, 3, 4, 5, 6)]


def test_totals_ignore_quantity_and_are_exact(spark, base):
    folder = write_tables(spark, base, raw_order_lines=[
        line(1, qty=3, price=10.0), line(2, price=0.1), line(2, price=0.2), line(3, price=None),
        line(None, price=5.0)])
    got = dict(rows(orders.valid_order_totals(spark, folder)))
    assert got == {1: Decimal("10.00"), 2: Decimal("0.30"), 3: None}
    payloads = dict(rows(orders.order_total_payloads(spark, folder, clock=dt.datetime(2024, 1, 8))))
    assert json.loads(payloads[2]) == {"time": "2024-01-08T00:00:00.000000", "order_id": "2", "total_amount": "0.30"}
    assert payloads[3] is None


def test_destination_counts_count_lines_with_a_product(spark, base):
    folder = write_tables(spark, base, products=[product(1, route=1)], locations=[location(60)],
                          raw_order_lines=[line(1, product_id=1), line(1, product_id=1), line(2, product_id=None)])
    got = rows(analytics.destination_counts_named(spark, folder))
    # The line without a product is routed external, so two internal lines count.
    assert got == [(60, "Site 60", 2)]


def test_status_of_blocked_split_and_unknown_orders(spark, base):
    folder = write_tables(spark, base, products=[product(1, route=1), product(2, route=2)],
                          fraud_ips=[fraud("6.6.6.6")], raw_order_lines=[
        line(0, product_id=1), line(10, ip="6.6.6.6"), line(11, product_id=1),
        line(11, product_id=2), line(12, product_id=1), line(12, product_id=1, ip="6.6.6.6")])
    current = rows(status.order_status_current(spark, folder))
    assert current == [(0, "routed", 4), (10, "generated", 1), (11, "external_routed", 5), (12, "routed", 4)]
    assert rows(status.status_lookup(spark, folder, 0)) == [(0, "routed")]
    assert rows(status.status_lookup(spark, folder, 999)) == []
    events = rows(status.order_status_events(spark, folder), "order_id", "stage_rank")
    assert [r for o, r in events if o == 11] == [1, 2, 3, 4, 5]
    assert [r for o, r in events if o == 10] == [1]
    assert rows(status.status_counts(spark, folder)) == [("external_routed", 1), ("generated", 1), ("routed", 2)]


def test_flatten_numbering_and_rejects(spark, base):
    p = {"product_id": 1, "order_qty": 1, "from_location": 20, "to_location": 60, "unit_of_measures": 1,
         "uom_type": "E", "product_price": 1.0}
    folder = write_tables(spark, base, nested_orders=[
        (1, "t", "ip", [p, None, p]), (2, "t", "ip", None), (3, "t", "ip", []), (4, "t", "ip", [None, None]),
        (1, "t", "ip", [p, None, p])])
    lines = rows(orders.flatten_publish_orders(spark, folder), "order_id", "line_no")
    assert lines == [(1, 1), (1, 1), (1, 3), (1, 3)]
    rejects = rows(orders.nested_order_rejects(spark, folder), "order_id", "reason")
    assert rejects == [(2, "missing_products"), (3, "empty_products"), (4, "null_products")]
    assert flatten.flatten_orders(spark.read.parquet(f"{folder}/nested_orders.parquet")).columns[:4] == [
        "order_id", "line_no", "time", "ip_address"]


def test_event_time_forms(spark):
    cases = [("2026-02-02T10:00:00", dt.datetime(2026, 2, 2, 10)),
             ("2026-02-02T10:00:00.5", dt.datetime(2026, 2, 2, 10, 0, 0, 500000)),
             ("2026-02-02T10:00:00.123456", dt.datetime(2026, 2, 2, 10, 0, 0, 123456)),
             ("1770026400000", dt.datetime(2026, 2, 2, 10)),
             ("2026-02-02T10:00:00.1234567", None), ("2026-02-30T00:00:00", None), (" 2026-02-02T10:00:00", None),
             ("2026-02-02 10:00:00", None), ("bad", None), ("", None), ("  ", None), (None, None),
             ("02/05/2026 10:00", None), ("NaN", None), ("99999999999999999999", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "time string")
    got = df.select("time", parse_event_time("time").alias("t")).collect()
    assert [(r.time, r.t) for r in got] == cases
    day = spark.createDataFrame([(dt.datetime(2026, 2, 2, 23, 59, 59),)], "t timestamp")
    r = day.select(utc_date("t").alias("d"), truncate_utc("t", "hour").alias("h")).first()
    assert r.d == dt.date(2026, 2, 2) and r.h == dt.datetime(2026, 2, 2, 23)


def test_message_reasons_and_round_trip(spark):
    good = {"product_id": 1, "order_qty": 2, "from_location": 20, "to_location": 60, "unit_of_measures": 3,
            "uom_type": "Ｆ", "product_price": 12.5, "order_id": 7, "time": "2026-02-02T10:00:00", "ip_address": None}
    # Payloads below are made up for the test, including deliberately damaged ones.
    msgs = [
        (1, json.dumps(good)),
        (2, json.dumps(good)[:30]),
        (3, ""),
        (4, json.dumps([good])),
        (5, json.dumps({**good, "product_price": "12.5"})),
        (6, json.dumps({k: v for k, v in good.items() if k != "order_id"})),
        (7, json.dumps({**good, "time": "bad"})),
        (8, json.dumps({**good, "extra": {"nested": [1, 2]}, "channel": "web"})),
        (9, json.dumps({**good, "order_qty": 1.5})),
        (10, json.dumps({**good, "time": 1770026400000})),
        (11, json.dumps({**good, "time": "1770026400000"})),
        (12, json.dumps(good) + " trailing"),
        (13, None),
        (14, json.dumps({**good, "order_qty": 3000000000})),
    ]
    df = spark.createDataFrame([(i, T0, v) for i, v in msgs], "msg_id long, arrived_at timestamp, value string")
    classified = codec.classify_messages(df)
    reasons = dict(rows(classified, "msg_id", "reason"))
    assert reasons == {1: None, 2: "not_json_object", 3: "not_json_object", 4: "not_json_object",
                       5: "bad_field_type", 6: "missing_order_id", 7: "bad_time", 8: None, 9: "bad_field_type",
                       10: "bad_field_type", 11: None, 12: "not_json_object", 13: "not_json_object",
                       14: "bad_field_type"}
    decoded = codec.decoded_lines(classified).filter("msg_id = 1").first()
    assert (decoded.uom_type, decoded.product_price, decoded.ip_address, decoded.order_id) == ("Ｆ", 12.5, None, 7)
    # Encoding writes every key, nulls included, and decodes back to the same values.
    lines = spark.createDataFrame([line(1, ip=None, note="x", uom="Ｆ", price=None)],
                                  spark.read.schema(_raw_schema()).json(spark.sparkContext.emptyRDD()).schema)
    payload = codec.encode_lines(lines).first().payload
    assert set(json.loads(payload)) == set(codec.LINE_FIELDS) and json.loads(payload)["ip_address"] is None
    again = codec.classify_messages(spark.createDataFrame([(1, T0, payload)], "msg_id long, arrived_at timestamp, value string"))
    back = again.first()
    assert back.reason is None and back.uom_type == "Ｆ" and back.product_price is None


def _raw_schema():
    from retailflow.sources.tables import RAW_LINE_SCHEMA
    return RAW_LINE_SCHEMA


def test_as_of_listing_blocks_only_later_lines(spark, base):
    folder = write_tables(spark, base, fraud_ips=[fraud("1.1.1.1", listed=T0), fraud("1.1.1.1", listed=T0 + dt.timedelta(days=9))],
                          raw_order_lines=[line(1, ip="1.1.1.1", arrived=T0 - dt.timedelta(seconds=1)),
                                           line(2, ip="1.1.1.1", arrived=T0), line(3, ip=None)])
    assert rows(orders.validate_as_of_listing(spark, folder), "order_id", "blocked") == [
        (1, False), (2, True), (3, False)]


def test_funnel_keeps_all_stages_and_cube_keeps_real_nulls(spark, base):
    folder = write_tables(spark, base, raw_order_lines=[line(1, uom=None), line(2, uom="E", to_loc=None)])
    funnel = dict((s, (n, a)) for s, n, _, a in rows(analytics.stage_funnel(spark, folder)))
    assert funnel["blocked"] == (0, Decimal("0.00")) and funnel["raw"] == (2, Decimal("20.00"))
    assert funnel["valid"] == funnel["raw"] and funnel["external"] == funnel["valid"]
    cube = rows(analytics.stage_cube(spark, folder), "uom_type", "to_location", "grouping_id", "line_count")
    assert (None, 60, 0, 1) in cube and (None, None, 1, 1) in cube and (None, None, 7, 2) in cube


def test_quality_checks(spark, base):
    folder = write_tables(spark, base, raw_order_lines=[
        line(1), line(1), line(1, time="2026-02-03T00:00:00"), line(None), line(2, time="bad")],
        products=[product(1, load_seq=1), product(1, load_seq=2), product(2, load_seq=3),
                  product(2, load_seq=4, route=2)])
    assert rows(quality.duplicate_lines(spark, folder), "order_id", "copies") == [(1, 2)]
    assert rows(quality.reused_order_ids(spark, folder)) == [(1, 2, 3)]
    assert rows(orders.malformed_lines(spark, folder), "order_id", "reason") == [(2, "bad_time"), (None, "missing_order_id")]
    conflicts = rows(quality.dimension_key_conflicts(spark, folder))
    assert conflicts == [("product", 1, 2, 1, False), ("product", 2, 2, 3, True)]


def test_status_views_and_ingestion_split(spark, base):
    from retailflow.operators import quality as Q
    from retailflow.operators import status as S
    from retailflow.sources.messages import since

    events = spark.createDataFrame(
        [(1, "generated", 1, 1), (1, "external_routed", 5, 2), (1, "routed", 4, 3), (2, "generated", 1, 1)],
        "order_id long, status string, stage_rank int, seq long")
    # The furthest stage wins; last-write-wins is kept as the alternative view.
    assert rows(S.current_status(events)) == [(1, "external_routed", 5), (2, "generated", 1)]
    assert rows(S.last_written_status(events)) == [(1, "routed", 4), (2, "generated", 1)]
    folder = write_tables(spark, base, raw_order_lines=[line(1), line(None), line(2, time="bad"), line(3, time="1770026400000")])
    raw = spark.read.parquet(f"{folder}/raw_order_lines.parquet")
    assert Q.ingestible_lines(raw).count() + Q.malformed_lines(raw).count() == raw.count() == 4
    msgs = spark.createDataFrame([(1, T0, "a"), (2, T0 + dt.timedelta(hours=1), "b")],
                                 "msg_id long, arrived_at timestamp, value string")
    assert rows(since(msgs, T0 + dt.timedelta(minutes=30)), "msg_id") == [(2,)]
