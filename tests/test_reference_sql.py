"""Every job with reference SQL returns exactly what the SQL states."""

import pytest

from retailflow.plans import analytics, operations, orders, quality, stages, status, valid_days
from retailflow.reference_sql import reference_sql
from retailflow.streaming import aggregators, alerts, flow, messages, saved_totals, stuck, windows
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import data_folder, duck_for

JOBS = {
    "valid_order_totals": orders.valid_order_totals,
    "fraud_lines": orders.fraud_lines,
    "validate_stage": orders.validate_stage,
    "validate_as_of_listing": orders.validate_as_of_listing,
    "enrich_stage": orders.enrich_stage,
    "route_stage": orders.route_stage,
    "flatten_publish_orders": orders.flatten_publish_orders,
    "nested_order_rejects": orders.nested_order_rejects,
    "distinct_orders": orders.distinct_orders,
    "order_run_totals": orders.order_run_totals,
    "parse_event_time": orders.parse_event_time_lines,
    "malformed_lines": orders.malformed_lines,
    "rejected_messages": orders.rejected_messages,
    "stage_cube": analytics.stage_cube,
    "stage_timeseries": analytics.stage_timeseries,
    "stage_funnel": analytics.stage_funnel,
    "daily_stage_funnel": analytics.daily_stage_funnel,
    "top_destinations": analytics.top_destinations,
    "category_day_totals": analytics.category_day_totals,
    "split_route_orders": analytics.split_route_orders,
    "route_lane_summary": analytics.route_lane_summary,
    "destination_counts_named": analytics.destination_counts_named,
    "daily_fraud_rate": analytics.daily_fraud_rate,
    "blocked_ip_summary": analytics.blocked_ip_summary,
    "unknown_product_lines": analytics.unknown_product_lines,
    "location_lookup_misses": analytics.location_lookup_misses,
    "order_status_events": status.order_status_events,
    "order_status_current": status.order_status_current,
    "status_lookup": status.status_lookup,
    "status_report": status.status_report,
    "status_counts": status.status_counts,
    "duplicate_lines": quality.duplicate_lines,
    "reused_order_ids": quality.reused_order_ids,
    "late_arrivals": quality.late_arrivals,
    "redelivered_messages": quality.redelivered_messages,
    "dimension_key_conflicts": quality.dimension_key_conflicts,
    "location_names_first_match": quality.location_names_first_match,
    "product_routes_first_match": quality.product_routes_first_match,
    "land_stage_tables": stages.land_stage_tables,
    "rebuild_stage_day": stages.rebuild_stage_day,
    "order_price_aggregator": aggregators.order_price_aggregator,
    "resume_order_totals_after_stop": aggregators.resume_order_totals_after_stop,
    "destination_aggregator": aggregators.destination_aggregator,
    "decode_order_messages": messages.decode_order_messages_stream,
    "message_stream_order_totals": messages.message_stream_order_totals,
    "windowed_line_counts_stream": windows.windowed_line_counts_stream,
    "continuous_order_flow": flow.continuous_order_flow,
    "stage_rejects_summary": quality.stage_rejects_summary,
    "busiest_buyer_addresses": analytics.busiest_buyer_addresses,
    "stage_dimension_profile": analytics.stage_dimension_profile,
    "orders_to_recall": orders.orders_to_recall,
    "process_nested_orders": orders.process_nested_orders,
    "ingest_messages_once": messages.ingest_messages_once,
    "status_stream_current": flow.status_stream_current,
    "saved_order_totals": saved_totals.saved_order_totals,
    "late_listing_alerts": alerts.late_listing_alerts,
    "stuck_orders": stuck.stuck_orders,
    "apply_blocklist_changes": valid_days.apply_blocklist_changes,
    "order_stage_waits": operations.order_stage_waits,
    "message_replay_check": operations.message_replay_check,
    "products_bought_together": operations.products_bought_together,
}

SQL = reference_sql()


def test_every_sql_has_a_job():
    assert set(SQL) <= set(JOBS), set(SQL) - set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder):
    path = data_folder(folder)
    con = duck_for(path)
    expected = duck_rows(con, SQL[name])
    actual = spark_rows(JOBS[name](spark, path))
    assert_same(actual, expected, f"{name}@{folder}")
