"""Physical plans: broadcast lookups, no Python in the line path, pruned scans."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from retailflow.operators.lookups import sized_lookup
from retailflow.operators import lines as L, quality
from retailflow.plans import analytics, orders, stages, valid_days
from retailflow.plans.flow import OrderFlow
from retailflow.sources.tables import RAW_LINE_SCHEMA
from tests.conftest import data_folder
from tests.small_tables import fraud, line, location, product, write_tables

FOLDER = data_folder("sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_broadcasts_and_prunes(spark):
    p = plan(orders.valid_order_totals(spark, FOLDER))
    assert "BroadcastHashJoin" in p and "LeftAnti" in p
    assert "EvalPython" not in p
    assert "ReadSchema: struct<order_id:bigint,ip_address:string,product_price:double>" in \
        orders.valid_order_totals(spark, FOLDER)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_line_stages_stay_on_the_jvm(spark):
    for df in (orders.route_stage(spark, FOLDER), analytics.stage_cube(spark, FOLDER),
               orders.decode_order_messages(spark, FOLDER), analytics.stage_funnel(spark, FOLDER)):
        p = plan(df)
        assert "EvalPython" not in p and "MapInPandas" not in p


def test_large_lookup_falls_back_to_a_shuffle_join(spark):
    raw = spark.read.parquet(f"{FOLDER}/raw_order_lines.parquet")
    lookup = spark.read.parquet(f"{FOLDER}/fraud_ips.parquet").select("ip_address").distinct()
    joined = L.drop_blocked(raw, sized_lookup(lookup, limit=0))
    joined.collect()
    final = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in final and "BroadcastHashJoin" not in final
    small = L.drop_blocked(raw, sized_lookup(lookup))
    assert "BroadcastHashJoin" in plan(small)


def test_stage_table_prunes_partitions(spark, tmp_path):
    root = str(tmp_path / "stages")
    stages.land_stage_tables(spark, FOLDER, root).collect()
    day = stages.stage_table(spark, root, "valid").filter("event_date = DATE'2026-02-03'")
    text = day._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PartitionFilters: [isnotnull(outcome" in text and "event_date" in text.split("PartitionFilters")[1]
    # Landing the same input again replaces rows instead of doubling them.
    before = stages.stage_table(spark, root, "raw").count()
    stages.land_stage_tables(spark, FOLDER, root).collect()
    assert stages.stage_table(spark, root, "raw").count() == before


def test_rebuild_replaces_only_its_day(spark, tmp_path):
    import datetime as dt

    root = str(tmp_path / "stages")
    stages.land_stage_tables(spark, FOLDER, root).collect()
    counts = {(r.stage, r.event_date): r.n for r in
              spark.read.parquet(root).filter("outcome = 'landed'").groupBy("stage", "event_date").count().withColumnRenamed("count", "n").collect()}
    day = dt.date(2026, 2, 3)
    first = stages.rebuild_stage_day(spark, FOLDER, day, root).count()
    second = stages.rebuild_stage_day(spark, FOLDER, day, root).count()
    after = {(r.stage, r.event_date): r.n for r in
             spark.read.parquet(root).filter("outcome = 'landed'").groupBy("stage", "event_date").count().withColumnRenamed("count", "n").collect()}
    assert first == second == counts[("valid", day)]
    assert after == counts


def test_reports_scan_the_lines_once(spark):
    for report in (analytics.stage_cube, analytics.stage_funnel, analytics.daily_stage_funnel, analytics.heavy_hitter_products,
                   analytics.blocked_ip_summary, analytics.unknown_product_lines, analytics.stage_dimension_profile):
        text = plan(report(spark, FOLDER))
        assert text.count("raw_order_lines.parquet") == 1, report.__name__
        assert "MapInPandas" not in text
    # The lines of the cube are dealt by order once; after that only sums move.
    cube = plan(analytics.stage_cube(spark, FOLDER))
    assert cube.count("hashpartitioning(order_id") == 1 and cube.count("Exchange hashpartitioning") <= 3


def test_orders_are_not_multiplied_by_the_groupings_of_the_cube(spark):
    assert not re.search(r"keys=\[order_id[^\]]*grouping_id", plan(analytics.stage_cube(spark, FOLDER)))


def test_whole_lines_are_compared_only_if_their_hash_repeats(spark):
    twice = [line(1, price=0.0), line(1, price=-0.0), line(None, ip=None), line(None, ip=None), line(2, note="a"), line(2, note="b")]
    found = quality.duplicate_lines(spark.createDataFrame(twice, RAW_LINE_SCHEMA))
    assert sorted((r.order_id or 0, r.copies) for r in found.collect()) == [(0, 2), (1, 2)]
    assert "LeftSemi" in plan(found)


@pytest.fixture
def writes(monkeypatch):
    """The plan of each Parquet write, and how many partitions its tasks keep open."""
    seen, parquet = [], DataFrameWriter.parquet

    def watched(self, path, *args, **options):
        seen.append((path, plan(self._df), int(self._df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters"))))
        return parquet(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    return seen


@pytest.mark.parametrize("job, output", [(orders.validate_stage, "validated"), (orders.route_stage, "routed")])
def test_stages_are_split_without_sorting_the_lines(spark, tmp_path, writes, job, output):
    job(spark, data_folder("sf0.001"), str(tmp_path))
    assert [kept > 1 for path, _, kept in writes if f"/{output}/" in path] == [True]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_landed_lines_move_once_for_all_stages(spark, tmp_path, writes):
    stages.land_stage_tables(spark, data_folder("sf0.001"), str(tmp_path))
    (_, landing, _), = writes
    assert 0 < landing.index("Generate explode") < landing.index("REBALANCE")


@pytest.mark.parametrize("limit", [None, 0])
def test_location_names_do_not_travel_with_the_lines(spark, tmp_path, writes, limit):
    # Line 2 has no known location, line 3 is blocked, line 4 comes twice, and two lines are rejected. Location 60 was loaded twice.
    rows = [line(1), line(2, from_loc=None, to_loc=7), line(3, ip="x"), line(4), line(4), line(None), line(5, time="bad")]
    folder = write_tables(spark, str(tmp_path), raw_order_lines=rows, fraud_ips=[fraud("x")], products=[product(1)],
                          locations=[location(60, "late", 9), location(60, "to", 1), location(20, None, 2)])
    root = str(tmp_path / "stages")
    stages.write_stage_rows(stages.stage_rows(OrderFlow(spark, folder, limit), by_day=True), root)
    landing = next(text for path, text, _ in writes if path == root)
    after = landing[:landing.index("REBALANCE")]  # a plan shows its last steps first
    assert after.count("BroadcastHashJoin") == (2 if limit is None else 0) and "SortMergeJoin" not in after
    enriched = stages.stage_table(spark, root, "enriched").collect()
    assert sorted((r.order_id, r.to_location_name, r.from_location_name) for r in enriched) == [(1, "to", None), (2, None, None), (4, "to", None), (4, "to", None)]
    assert sorted((r.stage, r.order_id or 0) for r in stages.stage_rejects(spark, root).collect()) == [(s, i) for s in sorted(stages.STAGE_NAMES) for i in (0, 5)]


def test_days_are_rewritten_where_they_lie(spark, tmp_path, writes):
    valid_days.apply_blocklist_changes(spark, FOLDER, root=str(tmp_path))
    landed, rewritten = (text for path, text, _ in writes if "/lines/run=" in path)
    assert "REBALANCE" in landed and "REBALANCE" not in rewritten
