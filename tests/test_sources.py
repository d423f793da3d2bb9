"""JSON lookups, publishing flattened orders and streaming stage landing."""

import json

from pyspark.sql import functions as F

from retailflow.plans import orders, stages
from retailflow.plans.flow import OrderFlow
from retailflow.sources.dimensions import read_dimension_json
from retailflow.streaming.sinks import run_to_end
from retailflow.streaming.stages import start_stage_landing
from tests.compare import assert_same, spark_rows
from tests.conftest import data_folder


def test_single_quoted_product_documents(spark, tmp_path):
    path = tmp_path / "products.json"
    path.write_text("{'product_id': 1000, 'product_name': 'lamp', 'route_id': 1, 'category': 'Home'}\n"
                    "{'product_id': 1001, 'product_name': 'kite', 'route_id': 2, 'category': 'Toys', 'extra': 1}\n"
                    "{'product_id': 1000, 'product_name': 'lamp 2', 'route_id': 2, 'category': 'Home'}\n")
    df = read_dimension_json(spark, str(path), "products")
    assert df.columns == ["product_id", "product_name", "route_id", "category", "load_seq"]
    rows = sorted((r.product_id, r.product_name, r.load_seq) for r in df.collect())
    assert [r[:2] for r in rows] == [(1000, "lamp"), (1000, "lamp 2"), (1001, "kite")]
    assert rows[0][2] < rows[2][2] < rows[1][2]


def test_nested_locations_documents(spark, tmp_path):
    path = tmp_path / "locations.json"
    path.write_text(json.dumps({"location_id": 50, "location": {"coordinates": [1.5, 2.5]},
                                "logistic_id": "LG-1", "name": "Depot"}) + "\n")
    row = read_dimension_json(spark, str(path), "locations").first()
    assert row.location.coordinates == [1.5, 2.5] and row.name == "Depot"


def test_publish_orders_appends_lines_and_generated_status(spark, tmp_path):
    folder = data_folder("sf0.01")
    stage, log = str(tmp_path / "raw"), str(tmp_path / "status")
    published = orders.publish_orders(spark, folder, stage, log, run_id="r1")
    again = orders.publish_orders(spark, folder, stage, log, run_id="r1")
    lines = orders.flatten_publish_orders(spark, folder)
    assert published.count() == again.count() == lines.count()
    assert spark.read.parquet(stage).count() == lines.count()
    events = spark.read.parquet(log)
    assert events.filter(F.col("status") != "generated").count() == 0
    assert events.count() == lines.select("order_id").filter("order_id IS NOT NULL").distinct().count()


def test_stage_landing_stream_equals_batch(spark, tmp_path):
    folder = data_folder("sf0.01")
    root = str(tmp_path / "stream-stages")
    run_to_end(start_stage_landing(spark, f"{folder}/raw_order_lines.parque[t]", folder, root,
                                   str(tmp_path / "checkpoint")))
    batch = stages.stage_rows(OrderFlow(spark, folder))
    streamed = spark.read.parquet(root)
    assert_same(spark_rows(streamed.select(*batch.columns)), spark_rows(batch), "stage rows")


def test_address_only_blocklist_and_stage_dimensions(spark, tmp_path):
    from retailflow.sources.dimensions import blocklist_from_addresses

    path = tmp_path / "fraud.json"
    path.write_text('{"ip_address": "10.0.0.1"}\n{"ip_address": null}\n{"ip_address": "10.0.0.2 "}\n')
    listed = blocklist_from_addresses(spark, str(path))
    assert listed.columns == ["ip_address", "listed_at", "source"]
    assert sorted(r.ip_address for r in listed.collect()) == ["10.0.0.1", "10.0.0.2 "]
    folder = data_folder("sf0.01")
    root = str(tmp_path / "stages")
    stages.land_stage_tables(spark, folder, root).collect()
    enriched = stages.stage_dimensions(spark, root, "enriched")
    assert enriched.columns == ["event_time", *stages.STAGE_DIMENSIONS["enriched"], "event_date"]
    assert stages.stage_dimensions(spark, root, "raw").count() == stages.stage_table(spark, root, "raw").count()
