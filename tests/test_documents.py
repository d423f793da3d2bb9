"""Partner documents hold exactly each order's external lines."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retailflow.plans import orders
from tests.conftest import data_folder


def _canon(obj):
    return json.dumps({k: (round(v, 6) if isinstance(v, float) else v) for k, v in obj.items()}, sort_keys=True)


def test_documents_hold_each_orders_external_lines(spark):
    folder = data_folder("odd")
    docs = orders.export_external_orders(spark, folder)
    routed = orders.route_stage(spark, folder).filter((F.col("route") == "external") & F.col("order_id").isNotNull())
    lines = routed.drop("route").select(F.col("order_id"), F.to_json(F.struct("*"), {
        "ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"}).alias("j"))
    expected = {}
    for r in lines.collect():
        expected.setdefault(r.order_id, Counter())[_canon(json.loads(r.j))] += 1
    got = {}
    for r in docs.collect():
        objects = json.loads(r.document)
        assert r.line_count == len(objects)
        got[r.order_id] = Counter(_canon(o) for o in objects)
    assert got == expected


def test_files_are_read_back_without_listing_or_moving_them(spark, tmp_path):
    found = orders.partner_document_files(spark, data_folder("sf0.001"), str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan and "Exchange" not in plan and "Join" not in plan
    (tmp_path / "partner_files" / "0.json").write_text("[]")  # of an earlier delivery
    assert {r.file_name: r.document for r in found.collect()} == {
        p.name: p.read_text(encoding="utf-8") for p in (tmp_path / "partner_files").glob("[1-9]*.json")}


def test_all_files_or_none_are_delivered(spark, tmp_path):
    from retailflow.operators.document_files import deliver_all

    names = lambda: sorted(p.name for p in tmp_path.iterdir())
    docs = spark.range(40).select(F.col("id").alias("order_id"), F.concat(F.lit("[\u00e9"), "id", F.lit("]")).alias("document")).repartition(4)
    deliver_all(docs.filter("order_id < 20"), str(tmp_path))
    assert names() == sorted(f"{i}.json" for i in range(20))
    # The last order has no document, so its task fails after others have written theirs.
    broken = docs.withColumn("document", F.when(F.col("order_id") < 39, F.concat("document", F.lit(" "))))
    with pytest.raises(Exception):
        deliver_all(broken, str(tmp_path))
    assert names() == sorted(f"{i}.json" for i in range(20))
    assert {(tmp_path / x).read_text(encoding="utf-8") for x in names()} == {f"[\u00e9{i}]" for i in range(20)}
    deliver_all(broken.filter("order_id < 39"), str(tmp_path))
    assert (tmp_path / "7.json").read_text(encoding="utf-8") == "[\u00e97] " and len(names()) == 39


def test_flow_logs_orders_after_their_files(spark, tmp_path):
    from retailflow.streaming.flow import DocumentBatch

    batch = spark.createDataFrame([(1, "[]", 0), (2, None, 0)], "order_id long, document string, line_count long")
    deliver = DocumentBatch(str(tmp_path / "out"), str(tmp_path / "files"))
    with pytest.raises(Exception):
        deliver(batch, 0)
    assert not (tmp_path / "out" / "exported").exists() and not list((tmp_path / "files").glob("*"))
    deliver(batch.filter("order_id = 1"), 1)
    assert [r.order_id for r in spark.read.parquet(f"{tmp_path}/out/exported").collect()] == [1]
    assert [p.name for p in (tmp_path / "files").iterdir()] == ["1.json"]
