"""Payload laws over a whole table."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from retailflow.functions.codec import LINE_FIELDS
from retailflow.plans import orders
from retailflow.sources.tables import LINE_FIELD_TYPES
from tests.conftest import data_folder

FOLDER = data_folder("sf0.01")


def test_encoded_lines_decode_to_the_same_values(spark):
    raw = spark.read.parquet(f"{FOLDER}/raw_order_lines.parquet")
    payloads = orders.encode_order_lines(spark, FOLDER)
    assert payloads.count() == raw.count()
    schema = ", ".join(f"{c} {LINE_FIELD_TYPES[c].simpleString()}" for c in LINE_FIELDS)
    back = payloads.select(F.from_json("payload", schema).alias("p")).select("p.*")
    original = raw.select(*LINE_FIELDS)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    keys = payloads.select(F.json_object_keys("payload").alias("k")).distinct().collect()
    assert {tuple(sorted(r.k)) for r in keys} == {tuple(sorted(LINE_FIELDS))}


def test_total_payloads_quote_all_three_members(spark):
    clock = dt.datetime(2024, 1, 8)
    totals = {r.order_id: r.total_amount for r in orders.valid_order_totals(spark, FOLDER).collect()}
    for r in orders.order_total_payloads(spark, FOLDER, clock=clock).collect():
        total = totals[r.order_id]
        if total is None:
            assert r.value is None
            continue
        assert json.loads(r.value) == {"time": "2024-01-08T00:00:00.000000", "order_id": str(r.order_id),
                                       "total_amount": f"{total:.2f}"}
        assert Decimal(json.loads(r.value)["total_amount"]) == total
