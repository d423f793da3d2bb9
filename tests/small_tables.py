"""Tiny order tables written to a temporary folder, for hand-made cases."""

from __future__ import annotations

import datetime as dt
import uuid

from retailflow.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 2, 2, 10, 0, 0)


def line(order_id, ip="10.0.0.1", product_id=1, price=10.0, time="2026-02-02T10:00:00", qty=1,
         from_loc=20, to_loc=60, uom="E", units=1, arrived=None, note=None):
    return (order_id, time, ip, product_id, qty, from_loc, to_loc, units, uom, price, arrived or T0, note)


def write_tables(spark, base: str, **tables) -> str:
    """Write the given tables (rows as tuples) as ``<name>.parquet`` under a new folder.

    Tables not given are written empty.
    """
    folder = f"{base}/tables-{uuid.uuid4().hex[:8]}"
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def product(pid, route=1, category="Toys", load_seq=None, name=None):
    return (pid, name or f"product-{pid}", route, category, load_seq if load_seq is not None else pid)


_DEFAULT = object()


def location(lid, name=_DEFAULT, load_seq=None, logistic="LG-1"):
    return (lid, {"coordinates": [0.0, 0.0]}, logistic, f"Site {lid}" if name is _DEFAULT else name,
            load_seq if load_seq is not None else lid)


def fraud(ip, listed=dt.datetime(2026, 1, 1), source="manual"):
    return (ip, listed, source)
