"""Result comparison for Spark and DuckDB rows as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", f"{float(v):.6g}" if abs(v) >= 1e15 else str(v.quantize(decimal.Decimal("0.01"))))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", f"{v:.9g}")
    if isinstance(v, int):
        return ("num", str(decimal.Decimal(v).quantize(decimal.Decimal("0.01"))))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalize(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return normalize([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    return normalize(con.execute(sql).fetchall())


def assert_same(actual: list, expected: list, label: str = ""):
    if actual == expected:
        return
    a, e = set(actual), set(expected)
    only_a = [r for r in actual if r not in e][:5]
    only_e = [r for r in expected if r not in a][:5]
    raise AssertionError(
        f"{label}: {len(actual)} rows vs {len(expected)} expected\n"
        f"only in result: {only_a}\nonly in expected: {only_e}")
