"""Heavy hitters in one pass, with bounded memory per task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, support: float = 0.01, tolerance: float = 0.005) -> DataFrame:
    """Keys holding at least ``support`` of the non-null rows, with estimated counts.

    Every such key is returned, and none with under ``support - tolerance`` of
    the rows; estimates are off by at most half the tolerance. Tasks keep a
    sketch of the most frequent keys, whose error shrinks with the number of
    keys it tracks; rows are counted in the same pass. Returns ``key`` (named
    as the input column) and ``est_count``.
    """
    if not 0 < tolerance <= support <= 1:
        raise ValueError("need 0 < tolerance <= support <= 1")
    least = support - tolerance / 2
    tracked = math.ceil(16 / tolerance)
    returned = min(tracked, math.ceil(2 / least))
    counted = df.select(F.col(key).alias("key")).filter("key IS NOT NULL").agg(
        F.count("key").alias("n"), F.expr(f"approx_top_k(key, {returned}, {tracked})").alias("top"))
    return counted.select("n", F.inline("top").alias("item", "count")).filter(F.col("count") >= least * F.col("n")) \
        .select(F.col("item").alias(key), F.col("count").alias("est_count"))
