"""Bounded samples for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balanced_sample(rows: DataFrame, key: str, label: str, size: int) -> DataFrame:
    """About ``size`` rows at most, in equal shares of each label as far as there are rows.

    Which rows are taken depends on a hash of their key, so the sample is the
    same in every run.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    share = size / max(len(counts), 1)
    place = F.shiftrightunsigned(F.xxhash64(key, F.lit(1)), 1)
    taken = F.lit(False)
    for value, count in counts.items():
        taken = taken | (F.col(label) == value) & (place <= min((1 << 63) - 1, int(share / count * (1 << 63))))
    return rows.filter(taken)
