"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and loops
    do not matter. Returns id and component, one row per id. Every round
    links each id's neighbours to the smallest of them, first for the larger
    neighbours, then for the smaller; the number of rounds grows with the
    logarithm of the longest chain. A round is written to the checkpoint
    folder, so a lost executor costs no more than that round.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct().checkpoint()
    while True:
        both = links.union(links.select(F.col("b"), F.col("a")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct().checkpoint()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        joined = larger.join(low, "a")
        smaller = joined.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .union(low.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        if not smaller.exceptAll(links).limit(1).count() and not links.exceptAll(smaller).limit(1).count():
            break
        links = smaller
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
