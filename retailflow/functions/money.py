"""Exact money arithmetic.

Line prices arrive as doubles with at most two decimals. Sums are taken over
``DECIMAL(18,2)`` so that totals are exact and do not depend on how Spark
partitions the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money(col: Column | str = "product_price") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def money_sum(col: Column | str = "product_price") -> Column:
    """Exact sum of prices; null when every price is null."""
    return F.sum(money(col)).cast(MONEY)
