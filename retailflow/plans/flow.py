"""The order flow as lazily built DataFrames over one data folder.

Stages are derived on demand, so a job that needs only valid lines never
joins the catalogue, and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.operators import lines as L
from retailflow.operators.lookups import Lookups
from retailflow.sources.tables import read_table


class OrderFlow:
    def __init__(self, spark: SparkSession, folder: str, broadcast_bytes: int | None = None,
                 raw: DataFrame | None = None):
        self.spark = spark
        self.folder = folder
        self.lookups = Lookups(spark, folder, broadcast_bytes)
        self._raw = raw

    def raw(self) -> DataFrame:
        if self._raw is not None:
            return self._raw
        return read_table(self.spark, self.folder, "raw_order_lines")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def valid(self, lines: DataFrame | None = None) -> DataFrame:
        return L.drop_blocked(self.raw() if lines is None else lines, self.lookups.blocked_addresses())

    def blocked(self, lines: DataFrame | None = None) -> DataFrame:
        return L.keep_blocked(self.raw() if lines is None else lines, self.lookups.blocked_addresses())

    def screened(self, lines: DataFrame | None = None) -> DataFrame:
        """Every line with a ``blocked`` flag."""
        return L.mark_blocked(self.raw() if lines is None else lines, self.lookups.blocked_addresses())

    def enriched(self, lines: DataFrame | None = None) -> DataFrame:
        return L.add_location_names(self.valid(lines), self.lookups.location_names())

    def routed(self, lines: DataFrame) -> DataFrame:
        """``lines`` with a ``route`` column."""
        return L.add_route(lines, self.lookups.product_routes())

    def routed_valid(self) -> DataFrame:
        return self.routed(self.valid())

    def internal(self) -> DataFrame:
        return L.internal_lines(self.routed_valid())

    def screened_routed(self) -> DataFrame:
        """Every line with ``blocked`` and ``route``."""
        return self.routed(self.screened())
