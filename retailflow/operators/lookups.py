"""Dimension lookups: the IP blocklist, the product catalogue, the locations.

Dimensions may list a key more than once. The copy loaded first (lowest
``load_seq``) wins, so a lookup never multiplies an order line.

Joins against a lookup broadcast it only after measuring its size: the
projected source columns are summed in one small job, and only when the
measured bytes fit the limit is the lookup broadcast. Larger lookups are
joined with a shuffle (sort-merge) join, in which adaptive execution splits
partitions of hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.sources.tables import read_table

BROADCAST_LIMIT_CONF = "retailflow.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Per-row overhead assumed on top of the measured payload.
_ROW_OVERHEAD = 24


def first_match(dim: DataFrame, key: str, values: list[str], order_col: str = "load_seq") -> DataFrame:
    """One row per ``key``: the values of the copy with the lowest ``order_col``.

    The values travel as one struct, so a null in the winning copy stays null
    even when a later copy has a value.
    """
    if not values:
        return dim.select(key).distinct()
    chosen = F.min_by(F.struct(*values), F.col(order_col)).alias("_first")
    return dim.groupBy(key).agg(chosen).select(key, *[F.col(f"_first.{v}").alias(v) for v in values])


# Measured sizes per session, keyed by the frame's plan and its exact input
# files: a lookup whose files are added to or replaced is measured again.
_MEASURED: dict[tuple, int] = {}


def measured_bytes(df: DataFrame, limit: int | None = None) -> int:
    """Rows times overhead plus the byte length of every value, computed by Spark.

    With ``limit``, at most ``limit / overhead + 1`` rows are read: a frame
    with more rows than that exceeds the limit whatever its values, so the
    measurement stops there and returns a size above the limit.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), _file_states(df), limit)
    if key not in _MEASURED:
        if len(_MEASURED) >= 1000:
            _MEASURED.clear()
        _MEASURED[key] = _measure(df if limit is None else df.limit(limit // _ROW_OVERHEAD + 1))
    return _MEASURED[key]


def _file_states(df: DataFrame) -> tuple:
    """Name, length and time of change of each file the frame reads."""
    context, states = df.sparkSession.sparkContext, []
    for name in sorted(df.inputFiles()):
        path = context._jvm.org.apache.hadoop.fs.Path(name)
        state = path.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(path)
        states.append((name, state.getLen(), state.getModificationTime()))
    return tuple(states)


def _measure(df: DataFrame) -> int:
    widths = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            widths.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            widths.append(F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)))
        else:
            widths.append(F.lit(8))
    row_bytes = F.lit(_ROW_OVERHEAD)
    for w in widths:
        row_bytes = row_bytes + w
    total = df.agg(F.sum(row_bytes.cast("long")).alias("b")).first()["b"]
    return int(total or 0)


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_BYTES)))


def sized_lookup(lookup: DataFrame, measure: DataFrame | None = None, limit: int | None = None) -> DataFrame:
    """Hint ``lookup`` for a broadcast join when its measured size is within ``limit``.

    ``measure`` is a frame whose size bounds the lookup's (for a de-duplicated
    lookup, its projected source, which is cheaper to measure). Beyond the
    limit the lookup is hinted for a sort-merge join.
    """
    spark = lookup.sparkSession
    limit = broadcast_limit(spark) if limit is None else limit
    size = measured_bytes(measure if measure is not None else lookup, limit)
    if size <= limit:
        return F.broadcast(lookup)
    return lookup.hint("shuffle_merge")


class Lookups:
    """The three dimensions of a data folder, read fresh on each call.

    Each accessor re-reads its table, so a long-running stream that calls it
    per micro-batch sees entries added while it runs.
    """

    def __init__(self, spark: SparkSession, folder: str, broadcast_bytes: int | None = None):
        self.spark = spark
        self.folder = folder
        self.limit = broadcast_bytes

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def blocked_addresses(self) -> DataFrame:
        """Distinct blocked addresses (``ip_address``), exact text."""
        source = self._read("fraud_ips").select("ip_address")
        return sized_lookup(source.distinct(), source, self.limit)

    def first_listings(self) -> DataFrame:
        """Each blocked address with the time it was first listed."""
        source = self._read("fraud_ips").select("ip_address", "listed_at")
        listed = source.groupBy("ip_address").agg(F.min("listed_at").alias("first_listed"))
        return sized_lookup(listed, source, self.limit)

    def product_routes(self, columns: tuple[str, ...] = ("route_id",)) -> DataFrame:
        """``product_id`` with the first-loaded entry's ``columns``."""
        source = self._read("products").select("product_id", "load_seq", *columns)
        return sized_lookup(first_match(source, "product_id", list(columns)), source, self.limit)

    def location_names(self, columns: tuple[str, ...] = ("name",)) -> DataFrame:
        """``location_id`` with the first-loaded document's ``columns``."""
        source = self._read("locations").select("location_id", "load_seq", *columns)
        return sized_lookup(first_match(source, "location_id", list(columns)), source, self.limit)

    def names_leave_lines_in_place(self) -> bool:
        """Whether :meth:`location_names` is small enough to be broadcast, so that adding names moves no line."""
        limit = broadcast_limit(self.spark) if self.limit is None else self.limit
        return measured_bytes(self._read("locations").select("location_id", "load_seq", "name"), limit) <= limit
