"""Batch and streaming readers for the order tables.

Every table is a Parquet dataset ``<folder>/<name>.parquet``. Readers return
plain DataFrames; callers select the columns they need so that the scan reads
only those columns and receives pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The ten fields an order line carries on the wire, in the order the
# producer writes them.
LINE_FIELDS = ["product_id", "order_qty", "from_location", "to_location", "unit_of_measures",
               "uom_type", "product_price", "order_id", "time", "ip_address"]

LINE_FIELD_TYPES = {
    "order_id": T.LongType(), "time": T.StringType(), "ip_address": T.StringType(),
    "product_id": T.LongType(), "order_qty": T.IntegerType(), "from_location": T.IntegerType(),
    "to_location": T.IntegerType(), "unit_of_measures": T.IntegerType(),
    "uom_type": T.StringType(), "product_price": T.DoubleType(),
}

# Columns of a raw-stage line as stored.
RAW_COLUMNS = ["order_id", "time", "ip_address", "product_id", "order_qty", "from_location",
               "to_location", "unit_of_measures", "uom_type", "product_price", "arrived_at",
               "customer_note"]

RAW_LINE_SCHEMA = T.StructType(
    [T.StructField(c, LINE_FIELD_TYPES[c]) for c in RAW_COLUMNS[:10]]
    + [T.StructField("arrived_at", T.TimestampType()), T.StructField("customer_note", T.StringType())]
)

PRODUCT_STRUCT = T.StructType([T.StructField(c, LINE_FIELD_TYPES[c]) for c in LINE_FIELDS[:7]])

NESTED_ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("time", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("products", T.ArrayType(PRODUCT_STRUCT)),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

FRAUD_IP_SCHEMA = T.StructType([
    T.StructField("ip_address", T.StringType()), T.StructField("listed_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])

PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("product_name", T.StringType()),
    T.StructField("route_id", T.IntegerType()), T.StructField("category", T.StringType()),
    T.StructField("load_seq", T.LongType()),
])

LOCATION_SCHEMA = T.StructType([
    T.StructField("location_id", T.IntegerType()),
    T.StructField("location", T.StructType([T.StructField("coordinates", T.ArrayType(T.DoubleType()))])),
    T.StructField("logistic_id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("load_seq", T.LongType()),
])

STATUS_LOG_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("order_id", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("changed_at", T.TimestampType()),
])

SCHEMAS = {
    "raw_order_lines": RAW_LINE_SCHEMA, "nested_orders": NESTED_ORDER_SCHEMA,
    "order_messages": MESSAGE_SCHEMA, "fraud_ips": FRAUD_IP_SCHEMA,
    "products": PRODUCT_SCHEMA, "locations": LOCATION_SCHEMA, "status_log": STATUS_LOG_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_source(folder: str, name: str) -> str:
    """Path for streaming ``<name>.parquet`` from ``folder``.

    It is written as a glob (the last letter as a one-letter class), which the
    file stream source accepts whether the table is one file or a folder of
    files that producers append to.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the order data set as a batch DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, path: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read a stage as a stream of Parquet files with the fixed schema of table ``name``.

    ``path`` is a stage folder that producers append files to, or
    :func:`stream_source` of a data folder. Files with extra columns are read
    without them. ``files_per_trigger`` bounds the files per micro-batch.
    """
    reader = spark.readStream.format("parquet").schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.load(path)
