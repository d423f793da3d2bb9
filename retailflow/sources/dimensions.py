"""Lookup tables loaded from JSON documents.

The blocklist, product catalogue and location documents are often kept as
JSON lines (products even with single-quoted strings, which Spark's JSON
reader accepts). Reading them with a fixed schema keeps types stable and
ignores unknown fields. ``load_seq`` (the load order that decides which copy
of a repeated key wins) is taken from the documents; when they lack it, the
row's position in its file stands in for it. Across several files Spark
does not keep file order, so multi-file loads should carry ``load_seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.sources.tables import FRAUD_IP_SCHEMA, LOCATION_SCHEMA, PRODUCT_SCHEMA, read_table

JSON_SCHEMAS = {"fraud_ips": FRAUD_IP_SCHEMA, "products": PRODUCT_SCHEMA, "locations": LOCATION_SCHEMA}


def read_dimension_json(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``fraud_ips``, ``products`` or ``locations`` documents from JSON at ``path``."""
    schema = JSON_SCHEMAS[name]
    df = spark.read.schema(schema).option("allowSingleQuotes", "true").json(path)
    if "load_seq" in schema.fieldNames():
        # Increasing with the row's position within each file.
        df = df.withColumn("load_seq", F.coalesce(F.col("load_seq"), F.monotonically_increasing_id()))
    return df


def write_dimension_tables(spark: SparkSession, sources: dict[str, str], folder: str) -> None:
    """Load JSON lookups into ``<folder>/<name>.parquet`` so that jobs can read them."""
    for name, path in sources.items():
        read_dimension_json(spark, path, name).write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}.parquet")


# What a document of each lookup is called when all are listed together.
COLLECTIONS = {"fraud_ips": "fraud_ip", "locations": "location_details", "products": "product_details"}
DOCUMENT_COLUMNS = ["collection", "ip_address", "listed_at", "source", "location_id", "coordinates", "logistic_id", "name",
                    "product_id", "product_name", "route_id", "category", "load_seq"]


def load_lookups(spark: SparkSession, sources: dict[str, str], folder: str) -> DataFrame:
    """Store the JSON files of all three lookups as tables in ``folder`` and list the stored documents.

    One row per document, repeated ones repeated; fields that a collection
    lacks are null.
    """
    write_dimension_tables(spark, sources, folder)
    stored = {name: read_table(spark, folder, name).withColumn("collection", F.lit(label)) for name, label in COLLECTIONS.items()}
    stored["locations"] = stored["locations"].withColumn("coordinates", F.col("location.coordinates")).drop("location")
    documents = stored["fraud_ips"]
    for name in ("locations", "products"):
        documents = documents.unionByName(stored[name], allowMissingColumns=True)
    return documents.select(DOCUMENT_COLUMNS)


def blocklist_from_addresses(spark: SparkSession, path: str) -> DataFrame:
    """A blocklist given only as ``{"ip_address": ...}`` lines, listed at load time."""
    schema = T.StructType([T.StructField("ip_address", T.StringType())])
    return (spark.read.schema(schema).json(path).filter(F.col("ip_address").isNotNull())
            .select("ip_address", F.current_timestamp().alias("listed_at"), F.lit(None).cast("string").alias("source")))
