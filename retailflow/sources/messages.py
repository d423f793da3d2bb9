"""Message sources: stage messages as payload text with their arrival time.

The file stream source reads Parquet stage folders holding ``msg_id``,
``arrived_at`` and ``value``. A Kafka topic gives the same shape through
:func:`kafka_messages`; it needs the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_messages(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """A stream of ``(msg_id, arrived_at, value)`` from a Kafka topic.

    ``msg_id`` combines partition and offset, so it is unique per message;
    ``starting`` is 'latest' or 'earliest' for a new checkpoint.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting).load())
    msg_id = F.shiftleft(F.col("partition").cast("long"), 40) + F.col("offset")
    return raw.select(msg_id.alias("msg_id"), F.col("timestamp").alias("arrived_at"),
                      F.col("value").cast("string").alias("value"))


def since(messages: DataFrame, start) -> DataFrame:
    """Only messages that arrived at or after ``start``: a file stream's 'latest' start."""
    return messages.filter(F.col("arrived_at") >= F.lit(start))
