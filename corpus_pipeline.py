"""From raw documents to packed training sequences.

Each stage takes all documents that the stage before it kept. What it
returns is written as Parquet and read again for the next one, so a lost
executor costs no more than its part of a stage. Rows that share a doc_id
are one document and stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.decontamination import find_items
from retailflow.llm.languages import UNKNOWN, identify_languages, learn_languages
from retailflow.llm.near_duplicates import near_duplicate_classes
from retailflow.llm.packing import pack_texts, piece_digests
from retailflow.llm.toxicity import learn_toxicity
from retailflow.session import job_dir

LEAST_LANGUAGE_PROBABILITY = 0.5
TOXIC_SCORE = 0.7


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected ones."""
    return docs.join(rejected.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is in doubt."""
    found = identify_languages(docs, "doc_id", "text", learn_languages(docs, "doc_id", "text", "lang"))
    return without(docs, found.filter((F.col("language") == UNKNOWN) | (F.col("probability") < LEAST_LANGUAGE_PROBABILITY)))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    model = learn_toxicity(docs, "doc_id", "text", spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id", "toxic")
    return without(docs, model.score(docs, "doc_id", "text").filter(F.col("score") >= TOXIC_SCORE))


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    return without(docs, near_duplicate_classes(docs, "doc_id", "text").filter("id <> component"))


def no_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without(docs, find_items(docs, "doc_id", "text", spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "item_id", "text"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences; one row for each piece of a document."""
    return piece_digests(pack_texts(docs, "doc_id", "text"))


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each_class),
    ("decontamination", no_test_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = job_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
