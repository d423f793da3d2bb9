"""Draw the texts that are most like a target, at random in proportion to their likeness.

Words and pairs of neighbouring words are counted in buckets, over all texts
and over the target's. A text's weight is the mean gain of its buckets: the
logarithm of how much more frequent they are in the target. Random noise of
the Gumbel distribution, fixed by a text's key, is added, and the texts with
the highest sums are drawn.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.radix_sort import rank_rows
from retailflow.llm.tokens import text_slices

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
LONGEST_SHIFT = 64
# Bytes of words: lower-case letters, digits and all beyond ASCII; capitals are lowered and the rest parts words.
WORD_BYTES = bytes(b if b >= 128 or chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
WEIGHT_SCHEMA = pa.schema([(c, pa.int64()) for c in ("id", "n_words", "n_features", "weight", "score")])


def _shift_tables() -> np.ndarray:
    """What each byte of a CRC-32 becomes when 0 to 64 more bytes follow the text it belongs to."""
    step = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], dtype=np.uint32)
    tables = [np.arange(256, dtype=np.uint32)[None] << np.array([[0], [8], [16], [24]], dtype=np.uint32)]
    for _ in range(LONGEST_SHIFT):
        tables.append((tables[-1] >> np.uint32(8)) ^ step[tables[-1] & np.uint32(255)])
    return np.stack(tables)


_SHIFTS = _shift_tables()


def feature_buckets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every word and pair of words, the text of each, and the words of each text.

    A bucket is the CRC-32 of the feature's UTF-8 bytes, modulo ``buckets``;
    a pair's follows from those of its words.
    """
    if not len(texts):
        return *(np.zeros(0, np.int64),) * 2, np.zeros(0, np.int64)
    lines = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n")
    _, offsets, data = lines.buffers()
    plain = pa.StringArray.from_buffers(len(lines), offsets, pa.py_buffer(data.to_pybytes().translate(WORD_BYTES)))
    split = pc.ascii_split_whitespace(plain)
    words = split.flatten().dictionary_encode()
    distinct = words.dictionary.cast(pa.binary()).to_pylist()
    used = words.indices.to_numpy()
    owner = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    length = np.array([len(w) for w in distinct])
    real = length[used] > 0
    used, owner = used[real], owner[real]
    single = np.array([zlib.crc32(w) for w in distinct], dtype=np.uint32)
    opened = np.array([zlib.crc32(b" ", int(c)) for c in single], dtype=np.uint32)
    pairs = owner[1:] == owner[:-1]
    first, second = opened[used[:-1][pairs]], used[1:][pairs]
    shift, both = np.minimum(length[second], LONGEST_SHIFT), single[second]
    for i in range(4):
        both = both ^ _SHIFTS[shift, i, first >> np.uint32(8 * i) & np.uint32(255)]
    for i in np.flatnonzero(length[second] > LONGEST_SHIFT):
        both[i] = zlib.crc32(distinct[second[i]], int(first[i]))
    return np.concatenate([single[used], both]).astype(np.int64) % buckets, np.concatenate([owner, owner[1:][pairs]]), np.bincount(owner, minlength=len(texts))


def count_buckets(texts: DataFrame, text: str, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for rows in text_slices(batch, 0):
                total += np.bincount(feature_buckets(rows.column(0), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    found = np.zeros(buckets, dtype=np.int64)
    for row in texts.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row.bucket] = row.n
    return found


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket 1000 times the log of how much more frequent it is in the target, rounded down."""
    all_source, all_target, buckets = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def noise(key: int | None, seed: int) -> int:
    """1000 times a number of the Gumbel distribution that depends on the key and the seed, rounded down."""
    share = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((share + 0.5) / 4294967296)))


def weigh_texts(docs: DataFrame, key: str, text: str, gain: np.ndarray, seed: int = SEED) -> DataFrame:
    """Words, features, weight (the mean gain, rounded down; 0 without features) and score of whole texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, 1):
                bucket, owner, words = feature_buckets(rows.column(1), len(gain))
                features = words + np.maximum(words - 1, 0)
                weight = np.bincount(owner, gain[bucket], len(words)).astype(np.int64) // np.maximum(features, 1)
                score = weight + np.array([noise(k, seed) for k in rows.column(0).to_pylist()], dtype=np.int64)
                yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, (words, features, weight, score))], schema=WEIGHT_SCHEMA)

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        run, "id long, n_words long, n_features long, weight long, score long")


def resample(docs: DataFrame, key: str, text: str, target: DataFrame, target_text: str, percent: int = PERCENT,
             least_words: int = LEAST_WORDS, seed: int = SEED, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the texts with ``least_words`` words or more, those most like the target likelier.

    Every text is returned with id, n_words, n_features, weight, score and
    rank; rank is 1 for the highest score, ties go to the smaller id, and is
    null where a text is not drawn. Null and empty texts have no features.
    Repeated rows are drawn one by one. A null id sorts before all others.
    Other columns are ignored.
    """
    gain = gains(count_buckets(docs, text, buckets), count_buckets(target, target_text, buckets))
    weighed = weigh_texts(docs, key, text, gain, seed).checkpoint()
    fit = weighed.filter(F.col("n_words") >= least_words)
    drawn = percent * fit.count() // 100
    lowest = -(1 << 63)
    ranked = rank_rows(fit.withColumn("id", F.coalesce("id", F.lit(lowest))), {"score": True, "id": False})
    ranked = ranked.withColumns({"id": F.when(F.col("id") != lowest, F.col("id")), "rank": F.when(F.col("rank") <= drawn, F.col("rank"))})
    return ranked.union(weighed.filter(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents, those like the benchmark's texts likelier; all are returned with their rank."""
    found = resample(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text", spark.read.parquet(f"{folder}/benchmark.parquet"), "text")
    return found.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
