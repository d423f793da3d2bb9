"""Tell the language of a text from its character n-grams.

A multinomial logistic regression reads the TF-IDF weights of runs of one to
three letters. It is trained by follow-the-regularised-leader, which keeps
most weights at zero, and its probabilities are calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.samples import balanced_sample

BUCKETS = 1 << 15
UNKNOWN = "und"
NO_LETTERS = regex.compile(r"[^\p{L}]+")


@dataclass(frozen=True)
class Training:
    """At most about ``texts`` texts are learned from, evenly by language, a fifth of them for calibration."""

    texts: int = 4000
    rounds: int = 3
    rate: float = 0.5
    smoothing: float = 1.0
    l1: float = 0.01
    l2: float = 0.001


def count_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of one to three letters of a whole text, and how often each occurs."""
    letters = NO_LETTERS.sub(" ", (text or "").lower())
    if not letters.strip():
        return np.zeros(0, dtype=np.int32), np.zeros(0)
    a = np.frombuffer(f" {letters.strip()} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
    two = a[:-1] * np.uint32(0x9E3779B1) + a[1:]
    three = two[:-1] * np.uint32(0x85EBCA6B) + a[2:]
    counts = np.bincount(np.concatenate([(x * np.uint32(0xC2B2AE35)) >> np.uint32(17) for x in (a + np.uint32(7 << 20), two, three)]), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found.astype(np.int32), counts[found].astype(np.float64)


@dataclass
class LanguageModel:
    """``weights`` has a row for each n-gram and a column for each language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        found, counts = count_grams(text)
        values = (1 + np.log(counts)) * self.idf[found]
        return found, values / max(np.linalg.norm(values), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without letters or languages."""
        found, values = self.vector(text)
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        p = softmax(values @ self.weights[found] / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], languages: int, how: Training) -> np.ndarray:
    """Weights after ``rounds`` passes over (n-grams, values, language) in random order."""
    pull, seen = np.zeros((BUCKETS, languages)), np.zeros((BUCKETS, languages))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - how.l1, 0) / ((how.smoothing + np.sqrt(n)) / how.rate + how.l2)

    order = np.random.default_rng(0)
    for _ in range(how.rounds):
        for i in order.permutation(len(examples)):
            found, values, language = examples[i]
            z, n = pull[found], seen[found]
            w = weights(z, n)
            error = softmax(values @ w)
            error[language] -= 1
            gradient = values[:, None] * error
            more = n + gradient ** 2
            pull[found] = z + gradient - (np.sqrt(more) - np.sqrt(n)) / how.rate * w
            seen[found] = more
    return weights(pull, seen)


def fit_temperature(scores: np.ndarray, languages: np.ndarray) -> float:
    """The temperature at which held-back texts' languages are likeliest."""
    if not len(scores):
        return 1.0
    options = np.geomspace(0.02, 5, 60)
    loss = [-np.log(softmax(scores / t)[np.arange(len(scores)), languages] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(loss))])


def learn_languages(texts: DataFrame, key: str, text: str, language: str, how: Training = Training()) -> LanguageModel:
    """Fit a model on texts whose language is known.

    Rows without a language are left out. The document frequencies behind
    the IDF weights count every row; the regression takes a bounded sample.
    """
    rows = texts.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language")).filter("language is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for x in batch.column(0).to_pylist():
                total[count_grams(x)[0]] += 1
            total[BUCKETS] += batch.num_rows
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["gram", "n"])

    having = np.zeros(BUCKETS + 1)
    for row in rows.select("text").mapInArrow(frequencies, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        having[row.gram] = row.n
    idf = np.log((1 + having[BUCKETS]) / (1 + having[:BUCKETS])) + 1

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [count_grams(x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array([x.tobytes() for x, _ in found], pa.binary()),
                                              pa.array([n.astype("<i4").tobytes() for _, n in found], pa.binary())], names=["key", "language", "grams", "counts"])

    sample = balanced_sample(rows, "key", "language", how.texts).select(F.col("key").cast("string").alias("key"), "text", "language") \
        .mapInArrow(grams, "key string, language string, grams binary, counts binary").filter("length(grams) > 0").collect()
    languages = sorted({row.language for row in sample})
    examples = []
    for row in sorted(sample, key=lambda r: r.key or ""):
        found, counts = np.frombuffer(row.grams, dtype="<i4"), np.frombuffer(row.counts, dtype="<i4")
        values = (1 + np.log(counts)) * idf[found]
        examples.append((found, values / np.linalg.norm(values), languages.index(row.language)))
    held = examples[::5] if len(examples) >= 50 else []
    weights = follow_leader([x for i, x in enumerate(examples) if not held or i % 5], len(languages), how)
    scores = np.array([values @ weights[found] for found, values, _ in held])
    return LanguageModel(languages, idf, weights.astype(np.float32), fit_temperature(scores, np.array([x[2] for x in held], dtype=int)))


def identify_languages(texts: DataFrame, key: str, text: str, model: LanguageModel) -> DataFrame:
    """Id, language (``und`` if the text is null or has no letter) and its probability for every whole text."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([p for _, p in found], pa.float64())],
                                             names=["id", "language", "probability"])

    return texts.select(F.col(key).cast("long"), F.col(text)).mapInArrow(run, "id long, language string, probability double")


def remainder(key: str, divisor: int):
    """A fixed split of documents: the checksum of the id's digits, modulo ``divisor``."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(divisor))


def predict_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them; the rest are marked held_out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = remainder("doc_id", 5) == 0
    model = learn_languages(docs.filter(~held_out), "doc_id", "text", "lang")
    return identify_languages(docs, "doc_id", "text", model).select(
        F.col("id").alias("doc_id"), remainder("id", 5).eqNullSafe(0).alias("held_out"), F.col("language").alias("lang_pred"), F.col("probability").alias("score"))
