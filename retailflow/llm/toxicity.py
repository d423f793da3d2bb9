"""Score texts for toxicity with boosted trees over a few dense measures.

The lexicon is learned: words, and beginnings of words, that are much more
frequent in toxic texts. How dense they are, how near to a second-person
pronoun, and how a text uses capitals, punctuation and disguised spellings
are the trees' features. Isotonic regression turns scores to probabilities.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.languages import remainder
from retailflow.llm.samples import balanced_sample
from retailflow.llm.shingles import shingle_set

WORD = regex.compile(r"[^\s.,;:!?\"()]+")
DISGUISED = regex.compile(r"\p{L}[\d*@$#!]+\p{L}")
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch euer tu toi te ton ta tes vous votre vos "
                          "tú ti tus usted ustedes vosotros".split())
STARTS = (4, 5, 6)
NEAR_WORDS = 4
KEPT_WORDS = 300_000
FEATURES = ["hits", "density", "strongest", "strength", "addressed", "capitals", "shouted", "marks", "disguised", "words"]


@dataclass(frozen=True)
class Training:
    """At most about ``texts`` labelled texts are learned from, half of them toxic if there are enough.

    A lexicon entry occurs in at least ``least_texts`` toxic ones and in
    ``least_share`` of them, and is ``least_odds`` times as frequent there.
    """

    texts: int = 12_000
    least_texts: int = 3
    least_share: float = 0.003
    least_odds: float = 8.0
    trees: int = 20
    depth: int = 3


def entries(word: str) -> list[str]:
    """A lower-case word and its beginnings, which end in a star."""
    return [word, *(word[:n] + "*" for n in STARTS if len(word) > n)]


class Lexicon:
    """How many toxic and other texts have each entry."""

    def __init__(self, counts: dict[str, tuple[int, int]], toxic: int, other: int, how: Training):
        self.counts, self.toxic, self.other, self.how = counts, toxic, other, how
        self.least = max(how.least_texts, how.least_share * toxic)
        self.known: dict[str, float] = {}

    def odds(self, word: str, label: int | None = None) -> float:
        """Log odds of the word's most telling entry, 0 if none is telling.

        A labelled text is left out of the counts that judge it.
        """
        best = 0.0
        for entry in entries(word):
            if entry in self.counts:
                toxic, other = self.counts[entry]
                toxic, other = toxic - (label == 1), other - (label == 0)
                if toxic >= self.least - (label == 1):
                    ratio = (toxic + 0.5) / (self.toxic + 1) * (self.other + 1) / (other + 0.5)
                    best = max(best, math.log(ratio) if ratio >= self.how.least_odds else 0.0)
        return best

    def measure(self, text: str | None, label: int | None = None) -> list[float]:
        """The features of a whole text."""
        text = text or ""
        words = WORD.findall(text)
        hits, you = [], []
        for at, word in enumerate(map(str.lower, words)):
            odds = self.known.get(word, -1.0) if label is None else self.odds(word, label)
            if odds < 0:
                if len(self.known) >= KEPT_WORDS:
                    self.known.clear()
                odds = self.known[word] = self.odds(word)
            if odds:
                hits.append((at, odds))
            if word in SECOND_PERSON:
                you.append(at)
        near, i = 0, 0
        for at, _ in hits:
            while i < len(you) and you[i] < at - NEAR_WORDS:
                i += 1
            near += i < len(you) and you[i] <= at + NEAR_WORDS
        n, chars = max(len(words), 1), max(len(text), 1)
        strengths = [odds for _, odds in hits]
        return [float(x) for x in (
            min(len(hits), 20), len(hits) / n, max(strengths, default=0), min(sum(strengths), 50), near / n,
            sum(map(str.isupper, text)) / chars if not text.islower() else 0, sum(w.isupper() and len(w) > 2 for w in words) / n,
            (text.count("!") + text.count("?")) / chars, len(DISGUISED.findall(text)) / n, math.log1p(len(words)))]


def one_of_each(labelled: DataFrame) -> DataFrame:
    """Leave out most near copies, whose every word would look telling.

    Texts with the same label and the same smallest shingle hash are mostly
    copies of each other; one of them stays.
    """
    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [int(s[0]) >> 1 if len(s) else -1 for s in (shingle_set(x, 5) for x in batch.column(1).to_pylist())]
            yield batch.append_column("least", pa.array(found, pa.int64()))

    return labelled.select("id", "text", "label").mapInArrow(least, "id long, text string, label int, least long") \
        .dropDuplicates(["least", "label"]).drop("least")


def learn_lexicon(labelled: DataFrame, how: Training) -> Lexicon:
    """Count entries over texts with a label; columns text and label.

    All telling entries are kept: the texts are a sample of bounded size, and
    an entry occurs in a share of the toxic ones.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found[label].update({e for w in set(WORD.findall((text or "").lower())) for e in entries(w)})
                found[label][""] += 1
        rows = [(e, found[1][e], found[0][e]) for e in found[1].keys() | {""}]
        others = [(e, 0, n) for e, n in found[0].items() if e not in found[1]]
        rows += others
        for at in range(0, len(rows), 20_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[at:at + 20_000]), (pa.string(), pa.int64(), pa.int64()))],
                                             names=["entry", "toxic", "other"])

    counts = labelled.select("text", "label").mapInArrow(count, "entry string, toxic long, other long") \
        .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).checkpoint()
    total = counts.filter("entry = ''").collect()
    toxic, other = (total[0].toxic, total[0].other) if total else (0, 0)
    ratio = (F.col("toxic") + 0.5) / (toxic + 1) * (other + 1) / (F.col("other") + 0.5)
    telling = counts.filter((F.col("entry") != "") & (F.col("toxic") >= max(how.least_texts, how.least_share * toxic)) & (ratio >= how.least_odds))
    rows = telling.collect()
    return Lexicon({r.entry: (r.toxic, r.other) for r in rows}, toxic, other, how)


def measure_texts(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The features of texts with columns id, text and label; a null label marks a text to be judged."""
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(2).to_pylist()
            rows = [shared.value.measure(text, label) for text, label in zip(batch.column(1).to_pylist(), labels)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *(pa.array(c, pa.float64()) for c in zip(*rows))], names=["id", "label", *FEATURES])

    return texts.select("id", "text", "label").mapInArrow(run, "id long, label int, " + ", ".join(f"{f} double" for f in FEATURES))


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    stages: PipelineModel | None

    def score(self, texts: DataFrame, key: str, text: str) -> DataFrame:
        """Id and score (0 to 1) of every whole text; null and empty texts are scored as having no words.

        A model that has not seen both kinds of texts scores all as 0.
        """
        rows = texts.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), F.lit(None).cast("int").alias("label"))
        if not self.stages:
            return rows.select("id", F.lit(0.0).alias("score"))
        return self.stages.transform(measure_texts(rows, self.lexicon)).select("id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def learn_toxicity(texts: DataFrame, key: str, text: str, labels: DataFrame, label_key: str, label: str, how: Training = Training()) -> ToxicityModel:
    """Fit a model on the texts that ``labels`` marks 0 or 1; a quarter of them calibrate it."""
    marks = labels.filter(F.col(label).isin(0, 1)).select(F.col(label_key).cast("long").alias("id"), F.col(label).cast("int").alias("label"))
    rows = texts.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    chosen = balanced_sample(marks.join(rows.select("id"), "id", "left_semi"), "id", "label", how.texts).distinct()
    # At most about ``how.texts`` ids, so only the chosen texts are moved, not all.
    labelled = one_of_each(rows.join(F.broadcast(chosen), "id")).checkpoint()
    lexicon = learn_lexicon(labelled, how)
    if not lexicon.toxic or not lexicon.other:
        return ToxicityModel(lexicon, None)
    measured = measure_texts(labelled, lexicon).withColumn("mark", F.col("label").cast("double")).checkpoint()
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    part = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(4))
    fitted = measured.filter(part > 0)
    if fitted.select("label").distinct().count() < 2:
        return ToxicityModel(lexicon, None)
    trees = GBTClassifier(featuresCol="features", labelCol="mark", maxIter=how.trees, maxDepth=how.depth, seed=0).fit(assembler.transform(fitted))
    raw = PipelineModel([assembler, trees, _Likelihood()])
    held = raw.transform(measured.filter(part == 0))
    if held.select("label").distinct().count() < 2:
        held = raw.transform(measured)
    isotonic = IsotonicRegression(featuresCol="likelihood", labelCol="mark", predictionCol="score").fit(held)
    return ToxicityModel(lexicon, PipelineModel([assembler, trees, _Likelihood(), isotonic]))


class _Likelihood:
    """Takes the toxic class's probability out of the trees' result."""

    def transform(self, rows: DataFrame, params: dict | None = None) -> DataFrame:
        return rows.withColumn("likelihood", F.get(vector_to_array("probability"), F.lit(1))).drop("prediction")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones; the rest are marked held_out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_toxicity(docs.filter(remainder("doc_id", 3) != 1), "doc_id", "text", spark.read.parquet(f"{folder}/labels.parquet"), "doc_id", "toxic")
    scored = model.score(docs, "doc_id", "text")
    return scored.select(F.col("id").alias("doc_id"), remainder("id", 3).eqNullSafe(1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
