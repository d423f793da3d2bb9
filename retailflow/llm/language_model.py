"""Score texts with an n-gram model: interpolated modified Kneser-Ney smoothing.

Spark counts the n-grams of all training texts. An n-gram is known by a hash
made of two others, its history and its suffix, so one table for each length
serves every step: the longest n-grams have their counts, shorter ones the
number of words seen before them, and all but the longest also what was seen
after them as a history. Tables are sorted arrays in files (see
:mod:`retailflow.llm.sorted_tables`) that tasks map into memory when they
score texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.files import make_folder
from retailflow.llm.languages import remainder
from retailflow.llm.shingles import hash_words, mix
from retailflow.llm.sorted_tables import cut_shards, look_up, shard_bits, write_shard
from retailflow.llm.tokens import text_slices
from retailflow.session import job_dir

START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
SLICE_BYTES = 1 << 19
COUNTED_TOKENS = 2_500_000
# What is known of an n-gram as a history: summed counts of what follows it, and how much follows once, twice and more often.
AFTER = ["total", "ones", "twos", "more"]
SUMS = {"grams": ["history", "suffix", "count"], "after": ["key", *AFTER], "before": ["key", "count"], "seen": ["key", "seen"], "level": ["sums"]}
PART_SCHEMA = pa.schema([("level", pa.int32()), ("shard", pa.int32()), ("kind", pa.string()), ("data", pa.binary())])
SCORE_SCHEMA = pa.schema([("id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def extend(history: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """The hash of n-grams from those of their histories and suffixes, which share all but one word each."""
    return mix(history * np.uint64(0x9E3779B97F4A7C15) + suffix)


def token_hashes(texts: pa.Array, starts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, the text of each, and whether it is a start mark.

    A text is ``starts`` start marks, its words and an end. A very long one
    is read in parts that end with a word, so memory stays bounded.
    """
    n = len(texts)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)
    lines = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n")
    stops = np.cumsum(pc.binary_length(lines).to_numpy().astype(np.int64))
    raw = np.frombuffer(lines.buffers()[2], dtype=np.uint8)[:stops[-1]]
    hashes, places, at = [], [], 0
    while at < len(raw):
        stop = min(at + SLICE_BYTES, len(raw))
        while raw[stop - 1] not in (9, 10, 11, 12, 13, 32):
            stop += 1
        found, where = hash_words(raw[at:stop])
        hashes.append(found)
        places.append(where + at)
        at = stop
    owner = np.searchsorted(stops, np.concatenate(places), side="right")
    words = np.bincount(owner, minlength=n)
    size = words + starts + 1
    first = np.cumsum(size) - size
    tokens, marks = np.full(size.sum(), START), np.ones(size.sum(), dtype=bool)
    place = np.arange(len(owner)) + (first + starts - np.cumsum(words) + words)[owner]
    tokens[place] = np.concatenate(hashes)
    tokens[first + size - 1] = END
    marks[place] = marks[first + size - 1] = False
    return tokens, np.repeat(np.arange(n), size), marks


def chains(tokens: np.ndarray, order: int) -> list[np.ndarray]:
    """For each length up to ``order``, the n-gram that ends at each token."""
    found = [tokens]
    for _ in range(order - 1):
        found.append(extend(np.roll(found[-1], 1), found[-1]))
    return found


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sum of each column for them."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], *(np.add.reduceat(c[order], first) if len(first) else c for c in columns)


def pack(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit numbers, the first one sorted, as bytes that compress well: those of equal weight lie together."""
    rows = np.stack([np.diff(columns[0].astype("<u8"), prepend=np.uint64(0)), *(c.astype("<u8") for c in columns[1:])])
    return rows.view(np.uint8).reshape(*rows.shape, 8).transpose(0, 2, 1).tobytes()


def unpack(data: bytes, columns: int) -> np.ndarray:
    """The columns of :func:`pack`."""
    rows = np.frombuffer(data, np.uint8).reshape(columns, 8, -1).transpose(0, 2, 1).copy().view("<u8")[:, :, 0]
    rows[0] = np.cumsum(rows[0])
    return rows


def pack_grams(history: np.ndarray, suffix: np.ndarray, count: np.ndarray) -> bytes:
    """N-grams sorted by history, as places in one list of the hashes that occur, each of which is moved once."""
    known = np.unique(np.concatenate([history, suffix]))
    return len(known).to_bytes(8, "little") + pack(known) + pack(np.searchsorted(known, history), np.searchsorted(known, suffix), count)


def unpack_grams(data: bytes) -> np.ndarray:
    """The columns of :func:`pack_grams`."""
    stop = 8 + 8 * int.from_bytes(data[:8], "little")
    known, (history, suffix, count) = unpack(data[8:stop], 1)[0], unpack(data[stop:], 3)
    return np.stack([known[history.astype(np.int64)], known[suffix.astype(np.int64)], count])


def _parts(level: int, kind: str, bits: int, keys: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Rows for a level's shards, into which sorted ``keys`` deal the columns; these are packed sorted by the first."""
    for shard, part in cut_shards(keys, bits):
        some = [c[part] for c in columns]
        order = np.argsort(some[0], kind="stable")
        yield level, shard, kind, (pack_grams if kind == "grams" else pack)(*(c[order] for c in some))


def _table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, PART_SCHEMA.types)], schema=PART_SCHEMA)


def _count_texts(texts: DataFrame, order: int, bits: int) -> DataFrame:
    """Each task's n-grams of column text, counted before they are moved."""
    def count(tokens: list[np.ndarray], marks: list[np.ndarray]) -> pa.Table:
        found, real = chains(np.concatenate(tokens), order), ~np.concatenate(marks)
        rows = []
        for level in range(order, 1, -1):
            shorter, keys = found[level - 2], found[level - 1][real]
            distinct, where, n = np.unique(keys, return_index=True, return_counts=True)
            rows += _parts(level, "grams", bits, distinct, np.roll(shorter, 1)[real][where], shorter[real][where], n)
        distinct, n = np.unique(found[0][real], return_counts=True)
        return _table(rows + list(_parts(1, "seen", bits, distinct, distinct, n)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, marks, size = [], [], 0
        for batch in batches:
            for rows in text_slices(batch, 0, 2 * SLICE_BYTES):
                some, _, start = token_hashes(rows.column(0), order - 1)
                tokens.append(some)
                marks.append(start)
                size += len(some)
                if size >= COUNTED_TOKENS:
                    yield from count(tokens, marks).to_batches()
                    tokens, marks, size = [], [], 0
        if size:
            yield from count(tokens, marks).to_batches()

    return texts.mapInArrow(run, "level int, shard int, kind string, data binary")


def _store_level(parts: DataFrame, level: int, order: int, bits: int, folder: str) -> DataFrame:
    """Write the table of one length; what shorter n-grams need to know is passed on."""
    def merged(table: pa.Table, kind: str) -> list[np.ndarray]:
        some = [unpack_grams(x) if kind == "grams" else unpack(x, len(SUMS[kind])) for x, k in zip(table["data"].to_pylist(), table["kind"].to_pylist()) if k == kind]
        return list(np.concatenate(some, axis=1)) if some else [np.zeros(0, np.uint64)] * len(SUMS[kind])

    def run(key: tuple, table: pa.Table) -> pa.Table:
        own = pc.equal(table["level"], level)
        rows, table = table.filter(pc.invert(own)).to_pylist(), table.filter(own)
        rows = [tuple(r.values()) for r in rows]
        history, suffix, count = merged(table, "grams")
        grams = extend(history, suffix)
        keys, columns = [], {}
        for kind in ("before", "after", "seen"):
            found = merged(table, kind)
            keys.append(found[0])
            columns |= {name: (found[0], c) for name, c in zip(SUMS[kind][1:], found[1:])}
        if level == order:
            columns["count"] = grams, count
        every = np.unique(np.concatenate([grams, *keys]))
        values = {}
        for name, (at, column) in columns.items():
            values[name] = np.bincount(np.searchsorted(every, at), column, len(every)).astype(np.int64)
        count = values["count"]
        write_shard(f"{folder}/{level}", key[0].as_py(), every, **values)
        if level > 1:
            distinct, where = np.unique(grams, return_index=True)
            times = count[np.searchsorted(every, distinct)]
            after = sum_by_key(history[where], times, *(x.astype(np.int64) for x in (times == 1, times == 2, times > 2)))
            before = sum_by_key(suffix[where], np.ones(len(where), np.int64))
            rows += [*_parts(level - 1, "after", bits, after[0], *after), *_parts(level - 1, "before", bits, before[0], *before)]
        sums = [*((count == i).sum() for i in (1, 2, 3, 4)), count.sum(), (count > 2).sum(), values["seen"].sum(), (values["seen"] > 0).sum()]
        # Kept for a level that no table has, so every later level passes it on.
        rows.append((-level, key[0].as_py(), "level", np.array(sums, dtype="<i8").tobytes()))
        return _table(rows)

    return parts.groupBy("shard").applyInArrow(run, parts.schema)


@dataclass(frozen=True)
class LanguageModel:
    """Where the tables are, and the few numbers that hold for all n-grams of a length."""

    folder: str
    order: int
    bits: int
    discounts: list[list[float]]  # for each length, what n-grams lose that occur never, once, twice and more often
    root: list[float]  # total, ones, twos and more of the empty history
    tokens: int
    types: int

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """For each text its tokens, known tokens, and log10 probability by single tokens and by this model."""
        tokens, owner, marks = token_hashes(texts, self.order - 1)
        chance, history = np.full(len(tokens), 1 / (self.types + 1)), [np.full(len(tokens), x) for x in self.root]
        for level, grams in enumerate(chains(tokens, self.order), 1):
            names = ["count", *(AFTER if level < self.order else []), *(["seen"] if level == 1 else [])]
            found = dict(zip(names, look_up(f"{self.folder}/{level}", self.bits, grams, names)))
            if level == 1:
                seen = found["seen"]
            lost = np.array(self.discounts[level - 1])
            total, *kinds = history
            spare = sum(d * n for d, n in zip(lost[1:], kinds))
            known = found["count"] - lost[np.minimum(found["count"], 3)]
            chance = np.where(total > 0, (known + spare * chance) / np.maximum(total, 1), chance)
            if level < self.order:
                history = [np.roll(found[name], 1) for name in AFTER]
        real = ~marks
        base = np.log10((seen + 0.5) / (self.tokens + 0.5 * (self.types + 1)))
        add = lambda values: np.bincount(owner[real], values[real], len(texts))
        return [add(real).astype(np.int64), add(seen > 0).astype(np.int64), add(base), add(np.log10(chance))]


def discounts(once: int, twice: int, thrice: int, four: int) -> list[float]:
    """What n-grams that occur never, once, twice and more often lose; fixed shares where there are too few to tell."""
    if not (once and twice and thrice and four):
        return [0.0, 0.5, 1.0, 1.5]
    share = once / (once + 2 * twice)
    return [0.0, *(min(max(n - (n + 1) * share * more / some, 0.0), float(n)) for n, some, more in ((1, once, twice), (2, twice, thrice), (3, thrice, four)))]


def learn_language_model(texts: DataFrame, text: str, order: int = 2) -> LanguageModel:
    """Count the n-grams of up to ``order`` tokens of whole texts; A-Z are lower-cased.

    All n-grams are kept. A null text counts as empty, which is an end alone;
    repeated rows count each time; other columns are ignored. Without texts,
    or without tokens in common, every text has the probability of unknown
    tokens. The tables lie in a new folder under the session's shared folder.
    """
    if order < 2:
        raise ValueError("a model needs n-grams of two tokens or more")
    spark = texts.sparkSession
    bits = shard_bits(texts, text)
    folder = job_dir(spark, "language-model")
    parts = _count_texts(texts.select(F.col(text).alias("text")), order, bits)
    for level in range(order, 0, -1):
        make_folder(f"{folder}/{level}")
        parts = _store_level(parts, level, order, bits, folder)
    sums = np.zeros((order, 8), dtype=np.int64)
    for row in parts.collect():  # one short row for each length and shard
        sums[-row.level - 1] += np.frombuffer(row.data, dtype="<i8")
    return LanguageModel(folder, order, bits, [discounts(*map(int, x[:4])) for x in sums],
                         [float(x) for x in (sums[0, 4], sums[0, 0], sums[0, 1], sums[0, 5])], int(sums[0, 6]), int(sums[0, 7]))


def score_texts(texts: DataFrame, key: str, text: str, model: LanguageModel) -> DataFrame:
    """Log10 probability of whole texts: id, n_tokens, n_known, base_score (tokens taken alone) and score.

    Null and empty texts are an end alone. Rows are scored one by one, also
    repeated ones, and other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, 1, 2 * SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, model.score(rows.column(1)))], schema=SCORE_SCHEMA)

    return texts.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        run, "id long, n_tokens long, n_known long, base_score double, score double")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of four fifths of them; the rest are marked held_out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_language_model(docs.filter(remainder("doc_id", 5) != 1), "text")
    return score_texts(docs, "doc_id", "text", model).select(
        F.col("id").alias("doc_id"), (remainder("id", 5) == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
