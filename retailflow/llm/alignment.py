"""Align the tokens of two tokenizers over the same texts.

Where tokens of both end at the same byte, the text is cut; the tokens
between two cuts form a group and are linked. A stretch of text is described
by its tokens and by how many of them lie before, between and after its cuts.
Two neighbouring stretches join by adding the last number of the first to the
first number of the second, so stretches of a long text can be aligned by
different tasks and joined in any grouping: what is open at an edge is closed
by its neighbour.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.files import make_folder
from retailflow.llm.language_model import pack, sum_by_key, unpack
from retailflow.llm.sorted_tables import cut_shards, look_up, shard_bits, write_shard
from retailflow.llm.tokens import text_slices, vocabulary_path
from retailflow.session import job_dir

RANKS, PIECES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STRETCH_BYTES = 1 << 16
REACH_BYTES = 1 << 10
JOINED = 8
LINKS_AT_ONCE = 500_000
KEPT_PAIRS = 4_000_000
SLICE_BYTES = 1 << 19
BATCH_ROWS = 500
# A space between words, at which both tokenizers start a token whatever stands before it.
SAFE = re.compile(rb"(?<=[!-~\x80-\xbf]) (?=[0-9A-Za-z\xc3-\xdf\xe4-\xed])")
SPREAD = np.uint64(0x9E3779B97F4A7C15)
GATHER = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
ALIGNED = "id long, a binary, b binary, sizes_a binary, sizes_b binary, same boolean"
STRETCHES = f"text long, number long, {ALIGNED}"
RESULT = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"

_PAIRS: dict[int, TokenizerPair] = {}


class TokenizerPair:
    """A byte-level tokenizer (a) and one of pieces that start with a space (b)."""

    def __init__(self, ranks: bytes, pieces: bytes):
        found = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=found, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
        self.length_b = np.array([len(x) for x in self.bytes_b])
        self.length_a = np.zeros(max(found.values()) + 1, dtype=np.int64)
        self.length_a[list(found.values())] = [len(x) for x in found]
        self.sizes = len(self.length_a), len(names)

    def encode(self, texts: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray], list[bool]]:
        """Ids of both for texts that start with a space, and whether the second's bytes give the text again."""
        plain = [x.decode("utf-8", "surrogatepass") for x in texts]
        b = self.b.encode([x[1:] for x in plain], num_threads=1)
        same = [b"".join(map(self.bytes_b.__getitem__, ids)) == x for ids, x in zip(b, texts)]
        numbers = lambda found: [np.array(ids if ok else [], dtype=np.int64) for ids, ok in zip(found, same)]
        return numbers(map(self.a.encode_ordinary, plain)), numbers(b), same


def _pair(shared: Broadcast) -> TokenizerPair:
    """This worker's tokenizers, kept between tasks."""
    key = hash(shared.value)
    if key not in _PAIRS:
        _PAIRS.clear()
        _PAIRS[key] = TokenizerPair(*shared.value)
    return _PAIRS[key]


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """The places where tokens of both end, from rising places."""
    if not len(ends_a) or not len(ends_b):
        return np.zeros(0, np.int64)
    return ends_a[ends_b[np.minimum(np.searchsorted(ends_b, ends_a), len(ends_b) - 1)] == ends_a]


def segment_sizes(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each lie before, between and after the places where tokens of both end."""
    cuts = common_ends(ends_a, ends_b)
    return tuple(np.diff(np.searchsorted(ends, cuts, side="right"), prepend=0, append=len(ends)) for ends in (ends_a, ends_b))


def join_sizes(parts: list[np.ndarray]) -> np.ndarray:
    """The segment sizes of neighbouring stretches put together; those of no text are a single 0."""
    first = np.zeros(sum(map(len, parts)), dtype=bool)
    first[np.cumsum([len(x) for x in parts])[:-1]] = True  # continues the last segment of the part before
    return np.bincount(np.cumsum(~first) - 1, np.concatenate(parts)).astype(np.int64)


def stretches(text: bytes, most: int = STRETCH_BYTES, reach: int = REACH_BYTES) -> Iterator[tuple[int, int, int, int]]:
    """Byte ranges of a text, each with the range to tokenize so that its tokens are those of the whole text.

    Ranges end anywhere, also within a token, which belongs to the range it
    ends in. Where no words are parted by spaces near an edge, the edge is
    left out.
    """
    start = read_from = 0
    for edge in range(most, len(text), most):
        before = list(SAFE.finditer(text, max(edge - reach, 0), edge))
        after = SAFE.search(text, edge, edge + reach)
        if before and after:
            yield start, edge, read_from, after.start()
            start, read_from = edge, before[-1].start()
    yield start, len(text), read_from, len(text)


def _align_stretch(pair: TokenizerPair, part: bytes, start: int, stop: int) -> tuple:
    """The tokens that end within a range of ``part``, their segment sizes, and whether it could be tokenized without loss."""
    (a,), (b,), (same,) = pair.encode([part])
    found = []
    for ids, length in ((a, pair.length_a), (b, pair.length_b)):
        ends = np.cumsum(length[ids])
        inside = slice(*np.searchsorted(ends, [start, stop], side="right"))
        found.append((ids[inside], ends[inside]))
    return *(np.asarray(x, dtype="<u4").tobytes() for x in (found[0][0], found[1][0], *segment_sizes(found[0][1], found[1][1]))), same


def _align_whole(pair: TokenizerPair, texts: list[bytes]) -> list[list]:
    """Tokens, group sizes and whether nothing was lost, for many texts at once; each text's end closes a group."""
    *found, same = pair.encode(texts)
    counts = [np.cumsum([0, *map(len, ids)]) for ids in found]
    flat = [np.concatenate([np.zeros(0, np.int64), *ids]) for ids in found]
    ends = [np.cumsum(length[ids]) for ids, length in zip(flat, (pair.length_a, pair.length_b))]
    cuts = common_ends(*ends)
    sizes = [np.diff(np.searchsorted(x, cuts, side="right"), prepend=0) for x in ends]
    edges = np.searchsorted(np.cumsum(sizes[0]), counts[0], side="right")
    columns = []
    for values, at in ((flat[0], counts[0]), (flat[1], counts[1]), (sizes[0], edges), (sizes[1], edges)):
        data, at = values.astype("<u4").tobytes(), (4 * at).tolist()
        columns.append([data[x:y] for x, y in zip(at, at[1:])])
    return [*columns, same]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(schema), schema.types)], schema=schema)


def _raw(text: str | None) -> bytes:
    """A text as both tokenizers see it, with a space before it; nothing if it is null or empty."""
    return b" " + text.encode("utf-8", "surrogatepass") if text else b""


ALIGNED_SCHEMA = pa.schema([("id", pa.int64()), *((n, pa.binary()) for n in ("a", "b", "sizes_a", "sizes_b")), ("same", pa.bool_())])
STRETCH_SCHEMA = pa.schema([("text", pa.int64()), ("number", pa.int64()), *ALIGNED_SCHEMA])


def align_texts(docs: DataFrame, key: str, text: str, pair: Broadcast, most: int = STRETCH_BYTES) -> DataFrame:
    """Tokens of whole texts by both tokenizers, and how many of each every group has.

    Texts of over ``most`` bytes are cut into ranges of that length, which
    different tasks align; the ranges are then joined, a few neighbours at a
    time. Columns: id, and a, b, sizes_a and sizes_b (32-bit numbers), and
    same, which is false where a tokenizer changes the text. Such a text, a
    null and an empty one have no tokens.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    is_long = F.coalesce(F.octet_length("text") >= most, F.lit(False))

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1, SLICE_BYTES):
                texts = [_raw(x) for x in part.column(1).to_pylist()]
                columns = [part.column(0).to_pylist(), *_align_whole(_pair(pair), texts)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, ALIGNED_SCHEMA.types)], schema=ALIGNED_SCHEMA)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, i, x in zip(*(c.to_pylist() for c in batch.columns)):
                raw = _raw(x)
                for at, (start, stop, read_from, read_to) in enumerate(stretches(raw, most)):
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array([v], pa.int64()) for v in (number, at, i, start, stop, read_from)), pa.array([raw[read_from:read_to]], pa.binary())],
                        names=["text", "number", "id", "start", "stop", "read_from", "part"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, at, i, start, stop, read_from, part in zip(*(c.to_pylist() for c in batch.columns)):
                yield _batch([(number, at, i, *_align_stretch(_pair(pair), part, start - read_from, stop - read_from))], STRETCH_SCHEMA)

    def join(table: pa.Table) -> pa.Table:
        parts = sorted(table.to_pylist(), key=lambda r: r["number"])
        whole = [b"".join(r[c] for r in parts) for c in ("a", "b")]
        sizes = [join_sizes([np.frombuffer(r[c], "<u4") for r in parts]).astype("<u4").tobytes() for c in ("sizes_a", "sizes_b")]
        row = (parts[0]["text"], parts[0]["number"] // JOINED, parts[0]["id"], *whole, *sizes, all(r["same"] for r in parts))
        return pa.Table.from_batches([_batch([row], STRETCH_SCHEMA)])

    longest = rows.filter(is_long).agg(F.max(F.octet_length("text"))).first()[0]
    aligned = rows.filter(~is_long).mapInArrow(short, ALIGNED)
    if not longest:
        return aligned
    ranges = rows.filter(is_long).select(F.monotonically_increasing_id().alias("text"), "id", F.col("text").alias("x")).mapInArrow(
        cut, "text long, number long, id long, start long, stop long, read_from long, part binary")
    parts = ranges.repartition(F.col("text"), F.col("number")).mapInArrow(align, STRETCHES)
    count = longest // most + 1
    while count > 1:
        parts = parts.groupBy("text", F.floor(F.col("number") / JOINED)).applyInArrow(join, STRETCHES)
        count = -(-count // JOINED)
    groups = [F.substring(c, F.lit(1), F.length(c) - 4).alias(c) for c in ("sizes_a", "sizes_b")]  # no token follows the last end
    whole = parts.select("id", *(F.when(F.col("same"), c).otherwise(F.lit(b"")).alias(n)
                                 for n, c in zip(("a", "b", "sizes_a", "sizes_b"), (F.col("a"), F.col("b"), *groups))), "same")
    return aligned.union(whole)


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of 32-bit arrays, and how many each row has."""
    data = column.to_pylist()
    return np.frombuffer(b"".join(data), dtype="<u4").astype(np.int64), np.array([len(x) // 4 for x in data], dtype=np.int64)


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from text_slices(batch, 1, SLICE_BYTES)


def links(rows: pa.RecordBatch, count_b: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every linked pair of tokens, as one number, and the row it is in; some millions at a time."""
    (a, in_row), (b, _), (sizes_a, _), (sizes_b, _) = (_numbers(rows.column(i)) for i in range(1, 5))
    owner = np.repeat(np.arange(len(in_row)), in_row)
    partners, first = np.repeat(sizes_b, sizes_a), np.repeat(np.cumsum(sizes_b) - sizes_b, sizes_a)
    before = np.cumsum(partners)
    start = 0
    while start < len(a):
        done = before[start] - partners[start]
        stop = max(start + 1, int(np.searchsorted(before, done + LINKS_AT_ONCE, side="right")))
        n = partners[start:stop]
        at = np.repeat(first[start:stop] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        yield np.repeat(a[start:stop], n) * count_b + b[at], np.repeat(owner[start:stop], n)
        start = stop


def count_pairs(aligned: DataFrame, sizes: tuple[int, int], folder: str, bits: int) -> np.ndarray:
    """Store in how many texts each pair of tokens is linked; returns the most of any pair for each token of the first kind.

    The latter has a number for each entry of a vocabulary.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for rows in _sliced(batches):
            once = [np.zeros(0, np.int64)]
            for pairs, owner in links(rows, sizes[1]):
                once.append(np.unique(owner * (sizes[0] * sizes[1]) + pairs))
            distinct, n = np.unique(np.unique(np.concatenate(once)) % (sizes[0] * sizes[1]), return_counts=True)
            keys, texts = sum_by_key(np.concatenate([keys, distinct.astype(np.uint64) * SPREAD]), np.concatenate([texts, n]))
            if len(keys) >= KEPT_PAIRS:
                yield from parts(keys, texts)
                keys, texts = keys[:0], texts[:0]
        yield from parts(keys, texts)

    def parts(keys: np.ndarray, texts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for shard, part in cut_shards(keys, bits):
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int64()), pa.array([pack(keys[part], texts[part])])], names=["shard", "data"])

    def store(key: tuple, table: pa.Table) -> pa.Table:
        keys, texts = sum_by_key(*np.concatenate([unpack(x, 2) for x in table["data"].to_pylist()], axis=1))
        write_shard(folder, key[0].as_py(), keys, texts=texts)
        token, most = ((keys * GATHER).astype(np.int64) // sizes[1]), texts.astype(np.int64)
        best = np.zeros(sizes[0], dtype=np.int64)
        np.maximum.at(best, token, most)
        used = np.flatnonzero(best)
        return pa.table({"token": used, "texts": best[used]})

    best = np.zeros(sizes[0], dtype=np.int64)
    stored = aligned.mapInArrow(count, "shard long, data binary").groupBy("shard").applyInArrow(store, "token long, texts long")
    for row in stored.groupBy("token").agg(F.max("texts").alias("texts")).collect():
        best[row.token] = row.texts
    return best


def _marked_numbers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers below ``count`` as text after a comma, then after a semicolon and after a bar, and where each ends."""
    texts = [f"{mark}{i}".encode() for mark in ",;|" for i in range(count)]
    return np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([len(x) for x in texts])


def group_texts(rows: pa.RecordBatch, marked: tuple[np.ndarray, np.ndarray]) -> list[bytes]:
    """Each row's groups as text: ids of a, a bar and ids of b, with commas between ids and semicolons between groups."""
    (a, in_row_a), (b, in_row_b), (sizes_a, _), (sizes_b, _) = (_numbers(rows.column(i)) for i in range(1, 5))
    letters, stops = marked
    count = len(stops) // 3
    order = np.empty(len(a) + len(b), dtype=np.int64)
    first = np.cumsum(sizes_a + sizes_b) - sizes_a - sizes_b
    for ids, sizes, start, mark in ((a, sizes_a, first, 1), (b, sizes_b, first + sizes_a, 2)):
        place = np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(len(ids))
        order[place] = ids
        order[start[sizes > 0]] += mark * count
    size = np.diff(stops, prepend=0)[order]
    after = np.concatenate([[0], np.cumsum(size)])
    data = letters[np.repeat((stops[order] - after[1:]).astype(np.int32), size) + np.arange(after[-1], dtype=np.int32)].tobytes()
    edges = after[np.concatenate([[0], np.cumsum(in_row_a + in_row_b)])].tolist()
    return [data[x + 1:y] for x, y in zip(edges, edges[1:])]


def share_tokenizers(spark: SparkSession, ranks: str | None = None, pieces: str | None = None) -> Broadcast:
    """Send both vocabulary files (under 2 MB) to the executors."""
    content = []
    for path in (ranks or vocabulary_path(RANKS), pieces or vocabulary_path(PIECES)):
        with open(path, "rb") as file:
            content.append(file.read())
    return spark.sparkContext.broadcast(tuple(content))


@contextmanager
def short_batches(spark: SparkSession, rows: int = BATCH_ROWS):
    """Jobs run inside move fewer rows at a time between Spark and Python; a row here holds all tokens of a text."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def link_tokens(docs: DataFrame, key: str, text: str, ranks: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers lie together in each text, judged by all texts.

    Columns: id; n_a and n_b, the tokens; n_groups; n_links, the pairs within
    groups; count_sum, over these pairs the number of texts that link the
    same ids; n_best, the pairs whose number is the highest that the first id
    has with any other; groups_sha256, of the groups written as text. A text
    without tokens, as a null, an empty or a changed one, has zeros and ''.
    Repeated rows count each time; other columns are ignored.
    """
    spark = docs.sparkSession
    pair = share_tokenizers(spark, ranks, pieces)
    sizes = TokenizerPair(*pair.value).sizes
    tokens, counts = job_dir(spark, "aligned-tokens"), job_dir(spark, "token-pairs")
    make_folder(counts)
    bits = shard_bits(docs, text)
    with short_batches(spark):
        align_texts(docs, key, text, pair).write.option("compression", "zstd").mode("overwrite").parquet(tokens)
        aligned = spark.read.schema(ALIGNED).parquet(tokens)
        best = spark.sparkContext.broadcast(count_pairs(aligned, sizes, counts, bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = _marked_numbers(max(sizes))
        for rows in _sliced(batches):
            n = rows.num_rows
            linked, top, total = (np.zeros(n, dtype=np.int64) for _ in range(3))
            for pairs, owner in links(rows, sizes[1]):
                texts, = look_up(counts, bits, pairs.astype(np.uint64) * SPREAD, ["texts"])
                linked += np.bincount(owner, minlength=n)
                top += np.bincount(owner[texts == best.value[pairs // sizes[1]]], minlength=n)
                total += np.bincount(owner, texts, n).astype(np.int64)
            count = [np.array([len(x) // 4 for x in rows.column(i).to_pylist()], dtype=np.int64) for i in (1, 2, 3)]
            digests = [hashlib.sha256(x).hexdigest() if x else "" for x in group_texts(rows, marked)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *map(pa.array, (count[0], count[1], count[2], linked, top, total)), pa.array(digests, pa.string())],
                names=["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    with short_batches(spark):
        return aligned.mapInArrow(run, RESULT).checkpoint()


def link_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers lie together in every document."""
    return link_tokens(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text").withColumnRenamed("id", "doc_id")
