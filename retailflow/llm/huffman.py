"""Token files compressed with one Huffman code for the whole corpus.

The ids of all texts are counted once; ids get canonical codes of at most 16
bits, the shortest total length possible under that limit. A file holds some
texts in key order, the code lengths and, every 1024 ids, the bit at which
the next id starts. From those bits all parts of a file are decoded side by
side with one table lookup per id.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.files import new_file, open_store, remove_folder
from retailflow.llm.tokens import encoded_rows, narrow, share_vocabulary
from retailflow.session import job_dir

LONGEST_CODE = 16
CHECKPOINT_IDS = 1024
FILE_IDS = 2_000_000
END_ID = 2
GROUP_SCHEMA = "part int, number int, before long, keys binary, sizes binary, ids binary"


def code_lengths(counts: np.ndarray, limit: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code length of each id (0 for an id that never occurs), none above ``limit``.

    Package-merge: at each length, pairs of the cheapest items of the next
    length compete with the ids themselves.
    """
    lengths = np.zeros(len(counts), dtype=np.uint8)
    used = np.flatnonzero(counts)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids do not fit codes of {limit} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    items, single = weights, []
    for _ in range(limit - 1):
        pairs = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        items = both[order]
        single.append(order < len(weights))
    taken, found = 2 * len(used) - 2, np.zeros(len(used), dtype=np.uint8)
    for alone in reversed(single):
        n = int(alone[:taken].sum())
        found[:n] += 1
        taken = 2 * (taken - n)
    found[:taken] += 1
    lengths[used] = found
    return lengths


def canonical(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes left-aligned in 16 bits by id, and the id that each 16-bit prefix starts with."""
    ids = np.flatnonzero(lengths)
    ids = ids[np.argsort(lengths[ids], kind="stable")]
    span = 1 << (LONGEST_CODE - lengths[ids].astype(np.int64))
    codes = np.zeros(len(lengths), dtype=np.uint16)
    codes[ids] = np.cumsum(span) - span
    table = np.zeros(1 << LONGEST_CODE, dtype=np.uint16)
    table[:span.sum()] = np.repeat(ids, span)
    return codes, table


def compress(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The packed bits of ``ids`` and the first bit of every 1024th id."""
    size = lengths[ids].astype(np.int64)
    starts = (np.cumsum(size) - size)[::CHECKPOINT_IDS]
    bits = [np.zeros(0, dtype=np.uint8)]
    for at in range(0, len(ids), 1 << 18):
        part = ids[at:at + (1 << 18)]
        wide = np.unpackbits(codes[part].astype(">u2").view(np.uint8)).reshape(-1, LONGEST_CODE)
        bits.append(wide[np.arange(LONGEST_CODE) < lengths[part][:, None]])
    return np.packbits(np.concatenate(bits)), starts


def expand(packed: np.ndarray, starts: np.ndarray, count: int, lengths: np.ndarray) -> np.ndarray:
    """The ids of :func:`compress`; every checkpoint's block advances at once."""
    _, table = canonical(lengths)
    data = np.concatenate([packed, np.zeros(4, dtype=np.uint8)]).astype(np.uint32)
    window = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    out = np.zeros((len(starts), CHECKPOINT_IDS), dtype=np.uint16)
    at, last = starts.astype(np.int64), len(window) - 1
    for step in range(min(CHECKPOINT_IDS, count)):
        found = table[window[np.minimum(at >> 3, last)] >> (8 - (at & 7)).astype(np.uint32) & 0xFFFF]
        out[:, step] = found
        at = at + lengths[found]
    return out.reshape(-1)[:count]


def _group_texts(docs: DataFrame, vocabulary: str | None, end_id: int) -> DataFrame:
    """Token ids of texts sorted by key, in groups of about ``FILE_IDS`` ids."""
    shared = share_vocabulary(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, before, size, keys, ids = TaskContext.get().partitionId(), 0, 0, 0, [], []

        def group() -> pa.RecordBatch:
            sizes = np.array([len(x) // 4 for x in ids], dtype="<i8")
            row = [part, number, before, np.array(keys, dtype="<i8").tobytes(), sizes.tobytes(),
                   narrow(b"".join(ids)).tobytes()]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)],
                                              names=["part", "number", "before", "keys", "sizes", "ids"])

        for some, encoded in encoded_rows(batches, shared, end_id):
            for key, x in zip(some, encoded):
                keys.append(key)
                ids.append(x)
                size += len(x) // 4
                if size >= FILE_IDS:
                    yield group()
                    number, before, size, keys, ids = number + 1, before + size, 0, [], []
        if keys:
            yield group()

    return docs.mapInArrow(run, GROUP_SCHEMA)


def write_token_files(docs: DataFrame, key: str, text: str, folder: str, vocabulary: str | None = None,
                      end_id: int = END_ID) -> None:
    """Tokenize whole texts and store their ids, in ascending key order, under ``folder``.

    File names sort as the keys do. Each text is followed by ``end_id``; a
    null text has that id alone. Rows with equal keys are all stored. Rows
    without a key come first, under the smallest 64-bit number. An empty
    table gives an empty folder. An id of 65,536 or more raises an error.
    """
    spark = docs.sparkSession
    work = job_dir(spark, "token-ids")
    texts = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("key"), F.col(text).alias("text"))
    _group_texts(texts.repartitionByRange("key").sortWithinPartitions("key"), vocabulary, end_id) \
        .write.option("compression", "zstd").option("parquet.block.size", 16 << 20).mode("overwrite").parquet(work)
    groups = spark.read.schema(GROUP_SCHEMA).parquet(work)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0):
                total += np.bincount(np.frombuffer(ids.as_buffer(), dtype="<u2"), minlength=1 << 16)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    counts = np.zeros(1 << 16, dtype=np.int64)
    for row in groups.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    lengths = code_lengths(counts)

    sizes = groups.groupBy("part").agg(F.max(F.col("before") + F.length("ids") / 2).cast("long").alias("n")).orderBy("part").collect()
    first, total = {}, 0
    for row in sizes:  # one row per task of the sort above
        first[row.part], total = total, total + row.n

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, _ = canonical(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                part, number, before, keys, sizes, ids = (batch.column(i)[row] for i in range(6))
                packed, starts = compress(np.frombuffer(ids.as_buffer(), dtype="<u2"), lengths, codes)
                parts = [keys.as_py(), sizes.as_py(), zlib.compress(lengths.tobytes()), starts.astype("<i8").tobytes(), packed.tobytes()]
                head = json.dumps({"first": first[part.as_py()] + before.as_py(), "parts": [len(x) for x in parts]}).encode()
                with new_file(f"{folder}/{part.as_py():08d}-{number.as_py():08d}.ids") as out:
                    for x in (struct.pack("<q", len(head)), head, *parts):
                        out.write(x)
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], names=["files"])

    groups.mapInArrow(store, "files long").agg(F.sum("files")).collect()
    remove_folder(work)


def read_file(path: str) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """The ids before a file's first, its keys, the ids of each text, and all ids."""
    store, name = open_store(path)
    with store.open_input_stream(name) as file:
        head = json.loads(file.read(struct.unpack("<q", file.read(8))[0]))
        keys, sizes, lengths, starts, packed = (file.read(n) for n in head["parts"])
    sizes = np.frombuffer(sizes, dtype="<i8")
    ids = expand(np.frombuffer(packed, dtype=np.uint8), np.frombuffer(starts, dtype="<i8"), int(sizes.sum()),
                 np.frombuffer(zlib.decompress(lengths), dtype=np.uint8))
    return head["first"], np.frombuffer(keys, dtype="<i8"), sizes, ids


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files back: key, start (ids of all texts before it) and ids (32-bit little-endian)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                first, keys, sizes, ids = read_file(path)
                stops = np.cumsum(sizes)
                data = ids.astype("<u4")
                for at in range(0, len(keys), 1000):
                    cut = range(at, min(at + 1000, len(keys)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[at:at + 1000]), pa.array(first + stops[at:at + 1000] - sizes[at:at + 1000]),
                         pa.array([data[stops[i] - sizes[i]:stops[i]].tobytes() for i in cut], pa.binary())],
                        names=["key", "start", "ids"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")
    return files.repartition(spread(spark)).mapInArrow(run, "key long, start long, ids binary")


def spread(spark: SparkSession) -> int:
    """Tasks over which a list of files is dealt: file names are few bytes, files are not."""
    return 4 * max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def store_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Store all documents' token ids as compressed files and describe them as read back."""
    files = job_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text", files)
    return read_token_files(spark, files).select(
        F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
