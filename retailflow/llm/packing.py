"""Pack token sequences into fixed-length training sequences.

A training sequence has several limits at once: its tokens, its segments and
the tokens that bear loss. Every example is a vector of what it needs of
each; the open sequence takes, of the examples that fit, the one with the
largest dot product with what is still free. What then stays free is filled
with the start of another example, whose rest is packed later.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.tokens import encoded_rows, share_vocabulary

END_ID = 2
PIECE_SCHEMA = "id long, start long, ids binary, total long, sequence_id long, offset long"
ARROW_SCHEMA = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("total", pa.int64()),
                          ("sequence_id", pa.int64()), ("offset", pa.int64())])


@dataclass(frozen=True)
class Limits:
    """What a sequence holds at most; ``window`` examples wait at a time in each task.

    Segments and loss-bearing tokens are limited by the tokens alone unless a
    lower limit is given, as instruction data needs one.
    """

    tokens: int = 4096
    segments: int | None = None
    loss_tokens: int | None = None
    window: int = 1024


class Packer:
    """Packs a stream of examples; memory is bounded by the window.

    An example is (key, ids as bytes, tokens before its first loss-bearing
    one). With ``cut`` false examples stay whole, and one longer than a limit
    raises ValueError.
    """

    def __init__(self, limits: Limits, cut: bool = True):
        self.limits, self.cut = limits, cut
        self.full = np.array([limits.tokens, limits.segments or limits.tokens, limits.loss_tokens or limits.tokens], dtype=np.int64)
        self.waiting: list[list] = []  # key, ids, start, tokens, prompt length
        self.needs = np.zeros((2 * limits.window, 3), dtype=np.int64)
        self.open: list[tuple] = []
        self.free = self.full.copy()

    def _need(self, item: list, length: int | None = None) -> tuple[int, int, int]:
        _, _, start, total, prompt = item
        stop = total if length is None else start + length
        return stop - start, 1, max(0, stop - max(start, prompt))

    def add(self, key: int, ids: bytes, prompt: int = 0) -> Iterator[list[tuple]]:
        """Take one example; yields the sequences that became full."""
        item = [key, ids, 0, len(ids) // 4, prompt]
        if not self.cut and (np.array(self._need(item)) > self.full).any():
            raise ValueError(f"example {key} exceeds the limits and may not be cut")
        self.needs[len(self.waiting)] = self._need(item)
        self.waiting.append(item)
        while len(self.waiting) >= self.limits.window:
            yield from self._place()

    def _take(self, at: int, length: int) -> None:
        item = self.waiting[at]
        key, ids, start, total, _ = item
        need = self._need(item, length)
        self.open.append((key, start, ids[4 * start:4 * (start + length)], total))
        self.free -= need
        item[2] += length
        if item[2] == total:
            last = self.waiting.pop()
            if at < len(self.waiting):
                self.waiting[at] = last
                self.needs[at] = self.needs[len(self.waiting)]
        else:
            self.needs[at] = self._need(item)

    def _close(self) -> list[tuple]:
        done, self.open, self.free = self.open, [], self.full.copy()
        return done

    def _place(self) -> Iterator[list[tuple]]:
        """Put one example, or the start of one, into the open sequence, or close it."""
        needs = self.needs[:len(self.waiting)]
        fits = (needs <= self.free).all(axis=1)
        if fits.any():
            score = (needs / self.full) @ (self.free / self.full)
            at = int(np.where(fits, score, -1.0).argmax())
            self._take(at, int(needs[at, 0]))
        else:
            at = int(needs[:, 0].argmax())
            _, _, start, _, prompt = self.waiting[at]
            length = int(min(self.free[0], max(0, prompt - start) + self.free[2])) if self.free[1] > 0 else 0
            if not self.cut or length <= 0:
                yield self._close()
                return
            self._take(at, length)
        if self.free[0] == 0:
            yield self._close()

    def finish(self) -> Iterator[list[tuple]]:
        """Pack what still waits.

        The last sequence is rarely full. If examples may be cut, it is dealt
        into sequences whose lengths are powers of two, which need no padding.
        """
        while self.waiting:
            yield from self._place()
        rest = self._close()
        if not self.cut:
            if rest:
                yield rest
            return
        left = sum(len(ids) // 4 for _, _, ids, _ in rest)
        while left:
            room = size = 1 << (left.bit_length() - 1)
            part = []
            while room:
                key, start, ids, total = rest.pop(0)
                length = min(room, len(ids) // 4)
                part.append((key, start, ids[:4 * length], total))
                if 4 * length < len(ids):
                    rest.insert(0, (key, start + length, ids[4 * length:], total))
                room -= length
            yield part
            left -= size


def pack_texts(docs: DataFrame, key: str, text: str, limits: Limits = Limits(), vocabulary: str | None = None,
               end_id: int = END_ID, prompt: str | None = None, cut: bool = True) -> DataFrame:
    """Tokenize and pack whole texts; one row per piece, with its ids.

    ``prompt`` names a column with the number of tokens at a text's start
    that bear no loss; without it, or where it is null, all do. With ``cut``
    false texts stay whole, and one longer than a limit raises ValueError.

    Every text is followed by ``end_id``; a null or empty text gives that id
    alone. Each task packs the rows it reads, so nothing is shuffled, and
    leaves at most one sequence unfilled, dealt into powers of two. Repeated
    keys are packed as separate examples. Other columns are ignored. The
    columns are id, start (tokens of the text before the piece), ids (32-bit
    little-endian), total (tokens of the text), sequence_id and offset.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits, cut)
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def sequences() -> Iterator[list[tuple]]:
            for keys, encoded in encoded_rows(batches, shared, end_id):
                for k, ids in zip(keys, encoded):
                    yield from packer.add(k["id"], ids, k["prompt"])
            yield from packer.finish()

        for pieces in sequences():
            offset = 0
            for k, start, ids, total in pieces:
                rows.append((k, start, ids, total, sequence, offset))
                offset += len(ids) // 4
            sequence += 1
            if len(rows) >= 2000:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    no_loss = F.coalesce(F.col(prompt).cast("long"), F.lit(0)) if prompt else F.lit(0)
    return docs.select(F.struct(F.col(key).cast("long").alias("id"), no_loss.alias("prompt")), F.col(text)).mapInArrow(run, PIECE_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), ARROW_SCHEMA.types)], schema=ARROW_SCHEMA)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens.

    One row per piece of a document, with its place in the document and in
    its sequence and a checksum of its ids.
    """
    return piece_digests(pack_texts(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text"))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Describe each packed piece by its length and a checksum instead of its ids."""
    return pieces.select(
        F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), F.col("total").alias("doc_tokens"), "sequence_id", "offset")
