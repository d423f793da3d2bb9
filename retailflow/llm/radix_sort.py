"""Rank rows by sorting them digit by digit, the least significant first.

The rows are arrays in numbered blocks. For each digit of the key, tasks
count how often their blocks have each value; sums over all blocks and
smaller values give every row its place in the next order; rows then move to
the blocks of their places. Equal digits keep their order, so after the last
digit the rows are sorted. No step compares rows or needs one large task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGIT_BITS = 11
LEAST_ROWS = 1 << 16
MOST_BLOCKS = 4096
BLOCKS = "block long, data binary"


def _blocks(numbers: list[int], data: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(data, pa.binary())], names=["block", "data"])


def rank_rows(rows: DataFrame, descending: dict[str, bool]) -> DataFrame:
    """Add ``rank``, counted from 1, to rows whose columns are all 64-bit numbers without nulls.

    ``descending`` names the columns to sort by, the most significant first.
    Equal rows get different ranks. What the driver holds are the counts of
    at most 4096 blocks. Each order is written to the checkpoint folder, so a
    lost executor costs no more than its part of one digit.
    """
    names = rows.columns
    rows = rows.checkpoint()
    ends = rows.agg(F.count(F.lit(1)), *(f(c) for c in descending for f in (F.min, F.max))).first()
    if not ends[0]:
        return rows.withColumn("rank", F.lit(0).cast("long"))
    size = max(LEAST_ROWS, -(-ends[0] // MOST_BLOCKS))
    digits = []
    for i, (name, down) in reversed(list(enumerate(descending.items()))):
        low, high = ends[1 + 2 * i], ends[2 + 2 * i]
        digits += [(names.index(name), low, high, down, shift) for shift in range(0, (high - low).bit_length(), DIGIT_BITS)]

    def values(data: np.ndarray, digit: tuple) -> np.ndarray:
        column, low, high, down, shift = digit
        from_end = np.uint64(high % (1 << 64)) - data[column].view(np.uint64) if down else data[column].view(np.uint64) - np.uint64(low % (1 << 64))
        return (from_end >> np.uint64(shift) & np.uint64((1 << DIGIT_BITS) - 1)).astype(np.uint16)

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for number, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                yield number, np.frombuffer(data, dtype=np.int64).reshape(len(names), -1)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting = TaskContext.get().partitionId() << 32, []
        for batch in batches:
            waiting.append(np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
            if sum(x.shape[1] for x in waiting) >= size:
                yield _blocks([number], [np.concatenate(waiting, axis=1).tobytes()])
                number, waiting = number + 1, []
        if waiting:
            yield _blocks([number], [np.concatenate(waiting, axis=1).tobytes()])

    def sort_by(blocks: DataFrame, digit: tuple) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for number, data in arrays(batches):
                yield _blocks([number], [np.bincount(values(data, digit), minlength=1 << DIGIT_BITS).tobytes()])

        counts = sorted((r.block, r.data) for r in blocks.mapInArrow(count, BLOCKS).collect())
        table = np.stack([np.frombuffer(data, dtype=np.int64) for _, data in counts])
        before = (np.cumsum(table.T) - table.T.ravel()).reshape(table.T.shape).T
        offsets = blocks.sparkSession.sparkContext.broadcast({number: before[i] for i, (number, _) in enumerate(counts)})

        def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for number, data in arrays(batches):
                found = values(data, digit)
                order = np.argsort(found, kind="stable")
                found = found[order]
                place = offsets.value[number][found] + np.arange(len(found)) - np.searchsorted(found, found)
                moved = np.concatenate([place[None], data[:, order]])
                targets = range(int(place[0]) // size, int(place[-1]) // size + 1)
                cuts = np.searchsorted(place, [t * size for t in (*targets, targets[-1] + 1)])
                parts = [(t, moved[:, a:b].tobytes()) for t, a, b in zip(targets, cuts, cuts[1:]) if b > a]
                yield _blocks(*map(list, zip(*parts)))

        def put(key: tuple, table: pa.Table) -> pa.Table:
            parts = np.concatenate([np.frombuffer(x, dtype=np.int64).reshape(len(names) + 1, -1) for x in table["data"].to_pylist()], axis=1)
            data = np.empty_like(parts[1:])
            data[:, parts[0] - key[0].as_py() * size] = parts[1:]
            return pa.Table.from_batches([_blocks([key[0].as_py()], [data.tobytes()])])

        return blocks.mapInArrow(move, BLOCKS).groupBy("block").applyInArrow(put, BLOCKS).checkpoint()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, data in arrays(batches):
            for at in range(0, data.shape[1], 10_000):
                part = data[:, at:at + 10_000]
                ranks = number * size + at + 1 + np.arange(part.shape[1])
                yield pa.RecordBatch.from_arrays([*map(pa.array, part), pa.array(ranks)], names=[*names, "rank"])

    # Without a digit to sort by all rows are equal; one pass still numbers them.
    blocks = rows.mapInArrow(gather, BLOCKS).checkpoint()
    for digit in digits or [(0, 0, 0, False, 63)]:
        blocks = sort_by(blocks, digit)
    return blocks.mapInArrow(spread, ", ".join(f"`{n}` long" for n in [*names, "rank"]))
