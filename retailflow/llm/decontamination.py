"""Find texts that contain a test item, allowing for a few edits.

A copy of an item with at most k edits leaves at least one of k + 1 pieces of
the item untouched. All pieces are searched for at once; around the hits the
edit distance is computed, with one bit of an integer for each character of
the item.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Test items are sent to the executors in blocks of at most so many characters.
BLOCK_CHARS = 4_000_000
LEAST_CHARS = 20
ERROR_RATE = 0.08
OTHER = regex.compile(r"[\W_]+")
MATCH_SCHEMA = "id long, item_id long, distance int, start long, stop long"


def plain(text: str | None) -> str:
    """Lower-case letters and digits; whatever stands between them becomes one space."""
    return OTHER.sub(" ", (text or "").lower()).strip()


def nearest(pattern: str, text: str, anchored: bool = False) -> tuple[int, int]:
    """The least edit distance of ``pattern`` to a part of ``text``, and where that part ends.

    The part may start anywhere or, if anchored, at the start of ``text``.
    """
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    more, less, distance = full, 0, len(pattern)  # rows whose distance is one above or below the row before
    best, end = distance, 0
    for at, c in enumerate(text, 1):
        same = where.get(c, 0)
        level = (((same & more) + more) ^ more) | same
        rise, fall = less | (full & ~(level | more)), more & level
        distance += bool(rise & last) - bool(fall & last)
        if distance < best:
            best, end = distance, at
        rise, fall = (rise << 1 | anchored) & full, (fall << 1) & full
        more, less = fall | (full & ~(same | less | rise)), rise & (same | less)
    return best, end


def cut_pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors`` + 1 pieces of about equal length, each with its offset."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


class ItemFinder:
    """Searches texts for any of the given items; an item allows for ``rate`` edits a character."""

    def __init__(self, items: list[tuple[int, str]], rate: float):
        self.items = [(key, text, int(rate * len(text)) if len(text) >= LEAST_CHARS else 0) for key, text in items]
        pieces = defaultdict(list)
        for i, (_, text, errors) in enumerate(self.items):
            for offset, piece in cut_pieces(text, errors):
                pieces[piece].append((i, offset))
        self.search = ahocorasick.Automaton()
        for piece, found in pieces.items():
            self.search.add_word(piece, (len(piece), found))
        self.search.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Item id, distance, start and stop of the best match of each item found."""
        windows: dict[int, list[list[int]]] = defaultdict(list)
        short = set()
        for stop, (length, found) in self.search.iter(text):
            for i, offset in found:
                key, item, errors = self.items[i]
                if len(item) < LEAST_CHARS:
                    if i not in short and text[stop - length:stop - length + 1] in ("", " ") and text[stop + 1:stop + 2] in ("", " "):
                        short.add(i)
                        yield key, 0, stop + 1 - length, stop + 1
                    continue
                start = stop + 1 - length - offset - errors
                end = start + len(item) + 2 * errors
                if windows[i] and start <= windows[i][-1][1]:
                    window = windows[i][-1]
                    window[:] = min(window[0], start), max(window[1], end)
                else:
                    windows[i].append([start, end])
        for i, places in windows.items():
            key, item, errors = self.items[i]
            best, end, low = min((*nearest(item, text[max(0, a):b]), max(0, a)) for a, b in places)
            if best <= errors:
                _, length = nearest(item[::-1], text[low:low + end][::-1], anchored=True)
                yield key, best, low + end - length, low + end


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for key, text in items.toLocalIterator():
        text = plain(text)
        if text:
            if block and size + len(text) > BLOCK_CHARS:
                yield block
                block, size = [], 0
            block.append((key, text))
            size += len(text)
    yield block


def find_items(docs: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str,
               rate: float = ERROR_RATE) -> DataFrame:
    """One row for each text and each test item that it contains.

    Both are compared as lower-case letters and digits with single spaces;
    start and stop are positions in that form of the text. A match differs
    by at most ``rate`` edits for each character of the item. Items of under
    20 such characters would be found by chance within other words: they must
    stand there as whole words and without edits. Null and empty texts contain
    nothing, and null and empty items are nowhere. Items are searched in
    blocks, each against all texts. Repeated rows of ``docs`` give repeated
    matches; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long"), F.col(text))

    def search(block: list[tuple[int, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(shared.value, rate)
            for batch in batches:
                rows = [(k, *match) for k, x in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for match in finder.find(plain(x))]
                columns = zip(*rows) if rows else [[]] * 5
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 names=["id", "item_id", "distance", "start", "stop"])

        return texts.mapInArrow(run, MATCH_SCHEMA)

    found = None
    for block in _blocks(items.select(F.col(item_key).cast("long"), F.col(item_text))):
        if block or found is None:
            part = search(block) if block else spark.createDataFrame([], MATCH_SCHEMA)
            found = part if found is None else found.union(part)
    return found


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, each with the item, its edit distance and its place."""
    found = find_items(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text",
                       spark.read.parquet(f"{folder}/benchmark.parquet"), "item_id", "text")
    return found.withColumnRenamed("id", "doc_id")
