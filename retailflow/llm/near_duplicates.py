"""Classes of texts that share most of their word shingles.

Texts are sent down random trees: at each node a text follows the smallest
hash of its shingles under an ordering drawn for that node, so two texts stay
together with the probability of their similarity. Texts that meet in a
small node are compared exhaustively, on their full sets. In a large node all
are compared with its first text, and those near it are one class; the others
are compared with all that they can be near to, after further branching where
that is less work. As many independent trees are grown, and as many branches at
each further step, as it takes to bring together two texts at the threshold
with the wanted probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.components import connected_components
from retailflow.llm.shingles import mix, shingle_set

LEVELS = 3
# A large node branches by so many further tokens at once. What is large after the last branching is compared in blocks.
BRANCH_LEVELS = 6
MOST_BRANCHINGS = 3
# The texts of one large node are dealt over so many groups when they are joined with its measures.
NODE_SALTS = 64


@dataclass(frozen=True)
class Similarity:
    """What counts as near: ``percent`` of all shingles of ``words`` words shared.

    ``recall`` is the probability that a pair right at the threshold is
    compared or linked through others, all branchings included; closer pairs
    meet more often. ``node_texts`` and ``node_shingles`` bound what one
    comparison holds in memory.
    """

    words: int = 5
    percent: int = 80
    recall: float = 0.99999
    node_texts: int = 1000
    node_shingles: int = 2_000_000

    def trees(self, levels: int) -> int:
        """How many trees of so many levels bring a pair together; each branching may miss an equal share."""
        missed = (1 - self.recall) / (MOST_BRANCHINGS + 1)
        return math.ceil(math.log(missed) / math.log(1 - (self.percent / 100) ** levels))


class Trees:
    """Random trees; those of another ``step`` have other roots, and a node's ordering follows from the way to it."""

    def __init__(self, near: Similarity, levels: int, step: int = 0):
        self.levels = levels
        self.roots = mix(np.arange(1, near.trees(levels) + 1, dtype=np.uint64) + np.uint64(step << 32))

    def nodes(self, found: np.ndarray) -> np.ndarray:
        """The node of a set in each tree."""
        nodes = self.roots
        for _ in range(self.levels):
            least = np.full(len(nodes), np.iinfo(np.uint64).max, dtype=np.uint64)
            for at in range(0, len(found), 4096):
                ranks = (found[at:at + 4096] ^ nodes[:, None]) * np.uint64(0xD6E8FEB86659FD93)
                np.minimum(least, (ranks ^ (ranks >> np.uint64(32))).min(axis=1), out=least)
            nodes = mix(nodes + least)
        return nodes.view(np.int64)


def describe_sets(docs: DataFrame, near: Similarity, trees: Trees) -> DataFrame:
    """For each text: its set's size and digest, and its node in each tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = shingle_set(text, near.words)
                if not len(found):
                    rows.append((key, 0, None, None, None))
                    continue
                total = [int(x.sum(dtype=np.uint64).view(np.int64)) for x in (found, mix(found))]
                rows.append((key, len(found), *total, trees.nodes(found)))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["id", "size", "sum_a", "sum_b", "nodes"])

    return docs.mapInArrow(run, "id long, size long, sum_a long, sum_b long, nodes array<long>")


def full_sets(texts: DataFrame, ids: DataFrame, near: Similarity) -> DataFrame:
    """The whole shingle sets of the texts with these ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(x, near.words).tobytes() for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["id", "shingles"])

    return texts.join(ids.select("id").distinct(), "id", "left_semi").mapInArrow(run, "id long, shingles binary")


def _parts(near: Similarity, texts: Column, shingles: Column, share: int = 1) -> Column:
    """Into how many parts to deal texts so that each fills one ``share``-th of a comparison."""
    return F.greatest(F.ceil(texts * share / near.node_texts), F.ceil(shingles * share / near.node_shingles), F.lit(1))


def _with_measures(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add a large node's measures to its texts. A node may hold most of all texts, so no task gets it whole."""
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(NODE_SALTS - 1).cast("long")))
    return members.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(NODE_SALTS))).join(nodes.withColumn("salt", salts), ["first", "salt"]).drop("salt")


def compare_with_first(texts: DataFrame, members: DataFrame, near: Similarity) -> DataFrame:
    """Distance of each member (first, id, size) to its node's first text, and whether it is near."""
    def run(part: pa.Table) -> pa.Table:
        ids, first = part.column("id").to_numpy(), part.column("first")[0].as_py()
        sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in part.column("shingles")]
        center = sets[int(np.flatnonzero(ids == first)[0])]
        size = np.array([len(x) for x in sets])
        shared = np.array([np.count_nonzero(center[np.minimum(np.searchsorted(center, x), len(center) - 1)] == x) for x in sets])
        union = size + len(center) - shared
        other = ids != first
        return pa.table({"first": pa.array(np.full(other.sum(), first), pa.int64()), "id": pa.array(ids[other], pa.int64()),
                         "size": pa.array(size[other], pa.int64()), "distance": pa.array((1 - shared / union)[other], pa.float64()),
                         "near": pa.array((100 * shared >= near.percent * union)[other], pa.bool_())})

    parts = members.groupBy("first").agg(_parts(near, F.count("*"), F.sum("size")).alias("parts"))
    own = _with_measures(members.filter("id <> first"), parts).select("first", "id", F.pmod(F.xxhash64("id"), "parts").alias("part"))
    firsts = parts.select("first", F.col("first").alias("id"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    return own.union(firsts).join(full_sets(texts, members, near), "id").groupBy("first", "part") \
        .applyInArrow(run, "first long, id long, size long, distance double, near boolean")


def _blocks(rest: DataFrame) -> DataFrame:
    """Deal large nodes into small ones in which each text that is not near its first one meets all others."""
    number = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    part = lambda parts: F.pmod(F.xxhash64("id"), parts)
    columns = rest.select("first", "id", number("far_parts").alias("row"), part("parts").alias("column"))
    rows = rest.filter("not near").select("first", "id", part("far_parts").alias("row"), number("parts").alias("column"))
    return columns.union(rows).select(F.xxhash64("first", "row", "column").alias("node"), "id").distinct()


def grow_trees(texts: DataFrame, sets: DataFrame, near: Similarity) -> tuple[DataFrame, DataFrame]:
    """Grow the trees until every node is small.

    ``sets`` has one row per distinct set. Returns the distinct nodes with
    their members, and links (a, b) found on the way. Large nodes with the
    same first text are one. Those near the first text are linked to it and
    need no comparison with each other. By the triangle inequality, the
    others can only be near to texts that are not much closer to the first.
    """
    placed = sets.select("id", "size", F.explode("nodes").alias("node"))
    done, links = [], texts.sparkSession.createDataFrame([], "a long, b long")
    for step in range(1, MOST_BRANCHINGS + 2):
        sizes = placed.groupBy("node").agg(F.count("*").alias("texts"), F.sum("size").alias("shingles"), F.min("id").alias("first")).filter("texts > 1")
        large = (F.col("texts") > near.node_texts) | ((F.col("texts") > 2) & (F.col("shingles") > near.node_shingles))
        placed = placed.join(sizes.withColumn("large", large), "node").checkpoint()
        done.append(placed.filter("not large").select("node", "id"))
        if placed.filter("large").isEmpty():
            break
        members = compare_with_first(texts, placed.filter("large").select("first", "id", "size").distinct(), near).checkpoint()
        links = links.union(members.filter("near").select("id", "first"))
        far = lambda value: F.sum(F.when(~F.col("near"), value).otherwise(0))
        gaps = members.filter("not near").groupBy("first").agg(F.min("distance").alias("gap"))
        rest = _with_measures(members, gaps).filter(F.col("distance") + (1 - near.percent / 100) >= F.col("gap") - 1e-9)
        parts = rest.groupBy("first").agg(_parts(near, F.count("*"), F.sum("size"), 2).alias("parts"),
                                          _parts(near, far(F.lit(1)), far(F.col("size")), 2).alias("far_parts"))
        rest = _with_measures(rest, parts).checkpoint()
        # Blocks hold each text about 2 * far_parts times, branches once each.
        costly = 2 * F.col("far_parts") > near.trees(BRANCH_LEVELS)
        many = rest.filter(costly)
        if step > MOST_BRANCHINGS or many.isEmpty():
            done.append(_blocks(rest))
            break
        done.append(_blocks(rest.filter(~costly)))
        described = describe_sets(texts.join(many.select("id").distinct(), "id", "left_semi"), near, Trees(near, BRANCH_LEVELS, step))
        placed = many.select("first", "id").join(described, "id").select("first", "id", "size", F.explode("nodes").alias("node")) \
            .select("id", "size", F.xxhash64("first", "node").alias("node"))
    members = done[0]
    for more in done[1:]:
        members = members.union(more)
    lists = members.groupBy("node").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    return lists.groupBy("ids").agg(F.min("node").alias("node")).filter("size(ids) > 1"), links


def _compare(near: Similarity):
    """Link the texts of one node to the smallest id of their class within it."""
    def run(node: pa.Table) -> pa.Table:
        ids = node.column("id").to_numpy()
        order = np.argsort(ids)
        ids = ids[order]
        column = node.column("shingles").combine_chunks()
        sets = [np.frombuffer(column[int(i)].as_buffer(), dtype=np.uint64) for i in order]
        size = np.array([len(x) for x in sets])
        if len(ids) == 2:
            shared = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))]] * 2)
            shared[1] = shared[0][::-1]
        else:
            shared = _overlaps(sets)
        near_by = 100 * shared >= near.percent * (size[:, None] + size - shared)
        np.fill_diagonal(near_by, True)
        label = np.full(len(ids), -1)
        for i in range(len(ids)):
            reached = np.zeros(len(ids), dtype=bool)
            if label[i] < 0:
                reached[i], edge = True, np.array([i])
                while len(edge):
                    found = near_by[edge].any(axis=0) & ~reached
                    reached |= found
                    edge = np.flatnonzero(found)
                label[reached] = i
        linked = label != np.arange(len(ids))
        return pa.table({"a": pa.array(ids[linked], pa.int64()), "b": pa.array(ids[label[linked]], pa.int64())})

    return run


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, value, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.cumsum(times > 1) - 1
    keep = times[value] > 1
    owner, value = owner[keep], rank[value[keep]]
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    shared = np.zeros((len(sets), len(sets)))
    for low in range(0, int(value[-1]) + 1 if len(value) else 0, 4096):
        a, b = np.searchsorted(value, [low, low + 4096])
        table = np.zeros((len(sets), 4096), dtype=np.float32)
        table[owner[a:b], value[a:b] - low] = 1
        shared += table @ table.T
    return shared.astype(np.int64)


def near_duplicate_classes(docs: DataFrame, key: str, text: str, near: Similarity = Similarity()) -> DataFrame:
    """The near-duplicate class of every text.

    Two texts are linked if the share of their common shingles reaches the
    threshold; a class is what links connect. Returns id, n_shingles and
    component (the smallest id of the class, itself for a text without a
    link). Null and empty texts have no shingles and are linked with nothing.
    Equal sets are compared once, whatever their number. ``key`` holds
    distinct integers; rows with a null key are left out. Other columns are
    ignored.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).filter("id is not null")
    described = describe_sets(texts, near, Trees(near, LEVELS)).checkpoint()
    same = ["size", "sum_a", "sum_b"]
    distinct = described.filter("size > 0").groupBy(*same).agg(F.min("id").alias("first"))
    sets = described.join(distinct.select(F.col("first").alias("id")), "id", "left_semi").select("id", "size", "nodes")
    nodes, links = grow_trees(texts, sets, near)
    nodes = nodes.checkpoint()
    members = nodes.select("node", F.explode("ids").alias("id"))
    compared = members.join(full_sets(texts, members, near), "id").groupBy("node").applyInArrow(_compare(near), "a long, b long")
    classes = connected_components(links.union(compared))
    labels = distinct.join(classes, distinct["first"] == classes["id"], "left").select(*same, F.coalesce("component", "first").alias("component"))
    return described.join(labels, same, "left").select(
        "id", F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents: at least 85% of their three-word shingles in common."""
    found = near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text", Similarity(words=3, percent=85))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))
