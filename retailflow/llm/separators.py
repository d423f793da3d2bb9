"""Count the tokens of each text in flat token files that have no index.

Such a file holds nothing but 16-bit ids; an end-of-text id closes each text.
Files are read in blocks, in any order and by any task; numpy finds the end
ids of a block at once. A text that runs over the edge of a block is put
together by a running sum over the blocks of its file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from retailflow.llm.files import new_file, open_store
from retailflow.llm.huffman import spread
from retailflow.llm.tokens import encoded_rows, narrow, share_vocabulary
from retailflow.session import job_dir

END_ID = 49407
BLOCK_IDS = 1 << 21


def write_flat_files(docs: DataFrame, key: str, text: str, folder: str, vocabulary: str | None = None,
                     end_id: int = END_ID) -> DataFrame:
    """Write the ids of whole texts to flat files, one for each input partition.

    Returns which text went where: key, file (its name) and place (0 for the
    file's first text). Strings like the end-of-text marker inside a text are
    encoded as ordinary text, so ``end_id`` stands at the end of texts alone.
    A null or empty text is an end id. An id of 65,536 or more raises an error.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, place = f"{TaskContext.get().partitionId():08d}.ids", 0
        with new_file(f"{folder}/{name}") as out:
            for keys, encoded in encoded_rows(batches, shared, end_id, literal_specials=True):
                out.write(narrow(b"".join(encoded)).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array([name] * len(keys)), pa.array(range(place, place + len(keys)), pa.int64())],
                    names=["key", "file", "place"])
                place += len(keys)

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "key long, file string, place long").checkpoint()


def count_tokens(spark: SparkSession, folder: str, end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Tokens of each text in a folder of flat token files.

    Columns: file (name), place, start (ids before the text in its file) and
    n_tokens, which counts the end id. Ids after a file's last end id are no
    complete text and are left out. An empty folder gives no rows.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, name = open_store(path)
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(2 * block_ids, 2 * block_ids * block), dtype="<u2")
                ends = np.flatnonzero(ids == end_id) + 1 + block * block_ids
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path.rpartition("/")[2]]), pa.array([block], pa.int64()), pa.array([ends.tolist()], pa.list_(pa.int64()))],
                    names=["file", "block", "ends"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    blocks = files.filter("length > 0").select("path", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / (2 * block_ids)))).alias("block"))
    found = blocks.repartition(spread(spark)).mapInArrow(scan, "file string, block long, ends array<long>")
    earlier = W.partitionBy("file").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    stitched = found.select(
        "file", "ends", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("texts_before"),
        F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(earlier), F.lit(0)).alias("last_end"))
    texts = stitched.select("file", "texts_before", "last_end", "ends", F.posexplode("ends").alias("i", "stop"))
    start = F.when(F.col("i") == 0, F.col("last_end")).otherwise(F.expr("ends[i - 1]"))
    return texts.select("file", (F.col("texts_before") + F.col("i")).alias("place"), start.alias("start"), (F.col("stop") - start).alias("n_tokens"))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, found by scanning the token files made from them."""
    files = job_dir(spark, "flat-tokens")
    placed = write_flat_files(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id", "text", files)
    return placed.join(count_tokens(spark, files), ["file", "place"]).select(
        F.col("key").alias("doc_id"), "file", "place", "start", "n_tokens")
