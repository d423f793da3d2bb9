"""Deliver documents as files, all of them or none: a data source to write to.

Tasks write their files aside. Only when every task has finished are the
files moved into place, each replacing the order's earlier one; if a task
fails for good, what was written aside is removed and readers see no change.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from retailflow.operators.documents import open_store

# Files moved at the same time when a job commits.
MOVES = 32


@dataclass
class TaskFiles(WriterCommitMessage):
    """The folder that one finished task filled."""

    part: str


class DocumentFileWriter(DataSourceArrowWriter):
    """Writes ``<order_id>.json`` for each row (order_id, document)."""

    def __init__(self, folder: str):
        self.folder = folder
        self.aside = f".unfinished-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> TaskFiles:
        store, target = open_store(self.folder)
        part = uuid.uuid4().hex
        store.create_dir(f"{target}/{self.aside}/{part}")
        for batch in iterator:
            for order_id, document in zip(batch.column("order_id").to_pylist(), batch.column("document").to_pylist()):
                with store.open_output_stream(f"{target}/{self.aside}/{part}/{order_id}.json") as out:
                    out.write(document.encode("utf-8"))
        return TaskFiles(part)

    def commit(self, messages: list[TaskFiles | None]) -> None:
        """Move the files of the finished tasks into place, one task's after the other."""
        store, target = open_store(self.folder)
        with ThreadPoolExecutor(MOVES) as pool:
            for message in filter(None, messages):
                files = store.get_file_info(fs.FileSelector(f"{target}/{self.aside}/{message.part}"))
                list(pool.map(lambda file: store.move(file.path, f"{target}/{file.base_name}"), files))
        self._remove_aside()

    def abort(self, messages: list[TaskFiles | None]) -> None:
        self._remove_aside()

    def _remove_aside(self) -> None:
        store, target = open_store(self.folder)
        if store.get_file_info(f"{target}/{self.aside}").type != fs.FileType.NotFound:
            store.delete_dir(f"{target}/{self.aside}")


class DocumentFiles(DataSource):
    """Format ``document_files``; its path is a folder or URI that every executor and the driver see."""

    @classmethod
    def name(cls) -> str:
        return "document_files"

    def writer(self, schema, overwrite: bool) -> DocumentFileWriter:
        return DocumentFileWriter(self.options["path"])


def deliver_all(documents: DataFrame, folder: str) -> None:
    """Deliver every document as ``<folder>/<order_id>.json``, or raise an error and deliver none.

    Should the driver be lost while files are moved, those in place are
    whole, and repeating the job replaces them. Order ids are distinct and
    not null; a document must not be null.
    """
    documents.sparkSession.dataSource.register(DocumentFiles)
    documents.select("order_id", "document").write.format(DocumentFiles.name()).mode("append").save(folder)
