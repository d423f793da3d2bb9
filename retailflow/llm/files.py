"""Binary files in the shared folder, written and read inside tasks."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file:")


@contextmanager
def new_file(path: str):
    """A stream to a new file that appears under ``path`` only when complete.

    A task that is retried, or runs twice at once, replaces the file by an
    equal one, so readers never see half of it.
    """
    store, target = open_store(path)
    part = f"{target}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part) as out:
        yield out
    store.move(part, target)


def make_folder(path: str) -> None:
    """Make a folder for files that tasks write."""
    store, target = open_store(path)
    store.create_dir(target)


def remove_folder(path: str) -> None:
    """Delete a folder that the caller made in this run."""
    store, target = open_store(path)
    store.delete_dir(target)
