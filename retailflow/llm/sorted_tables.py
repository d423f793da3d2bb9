"""Lookup tables of 64-bit keys: sorted arrays in files that tasks map into memory.

A table is dealt over shards by the highest bits of its keys; a shard is one
file with the sorted keys and a column for each value. Columns repeat few
distinct numbers, so each is stored as those and a narrow code for each key.
Mapped files take no memory of their own: workers on a machine share their
pages, and only those pages are read that keys fall into.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.files import new_file, open_store

SHARD_BYTES = 16 << 20
OPEN_FILES = 8192
_OPEN: dict[str, dict[str, np.ndarray]] = {}


def shard_bits(texts: DataFrame, text: str) -> int:
    """Bits that number the shards for what is counted in texts: one for every 16 MB of them, and 8 at least."""
    size = texts.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(3, (size // SHARD_BYTES).bit_length())


def cut_shards(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The shards that sorted keys fall into, each with its part of them."""
    numbers = keys >> np.uint64(64 - bits)
    starts = np.flatnonzero(np.concatenate([[True], numbers[1:] != numbers[:-1]])) if len(keys) else []
    for start, stop in zip(starts, [*starts[1:], len(keys)]):
        yield int(numbers[start]), slice(int(start), int(stop))


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/{shard:06d}.table"


def write_shard(folder: str, shard: int, keys: np.ndarray, **columns: np.ndarray) -> None:
    """Store a shard's sorted keys and their values; a repeated write replaces the file by an equal one."""
    arrays = {"keys": keys.astype("<u8")}
    for name, column in columns.items():
        values, codes = np.unique(column, return_inverse=True)
        arrays |= {f"{name}.values": values.astype("<i8"), f"{name}.codes": codes.astype(np.min_scalar_type(max(len(values) - 1, 0)))}
    places, at = {}, 0
    for name, array in arrays.items():
        places[name] = (at, len(array), array.dtype.str)
        at += -(-array.nbytes // 8) * 8
    head = json.dumps(places).encode()
    head += b" " * (-len(head) % 8)
    with new_file(_shard_path(folder, shard)) as out:
        out.write(struct.pack("<q", len(head)) + head)
        for array in arrays.values():
            out.write(array.tobytes() + bytes(-array.nbytes % 8))


def _open_shard(folder: str, shard: int) -> dict[str, np.ndarray]:
    """A shard's arrays; a shard without keys has no file."""
    path = _shard_path(folder, shard)
    if path not in _OPEN:
        if len(_OPEN) >= OPEN_FILES:
            _OPEN.clear()
        store, name = open_store(path)
        if store.get_file_info(name).type != fs.FileType.File:
            _OPEN[path] = {}
        else:
            local = isinstance(getattr(store, "base_fs", store), fs.LocalFileSystem)
            with pa.memory_map(name) if local else store.open_input_file(name) as file:
                data = file.read_buffer()
            size = struct.unpack_from("<q", data)[0]
            places = json.loads(data.slice(8, size).to_pybytes())
            _OPEN[path] = {k: np.frombuffer(data, dtype, count, 8 + size + at) for k, (at, count, dtype) in places.items()}
    return _OPEN[path]


def look_up(folder: str, bits: int, keys: np.ndarray, columns: list[str]) -> list[np.ndarray]:
    """The values of each key in the given columns; 0 where the table lacks the key.

    Distinct keys are asked for in order, so neighbours share pages.
    """
    distinct, back = np.unique(keys, return_inverse=True)
    found = [np.zeros(len(distinct), dtype=np.int64) for _ in columns]
    for shard, part in cut_shards(distinct, bits):
        table = _open_shard(folder, shard)
        if table:
            at = np.minimum(np.searchsorted(table["keys"], distinct[part]), len(table["keys"]) - 1)
            hit = table["keys"][at] == distinct[part]
            for out, name in zip(found, columns):
                out[part] = np.where(hit, table[f"{name}.values"][table[f"{name}.codes"][at]], 0)
    return [x[back] for x in found]
