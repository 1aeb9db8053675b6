"""Sorted arrays in the shared work folder that tasks write once and others memory-map."""

from __future__ import annotations

import io
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs

from adlens.llm.text import release_memory
from adlens.session import file_store


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each hash; shards are ranges, so their sorted arrays follow one another."""
    return ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def runs_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, lengths) of runs of equal values."""
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])
    return first, np.diff(np.append(first, len(values)))


def joined(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def save_array(folder: str, name: str, array: np.ndarray) -> None:
    """Write one array file; a repeated task replaces it by an equal one."""
    store, path = file_store(folder)
    store.create_dir(path, recursive=True)
    held = io.BytesIO()
    np.save(held, array)
    part = f"{path}/.{name}-{np.random.default_rng().integers(1 << 62)}"
    with store.open_output_stream(part) as out:
        out.write(held.getbuffer())
    store.move(part, f"{path}/{name}.npy")


def release_arrays() -> None:
    """Unmap all arrays and give freed memory back; workers live on, and what they map counts against the next stage."""
    mapped_array.cache_clear()
    release_memory()


@lru_cache(maxsize=100_000)
def mapped_array(folder: str, name: str) -> np.ndarray | None:
    """The array of a file, memory-mapped where the folder is on a file system the worker sees."""
    store, path = file_store(folder)
    file = f"{path}/{name}.npy"
    if store.get_file_info(file).type == fs.FileType.NotFound:
        return None
    if isinstance(store, fs.LocalFileSystem):
        return np.load(file, mmap_mode="r").view(np.ndarray)
    with store.open_input_file(file) as held:
        return np.load(io.BytesIO(held.read()))
