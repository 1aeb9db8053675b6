"""Texts of Arrow batches as bytes, words and word hashes, without a Python loop over words.

A word is a run of bytes other than space and the control characters 0x09-0x0D,
with A-Z read as a-z. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
_CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_WORD_CODES = BYTE_CODES.copy()
_WORD_CODES[ord("A") : ord("Z") + 1] = _WORD_CODES[ord("a") : ord("z") + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _tables or len(_tables["up"]) < n:
        size = max(n, 2 * _CHUNK_BYTES)
        _tables["up"] = _powers(_BASE, size)
        _tables["down"] = _powers(pow(_BASE, -1, _MASK + 1), size)
    return _tables["up"], _tables["down"]


def release_memory() -> None:
    """Give memory that Arrow and numpy hold for reuse back to the system.

    Workers live on between tasks, and what one stage held would count against the next.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim is not None:
            trim(0)


def blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch in row slices of about ``max_bytes`` of text: (rows, bytes, offsets).

    Text i is ``bytes[offsets[i]:offsets[i + 1]]``; a null text is empty. A
    longer text comes alone.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        n = len(texts)
        if not n:
            continue
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + n + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < n:
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1)
            last = min(last, n)
            yield (
                batch.slice(first, last - first),
                data[ends[first] : ends[last]],
                ends[first : last + 1] - ends[first],
            )
            first = last
    release_memory()


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, bounds) of all words: text i holds words bounds[i] to bounds[i + 1]."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    cut[:-1] |= ~inside
    cut[-1] = True
    begins = inside.copy()
    begins[1:] &= cut[1:-1] | ~inside[:-1]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(inside & cut[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word; equal words have equal hashes wherever they stand."""
    return range_hashes(data, starts, ends, _WORD_CODES)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A 64-bit hash of the bytes of each range; starts and ends both rise."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + _CHUNK_BYTES, "right")))
        part = data[begin : ends[last - 1]]
        up, down = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(codes[part] * up[: len(part)], out=sums[1:])
        s, e = starts[first:last] - begin, ends[first:last] - begin
        out[first:last] = (sums[e] - sums[s]) * down[s]
        first = last
    return mix(out)


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): the word hashes of all texts and where each text's words begin."""
    starts, ends, bounds = words(data, offsets)
    return word_hashes(data, starts, ends), bounds
