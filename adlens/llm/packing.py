"""Pack documents into training sequences so that neighbours in a sequence are alike.

Each document's hashed word vector is projected to a few dimensions, the point
becomes a position on a Hilbert curve, and documents are range-sorted by that
position. Every range is then cut into full sequences; the tokens left at its end
fill sequences whose lengths are powers of two, so nothing needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.text import blocks, hashed_words
from adlens.llm.tokens import default_tokenizer, encoder
from adlens.session import read_table

SEQUENCE_TOKENS = 1024
DIMENSIONS = 4
GRID_BITS = 12
_SPREAD = 3.0  # mean projections stay well inside +-1 / _SPREAD

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def hilbert_key(cells: np.ndarray, bits: int = GRID_BITS) -> np.ndarray:
    """Positions along the Hilbert curve of grid points, one row of coordinates each.

    Skilling's transform ("Programming the Hilbert curve", 2004): undo the
    rotations from the highest bit down, Gray-encode, and interleave the bits.
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        q = 1 << level
        low = q - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> level) & 1)
    return key


def _curve_positions(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    hashes, bounds = hashed_words(data, offsets)
    counts = np.maximum(np.diff(bounds), 1)
    cells = np.empty((len(counts), DIMENSIONS), np.int64)
    for d in range(DIMENSIONS):
        # Bit d of a word's hash is its random sign in dimension d.
        signs = ((hashes >> np.uint64(d)) & np.uint64(1)).astype(np.int64)
        total = np.concatenate([[0], np.cumsum(2 * signs - 1)])
        mean = (total[bounds[1:]] - total[bounds[:-1]]) / counts
        cells[:, d] = np.clip((mean * _SPREAD + 1) / 2, 0, 1) * ((1 << GRID_BITS) - 1)
    return hilbert_key(cells)


def with_curve_position(docs: DataFrame) -> DataFrame:
    """(doc_id, text, curve): each document's position on the curve; empty texts share one."""

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches):
            curve = pa.array(_curve_positions(data, offsets))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("text"), curve], ["doc_id", "text", "curve"])

    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return plain.mapInArrow(positions, "doc_id long, text string, curve long")


def tail_lengths(left: int) -> list[int]:
    """The powers of two that add up to ``left``, largest first."""
    return [1 << b for b in range(left.bit_length() - 1, -1, -1) if left >> b & 1]


class _Packer:
    """Cuts a stream of documents into pieces, holding back only the open sequence."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.sequence = size, first_sequence
        self.open: list[tuple] = []
        self.filled = 0

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        total, start = len(ids) // 4, 0
        while start < total:
            n = min(self.size - self.filled, total - start)
            self.open.append((doc_id, start, n, ids[4 * start : 4 * (start + n)], total))
            start += n
            self.filled += n
            if self.filled == self.size:
                yield from self._close([self.size])

    def finish(self) -> Iterator[tuple]:
        yield from self._close(tail_lengths(self.filled))

    def _close(self, lengths: list[int]) -> Iterator[tuple]:
        pieces = iter(self.open)
        doc_id, start, n, ids, total = next(pieces, (None, 0, 0, b"", 0))
        for length in lengths:
            offset = 0
            while offset < length:
                if not n:
                    doc_id, start, n, ids, total = next(pieces)
                take = min(n, length - offset)
                yield doc_id, start, take, ids[: 4 * take], total, self.sequence, offset
                start, n, ids, offset = start + take, n - take, ids[4 * take :], offset + take
            self.sequence += 1
        self.open, self.filled = [], 0


def pack(
    docs: DataFrame, tokenizer: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row per piece of a document in a sequence (``PIECES``); every token is in one piece.

    ``docs`` needs doc_id and text; other columns are ignored. A null or empty
    text is its end token alone, repeated rows are packed as often as they occur,
    and an empty table gives no pieces. ``ids`` holds little-endian unsigned
    32-bit token ids.
    """
    path = tokenizer or default_tokenizer()
    schema = docs.sparkSession.createDataFrame([], PIECES).schema
    names = schema.names
    types = [pa.int64() if f.dataType.typeName() == "long" else pa.binary() for f in schema]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(sequence_tokens, TaskContext.get().partitionId() << 40)

        def batch(pieces: list[tuple]) -> pa.RecordBatch:
            columns = zip(*pieces) if pieces else [[] for _ in names]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for rows, data, offsets in blocks(batches):
            encoded = encoder(path).encode_block(data, offsets)
            yield batch([p for d, ids in zip(rows.column("doc_id").to_pylist(), encoded) for p in packer.add(d, ids)])
        yield batch(list(packer.finish()))

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["curve", "doc_id", F.xxhash64("text")]
    ordered = with_curve_position(docs).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return ordered.select("doc_id", "text").mapInArrow(cut, PIECES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack(read_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
