"""Fingerprints of texts that stay close when a text is edited.

Every run of three bytes is hashed to one of a fixed number of buckets. The
fingerprint says in which quarter of the bucket counts each bucket lies, after a
byte for the length on a logarithmic scale. Texts that share most of their bytes
agree in most buckets, wherever the edits are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from adlens.llm.text import blocks

BUCKETS = 512
LENGTH_STEP = 1.1
LENGTH_WEIGHT = 2
# Two unrelated codes from 0 to 3 differ by 1.25 on average; beyond that texts count as unlike.
LARGEST_DIFFERENCE = 1.25 * BUCKETS


def digests(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The fingerprint of each text in hexadecimal digits; texts under three bytes differ by length alone."""
    n = len(offsets) - 1
    lengths = np.diff(offsets)
    counts = np.zeros(n * BUCKETS, np.int64)
    if len(data) >= 3:
        b = data.astype(np.uint32)
        codes = b[:-2] | b[1:-1] << 8 | b[2:] << 16
        buckets = (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - (BUCKETS.bit_length() - 1))
        text = np.repeat(np.arange(n), lengths)
        inside = text[:-2] == text[2:]
        counts = np.bincount((text[:-2] * BUCKETS + buckets)[inside], minlength=n * BUCKETS)
    counts = counts.reshape(n, BUCKETS)
    quarters = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, :, None] > quarters[:, None, :]).sum(axis=2, dtype=np.uint8).reshape(n, BUCKETS // 4, 4)
    packed = codes[:, :, 0] | codes[:, :, 1] << 2 | codes[:, :, 2] << 4 | codes[:, :, 3] << 6
    size = np.minimum(np.log1p(lengths) / np.log(LENGTH_STEP), 255).astype(np.uint8)
    return [row.tobytes().hex() for row in np.concatenate([size[:, None], packed], axis=1)]


def with_fingerprint(rows: DataFrame, column: str = "text", name: str = "fingerprint") -> DataFrame:
    """``rows`` without the text ``column`` but with its fingerprint as ``name``; a null text counts as empty."""
    kept = rows.drop(name)
    schema = kept.drop(column).schema.add(name, "string")

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in blocks(batches, column, 1 << 20):
            others = [c for c in part.schema.names if c != column]
            columns = [part.column(c) for c in others] + [pa.array(digests(data, offsets))]
            yield pa.RecordBatch.from_arrays(columns, [*others, name])

    return kept.mapInArrow(fingerprints, schema)


def _codes(fingerprints: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(fingerprints)), np.uint8).reshape(len(fingerprints), -1)
    return raw[:, 0].astype(np.int16), np.stack([raw[:, 1:] >> s & 3 for s in (0, 2, 4, 6)]).astype(np.int16)


@pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """How alike two fingerprints are: 1 for equal ones, 0 from the largest difference on."""
    if not len(a):
        return pd.Series([], dtype="float64")
    (size_a, codes_a), (size_b, codes_b) = _codes(a), _codes(b)
    apart = np.abs(codes_a - codes_b).sum(axis=(0, 2)) + LENGTH_WEIGHT * np.maximum(np.abs(size_a - size_b) - 1, 0)
    return pd.Series(1.0 - np.minimum(apart / LARGEST_DIFFERENCE, 1.0))
