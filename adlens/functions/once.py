"""Computed columns that later filters read instead of recomputing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep: Sequence[str], **columns: Column) -> DataFrame:
    """``keep`` plus ``columns``, where a later filter on ``columns`` reads the
    computed values.

    The optimizer pushes a filter on a computed column below the projection
    that computes it, so an expensive expression (splitting a 1,000-character
    line, a pattern match, a JSON parse) runs once in the filter and again in
    the projection. Passing the values through a one-row generator keeps the
    filter above it: each expression runs once per row.
    """
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select(*keep, F.inline(F.array(packed)))
