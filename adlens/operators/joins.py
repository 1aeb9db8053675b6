"""Joins whose hot keys can be split over tasks.

Adaptive execution splits an oversized partition of a sort-merge join only when
both sides were shuffled for that join. An aggregate that is already partitioned
by the join key is not shuffled again, so a hot key on the other side stays in
one task. ``split_join`` compares a hash of the keys beside the keys. No earlier
step is partitioned by both, so both sides are shuffled for the join itself.

No join carries a broadcast hint for a table that can grow: Spark broadcasts a
side only after checking its size against ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner") -> DataFrame:
    """Equi-join on one column of each side; null keys match nothing.

    ``how`` is inner, left, left_semi or left_anti. Column names of the two
    sides must differ.
    """
    a, b = F.col(left_key), F.col(right_key)
    return left.join(right, (F.xxhash64(a) == F.xxhash64(b)) & (a == b), how)
