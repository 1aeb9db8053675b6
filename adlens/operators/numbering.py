"""Row numbers over a whole table, counted in parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import scratch_path


def number_parts(df: DataFrame, part: list[str], out: str) -> DataFrame:
    """``df`` with ``out``, each row's number from 1: parts in order of the columns ``part``, rows as they stand.

    The rows of one part must follow one another in one task. Each part's rows are counted, and a running
    sum over the parts, one row each, gives the number that its first row has. The table is
    stored once, in the shared work folder, so that counting and numbering see the same rows.
    """
    spark, keep = df.sparkSession, [c for c in df.columns if c not in part]
    placed = df.select(*[F.col(c).alias(f"_part_{i}") for i, c in enumerate(part)], F.monotonically_increasing_id().alias("_at"), *keep)
    keys = [f"_part_{i}" for i in range(len(part))]
    path = scratch_path(spark, "numbered")
    placed.write.parquet(path)
    stored = spark.read.schema(placed.schema).parquet(path)
    sizes = stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("_at").alias("first"))
    before = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("_shift"))
    return stored.join(starts, keys).select((F.col("_at") + F.col("_shift") + 1).alias(out), *keep)


def number_sorted(df: DataFrame, order: str | Column, out: str = "position") -> DataFrame:
    """``df`` with ``out``, each row's number from 1 in the given order."""
    return number_parts(df.orderBy(order).withColumn("_task", F.spark_partition_id()), ["_task"], out)
