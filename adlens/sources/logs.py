"""Raw ad-log text: splitting, rejection of short lines and typed ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.numbers import parse_double, parse_int
from adlens.functions.once import evaluate_once
from adlens.functions.text import split_all
from adlens.schema import AD_LOG_FIELDS, N_FIELDS


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw log files, one line per row in column ``value``."""
    return spark.read.text(path)


def split_log_lines(lines: DataFrame) -> DataFrame:
    """Each line with its comma-separated fields (quotes mean nothing) and their count."""
    fields = split_all(F.col("value"), ",")
    return lines.select(
        "value", fields.alias("fields"), F.size(fields).cast("int").alias("n_fields")
    )


def rejected_log_lines(lines: DataFrame, n: int = N_FIELDS) -> DataFrame:
    """Lines that ingestion drops because they have fewer than ``n`` fields."""
    n_fields = F.size(split_all(F.col("value"), ",")).cast("int")
    return evaluate_once(lines, ["value"], n_fields=n_fields).where(F.col("n_fields") < n)


def type_log(lines: DataFrame, n: int = N_FIELDS) -> DataFrame:
    """Typed ad log from raw lines.

    Lines with fewer than ``n`` fields are dropped and fields past the 85th are
    ignored. Text stays untouched; numbers that do not parse become 0.
    """
    wide = evaluate_once(lines, [], f=split_all(F.col("value"), ",")).where(F.size("f") >= n)
    cols = []
    for i, (name, kind) in enumerate(AD_LOG_FIELDS):
        raw = F.col("f").getItem(i)
        if kind == "i":
            cols.append(parse_int(raw).alias(name))
        elif kind == "d":
            cols.append(parse_double(raw).alias(name))
        else:
            cols.append(raw.alias(name))
    return wide.select(*cols)


def ingest_to_parquet(
    spark: SparkSession, src: str, dst: str, mode: str = "errorifexists"
) -> None:
    """Ingest raw log text at ``src`` into Snappy Parquet at ``dst``."""
    (
        type_log(read_log_text(spark, src))
        .write.mode(mode)
        .option("compression", "snappy")
        .parquet(dst)
    )
