"""Text files read as numbered lines, so that "the last line wins" holds over many files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.numbering import number_parts


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, value) of the text file or files at ``path``, numbered from 1 through all files in name order.

    Spark reads a large file in parts, which are numbered one after the other.
    """
    file, offset = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    parts = spark.read.text(path).select(file.alias("file"), offset.alias("offset"), "value")
    return number_parts(parts, ["file", "offset"], "line_no")
