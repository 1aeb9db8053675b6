"""Opening a Parquet table as a file stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_parquet_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None, schema=None
) -> DataFrame:
    """Stream the Parquet files of table ``path``, ``files_per_batch`` per micro-batch (all new ones by default).

    A table is normally a folder that new files are added to; a table stored
    as a single local file is streamed from its folder with a file-name filter.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(os.path.abspath(path))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
