"""Tables that are published in numbered versions under one folder.

A version is written to its own folder first and named as the latest by a marker
afterwards. A run that fails before its marker is written publishes nothing, and
readers never see half a version.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _markers(root: str) -> str:
    return f"{root.rstrip('/')}/published"


def version_folder(root: str, version: int) -> str:
    """Where the tables of one version lie."""
    return f"{root.rstrip('/')}/version={version:012d}"


def publish(spark: SparkSession, root: str, version: int) -> None:
    """Name ``version`` as published; repeating it changes nothing."""
    marker = spark.range(1).select(F.lit(version).cast("long").alias("version")).coalesce(1)
    marker.write.mode("overwrite").parquet(f"{_markers(root)}/number={version:012d}")


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The number of the latest published version, or None if there is none yet."""
    try:
        markers = spark.read.schema("version long, number string").parquet(_markers(root))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return markers.agg(F.max("version")).first()[0]
