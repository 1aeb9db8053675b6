"""Where reports, lookups and profile cells are written.

Writers never replace the version of a table that the same job reads: new
versions go to new paths, and partitioned tables replace only the partitions
present in the written data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import DataFrame, Row

# Report tables in the report database, by funnel report.
REPORT_TABLES = {
    "location": "LocationRpt",
    "carrier": "OperatorRpt",
    "network": "NetworkRpt",
    "device": "DevicetypeRpt",
    "os": "ClientRpt",
    "platform": "AdPlatform",
    "app": "Media",
    "city": "city_info_16",
}


def write_jdbc(report: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace ``table`` in the database at ``url`` with ``report``."""
    report.write.mode("overwrite").jdbc(url, table, properties=properties or {})


def write_json_lines(df: DataFrame, path: str) -> None:
    """A folder of JSON-lines files, one object per row; fails if ``path`` exists."""
    df.write.mode("errorifexists").json(path)


def version_path(root: str, version: str) -> str:
    """Where version ``version`` of a published table lies."""
    return f"{root.rstrip('/')}/version={version}"


def write_version(df: DataFrame, root: str, version: str) -> str:
    """Write ``df`` as Parquet version ``version`` under ``root``; an existing version is never replaced."""
    path = version_path(root, version)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


class PartitionWriter(Protocol):
    """A key-value store client opened once per partition (for example a cache or a wide-column store)."""

    def write(self, rows: Iterable[Row]) -> None: ...

    def close(self) -> None: ...


def publish_partitions(df: DataFrame, open_writer: Callable[[], PartitionWriter]) -> None:
    """Hand every partition's rows to a writer opened on the executor for that partition.

    Spark may retry a task, so writers must be idempotent upserts.
    """

    def publish(rows: Iterable[Row]) -> None:
        writer = open_writer()
        try:
            writer.write(rows)
        finally:
            writer.close()

    df.foreachPartition(publish)
