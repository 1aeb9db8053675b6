"""The province-and-city funnel report kept up to date from a stream of log rows.

The stream's aggregation state holds one row of running sums per
(province, city), so it stays bounded by the number of places however long the
stream runs. Every micro-batch writes the complete report as a new version
named by its batch id; rewriting a batch after a restart produces the same
version, and the checkpoint makes a restart resume without counting any row
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.funnel import MEASURE_INPUTS, funnel
from adlens.session import scratch_path, table_path
from adlens.schema import AD_LOG_SCHEMA
from adlens.sources.published import latest_version, publish as publish_version, version_folder
from adlens.streaming.source import read_parquet_stream

KEYS = ["provincename", "cityname"]


def start_location_report(
    spark: SparkSession,
    log_path: str,
    report_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the streaming report over Parquet files arriving at ``log_path``."""
    rows = (
        read_parquet_stream(spark, log_path, files_per_batch, AD_LOG_SCHEMA)
        .select(*KEYS, *MEASURE_INPUTS)
    )
    report = funnel(rows, KEYS)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(version_folder(report_root, batch_id))
        publish_version(spark, report_root, batch_id)

    writer = (
        report.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_report(spark: SparkSession, report_root: str) -> DataFrame:
    """The most recent complete version of the report."""
    return spark.read.parquet(version_folder(report_root, latest_version(spark, report_root)))


def stream_funnel_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming report over the ad log until it is caught up; return the report."""
    root = scratch_path(spark, "stream_funnel_by_location")
    query = start_location_report(
        spark, table_path(data_dir, "adlog"), f"{root}/report", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return latest_report(spark, f"{root}/report")
