"""Tagging of log rows as they stream in, appended to a tag table.

The dictionary, stop words and the refreshed area cache are fixed side
inputs joined to every micro-batch. The file sink records each committed
batch in its log, so a stop and restart from the checkpoint neither loses
nor repeats a row's tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import tags as T
from adlens.plans.common import app_dict, stopwords
from adlens.plans.geo import refreshed_area_cache
from adlens.plans.tagging import TAG_INPUTS
from adlens.session import scratch_path, table_path
from adlens.schema import AD_LOG_SCHEMA
from adlens.streaming.source import read_parquet_stream


def start_tagging(
    spark: SparkSession,
    log_path: str,
    taggers: list[T.Tagger],
    stop: DataFrame,
    out_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start appending (sessionid, tag, weight) rows for log files arriving at ``log_path``."""
    rows = (
        read_parquet_stream(spark, log_path, files_per_batch, AD_LOG_SCHEMA)
        .select("sessionid", *TAG_INPUTS)
    )
    tagged = T.apply_taggers(rows, taggers, stopwords=stop)
    writer = (
        tagged.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ad log through all seven taggers until caught up; return the tag table."""
    root = scratch_path(spark, "stream_tag_rows")
    taggers = T.standard_taggers(app_dict(spark, data_dir), refreshed_area_cache(spark, data_dir))
    query = start_tagging(
        spark,
        table_path(data_dir, "adlog"),
        taggers,
        stopwords(spark, data_dir),
        f"{root}/tags",
        f"{root}/checkpoint",
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/tags")
