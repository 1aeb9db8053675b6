"""Ingestion of raw log lines and loading of the line-file side inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.funnel import MEASURE_INPUTS, funnel
from adlens.operators.quality import number_faults
from adlens.plans.common import write_version
from adlens.session import read_table
from adlens.sources.dictionaries import load_app_dict as _load_app_dict
from adlens.sources.dictionaries import load_stopwords as _load_stopwords
from adlens.sources.logs import rejected_log_lines as _rejected
from adlens.sources.logs import split_log_lines as _split
from adlens.sources.logs import type_log
from adlens.sources.reply_lines import geo_replies, unusable_reply_lines


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "adlog_lines").select("value")


def split_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with its comma-separated fields and their count."""
    return _split(_lines(spark, data_dir))


def rejected_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with fewer than 85 fields, which ingestion drops."""
    return _rejected(_lines(spark, data_dir))


def ingest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed 85-column ad log from raw lines (short lines dropped, bad numbers 0)."""
    return type_log(_lines(spark, data_dir))


def ingest_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per number column, the raw values that are empty or unreadable and so become 0."""
    return number_faults(_lines(spark, data_dir))


def load_geo_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reply table from the raw geocoder reply file.

    Writes two tables to the shared work folder: the replies and the lines set aside.
    """
    lines = read_table(spark, data_dir, "geo_reply_lines")
    write_version(unusable_reply_lines(lines), "unusable-reply-lines")
    return write_version(geo_replies(lines), "geo-replies")


def raw_location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw lines and report the nine measures per province and city in one job.

    Only the eleven fields the report reads are typed.
    """
    typed = ingest_log(spark, data_dir).select("provincename", "cityname", *MEASURE_INPUTS)
    return funnel(typed, ["provincename", "cityname"])


def load_app_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per app id from the tab-separated dictionary, the last line winning."""
    return _load_app_dict(read_table(spark, data_dir, "app_dict_lines"))


def load_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct stop words, one per whole line."""
    return _load_stopwords(read_table(spark, data_dir, "stopword_lines"))


def upsert_lookup(lookup: DataFrame, updates: DataFrame, key: str = "appid") -> DataFrame:
    """Keyed upsert: rows of ``updates`` replace rows of ``lookup`` with the same key;
    other keys survive. Idempotent."""
    kept = lookup.join(updates.select(key), key, "left_anti")
    return kept.unionByName(updates)


def publish_app_lookup(spark: SparkSession, data_dir: str, previous: str | None = None) -> DataFrame:
    """The app lookup after upserting the dictionary's id-to-name pairs.

    Starts from the published version at the path ``previous``, or from the
    ``app_lookup`` table of ``data_dir``.
    """
    stored = spark.read.parquet(previous) if previous else read_table(spark, data_dir, "app_lookup")
    lookup = stored.select("appid", "appname")
    return upsert_lookup(lookup, load_app_dict(spark, data_dir))
