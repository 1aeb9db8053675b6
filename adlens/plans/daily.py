"""The whole daily job: from raw files to reports, profiles and storage cells.

A run writes every output as a table into a version folder of its own. That folder is
also a data folder, so any other job can be run on a past day. The version is published
last: a run that fails publishes nothing, and the next one starts from the app lookup and area cache
of the last run that finished.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import areas as A
from adlens.operators import profiles as PR
from adlens.plans import reports
from adlens.plans.ingest import upsert_lookup
from adlens.plans.profiles import ProfileInputs
from adlens.session import read_table, scratch_path, table_path
from adlens.sources.dictionaries import load_app_dict
from adlens.sources.lines import read_lines
from adlens.sources.logs import read_log_text, rejected_log_lines, type_log
from adlens.sources.published import latest_version, publish, version_folder
from adlens.sources.reply_lines import geo_replies

REPORTS = {
    "location": reports.funnel_by_location,
    "carrier": reports.funnel_by_carrier,
    "network": reports.funnel_by_network,
    "device": reports.funnel_by_device,
    "os": reports.funnel_by_os,
    "platform": reports.funnel_by_platform,
    "app": reports.funnel_by_app,
}
# Each output's table in the run's folder; those that other jobs read have the names that they expect.
OUTPUTS = {
    "log": "adlog", "rejected": "rejected", "replies": "geo_responses", "app_lookup": "app_lookup", "area_cache": "area_cache",
    **{name: name for name in REPORTS}, "profiles": "profiles", "cells": "cells",
}


@dataclass(frozen=True)
class DayInputs:
    """A day's raw lines, and the lookup and cache that the very first run starts from."""

    log_lines: DataFrame
    dict_lines: DataFrame
    stop_lines: DataFrame
    reply_lines: DataFrame
    first_lookup: DataFrame
    first_cache: DataFrame


def table_inputs(spark: SparkSession, data_dir: str) -> DayInputs:
    """The inputs from the line tables of a data folder."""
    names = ("adlog_lines", "app_dict_lines", "stopword_lines", "geo_reply_lines", "app_lookup", "area_cache")
    return DayInputs(*[read_table(spark, data_dir, name) for name in names])


def text_inputs(spark: SparkSession, log: str, app_dict: str, stopwords: str, replies: str) -> DayInputs:
    """The inputs from text files or folders of them; the first run starts from an empty lookup and cache."""
    empty = [spark.createDataFrame([], s) for s in ("appid string, appname string", "geohash string, areas array<string>")]
    return DayInputs(read_log_text(spark, log), read_lines(spark, app_dict), spark.read.text(stopwords), read_lines(spark, replies), *empty)


def run_day(spark: SparkSession, inputs: DayInputs, root: str, snapshot: str) -> DataFrame:
    """Write all outputs of a day as the next version under ``root``, publish it, and return the account.

    The account has one row (output, n_rows) per written table, counted in the
    table itself. ``snapshot`` names the day in the storage cells.
    """
    last = latest_version(spark, root)
    # A version that a failed run left unpublished is written again.
    version = 0 if last is None else last + 1
    folder = version_folder(root, version)

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(table_path(folder, name))
        return spark.read.schema(df.schema).parquet(table_path(folder, name))

    def published(name: str, first: DataFrame) -> DataFrame:
        return first if last is None else spark.read.parquet(table_path(version_folder(root, last), name))

    log = write("adlog", type_log(inputs.log_lines.select("value")))
    write("rejected", rejected_log_lines(inputs.log_lines.select("value")))
    replies = write("geo_responses", geo_replies(inputs.reply_lines))
    dict_lines = write("app_dict_lines", inputs.dict_lines.select("line_no", "value"))
    write("stopword_lines", inputs.stop_lines.select("value"))
    lookup = published("app_lookup", inputs.first_lookup).select("appid", "appname")
    write("app_lookup", upsert_lookup(lookup, load_app_dict(dict_lines)))
    cache = published("area_cache", inputs.first_cache).select("geohash", "areas")
    cache = write("area_cache", A.refresh_area_cache(log, cache, replies))
    for name, report in REPORTS.items():
        write(name, report(spark, folder))
    profiles = write("profiles", ProfileInputs(spark, folder, cache).profiles())
    write("cells", PR.profile_cells(profiles, snapshot))
    publish(spark, root, version)
    return day_account(spark, root, version)


def day_account(spark: SparkSession, root: str, version: int) -> DataFrame:
    """(output, n_rows) of a run's written tables."""
    tables = [
        spark.read.parquet(table_path(version_folder(root, version), table)).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(output).alias("output"), "n_rows")
        for output, table in OUTPUTS.items()
    ]
    return reduce(DataFrame.unionByName, tables)


def daily_run(spark: SparkSession, data_dir: str, root: str | None = None, snapshot: str = "snapshot") -> DataFrame:
    """The account of a daily run over the line tables of ``data_dir``, written under ``root``."""
    return run_day(spark, table_inputs(spark, data_dir), root or scratch_path(spark, "days"), snapshot)
