"""App-name resolution against the app dictionary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.joins import split_join


# Placeholder app names ("other", "unknown") that are replaced by the dictionary name.
PLACEHOLDER_NAMES = ["其他", "未知"]


def with_resolved_app_name(log: DataFrame, app_dict: DataFrame, out: str = "resolved_name") -> DataFrame:
    """Add ``out``: the dictionary name of ``appid`` when ``appname`` is a
    placeholder (null on a miss), else ``appname`` unchanged (even '' or null).

    The dictionary has one row per ``appid``, so log rows never multiply.
    """
    d = app_dict.select(F.col("appid").alias("_dict_appid"), F.col("appname").alias("_dict_name"))
    placeholder = F.coalesce(F.col("appname").isin(PLACEHOLDER_NAMES), F.lit(False))
    keyed = log.withColumn("_placeholder_appid", F.when(placeholder, F.col("appid")))
    joined = split_join(keyed, d, "_placeholder_appid", "_dict_appid", "left")
    resolved: Column = F.when(placeholder, F.col("_dict_name")).otherwise(F.col("appname"))
    return joined.withColumn(out, resolved).drop("_placeholder_appid", "_dict_appid", "_dict_name")


def resolve_app_names(log: DataFrame, app_dict: DataFrame) -> DataFrame:
    """Rows as (sessionid, appid, appname, resolved_name)."""
    return with_resolved_app_name(
        log.select("sessionid", "appid", "appname"), app_dict
    )
