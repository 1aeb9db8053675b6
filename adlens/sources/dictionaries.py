"""Side inputs read from line files: the app dictionary and the stop words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.once import evaluate_once
from adlens.functions.text import split_all

# Zero-based field positions of the app dictionary.
APP_NAME_FIELD = 1
APP_ID_FIELD = 4
MIN_DICT_FIELDS = 5


def load_app_dict(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """One (appid, appname) per app id from dictionary lines (``line_no``, ``value``).

    Lines with fewer than 5 fields are ignored; the line with the largest
    ``line_no`` wins for a repeated id. Nothing is trimmed.
    """
    fields = split_all(F.col("value"), sep)
    kept = evaluate_once(lines, ["line_no"], f=fields).where(F.size("f") >= MIN_DICT_FIELDS)
    return (
        kept.select(
            F.col("f").getItem(APP_ID_FIELD).alias("appid"),
            F.col("f").getItem(APP_NAME_FIELD).alias("appname"),
            "line_no",
        )
        .groupBy("appid")
        .agg(F.max_by("appname", "line_no").alias("appname"))
    )


def load_stopwords(lines: DataFrame) -> DataFrame:
    """Distinct stop words, one per whole line, exactly as written."""
    return lines.select(F.col("value").alias("word")).distinct()
