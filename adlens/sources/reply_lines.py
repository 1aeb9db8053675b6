"""Raw geocoder reply files: request id, asked location and JSON reply on each line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Digits, a tab, the location, a tab, and all that follows.
_REPLY_LINE = r"(?s)\A([0-9]+)\t([^\t]+)\t(.+)\z"


def _request_id():
    """Request id of a usable line, null for any other line."""
    return F.when(F.col("value").rlike(_REPLY_LINE), F.substring_index("value", "\t", 1).try_cast("bigint"))


def geo_replies(lines: DataFrame) -> DataFrame:
    """(request_id, location, body) of the usable ``lines`` (line_no, value).

    The line with the largest ``line_no`` wins for a repeated id, even if its
    reply failed. Nothing is trimmed and bodies are not judged.
    """
    parts = lines.select(
        "line_no",
        _request_id().alias("request_id"),
        F.struct(*[F.regexp_extract("value", _REPLY_LINE, i).alias(c) for i, c in ((2, "location"), (3, "body"))]).alias("reply"),
    ).where(F.col("request_id").isNotNull())
    last = parts.groupBy("request_id").agg(F.max_by("reply", "line_no").alias("reply"))
    return last.select("request_id", "reply.location", "reply.body")


def unusable_reply_lines(lines: DataFrame) -> DataFrame:
    """(line_no, value) of the lines that ``geo_replies`` leaves out."""
    return lines.where(_request_id().isNull()).select("line_no", "value")
