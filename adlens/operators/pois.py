"""Point-of-interest counts over geocoder replies, smallest counts first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import split_tokens
from adlens.sources.geo import flatten_pois

# Prefix of a POI type label; the colon is the full-width U+FF1A.
TYPE_LABEL_PREFIX = "type："


def poi_area_counts(responses: DataFrame) -> DataFrame:
    """POIs per business area; '[]' areas are left out, a missing area counts under null."""
    pois = flatten_pois(responses).where(~F.col("businessarea").eqNullSafe("[]"))
    counts = pois.groupBy("businessarea").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").asc(), F.col("businessarea").asc_nulls_first())


def poi_type_counts(responses: DataFrame, sep: str = ";") -> DataFrame:
    """Occurrences of each type token (split on ``sep`` only), labelled 'type：token'."""
    tokens = flatten_pois(responses).select(F.explode(split_tokens(F.col("type"), sep)).alias("t"))
    labels = tokens.select(F.concat(F.lit(TYPE_LABEL_PREFIX), F.col("t")).alias("label"))
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").asc(), F.col("label").asc())
