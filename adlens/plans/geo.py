"""Geocoder replies, points of interest and business areas of log points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import areas as A
from adlens.operators import pois as P
from adlens.plans.common import ad_log, area_cache, geo_responses, write_version
from adlens.sources import geo as G


def parse_geo_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid replies with address and numbers of POI and area objects."""
    return G.reply_summary(geo_responses(spark, data_dir))


def extract_business_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-area names of each valid reply."""
    return G.business_areas(geo_responses(spark, data_dir)).select("request_id", "areas")


def flatten_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per POI object of the valid replies."""
    return G.flatten_pois(geo_responses(spark, data_dir))


def poi_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """POIs per business area, smallest counts first."""
    return P.poi_area_counts(geo_responses(spark, data_dir))


def poi_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """POI type labels by occurrence, smallest counts first."""
    return P.poi_type_counts(geo_responses(spark, data_dir))


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_log(spark, data_dir).select("sessionid", "long", "lat")


def filter_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows inside the service box with their parsed coordinates."""
    return A.filter_bbox(_points(spark, data_dir))


def geohash_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row's 8-character geohash cell."""
    return A.geohash_cells(_points(spark, data_dir))


def lookup_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cached business areas of every log row's cell, cache read as given."""
    return A.lookup_areas(_points(spark, data_dir), area_cache(spark, data_dir))


def cells_to_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of in-box log points the cache cannot answer, with the point to geocode."""
    return A.cells_to_resolve(_points(spark, data_dir), area_cache(spark, data_dir))


def refresh_area_cache(spark: SparkSession, data_dir: str, previous: str | None = None) -> DataFrame:
    """The whole refreshed area cache (not yet written).

    Starts from the cache version at the path ``previous``, or from the
    ``area_cache`` table of ``data_dir``.
    """
    cache = spark.read.parquet(previous).select("geohash", "areas") if previous else area_cache(spark, data_dir)
    return A.refresh_area_cache(_points(spark, data_dir), cache, geo_responses(spark, data_dir))


def refreshed_area_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the area cache, write it as a new version and read that version.

    Taggers read this version, so the cache they join is fixed before tagging
    starts and the input version is never overwritten.
    """
    return write_version(refresh_area_cache(spark, data_dir), "area_cache")


def area_cache_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per in-box log cell: its rows and whether the current cache answers it."""
    return A.area_cache_hit_rate(_points(spark, data_dir), area_cache(spark, data_dir))


def area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows and how many get no area tag from the current cache."""
    return A.area_coverage(_points(spark, data_dir), area_cache(spark, data_dir))
