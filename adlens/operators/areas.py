"""Business areas of log points: box test, geohash keys, cache lookup and refresh.

The area cache maps an 8-character geohash cell to its list of business-area
names; ``[]`` means "resolved, no areas" and a null entry means "unknown".
Cells the cache cannot answer are resolved from geocoder replies, and the
refreshed cache is written as a new version so that the version being read is
never overwritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.geohash import with_geohash
from adlens.functions.numbers import decimal_text, decimal_value
from adlens.functions.once import evaluate_once
from adlens.sources.geo import business_areas

# The service bounding box in degrees (inclusive).
BOX_LON = (73.0, 135.0)
BOX_LAT = (3.0, 54.0)


def in_box(lon: Column, lat: Column) -> Column:
    """True for points inside the service bounding box (inclusive)."""
    return lon.between(*BOX_LON) & lat.between(*BOX_LAT)


def with_point(log: DataFrame) -> DataFrame:
    """Add ``lon_deg``/``lat_deg`` parsed from the text columns (bad text is 0).

    The number text is extracted in one projection and converted in the next,
    so each pattern match runs once per value.
    """
    keep = log.columns
    texts = log.select(
        *keep,
        decimal_text(F.col("long")).alias("_lon_text"),
        decimal_text(F.col("lat")).alias("_lat_text"),
    )
    return texts.select(
        *keep,
        decimal_value(F.col("_lon_text")).alias("lon_deg"),
        decimal_value(F.col("_lat_text")).alias("lat_deg"),
    )


def with_box_cell(log: DataFrame, out: str = "geohash") -> DataFrame:
    """Add parsed coordinates and ``out``, the geohash cell of points inside the box (else null)."""
    return with_geohash(
        with_point(log), "lon_deg", "lat_deg", out, where=in_box(F.col("lon_deg"), F.col("lat_deg"))
    )


def filter_bbox(log: DataFrame) -> DataFrame:
    """Rows whose parsed point lies inside the service box."""
    pts = with_point(log.select("sessionid", "long", "lat"))
    parsed = evaluate_once(
        pts, ["sessionid", "long", "lat"], lon_deg=F.col("lon_deg"), lat_deg=F.col("lat_deg")
    )
    return parsed.where(in_box(F.col("lon_deg"), F.col("lat_deg")))


def geohash_cells(log: DataFrame) -> DataFrame:
    """Every row's 8-character cell (bad text is the point (0, 0))."""
    pts = with_point(log.select("sessionid", "long", "lat"))
    return with_geohash(pts, "lon_deg", "lat_deg").select("sessionid", "long", "lat", "geohash")


def _cache_side(area_cache: DataFrame, out: str) -> DataFrame:
    return area_cache.select(F.col("geohash").alias("_cache_cell"), F.col("areas").alias(out))


def join_areas(log: DataFrame, area_cache: DataFrame, out: str = "areas") -> DataFrame:
    """Add ``out``: the cached area list of the row's cell (null outside the
    box, for a cell without entry or a null entry)."""
    cells = with_box_cell(log, "_row_cell")
    joined = cells.join(
        _cache_side(area_cache, out), F.col("_row_cell") == F.col("_cache_cell"), "left"
    )
    return joined.drop("_row_cell", "_cache_cell", "lon_deg", "lat_deg")


def lookup_areas(log: DataFrame, area_cache: DataFrame) -> DataFrame:
    """Rows as (sessionid, geohash, areas) with the cache read as given."""
    cells = with_box_cell(log.select("sessionid", "long", "lat"))
    joined = cells.join(
        _cache_side(area_cache, "areas"), F.col("geohash") == F.col("_cache_cell"), "left"
    )
    return joined.select("sessionid", "geohash", "areas")


def _in_box_cell_rows(log: DataFrame, *keys: str) -> DataFrame:
    """Rows per in-box (geohash, *keys) group with the smallest ``lat_deg``."""
    # Rows outside the box share the null cell. That group is dropped by an
    # aggregate-valued flag, which (unlike a test on the key) is not pushed below
    # the aggregate, so the parsing and cell expressions run once per row.
    cells = with_box_cell(log.select("long", "lat"))
    return (
        cells.groupBy("geohash", *keys)
        .agg(
            F.min("lat_deg").alias("lat_deg"),
            F.count(F.lit(1)).alias("n_rows"),
            F.max(F.col("geohash").isNotNull()).alias("_in_box"),
        )
        .where("_in_box")
        .drop("_in_box")
    )


def _in_box_cells(log: DataFrame) -> DataFrame:
    """(geohash, p, n_rows) per in-box cell: its smallest point and its rows.

    The smallest point is a minimum over structs, which only a sort aggregate
    computes. Log rows first go through a hash aggregate per (cell, longitude)
    that keeps the smallest latitude, so the sort sees those groups, not rows,
    and a hot cell is spread over tasks by longitude.
    """
    per_lon = _in_box_cell_rows(log, "lon_deg")
    return per_lon.groupBy("geohash").agg(
        F.min(F.struct("lon_deg", "lat_deg")).alias("p"),
        F.sum("n_rows").alias("n_rows"),
    )


def _answered_cells(area_cache: DataFrame) -> DataFrame:
    """Cache cells with an answer (a non-null area list), as ``_cache_cell``."""
    return area_cache.where(F.col("areas").isNotNull()).select(
        F.col("geohash").alias("_cache_cell")
    )


def cells_to_resolve(log: DataFrame, area_cache: DataFrame) -> DataFrame:
    """In-box cells that the cache cannot answer (no entry or a null entry).

    Each comes with its smallest point (by lon, then lat) to geocode and its
    number of log rows. Aggregating before the anti join keeps hot cells
    (popular sites) to one row per task before the shuffle.
    """
    missing = _in_box_cells(log).join(
        _answered_cells(area_cache), F.col("geohash") == F.col("_cache_cell"), "left_anti"
    )
    return missing.select(
        "geohash",
        F.col("p.lon_deg").alias("lon"),
        F.col("p.lat_deg").alias("lat"),
        "n_rows",
    )


def _finite_or_null(text: Column) -> Column:
    """A finite double from ``decimal_text`` output; '' NaN and infinities give null."""
    value = F.when(text != F.lit(""), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def reply_cells(replies: DataFrame) -> DataFrame:
    """Valid replies with their areas, keyed by the geohash ``r_cell`` of the
    'lon,lat' location they answer.

    A location that does not read as two finite decimals gives a null cell,
    which matches no log cell.
    """
    areas = business_areas(replies)
    parts = F.split(F.col("location"), ",", -1)
    two = F.size(parts) == 2
    texts = areas.select(
        "request_id",
        "areas",
        F.when(two, decimal_text(parts.getItem(0))).alias("_lon_text"),
        F.when(two, decimal_text(parts.getItem(1))).alias("_lat_text"),
    )
    located = texts.select(
        "request_id",
        "areas",
        _finite_or_null(F.col("_lon_text")).alias("r_lon"),
        _finite_or_null(F.col("_lat_text")).alias("r_lat"),
    )
    return with_geohash(located, "r_lon", "r_lat", "r_cell")


def refresh_area_cache(log: DataFrame, area_cache: DataFrame, replies: DataFrame) -> DataFrame:
    """The whole new cache: every old entry, null entries replaced where
    resolved, plus one entry per resolved absent cell. Failed replies are never
    cached, so a second run on the output adds nothing.

    Log cells, replies and cache entries meet in one grouping by cell instead
    of a chain of joins. That grouping keeps area lists, which only a sort
    aggregate can hold, so the log is first reduced to its distinct cells by
    a hash aggregate: the sort then sees cells, never log rows, and a popular
    cell is one row per task before either exchange.
    """
    null_areas = F.lit(None).cast("array<string>")
    null_rank = F.lit(None).cast("struct<r_lon:double,r_lat:double,request_id:bigint>")
    # Out-of-box rows share the null cell; the aggregate-valued flag drops it
    # without copying the cell expression into a pushed-down filter.
    distinct_cells = (
        with_box_cell(log.select("long", "lat"), "cell")
        .groupBy("cell")
        .agg(F.max(F.col("cell").isNotNull()).alias("_in_box"))
        .where("_in_box")
    )
    log_cells = distinct_cells.select(
        "cell",
        F.lit(True).alias("in_log"),
        F.lit(False).alias("in_cache"),
        null_areas.alias("cached"),
        null_areas.alias("answer"),
        null_rank.alias("rank"),
    )
    answers = reply_cells(replies).select(
        F.col("r_cell").alias("cell"),
        F.lit(False).alias("in_log"),
        F.lit(False).alias("in_cache"),
        null_areas.alias("cached"),
        F.col("areas").alias("answer"),
        F.struct("r_lon", "r_lat", "request_id").alias("rank"),
    )
    entries = area_cache.select(
        F.col("geohash").alias("cell"),
        F.lit(False).alias("in_log"),
        F.lit(True).alias("in_cache"),
        F.col("areas").alias("cached"),
        null_areas.alias("answer"),
        null_rank.alias("rank"),
    )
    per_cell = (
        log_cells.unionByName(answers)
        .unionByName(entries)
        .groupBy("cell")
        .agg(
            F.max("in_log").alias("in_log"),
            F.max("in_cache").alias("in_cache"),
            F.first("cached", ignorenulls=True).alias("cached"),
            F.min_by("answer", "rank").alias("answer"),
            F.max(F.col("rank").isNotNull()).alias("answered"),
        )
    )
    resolved = F.col("in_log") & F.col("answered")
    return per_cell.where(F.col("in_cache") | resolved).select(
        F.col("cell").alias("geohash"),
        F.coalesce(F.col("cached"), F.when(resolved, F.col("answer"))).alias("areas"),
    )


def area_cache_hit_rate(log: DataFrame, area_cache: DataFrame) -> DataFrame:
    """(geohash, n_rows, answered) per in-box cell of the log.

    ``answered`` says whether the cache holds an area list for the cell; the
    unanswered cells with the most rows are the ones to geocode first. Rows
    are counted per cell before the join, so a hot cell is one row per task
    in the shuffle.
    """
    answered = _answered_cells(area_cache)
    return (
        _in_box_cell_rows(log)
        .join(answered, F.col("geohash") == F.col("_cache_cell"), "left_outer")
        .select("geohash", "n_rows", F.col("_cache_cell").isNotNull().alias("answered"))
    )


def area_coverage(log: DataFrame, area_cache: DataFrame) -> DataFrame:
    """One row: ad log rows and how many of them get no area tag from the cache."""
    looked = join_areas(log.select("long", "lat"), area_cache, "areas")
    tagged = F.coalesce(
        F.exists(F.col("areas"), lambda a: a.isNotNull() & (a != F.lit(""))), F.lit(False)
    )
    return looked.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(~tagged).alias("n_untagged")
    )
