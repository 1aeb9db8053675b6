"""Tagging of ad log rows, one family at a time or all seven in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.joins import split_join
from adlens.functions.text import split_tokens
from adlens.operators import tags as T
from adlens.plans.common import ad_log, app_dict, stopwords
from adlens.plans.geo import refreshed_area_cache

# Log columns read by the seven taggers.
TAG_INPUTS = [
    "adspacetype", "adspacetypename", "appid", "appname", "keywords",
    "adplatformproviderid", "client", "networkmannername", "ispname",
    "provincename", "cityname", "long", "lat",
]


def _log(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return ad_log(spark, data_dir).select("sessionid", *cols)


def _tag(log: DataFrame, tagger: T.Tagger, stop: DataFrame | None = None) -> DataFrame:
    return T.apply_taggers(log, [tagger], stopwords=stop)


def keyword_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty '|'-separated keyword token that is not exactly a stop word."""
    tokens = _log(spark, data_dir, "keywords").select(
        "sessionid", F.explode(split_tokens(F.col("keywords"), "|")).alias("token")
    )
    return split_join(tokens, stopwords(spark, data_dir), "token", "word", "left_anti")


def tag_ad_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad slot type code ('LC' + two-digit type) and slot name ('LN' + name) tags."""
    return _tag(_log(spark, data_dir, "adspacetype", "adspacetypename"), T.ad_slot_tagger())


def tag_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """'APP' + resolved app name tags; placeholder names are resolved through the dictionary."""
    return _tag(_log(spark, data_dir, "appid", "appname"), T.app_tagger(app_dict(spark, data_dir)))


def tag_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """'CN' + ad platform provider id, one tag on every row."""
    return _tag(_log(spark, data_dir, "adplatformproviderid"), T.channel_tagger())


def tag_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three device codes per row: operating system, network and carrier."""
    return _tag(_log(spark, data_dir, "client", "networkmannername", "ispname"), T.device_tagger())


def tag_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """'K' + each keyword of 3 to 8 code points that is not a stop word."""
    return _tag(_log(spark, data_dir, "keywords"), T.keyword_tagger(), stopwords(spark, data_dir))


def tag_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """'ZP' + province and 'ZC' + city tags for non-blank values."""
    return _tag(_log(spark, data_dir, "provincename", "cityname"), T.location_tagger())


def tag_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area tags of in-box rows, from the cache refreshed first."""
    cache = refreshed_area_cache(spark, data_dir)
    return _tag(_log(spark, data_dir, "long", "lat"), T.area_tagger(cache))


def standard_taggers(spark: SparkSession, data_dir: str) -> list[T.Tagger]:
    """The seven families with their side inputs (the area cache refreshed first)."""
    return T.standard_taggers(app_dict(spark, data_dir), refreshed_area_cache(spark, data_dir))


def tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven tag families of every row in one bag."""
    return T.apply_taggers(
        _log(spark, data_dir, *TAG_INPUTS),
        standard_taggers(spark, data_dir),
        stopwords=stopwords(spark, data_dir),
    )


def apply_taggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's choice of taggers; here the families that need no side input
    (ad slot, channel, device and location)."""
    taggers = [T.ad_slot_tagger(), T.channel_tagger(), T.device_tagger(), T.location_tagger()]
    return T.apply_taggers(_log(spark, data_dir, *TAG_INPUTS), taggers)


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each tag over all rows (combined map-side before the shuffle)."""
    return tag_rows(spark, data_dir).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
