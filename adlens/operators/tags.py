"""Row taggers and their combination into a bag of weighted tags.

A tagger is a column of ``array<struct<tag, weight, stop_key>>`` over a
prepared log row, plus an optional step that prepares the row (a dimension
join). ``stop_key`` is set on tags that must be dropped when it is exactly a
stop word (the keyword family) and null elsewhere. ``apply_taggers``
concatenates the arrays of all taggers, explodes them once and removes stop
words with one anti join, so a row is read and exploded a single time however
many families are tagged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.joins import split_join
from adlens.functions.text import non_blank, split_tokens
from adlens.operators.apps import with_resolved_app_name

TAG_TYPE = "array<struct<tag:string,weight:int,stop_key:string>>"

# Device codes: operating system by client, network by name, carrier by name.
OS_CODES = {1: "D00010001", 2: "D00010002", 3: "D00010003"}
OS_OTHER = "D00010004"
NETWORK_CODES = {"Wifi": "D00020001", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}
NETWORK_OTHER = "D00020005"
CARRIER_CODES = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}
CARRIER_OTHER = "D00030004"

# Keyword tokens are kept when their length in code points lies in this range.
KEYWORD_MIN_LEN, KEYWORD_MAX_LEN = 3, 8


def tag(text: Column, stop_key: Column | None = None) -> Column:
    """One weight-1 tag."""
    key = stop_key if stop_key is not None else F.lit(None).cast("string")
    return F.struct(
        text.alias("tag"), F.lit(1).alias("weight"), key.alias("stop_key")
    )


def tags_when(*pairs: tuple[Column, Column]) -> Column:
    """An array holding ``tag(text)`` for every (condition, text) that holds."""
    return F.array_compact(F.array(*[F.when(cond, tag(text)) for cond, text in pairs]))


def _code(c: Column, codes: dict, other: str) -> Column:
    out = None
    for value, code in codes.items():
        out = (F.when if out is None else out.when)(c == F.lit(value), F.lit(code))
    return out.otherwise(F.lit(other))


@dataclass(frozen=True)
class Tagger:
    """A tag family: ``tags()`` builds its array column over a prepared row;
    ``prepare`` adds the columns it needs (it may join a dimension)."""

    name: str
    tags: Callable[[], Column]
    prepare: Callable[[DataFrame], DataFrame] | None = None
    uses_stop_words: bool = False


def ad_slot_tagger() -> Tagger:
    """'LC' + slot type zero-padded to two digits when positive; 'LN' + slot name when non-blank."""
    t = F.col("adspacetype")
    name = F.col("adspacetypename")
    return Tagger(
        "ad_slot",
        lambda: tags_when(
            (F.coalesce(t > 0, F.lit(False)), F.concat(F.lit("LC"), F.format_string("%02d", t))),
            (non_blank(name), F.concat(F.lit("LN"), name)),
        ),
    )


def app_tagger(app_dict: DataFrame) -> Tagger:
    """'APP' + the resolved app name when non-blank."""
    name = F.col("_tag_app_name")
    return Tagger(
        "app",
        lambda: tags_when((non_blank(name), F.concat(F.lit("APP"), name))),
        prepare=lambda df: with_resolved_app_name(df, app_dict, "_tag_app_name"),
    )


def channel_tagger() -> Tagger:
    """'CN' + ad platform provider id (null as 0), on every row."""
    pid = F.coalesce(F.col("adplatformproviderid"), F.lit(0)).cast("string")
    return Tagger("channel", lambda: F.array(tag(F.concat(F.lit("CN"), pid))))


def device_tagger() -> Tagger:
    """Exactly three codes: operating system, network and carrier."""
    return Tagger(
        "device",
        lambda: F.array(
            tag(_code(F.col("client"), OS_CODES, OS_OTHER)),
            tag(_code(F.col("networkmannername"), NETWORK_CODES, NETWORK_OTHER)),
            tag(_code(F.col("ispname"), CARRIER_CODES, CARRIER_OTHER)),
        ),
    )


def keyword_tagger() -> Tagger:
    """'K' + each '|'-separated keyword of 3 to 8 code points; stop words are dropped later."""

    def build() -> Column:
        tokens = split_tokens(F.col("keywords"), "|")
        kept = F.filter(
            tokens,
            lambda t: (F.char_length(t) >= KEYWORD_MIN_LEN) & (F.char_length(t) <= KEYWORD_MAX_LEN),
        )
        return F.coalesce(
            F.transform(kept, lambda t: tag(F.concat(F.lit("K"), t), t)),
            F.array().cast(TAG_TYPE),
        )

    return Tagger("keywords", build, uses_stop_words=True)


def location_tagger() -> Tagger:
    """'ZP' + province and 'ZC' + city, each when non-blank."""
    p, c = F.col("provincename"), F.col("cityname")
    return Tagger(
        "location",
        lambda: tags_when(
            (non_blank(p), F.concat(F.lit("ZP"), p)), (non_blank(c), F.concat(F.lit("ZC"), c))
        ),
    )


def area_tagger(area_cache: DataFrame) -> Tagger:
    """One unprefixed tag per business-area name of the row's cell, for points
    inside the service box; null or '' names give none."""
    from adlens.operators.areas import join_areas

    areas = F.col("_tag_areas")
    return Tagger(
        "areas",
        lambda: F.coalesce(
            F.transform(
                F.filter(areas, lambda a: a.isNotNull() & (a != F.lit(""))), lambda a: tag(a)
            ),
            F.array().cast(TAG_TYPE),
        ),
        prepare=lambda df: join_areas(df, area_cache, "_tag_areas"),
    )


def standard_taggers(app_dict: DataFrame, area_cache: DataFrame) -> list[Tagger]:
    """All seven families in profile order: ad slot, app, keywords, channel,
    device, location and business areas."""
    return [
        ad_slot_tagger(),
        app_tagger(app_dict),
        keyword_tagger(),
        channel_tagger(),
        device_tagger(),
        location_tagger(),
        area_tagger(area_cache),
    ]


def apply_taggers(
    log: DataFrame,
    taggers: Sequence[Tagger],
    keys: Sequence[str] = ("sessionid",),
    stopwords: DataFrame | None = None,
) -> DataFrame:
    """One row per tag occurrence: ``keys`` + (tag, weight).

    Each row's arrays are concatenated and exploded once. When a tagger uses
    stop words, tags whose ``stop_key`` is exactly a word of ``stopwords``
    (column ``word``) are removed with an anti join.
    """
    prepared = log
    for t in taggers:
        if t.prepare is not None:
            prepared = t.prepare(prepared)
    bag = F.concat(*[t.tags().cast(TAG_TYPE) for t in taggers])
    exploded = prepared.select(*keys, F.inline(bag))
    if any(t.uses_stop_words for t in taggers):
        if stopwords is None:
            raise ValueError("a tagger needs stop words but none were given")
        exploded = _drop_stop_words(exploded, stopwords)
    return exploded.select(*keys, "tag", "weight")


def _drop_stop_words(tags: DataFrame, stopwords: DataFrame) -> DataFrame:
    words = stopwords.select(F.col("word").alias("_stop_word"))
    return split_join(tags, words, "stop_key", "_stop_word", "left_anti")
