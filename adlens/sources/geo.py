"""Reverse-geocoder replies: tolerant parsing of the JSON bodies.

Replies quote every leaf and write ``[]`` for an absent value, lists can mix
objects with other elements, and some bodies are cut off. Bodies are read as
variants, which keep JSON types: a string that looks like a list or an object
stays a string, and an odd element only drops itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.once import evaluate_once

# A whole number other than zero, as text.
_NONZERO_WHOLE = r"\A[+-]?0*[1-9][0-9]*\z"


def _is(value: Column, kind: str) -> Column:
    """Whether a variant is a JSON ``STRING``, ``OBJECT`` or ``ARRAY``; a missing one is not."""
    return F.coalesce(F.schema_of_variant(value).startswith(kind), F.lit(False))


def _at(value: Column, path: str) -> Column:
    return F.try_variant_get(value, path, "variant")


def _elements(value: Column) -> Column:
    """Elements of a JSON list, or [] if it is no list."""
    listed = F.when(_is(value, "ARRAY"), F.try_variant_get(value, "$", "array<variant>"))
    return F.coalesce(listed, F.array().cast("array<variant>"))


def _string(value: Column) -> Column:
    """Text of a JSON string; any other value gives null."""
    return F.when(_is(value, "STRING"), F.try_variant_get(value, "$", "string"))


def _text(value: Column) -> Column:
    """Text of a JSON string, the JSON of any other value, null for null or absent."""
    other = F.when(~_is(value, "VOID"), F.to_json(value))
    return F.coalesce(_string(value), other)


def _objects(values: Column) -> Column:
    return F.filter(values, lambda v: _is(v, "OBJECT"))


def _parsed_bodies(responses: DataFrame) -> DataFrame:
    """``responses`` with ``_body``, the parsed body, without those whose body is not one JSON value.

    The parser stops at the end of the first value and ignores what follows. So a body is
    parsed as the first of two list elements. The second is a hash of the body, which no body can
    hold: only if nothing in the body ended the list early do both come out.
    """
    mark = F.xxhash64("body").cast("string")
    listed = F.concat(F.lit("["), "body", F.lit(',"'), mark, F.lit('"]'))
    conf, name = responses.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(name, None)
    # JSON allows repeated keys. The setting is read here, when the column is made.
    conf.set(name, "true")
    try:
        elements = F.try_variant_get(F.try_parse_json(listed), "$", "array<variant>")
        whole = (F.size(elements) == 2) & (_string(F.get(elements, F.lit(1))) == mark)
        return responses.select(*responses.columns, F.explode(F.when(whole, F.slice(elements, 1, 1))).alias("_body"))
    finally:
        conf.unset(name) if before is None else conf.set(name, before)


def valid_replies(responses: DataFrame) -> DataFrame:
    """Replies whose ``status`` is a non-zero whole number and whose
    ``regeocode`` is an object with at least one field.

    Adds ``regeo``, that object as a variant. Malformed bodies and failed replies
    are skipped, never raised; of a repeated key the last value counts. Each body
    is parsed once: the parsed value comes out of an ``explode``, which the
    optimizer does not inline into the validity filter.
    """
    parsed = _parsed_bodies(responses)
    status, regeo = _at(F.col("_body"), "$.status"), _at(F.col("_body"), "$.regeocode")
    number = _is(status, "STRING") | _is(status, "BIGINT")
    status_ok = number & F.coalesce(F.try_variant_get(status, "$", "string").rlike(_NONZERO_WHOLE), F.lit(False))
    regeo_ok = _is(regeo, "OBJECT") & (F.schema_of_variant(regeo) != "OBJECT<>")
    return parsed.where(_is(F.col("_body"), "OBJECT") & status_ok & regeo_ok).select(*responses.columns, regeo.alias("regeo"))


def _areas() -> Column:
    return _elements(_at(F.col("regeo"), "$.addressComponent.businessAreas"))


def _pois() -> Column:
    return _elements(_at(F.col("regeo"), "$.pois"))


def reply_summary(responses: DataFrame) -> DataFrame:
    """One row per valid reply: its address and its numbers of POI and area objects."""
    return valid_replies(responses).select(
        "request_id",
        "location",
        _string(_at(F.col("regeo"), "$.formatted_address")).alias("formatted_address"),
        F.size(_objects(_pois())).cast("int").alias("n_pois"),
        F.size(_objects(_areas())).cast("int").alias("n_areas"),
    )


def area_names(areas: Column) -> Column:
    """Names of the area objects in a list, in order; non-objects and names that are no strings skipped."""
    names = F.transform(_objects(areas), lambda o: _string(_at(o, "$.name")))
    return F.filter(names, lambda n: n.isNotNull())


def business_areas(responses: DataFrame) -> DataFrame:
    """Business-area names of each valid reply, in list order, repeats kept."""
    return valid_replies(responses).select(
        "request_id", "location", area_names(_areas()).alias("areas")
    )


def flatten_pois(responses: DataFrame) -> DataFrame:
    """One row per POI object of each valid reply, with its 0-based list position.

    A field holding text gives the text, ``[]`` gives '[]', absent gives null.
    """
    exploded = valid_replies(responses).select(
        "request_id", F.posexplode(_pois()).alias("position", "poi")
    ).where(_is(F.col("poi"), "OBJECT"))
    return evaluate_once(
        exploded,
        ["request_id"],
        position=F.col("position").cast("int"),
        name=_text(_at(F.col("poi"), "$.name")),
        businessarea=_text(_at(F.col("poi"), "$.businessarea")),
        type=_text(_at(F.col("poi"), "$.type")),
    )
