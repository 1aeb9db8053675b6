"""Geohash cells computed with integer arithmetic inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash base-32 alphabet (digits and lower-case letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

_BITS = 20  # bits per axis for an 8-character (40-bit) cell
_SCALE = float(1 << _BITS)
_TOP = (1 << _BITS) - 1


def _axis(v: Column, lo: float, span: float) -> Column:
    cell = F.floor((v - F.lit(lo)) / F.lit(span) * F.lit(_SCALE)).cast("long")
    return F.least(cell, F.lit(_TOP).cast("long"))


def _char_index_sql(x: str, y: str, j: int) -> str:
    """SQL for the alphabet index of character ``j``: bits 39-5j .. 35-5j of the
    interleaved code, where odd positions hold longitude bits and even positions
    latitude bits."""
    bits = []
    for t in range(5):
        p = 39 - 5 * j - t
        src, k = (x, (p - 1) // 2) if p % 2 else (y, p // 2)
        bits.append(f"(((`{src}` >> {k}) & 1) << {4 - t})")
    return " | ".join(bits)


def _cell_sql(x: str, y: str) -> str:
    chars = [
        f"substring('{GEOHASH_ALPHABET}', CAST(({_char_index_sql(x, y, j)}) + 1 AS INT), 1)"
        for j in range(8)
    ]
    return "concat(" + ", ".join(chars) + ")"


def with_geohash(
    df: DataFrame, lon: str, lat: str, out: str = "geohash", where: Column | None = None
) -> DataFrame:
    """Add the 8-character geohash of columns ``lon``/``lat`` (degrees) as ``out``.

    Each axis is cut into 2^20 cells (the top edge joins the last cell), the
    bits are interleaved longitude first and every 5 bits become one alphabet
    character. Points off the globe, and rows failing ``where`` if given, get
    null. The cell numbers are computed in one projection and the characters
    in the next, so every expression stays small enough for whole-stage code
    generation.
    """
    x, y = f"_{out}_x", f"_{out}_y"
    lon_c, lat_c = F.col(lon), F.col(lat)
    keep = df.columns
    staged = df.select(
        *keep, _axis(lon_c, -180.0, 360.0).alias(x), _axis(lat_c, -90.0, 180.0).alias(y)
    )
    inside = lon_c.between(-180.0, 180.0) & lat_c.between(-90.0, 90.0)
    if where is not None:
        inside = inside & where
    # One SQL expression string: the JVM parses it, instead of hundreds of
    # column-building calls from Python.
    return staged.select(*keep, F.when(inside, F.expr(_cell_sql(x, y))).alias(out))
