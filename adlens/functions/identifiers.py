"""The 15 device-identifier columns and how rows are keyed by them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import non_blank

# Identifier columns in priority order, each with the kind prefix used in the
# identity graph and the longer prefix used for a row's single primary id.
ID_KINDS: list[tuple[str, str, str]] = [
    ("imei", "IM", "IM"),
    ("mac", "MC", "MAC"),
    ("openudid", "OD", "OP"),
    ("androidid", "AD", "Android"),
    ("idfa", "ID", "IDFA"),
    ("imeimd5", "IMM", "IM5"),
    ("macmd5", "MCM", "MAC5"),
    ("openudidmd5", "ODM", "OP5"),
    ("androididmd5", "ADM", "Android5"),
    ("idfamd5", "IDM", "IDFA5"),
    ("imeisha1", "IMS", "IMsha1"),
    ("macsha1", "MCS", "MACsha1"),
    ("openudidsha1", "ODS", "OPsha1"),
    ("androididsha1", "ADS", "Androidsha1"),
    ("idfasha1", "IDS", "IDFAsha1"),
]

ID_COLUMNS = [c for c, _, _ in ID_KINDS]


def _labelled(column: str, prefix: str) -> Column:
    c = F.col(column)
    return F.when(non_blank(c), F.concat(F.lit(prefix + ": "), c))


def all_ids() -> Column:
    """Every non-blank identifier as 'KIND: value', in priority order ([] if none).

    The first element is the row's anchor in the identity graph.
    """
    return F.array_compact(F.array(*[_labelled(c, p) for c, p, _ in ID_KINDS]))


def anchor_id() -> Column:
    """The first element of ``all_ids()``, or null; identifiers after it are not looked at."""
    return F.coalesce(*[_labelled(c, p) for c, p, _ in ID_KINDS])


def primary_id() -> Column:
    """The highest-priority non-blank identifier with its long prefix, or null."""
    return F.coalesce(*[_labelled(c, p) for c, _, p in ID_KINDS])


def has_any_id() -> Column:
    """True when some identifier column is neither null nor '' (white space counts)."""
    present = [F.coalesce(F.col(c) != F.lit(""), F.lit(False)) for c in ID_COLUMNS]
    out = present[0]
    for p in present[1:]:
        out = out | p
    return out
