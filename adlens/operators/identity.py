"""The identity graph: device identifiers of log rows linked into users.

Each identified row contributes a star from its anchor (its first identifier
in priority order) to every identifier it carries. Components of that graph
are users; a user's ``profile_id`` is its smallest identifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.identifiers import ID_COLUMNS, ID_KINDS, all_ids, has_any_id, primary_id
from adlens.functions.text import non_blank
from adlens.operators.components import connected_components


def filter_identified(log: DataFrame) -> DataFrame:
    """Rows where some identifier column is neither null nor '' (white space counts)."""
    return log.select("sessionid", *ID_COLUMNS).where(has_any_id())


def with_primary_id(log: DataFrame) -> DataFrame:
    """(sessionid, primary_id) for every row."""
    return log.select("sessionid", primary_id().alias("primary_id"))


def with_all_ids(log: DataFrame) -> DataFrame:
    """(sessionid, ids) for every row."""
    return log.select("sessionid", all_ids().alias("ids"))


def identified_rows(log: DataFrame, *keep: str) -> DataFrame:
    """Rows with at least one non-blank identifier, with ``ids`` and ``anchor``.

    The anchor is the first element of ``ids``, taken by an outer explode and
    tested for null above it. A filter on ``ids`` itself (or one the optimizer
    infers from a plain explode) would be pushed below the projection and
    evaluate every identifier test a second time.
    """
    rows = log.select(*keep, all_ids().alias("ids"))
    anchored = rows.select(*keep, "ids", F.explode_outer(F.slice("ids", 1, 1)).alias("anchor"))
    return anchored.where(F.col("anchor").isNotNull())


def identity_vertices(log: DataFrame) -> DataFrame:
    """One record per (identified row, identifier), the anchor marked."""
    rows = identified_rows(log, "sessionid")
    return rows.select("sessionid", F.posexplode_outer("ids").alias("position", "id")).select(
        "sessionid",
        "id",
        F.col("position").cast("int").alias("position"),
        (F.col("position") == 0).alias("is_anchor"),
    )


def identity_edges(log: DataFrame) -> DataFrame:
    """Distinct star links (anchor, identifier), the anchor's self link included."""
    rows = identified_rows(log)
    return rows.select(F.col("anchor").alias("src"), F.explode_outer("ids").alias("dst")).distinct()


def identity_components(log: DataFrame) -> DataFrame:
    """(id, profile_id) for every distinct identifier."""
    cc = connected_components(identity_edges(log))
    return cc.select("id", F.col("component").alias("profile_id"))


def identifier_kind_counts(log: DataFrame) -> DataFrame:
    """Per identifier kind: rows with a non-blank value and distinct non-blank values.

    Values are exploded to (kind, value) and counted per pair first, so a
    shared junk value is combined map-side before any shuffle.
    """
    pairs = F.array_compact(
        F.array(
            *[
                F.when(non_blank(F.col(c)), F.struct(F.lit(k).alias("kind"), F.col(c).alias("value")))
                for c, k, _ in ID_KINDS
            ]
        )
    )
    per_value = (
        log.select(F.inline(pairs)).groupBy("kind", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    per_kind = per_value.groupBy("kind").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    kinds = log.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(k) for _, k, _ in ID_KINDS])).alias("kind")
    )
    return kinds.join(per_kind, "kind", "left").select(
        "kind",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
    )
