"""Audience profiles: tags of identified rows summed per user.

Tags are first summed per (anchor, tag), which collapses repeated rows and
hot anchors map-side; only those partial sums are joined to the identity
components and summed again per (profile_id, tag). Tags never enter the
component loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.identifiers import anchor_id
from adlens.functions.once import evaluate_once
from adlens.operators.identity import identified_rows
from adlens.operators.joins import split_join
from adlens.operators.tags import Tagger, apply_taggers


def rows_with_profile(log: DataFrame, components: DataFrame) -> DataFrame:
    """(sessionid, anchor, profile_id) for every identified row."""
    rows = identified_rows(log, "sessionid").select("sessionid", "anchor")
    comp = components.select(F.col("id").alias("_cid"), "profile_id")
    return split_join(rows, comp, "anchor", "_cid").select(
        "sessionid", "anchor", "profile_id"
    )


def anchor_tag_weights(
    log: DataFrame, taggers: list[Tagger], stopwords: DataFrame
) -> DataFrame:
    """(anchor, tag, weight): tag occurrences summed per anchor over identified rows."""
    rows = evaluate_once(log, log.columns, anchor=anchor_id()).where(F.col("anchor").isNotNull())
    tags = apply_taggers(rows, taggers, keys=["anchor"], stopwords=stopwords)
    return tags.groupBy("anchor", "tag").agg(F.sum("weight").cast("long").alias("weight"))


def _to_profiles(per_anchor: DataFrame, components: DataFrame, cols: list[str]) -> DataFrame:
    comp = components.select(F.col("id").alias("_cid"), "profile_id")
    return split_join(per_anchor, comp, "anchor", "_cid").select("profile_id", *cols)


def profile_tags(anchor_weights: DataFrame, components: DataFrame) -> DataFrame:
    """(profile_id, tag, weight) of each anchor; a profile with several anchors can have a tag more than once."""
    return _to_profiles(anchor_weights, components, ["tag", "weight"])


def merge_tags(anchor_weights: DataFrame, components: DataFrame) -> DataFrame:
    """(profile_id, tag, weight): weights summed per profile, always merged."""
    return profile_tags(anchor_weights, components).groupBy("profile_id", "tag").agg(F.sum("weight").cast("long").alias("weight"))


def user_profiles(tags: DataFrame, components: DataFrame) -> DataFrame:
    """The profiles' tags plus every identifier of the profile at weight 0 (weights add on a clash).

    ``tags`` (profile_id, tag, weight) need not be merged: one sum covers tags and identifiers.
    """
    ids = components.select("profile_id", F.col("id").alias("tag"), F.lit(0).cast("long").alias("weight"))
    return (
        tags.unionByName(ids)
        .groupBy("profile_id", "tag")
        .agg(F.sum("weight").cast("long").alias("weight"))
    )


def profile_cells(profiles: DataFrame, snapshot: str) -> DataFrame:
    """One storage cell per profile: entries sorted by tag, joined as tag,weight,...

    A profile's cell is one value by definition, so its entries meet in one task.
    """
    entries = profiles.groupBy("profile_id").agg(
        F.array_sort(F.collect_list(F.struct("tag", "weight"))).alias("entries")
    )
    value = F.array_join(
        F.transform(
            "entries", lambda e: F.concat(e.getField("tag"), F.lit(","), e.getField("weight").cast("string"))
        ),
        ",",
    )
    return entries.select(
        F.col("profile_id").alias("row_key"),
        F.lit("tags").alias("family"),
        F.lit(snapshot).alias("qualifier"),
        value.alias("value"),
    )


def profile_summary(
    log: DataFrame, components: DataFrame, merged: DataFrame
) -> DataFrame:
    """Per profile: identifiers, attached log rows, distinct tags and total tag weight."""
    n_ids = components.groupBy("profile_id").agg(F.count(F.lit(1)).alias("n_ids"))
    per_anchor = (
        identified_rows(log).groupBy("anchor").agg(F.count(F.lit(1)).alias("rows"))
    )
    n_rows = (
        _to_profiles(per_anchor, components, ["rows"])
        .groupBy("profile_id")
        .agg(F.sum("rows").alias("n_rows"))
    )
    tag_stats = merged.groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("n_tags"), F.sum("weight").alias("total_weight")
    )
    return (
        n_ids.join(n_rows, "profile_id", "left")
        .join(tag_stats, "profile_id", "left")
        .select(
            "profile_id",
            F.col("n_ids").cast("long").alias("n_ids"),
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce(F.col("n_tags"), F.lit(0)).cast("long").alias("n_tags"),
            F.coalesce(F.col("total_weight"), F.lit(0)).cast("long").alias("total_weight"),
        )
    )


def profile_size_distribution(components: DataFrame) -> DataFrame:
    """How many profiles join each number of identifiers."""
    sizes = components.groupBy("profile_id").agg(F.count(F.lit(1)).alias("n_ids"))
    return sizes.groupBy("n_ids").agg(F.count(F.lit(1)).alias("n_profiles"))
