"""What user profiles tell about campaigns, and how profiles change as the log grows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.identifiers import all_ids
from adlens.operators.identity import identity_components
from adlens.operators.joins import split_join


def campaign_reach(log: DataFrame, members: DataFrame) -> DataFrame:
    """Per ad order: impressions, clicks, distinct users reached, views per user and users who clicked.

    ``members`` maps each identifier (id) to its user (profile_id). Rows without
    an identifier count as impressions and clicks, but for no user. Order 0 means
    no order. Rows are counted per order and identifier before users are looked up.
    """
    shown = F.col("requestmode") == 2
    counted = (F.col("adorderid") != 0) & (F.col("iseffective") == 1) & F.col("requestmode").isin(2, 3)
    per_anchor = (
        log.where(counted)
        .select("adorderid", shown.alias("shown"), F.get(all_ids(), F.lit(0)).alias("anchor"))
        .groupBy("adorderid", "anchor")
        .agg(F.count_if("shown").alias("shows"), F.count_if(~F.col("shown")).alias("clicks"))
    )
    per_user = (
        split_join(per_anchor, members, "anchor", "id", "left")
        .groupBy("adorderid", "profile_id")
        .agg(F.sum("shows").alias("shows"), F.sum("clicks").alias("clicks"))
    )
    known = F.col("profile_id").isNotNull()
    totals = per_user.groupBy("adorderid").agg(
        F.sum("shows").alias("show_num"),
        F.sum("clicks").alias("click_num"),
        F.sum(F.when(known, F.col("shows")).otherwise(0)).alias("known_shows"),
        F.count_if(known & (F.col("shows") > 0)).alias("reach"),
        F.count_if(known & (F.col("clicks") > 0)).alias("clickers"),
    )
    frequency = F.col("known_shows") / F.nullif("reach", F.lit(0))
    return totals.select("adorderid", "show_num", "click_num", "known_shows", "reach", frequency.alias("frequency"), "clickers")


def stale_profiles(log: DataFrame, since: str) -> DataFrame:
    """(old_id, profile_id, n_ids): profiles of the rows before ``since`` whose id is gone today.

    Later rows only add links, so each earlier profile lies in one present
    profile, the one that its id belongs to now. ``n_ids`` is its earlier size.
    """
    stored = identity_components(log.where(F.col("requestdate") < since))
    sizes = stored.groupBy(F.col("profile_id").alias("old_id")).agg(F.count(F.lit(1)).alias("n_ids"))
    moved = split_join(sizes, identity_components(log), "old_id", "id").where(F.col("profile_id") != F.col("old_id"))
    return moved.select("old_id", "profile_id", "n_ids")


def clickers(log: DataFrame, components: DataFrame, advertiser: int) -> DataFrame:
    """The profiles (profile_id) with at least one counted click on the advertiser's ads."""
    clicks = log.where((F.col("advertisersid") == advertiser) & (F.col("requestmode") == 3) & (F.col("iseffective") == 1))
    anchors = clicks.select(F.get(all_ids(), F.lit(0)).alias("anchor")).distinct()
    return split_join(components, anchors, "id", "anchor", "left_semi").select("profile_id").distinct()


def lookalikes(merged: DataFrame, seed: DataFrame) -> DataFrame:
    """(profile_id, score) of every profile outside ``seed``: the cosine between its tags and those of the seed.

    ``merged`` (profile_id, tag, weight) is read several times, so it should be a
    stored table. A tag counts its weight times the logarithm of all profiles over those that
    have it, so a tag that everyone has counts nothing and is left out early. Seed
    profiles are scaled to the same length before they are added up. A profile without
    a value, like every profile if the seed has none, scores 0.
    """
    profiles = merged.select("profile_id").distinct()
    holders = merged.groupBy(F.col("tag").alias("of")).agg(F.count(F.lit(1)).alias("p"))
    rarity = holders.select("of", F.log(profiles.agg(F.count(F.lit(1))).scalar() / F.col("p")).alias("idf")).where("idf > 0")
    weighed = split_join(merged, rarity, "tag", "of")
    values = weighed.select("profile_id", "tag", (F.col("weight") * F.col("idf")).alias("v"))

    seeds = split_join(values, seed.select(F.col("profile_id").alias("seed_id")), "profile_id", "seed_id")
    lengths = seeds.groupBy("seed_id").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("length"))
    scaled = split_join(seeds.drop("seed_id"), lengths, "profile_id", "seed_id")
    vector = scaled.groupBy(F.col("tag").alias("seed_tag")).agg(F.sum(F.col("v") / F.col("length")).alias("s"))
    seed_length = vector.agg(F.sqrt(F.sum(F.col("s") * F.col("s")))).scalar()

    sums = split_join(values, vector, "tag", "seed_tag", "left").groupBy(F.col("profile_id").alias("scored")).agg(
        F.sum(F.col("v") * F.col("s")).alias("dot"), F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("own_length")
    )
    outside = split_join(profiles, seed.select(F.col("profile_id").alias("seed_id")), "profile_id", "seed_id", "left_anti")
    cosine = F.col("dot") / (F.col("own_length") * seed_length)
    return split_join(outside, sums, "profile_id", "scored", "left").select(
        "profile_id", F.when(cosine > 1, 1.0).otherwise(F.coalesce(cosine, F.lit(0.0))).alias("score")
    )
