"""User profiles kept up to date while ad log files arrive.

The profile table is a sum of changes. Each micro-batch looks up the stored
profiles of the identifiers that it holds, links them with the batch's own links
in a small graph, and writes only what changed: new identifiers, new tag weights, and,
where profiles became one, their entries taken from the old profile and added to
the new. Every ``COMPACT_EVERY`` batches the sum itself is written, so readers add up few tables.

A batch writes to a folder of its own number and reads only those of earlier
batches, so repeating it after a stop replaces it and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.identifiers import ID_COLUMNS
from adlens.operators.components import connected_components
from adlens.operators.identity import identity_edges
from adlens.operators.joins import split_join
from adlens.operators.profiles import anchor_tag_weights
from adlens.operators.tags import Tagger, standard_taggers
from adlens.plans.common import app_dict, stopwords
from adlens.plans.geo import refreshed_area_cache
from adlens.plans.tagging import TAG_INPUTS
from adlens.schema import AD_LOG_SCHEMA
from adlens.session import scratch_path, table_path
from adlens.sources.published import latest_version, publish, version_folder
from adlens.streaming.source import read_parquet_stream

COMPACT_EVERY = 16

# An identifier of a profile has amount 1, a tag its weight; in changes both may be negative.
_ENTRIES = "profile_id string, entry string, is_id boolean, amount long"


def _summed(entries: DataFrame) -> DataFrame:
    total = entries.groupBy("profile_id", "entry", "is_id").agg(F.sum("amount").alias("amount"))
    return total.where(F.col("amount") != 0)


def _stored(spark: SparkSession, root: str, before: int) -> DataFrame:
    """Entries of all profiles after the batches with numbers below ``before``; they still need adding up."""
    whole = before // COMPACT_EVERY * COMPACT_EVERY
    paths = [f"{version_folder(root, n)}/changes" for n in range(whole, before)]
    if whole:
        paths.append(f"{version_folder(root, whole - 1)}/whole")
    return spark.read.schema(_ENTRIES).parquet(*paths) if paths else spark.createDataFrame([], _ENTRIES)


def add_rows(root: str, number: int, log: DataFrame, taggers: list[Tagger], stop: DataFrame) -> None:
    """Bring the profiles under ``root`` up to date with the rows of batch ``number``."""
    spark, folder = log.sparkSession, version_folder(root, number)

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    weights = kept(anchor_tag_weights(log, taggers, stop), "anchor_weights")
    links = kept(identity_edges(log), "links")
    stored = _stored(spark, root, number)
    # Each anchor links to itself, so the far ends of the links are all identifiers of the batch.
    ids = links.select(F.col("dst").alias("id")).distinct()
    seen = _summed(split_join(stored.where("is_id"), ids, "entry", "id", "left_semi"))
    known = kept(seen.select(F.col("entry").alias("known_id"), F.col("profile_id").alias("old_id")), "known")
    graph = links.unionByName(known.select(F.col("known_id").alias("src"), F.col("old_id").alias("dst")))
    labels = kept(connected_components(graph).select("id", F.col("component").alias("new_id")), "labels")

    old = known.select("old_id").distinct()
    moved = split_join(old, labels, "old_id", "id").where("old_id != new_id").select("old_id", "new_id")
    leaving = _summed(split_join(stored, moved, "profile_id", "old_id", "left_semi"))
    arriving = split_join(leaving, moved, "profile_id", "old_id").select(F.col("new_id").alias("profile_id"), "entry", "is_id", "amount")
    new_ids = split_join(split_join(ids, known, "id", "known_id", "left_anti"), labels.select(F.col("id").alias("of"), "new_id"), "id", "of")
    tags = split_join(weights, labels, "anchor", "id")
    one = F.lit(1).cast("long")
    changes = (
        leaving.withColumn("amount", -F.col("amount"))
        .unionByName(arriving)
        .unionByName(new_ids.select(F.col("new_id").alias("profile_id"), F.col("id").alias("entry"), F.lit(True).alias("is_id"), one.alias("amount")))
        .unionByName(tags.select(F.col("new_id").alias("profile_id"), F.col("tag").alias("entry"), F.lit(False).alias("is_id"), F.col("weight").alias("amount")))
    )
    own = kept(_summed(changes), "changes")
    if (number + 1) % COMPACT_EVERY == 0:
        kept(_summed(stored.unionByName(own)), "whole")
    publish(spark, root, number)


def current_profiles(spark: SparkSession, root: str) -> DataFrame:
    """(profile_id, tag, weight) of all profiles after the last finished batch, identifiers at weight 0."""
    last = latest_version(spark, root)
    entries = _summed(_stored(spark, root, 0 if last is None else last + 1))
    weight = F.when(F.col("is_id"), 0).otherwise(F.col("amount"))
    return entries.groupBy("profile_id", F.col("entry").alias("tag")).agg(F.sum(weight).cast("long").alias("weight"))


def start_profiles(
    spark: SparkSession,
    log_path: str,
    taggers: list[Tagger],
    stop: DataFrame,
    root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start keeping the profiles under ``root`` up to date with the log files that arrive at ``log_path``."""
    rows = read_parquet_stream(spark, log_path, files_per_batch, AD_LOG_SCHEMA).select("sessionid", *ID_COLUMNS, *TAG_INPUTS)
    writer = rows.writeStream.foreachBatch(lambda batch, number: add_rows(root, number, batch, taggers, stop))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")).start()


def stream_user_profiles(spark: SparkSession, data_dir: str, log_path: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream the ad log (or the log files at ``log_path``) into user profiles until caught up; return the profiles."""
    root = scratch_path(spark, "stream_user_profiles")
    taggers = standard_taggers(app_dict(spark, data_dir), refreshed_area_cache(spark, data_dir))
    query = start_profiles(
        spark, log_path or table_path(data_dir, "adlog"), taggers, stopwords(spark, data_dir),
        f"{root}/profiles", f"{root}/checkpoint", files_per_batch,
    )
    query.awaitTermination()
    return current_profiles(spark, f"{root}/profiles")
