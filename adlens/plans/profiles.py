"""Audience profiles: identity components joined with the tags of their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.functions.identifiers import ID_COLUMNS
from adlens.operators import identity as I
from adlens.operators import audience as A
from adlens.operators import profiles as PR
from adlens.operators import tags as T
from adlens.plans.common import ad_log, app_dict, stopwords, write_version
from adlens.plans.tagging import TAG_INPUTS, standard_taggers
from adlens.sources.sinks import write_partitions


class ProfileInputs:
    """Identity components and per-anchor tag sums computed once for one job."""

    def __init__(self, spark: SparkSession, data_dir: str, area_cache: DataFrame | None = None):
        """Tags areas from ``area_cache`` as it is, or from that of ``data_dir`` refreshed first."""
        self.log = ad_log(spark, data_dir).select("sessionid", *ID_COLUMNS, *TAG_INPUTS)
        self.components = write_version(I.identity_components(self.log), "identity_components")
        taggers = (
            standard_taggers(spark, data_dir) if area_cache is None else T.standard_taggers(app_dict(spark, data_dir), area_cache)
        )
        self.anchor_weights = PR.anchor_tag_weights(self.log, taggers, stopwords(spark, data_dir))

    def merged(self) -> DataFrame:
        return PR.merge_tags(self.anchor_weights, self.components)

    def profiles(self) -> DataFrame:
        return PR.user_profiles(PR.profile_tags(self.anchor_weights, self.components), self.components)


def merge_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """(profile_id, tag, weight) summed over each profile's rows."""
    return ProfileInputs(spark, data_dir).merged()


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted profiles: tag counts plus the profile's identifiers at weight 0."""
    return ProfileInputs(spark, data_dir).profiles()


def profile_cells(spark: SparkSession, data_dir: str, snapshot: str = "snapshot") -> DataFrame:
    """One storage cell per profile for ``snapshot``."""
    return PR.profile_cells(ProfileInputs(spark, data_dir).profiles(), snapshot)


def write_profile_cells(cells: DataFrame, root: str) -> None:
    """Write cells partitioned by qualifier, replacing only the snapshots present in ``cells``."""
    write_partitions(cells, root, "qualifier")


def read_profile_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells written by ``write_profile_cells``; the snapshot stays text (no date inference)."""
    return spark.read.schema(
        "row_key string, family string, value string, qualifier string"
    ).parquet(root)


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers, rows, distinct tags and total tag weight of each profile."""
    inputs = ProfileInputs(spark, data_dir)
    return PR.profile_summary(inputs.log, inputs.components, inputs.merged())


def lookalike_audience(spark: SparkSession, data_dir: str, advertiser: int = 10001) -> DataFrame:
    """Profiles that never clicked the advertiser's ads, scored by how much their tags resemble those who did."""
    inputs = ProfileInputs(spark, data_dir)
    merged = write_version(inputs.merged(), "merged-tags")
    return A.lookalikes(merged, A.clickers(ad_log(spark, data_dir), inputs.components, advertiser))
