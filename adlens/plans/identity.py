"""Device identifiers of the ad log and the identity graph over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.functions.identifiers import ID_COLUMNS
from adlens.operators import attribution
from adlens.operators import audience as A
from adlens.operators import identity as I
from adlens.operators import profiles as PR
from adlens.operators import quality as Q
from adlens.operators import trust as T
from adlens.plans.common import ad_log, write_version


def _ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_log(spark, data_dir).select("sessionid", *ID_COLUMNS)


def filter_identified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows carrying any identifier that is neither null nor '' (white space counts here)."""
    return I.filter_identified(_ids(spark, data_dir))


def primary_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's highest-priority non-blank identifier with its long kind prefix, or null."""
    return I.with_primary_id(_ids(spark, data_dir))


def all_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's non-blank identifiers as 'KIND: value' in priority order; the first is the anchor."""
    return I.with_all_ids(_ids(spark, data_dir))


def identity_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per (identified row, identifier), the row's anchor marked, so a row counts once."""
    return I.identity_vertices(_ids(spark, data_dir))


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct links of the identity graph: a star from each row's anchor to its identifiers."""
    return I.identity_edges(_ids(spark, data_dir))


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct identifier with its profile id, the smallest identifier of its component."""
    return I.identity_components(_ids(spark, data_dir))


def rows_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every identified log row with its anchor and the profile the anchor belongs to."""
    log = _ids(spark, data_dir)
    return PR.rows_with_profile(log, I.identity_components(log))


def profile_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many profiles join each number of identifiers."""
    return PR.profile_size_distribution(identity_components(spark, data_dir))


def identifier_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per identifier kind: rows with a non-blank value and distinct non-blank values."""
    return I.identifier_kind_counts(_ids(spark, data_dir))


def shared_identifiers(spark: SparkSession, data_dir: str, least: int = 3) -> DataFrame:
    """Junk identifiers: those seen with ``least`` or more values of another kind."""
    return Q.shared_identifiers(_ids(spark, data_dir), least)


def campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad order: impressions, clicks, users reached, views per user and users who clicked."""
    return A.campaign_reach(ad_log(spark, data_dir), identity_components(spark, data_dir))


def stale_profiles(spark: SparkSession, data_dir: str, since: str = "2026-05-07 00:00:00") -> DataFrame:
    """Profiles of the rows before ``since`` whose id is gone today, with the profile that takes over."""
    return A.stale_profiles(ad_log(spark, data_dir), since)


def trusted_identities(spark: SparkSession, data_dir: str, least: int = 3) -> DataFrame:
    """Every identifier with its user, linked through identifiers that are no junk; junk has no user."""
    log = _ids(spark, data_dir)
    return T.trusted_identities(log, write_version(T.junk_identifiers(log, least), "junk-identifiers"))


def click_attribution(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Every click with the impression that led to it, if its user saw one in the ``days`` before."""
    users = write_version(trusted_identities(spark, data_dir), "trusted-identities")
    return attribution.attribute_clicks(ad_log(spark, data_dir), users, days)
