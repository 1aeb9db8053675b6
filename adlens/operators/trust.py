"""Users linked in spite of junk identifiers.

Many devices report the same made-up values, such as an imei of zeros, which would join
their owners into one user. An identifier is junk if, for some other kind of
identifier, it occurs with several values and none of them dominates: a real device
has one value of each kind, even if it now and then reports junk for another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.identifiers import all_ids
from adlens.operators.components import connected_components
from adlens.operators.joins import split_join


def _kind(c):
    return F.substring_index(c, ": ", 1)


def junk_identifiers(log: DataFrame, least: int = 3) -> DataFrame:
    """(id): identifiers that for some other kind occur with ``least`` or more
    values, none of them in more than half of the sessions that hold both.

    Most identifiers occur with few values and are ruled out by counting distinct pairs. Only
    the others' sessions are counted, spread over tasks by session.
    """
    rows = log.select("sessionid", all_ids().alias("ids")).distinct()
    pairs = lambda df, *keep: df.select(*keep, "ids", F.explode("ids").alias("id")).select(*keep, "id", F.explode("ids").alias("other"))
    other_kind = _kind(F.col("other")) != _kind(F.col("id"))
    together = pairs(rows.select("ids").distinct()).where(other_kind).distinct()
    several = together.groupBy("id", _kind(F.col("other")).alias("kind")).agg(F.count(F.lit(1)).alias("n_values")).where(F.col("n_values") >= least)
    suspects = several.select(F.col("id").alias("suspect")).distinct()

    # Rows without a suspect are dropped before they are spread out over their pairs.
    held = split_join(rows.select("*", F.explode("ids").alias("id")), suspects, "id", "suspect", "left_semi")
    seen = held.select("sessionid", "id", F.explode("ids").alias("other")).where(other_kind).distinct()
    kinds = seen.select("id", _kind(F.col("other")).alias("kind"), "sessionid").distinct()
    sessions = kinds.groupBy(F.col("id").alias("of"), F.col("kind").alias("of_kind")).agg(F.count(F.lit(1)).alias("sessions"))
    most = (
        seen.groupBy("id", "other").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("id", _kind(F.col("other")).alias("kind"))
        .agg(F.max("n").alias("most"), F.count(F.lit(1)).alias("n_values"))
        .where(F.col("n_values") >= least)
    )
    spread = most.join(sessions, (F.col("id") == F.col("of")) & (F.col("kind") == F.col("of_kind")))
    return spread.where(2 * F.col("most") <= F.col("sessions")).select("id").distinct()


def trusted_identities(log: DataFrame, junk: DataFrame) -> DataFrame:
    """(id, profile_id) for every identifier; ``profile_id`` is null for those in ``junk`` (id), which link nothing.

    ``junk`` is read twice, so it should be a stored table.
    """
    rows = log.select(all_ids().alias("ids")).distinct()
    bad = junk.select(F.col("id").alias("junk_id"))
    # At most one identifier of each kind comes together again.
    trusted = (
        split_join(rows.select("ids", F.explode("ids").alias("id")), bad, "id", "junk_id", "left_anti")
        .groupBy("ids").agg(F.collect_set("id").alias("trusted"))
    )
    links = trusted.select(F.array_min("trusted").alias("src"), F.explode("trusted").alias("dst")).distinct()
    users = connected_components(links).select("id", F.col("component").alias("profile_id"))
    return users.unionByName(junk.select("id", F.lit(None).cast("string").alias("profile_id")))
