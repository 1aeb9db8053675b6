"""Connected components of an undirected graph as a loop of DataFrame jobs.

Alternates the large-star and small-star rounds of Kiveris et al.
("Connected Components in MapReduce and Beyond", SoCC 2014). Edges are kept
as (hi, lo) pairs with hi > lo. Every round only groups edges by a node with
``min`` and joins that back, so a node with millions of neighbours (a shared
junk identifier, a hub) is reduced by partial aggregation and split by the
adaptive skew join instead of being gathered into one task. Each round is
checkpointed to the shared checkpoint folder, which cuts lineage and lets a
lost executor recompute only the current round.

The loop ends when the edges form stars around their smallest node; every
vertex is then labelled with the smallest id of its component. Works for any
orderable id type (long ids compare as signed 64-bit, strings in code-point
order).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from adlens.operators.joins import split_join
from adlens.session import checkpoint_dir

DEFAULT_MAX_ROUNDS = 200


class ComponentsDidNotConverge(RuntimeError):
    """Raised instead of returning partial labels."""


def _normalize(edges: DataFrame, src: str, dst: str) -> DataFrame:
    s, d = F.col(src), F.col(dst)
    pairs = edges.where(s.isNotNull() & d.isNotNull() & (s != d)).select(
        F.greatest(s, d).alias("hi"), F.least(s, d).alias("lo"), F.lit(True).alias("changed")
    )
    return _dedupe(pairs)


def _dedupe(e: DataFrame) -> DataFrame:
    # Keyed by the whole pair, so a hub's many links spread over all tasks and
    # repeats collapse map-side before the shuffle.
    return e.groupBy("hi", "lo").agg(F.max("changed").alias("changed"))


def _large_star(e: DataFrame) -> DataFrame:
    # Each node u links its larger neighbours v to m(u), the smallest node of
    # u's closed neighbourhood. Edges (v, u) with v > u are exactly those where
    # u is the ``lo`` side, and m(u) is the smallest ``lo`` among u's own edges.
    mins = e.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
    return split_join(e, mins, "lo", "u", "left").select(
        "hi",
        F.coalesce(F.col("m"), F.col("lo")).alias("lo"),
        F.col("m").isNotNull().alias("changed"),
    )


def _small_star(e: DataFrame) -> DataFrame:
    # Each node u links itself and its smaller neighbours to the smallest of
    # them. A leaf link is a change; the centre link keeps any change flag of
    # u's edges, so one flag per round tells whether either step changed anything.
    mins = e.groupBy(F.col("hi").alias("u")).agg(
        F.min("lo").alias("m"), F.max("changed").alias("c")
    )
    leaves = (
        split_join(e, mins, "hi", "u")
        .where(F.col("lo") != F.col("m"))
        .select(F.col("lo").alias("hi"), F.col("m").alias("lo"), F.lit(True).alias("changed"))
    )
    centres = mins.select(F.col("u").alias("hi"), F.col("m").alias("lo"), F.col("c").alias("changed"))
    return _dedupe(leaves.unionByName(centres))


def _round(e: DataFrame) -> DataFrame:
    # The large-star links feed three parts of the small-star step, so they are
    # kept for the round; losing them only recomputes from the last checkpoint.
    stars = _large_star(e).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _checkpointed(_small_star(stars))
    finally:
        stars.unpersist()


def _checkpointed(df: DataFrame) -> DataFrame:
    # Writing the checkpoint re-reads the round's shuffle output rather than
    # recomputing it; keeping the result in memory as well measured slower.
    return df.checkpoint(eager=True)


def _changed(e: DataFrame) -> bool:
    return e.where("changed").limit(1).count() > 0


def component_edges(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    max_rounds: int = DEFAULT_MAX_ROUNDS,
) -> DataFrame:
    """Star forest (hi, lo): every non-root vertex with its component's smallest id.

    A round that changes no link (large-star rewires nothing and small-star
    adds no leaf link) leaves a star forest: every link joins a root, which is
    the smallest id of its component, and each other vertex has one link.
    """
    checkpoint_dir(edges.sparkSession)
    e = _checkpointed(_normalize(edges, src, dst))
    for _ in range(max_rounds):
        if not _changed(e):
            return e.select("hi", "lo")
        e = _round(e)
    if not _changed(e):
        return e.select("hi", "lo")
    raise ComponentsDidNotConverge(f"no star forest after {max_rounds} rounds")


def connected_components(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    src: str = "src",
    dst: str = "dst",
    vertex_id: str = "id",
    max_rounds: int = DEFAULT_MAX_ROUNDS,
) -> DataFrame:
    """(id, component) for every vertex: the given ``vertices`` plus every edge endpoint.

    Direction, repeated and self edges do not matter; an isolated vertex labels itself.
    The edges are stored first, so whatever they are derived from is read once.
    """
    checkpoint_dir(edges.sparkSession)
    edges = _checkpointed(edges.select(src, dst))
    ends = edges.select(F.col(src).alias("id")).unionByName(edges.select(F.col(dst).alias("id")))
    if vertices is not None:
        ends = ends.unionByName(vertices.select(F.col(vertex_id).alias("id")))
    all_ids = ends.where(F.col("id").isNotNull()).distinct()
    if not isinstance(all_ids.schema["id"].dataType, StringType):
        stars = component_edges(edges, src, dst, max_rounds)
        labelled = all_ids.join(stars, F.col("id") == F.col("hi"), "left")
        return labelled.select("id", F.coalesce(F.col("lo"), F.col("id")).alias("component"))

    # Rounds over numbers move a fraction of the bytes and aggregate without sorting. The
    # numbers are stored, so all rounds see the same ones.
    numbered = _checkpointed(all_ids.select("id", F.monotonically_increasing_id().alias("number")))
    links = edges.select(F.col(src).alias("from"), F.col(dst).alias("to")).where("from != to")
    for end in ("from", "to"):
        numbers = numbered.select(F.col("id").alias("_id"), F.col("number").alias(f"{end}_number"))
        links = split_join(links, numbers, end, "_id").drop(end, "_id")
    stars = component_edges(links, "from_number", "to_number", max_rounds)
    grouped = split_join(numbered, stars, "number", "hi", "left").select("id", F.coalesce("lo", "number").alias("group"))
    smallest = grouped.groupBy(F.col("group").alias("of")).agg(F.min("id").alias("component"))
    return split_join(grouped, smallest, "group", "of").select("id", "component")
