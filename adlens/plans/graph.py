"""Connected components of the people graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.components import connected_components as _cc
from adlens.session import read_table


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, component) for every node and link endpoint; component is the smallest id."""
    nodes = read_table(spark, data_dir, "graph_nodes").select("id")
    links = read_table(spark, data_dir, "graph_links").select("src", "dst")
    return _cc(links, nodes)


def component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component holding node rows: their number and the rows sorted by id.

    A component's member list is one value, so its rows meet in one task.
    """
    nodes = read_table(spark, data_dir, "graph_nodes").select("id", "name", "age")
    labels = connected_components(spark, data_dir)
    members = nodes.join(labels, "id")
    return members.groupBy("component").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.array_sort(F.collect_list(F.struct("id", "name", "age"))).alias("members"),
    )


def component_member_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per node: (component, id, name, age), the long form of
    ``component_members``.

    No component is gathered into one value, so a giant component (a hub or
    a shared junk identifier) stays spread over the tasks of the join; group
    or sort by ``component`` downstream as needed.
    """
    nodes = read_table(spark, data_dir, "graph_nodes").select("id", "name", "age")
    labels = connected_components(spark, data_dir)
    return nodes.join(labels, "id").select("component", "id", "name", "age")
