"""Connected components: cluster rows that are transitively linked by shared values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from forecourt.operators.skew import join_lookup, materialize_if_shuffled
from forecourt.scratch import SizedTable, materialize, write_and_measure


def build_edges(
    df: DataFrame, node_column: str, match_keys: Sequence[str]
) -> DataFrame:
    """Build edges (`high`, `low`) between nodes whose `match_keys` are equal and non-null.

    Each node is linked only to the minimum node in its group, so n nodes produce n - 1 edges.
    """
    df = df.select(col(node_column).alias("high"), *match_keys).dropna()
    groups = (
        df.groupBy(*match_keys)
        .agg(F.min("high").alias("low"), count("*").alias("_nodes"))
        .filter(col("_nodes") > 1)
        .drop("_nodes")
    )
    edges = join_lookup(df, groups, match_keys, "inner").select("high", "low")
    return edges.filter(col("high") != col("low"))


def _contract_edges(edges: SizedTable) -> DataFrame:
    """Replace each edge's endpoints with their parents; a node's parent is its minimum neighbor.

    An edge from a node to its own parent keeps that node and is shortcut to the grandparent.
    """
    parents = edges.frame.groupBy("high").agg(F.min("low"))
    joined = join_lookup(
        edges.frame, edges.reduced_to(parents.toDF("high", "above_high")), ["high"]
    )
    joined = materialize_if_shuffled(joined, edges)
    joined = join_lookup(
        joined, edges.reduced_to(parents.toDF("low", "above_low")), ["low"]
    )
    is_parent_edge = col("low") == col("above_high")
    src = when(is_parent_edge, col("high")).otherwise(col("above_high"))
    dst = coalesce("above_low", "low")
    return (
        joined.filter(src != dst)
        .groupBy(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
        .agg(bool_or(~is_parent_edge | isnotnull("above_low")).alias("moved"))
    )


def _contract_to_stars(edges: DataFrame) -> SizedTable:
    """Contract edges until each points directly to the minimum node of its component.

    This is the connect, shortcut and alter scheme of Liu and Tarjan (2019). Paths shrink by a
    constant factor per iteration, and the number of edges never grows.
    """
    current = write_and_measure(edges)
    while True:
        previous = current
        current = write_and_measure(_contract_edges(current))
        if current.rows == previous.rows and current.frame.filter("moved").isEmpty():
            return current


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root node (`high`) to its root (`low`), the minimum node of its component.

    Most nodes are leaves whose only edge leads to a lower node. They do not affect connectivity,
    so they are excluded from the iterations and then assigned their parent's root.
    """
    edges = materialize(edges.distinct(), "edges")
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    leaves = write_and_measure(
        endpoints.groupBy(col("node").alias("high"))
        .agg(F.min("low").alias("low"), count("*").alias("degree"))
        .filter((col("degree") == 1) & (col("high") != col("low")))
        .drop("degree")
    )
    leaf_nodes = leaves.reduced_to(leaves.frame.drop("low"))
    stars = _contract_to_stars(join_lookup(edges, leaf_nodes, ["high"], "anti"))
    non_leaf_roots = stars.frame.select("high", "low")
    leaf_roots = join_lookup(
        leaves.frame, stars.reduced_to(non_leaf_roots.toDF("low", "root")), ["low"]
    )
    return non_leaf_roots.union(leaf_roots.select("high", coalesce("root", "low")))


def with_clusters(df: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Add `cluster_id` (the minimum node in the row's connected component) and `cluster_size`."""
    roots = materialize(find_component_roots(edges), "roots")
    sizes = write_and_measure(
        roots.groupBy("low").agg((count("*") + 1).alias("cluster_size"))
    )
    members = (
        join_lookup(roots, sizes, ["low"], "inner")
        .union(sizes.frame.select(col("low").alias("high"), "low", "cluster_size"))
        .toDF(node_column, "cluster_id", "cluster_size")
    )
    return join_lookup(df, members, [node_column]).withColumns(
        {
            "cluster_id": coalesce("cluster_id", node_column),
            "cluster_size": coalesce("cluster_size", lit(1)),
        }
    )
