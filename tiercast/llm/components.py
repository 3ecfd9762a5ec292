"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from tiercast.operators.joins import lookup_join
from tiercast.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node ID in its component.

    Root nodes have no output row of their own. Adjacency lists are never collected, so components can be any size:
    each step is a min aggregation with a map-side combine, followed by a join that adaptive query execution can split.
    """
    directed_edges = input_edges.select(
        greatest(*input_edges.columns).alias("node"),
        least(*input_edges.columns).alias("root"),
    )
    edges = materialize(directed_edges.filter("node != root").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct(), "edges")
    return edges


def _with_min_neighbor(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add a ``lowest`` column with the minimum ID among the ``endpoint_col`` node and its neighbors."""
    min_neighbors = (
        edges.groupBy("node").agg(F.min("root")).toDF(endpoint_col, "lowest")
    )
    return lookup_join(edges, min_neighbors, [endpoint_col]).withColumn(
        "lowest", coalesce("lowest", endpoint_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    return (
        _with_min_neighbor(edges, "root")
        .selectExpr("node", "lowest as root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    return _with_min_neighbor(edges, "node").selectExpr(
        "if(root = lowest, node, root) as node", "lowest as root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) as (id, has_root)")
    return (
        endpoints.groupBy("id")
        .agg(expr("any(has_root) and count(*) > 1").alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
