"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from starwright.operators.frames import named_struct, explode_structs
from starwright.operators.joins import lookup_join
from starwright.sources.scratch import materialize


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node in its component.

    Roots have no row of their own. Each iteration redirects edges to smaller nodes without adding
    edges, roughly halving path lengths. Iterations are materialized, so losing an executor requires
    recomputing at most one.
    """
    endpoint_cols = undirected_edges.columns
    directed_edges = undirected_edges.dropna().select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = materialize(directed_edges.filter(col("node") != col("root")).distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_neighbours, "root").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reattach its other edges to that one."""
    larger_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = lookup_join(edges, _min_neighbours(edges), "node")
    return joined.select(
        larger_node.alias("node"), col("least").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        explode_structs(
            named_struct(end=col(c), upper=c == "node") for c in edges.columns
        )
    )
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("edges"), F.max("upper").alias("upper")
    )
    return degrees.filter(col("upper") & (col("edges") > 1)).isEmpty()
