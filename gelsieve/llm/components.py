"""Connected components by alternating star contractions (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gelsieve.operators.frames import explode_records, lookup_join
from gelsieve.sources.scratch import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns of non-null nodes. Duplicate edges, reversed edges and self-loops are
    allowed. Each iteration is materialised to the shared directory. A high-degree node's edges are
    aggregated and joined back, so no task has to hold an entire component in memory.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    while True:
        edges = staged(edges.filter("node != root").distinct(), "links")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    node, root = F.col("node"), F.col("root")
    return edges.select(
        explode_records([{"hub": node, "other": root}, {"hub": root, "other": node}])
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    stats = (
        _symmetrize_edges(edges)
        .groupBy("hub")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return stats.filter("least < hub AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lower")
    return lookup_join(edges, min_neighbours, "root").select(
        "node", F.coalesce("lower", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lower"))
    source = F.when(F.col("root") == F.col("lower"), F.col("node")).otherwise(
        F.col("root")
    )
    return lookup_join(edges, min_neighbours, "node").select(
        source.alias("node"), F.col("lower").alias("root")
    )
