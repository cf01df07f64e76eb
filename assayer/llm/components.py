"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from assayer.workspace import Store


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("component", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees.filter((col("points") == 1) & (col("degree") > 1)).count() == 0


def _run_star_contraction(edges: DataFrame) -> DataFrame:
    def get_min_neighbours(df: DataFrame) -> DataFrame:
        return df.groupBy("node").agg(F.min("component").alias("least"))

    two_hop_edges = edges.join(
        get_min_neighbours(edges).toDF("component", "least"), "component", "left"
    )
    large_star = two_hop_edges.select(
        "node", coalesce("least", "component").alias("component")
    )
    small_star = large_star.join(get_min_neighbours(large_star), "node").select(
        explode(array("node", "component")), "least"
    )
    return (
        small_star.toDF("node", "component")
        .filter(col("node") != col("component"))
        .distinct()
    )


def connected_components(edge_list: DataFrame, store: Store) -> DataFrame:
    """Label each `node` of a two-column edge list with its component's minimum node, as `component`.

    The minimum nodes themselves are omitted. The number of iterations is logarithmic in component size, and no step
    collects a node's adjacency list.
    """
    directed_edges = edge_list.toDF("one", "other").select(
        greatest("one", "other"), least("one", "other")
    )
    edges = store(
        directed_edges.toDF("node", "component")
        .filter(col("node") != col("component"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = store(_run_star_contraction(edges))
    return edges
