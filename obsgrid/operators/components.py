"""Connected components of a graph, computed by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never
increases the number of edges, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from obsgrid.operators.joins import broadcast_if_small
from obsgrid.session import checkpoint_to_parquet, checkpoint


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each `node`'s `component`, identified by its smallest node, and the component size `members`.

    `edges` has two columns, the endpoints of each edge. Nodes may be of any orderable type.
    Several rows may share a node; `members` counts rows, not distinct nodes.
    """
    labelled = nodes.join(find_component_roots(edges), "node", "left")
    labelled = checkpoint(
        labelled.withColumn("component", coalesce("root", "node")).drop("root")
    )
    sizes = labelled.groupBy("component").agg(count("*").alias("members"))
    return labelled.join(broadcast_if_small(sizes), "component")


def find_component_roots(raw_edges: DataFrame) -> DataFrame:
    """Map each connected `node` to its `root`, the smallest node in its component. Roots have no row."""
    edges = checkpoint(_normalize_edges(raw_edges.toDF("one", "other")))
    while not _is_star_forest(edges):
        edges = checkpoint_to_parquet(_small_star(checkpoint(_large_star(edges))))
    return edges.toDF("node", "root")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        greatest("one", "other").alias("high"),
        least("one", "other").alias("low"),
    ]
    return edges.filter(col("one") != col("other")).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    """Find the minimum `low` per `high` node, checkpointed so Spark can split skewed join partitions."""
    return checkpoint(edges.groupBy("high").agg(F.min("low")).toDF(node_col, "least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_find_min_neighbours(edges, "low"), "low", "left")
    return _normalize_edges(
        joined.select("high", coalesce("least", "low")).toDF("one", "other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_find_min_neighbours(edges, "high"), "high")
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return _normalize_edges(joined.select(source_node, "least").toDF("one", "other"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
