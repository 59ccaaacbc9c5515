"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge list never
grows, and the number of iterations is polylogarithmic even for long chains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.runtime import checkpoint, run_with_observation


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, root)` pairs, where `root` is the smallest node in the connected component.

    `edges` has two columns, the endpoints of an undirected edge. Root nodes have no row of their own.
    """
    src, dst = edges.columns
    links = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
    )
    links = checkpoint(links.filter(F.col("node") != F.col("neighbour")).distinct())
    step = None
    while True:
        # Checkpoint the aggregation so the joins can split a high-degree node's skewed partition across tasks.
        flag_aggs = {name: F.bool_or(name) for name in ("is_unfinished", "is_forked")}
        nodes, observed_flags = run_with_observation(
            _aggregate_neighbours(links), checkpoint, **flag_aggs
        )
        if not observed_flags["is_unfinished"]:
            return links.withColumnRenamed("neighbour", "root")
        step = (
            _small_star
            if observed_flags["is_forked"] and step is not _small_star
            else _large_star
        )
        links = checkpoint(step(links, nodes).distinct())


def _aggregate_neighbours(links: DataFrame) -> DataFrame:
    """Find each node's `least` neighbour. The graph has converged when nodes with a smaller one all have degree 1."""
    num_smaller = F.count_if(F.col("neighbour") < F.col("node"))
    return (
        _symmetrise_edges(links)
        .groupBy("node")
        .agg(
            F.min("neighbour").alias("least"),
            ((num_smaller > 0) & (F.count("*") > 1)).alias("is_unfinished"),
            (num_smaller > 1).alias("is_forked"),
        )
    )


def _small_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    new_src = F.when(F.col("neighbour") == F.col("least"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return links.join(nodes, "node").select(
        new_src.alias("node"), F.col("least").alias("neighbour")
    )


def _large_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    reversed_links = links.select(
        F.col("node").alias("larger"), F.col("neighbour").alias("node")
    ).join(nodes, "node")
    return reversed_links.select(
        F.col("larger").alias("node"), F.least("least", "node").alias("neighbour")
    )


def _symmetrise_edges(links: DataFrame) -> DataFrame:
    return links.unionByName(
        links.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour"))
    )
