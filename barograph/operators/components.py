"""Connected components of a graph of any size and diameter.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which converge in few iterations even for long chains. The small-star
step contracts all edges in a partition, not only those of one node.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.operators.joins import salted_join
from barograph.session import Scratch, stage

EDGES_PER_TASK = 250_000
MIN_TASKS = 4


def assign_connected_components(
    df: DataFrame,
    node_col: str,
    edges_df: DataFrame,
    row_key: list[str],
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add `component`, the smallest node ID reachable from each row's `node_col`.

    `edges_df` has two columns of the node ID type, numeric or string. The `row_key` columns
    identify a row and are used to salt the join.
    """
    labels_df = _contract_to_stars(edges_df, edges_per_task).select(
        F.col("high").alias(node_col), F.col("low").alias("component")
    )
    labeled_df = salted_join(df, labels_df, [node_col], "left", spread_by=row_key)
    return labeled_df.withColumn("component", F.coalesce("component", node_col))


def _contract_to_stars(edges_df: DataFrame, edges_per_task: int) -> DataFrame:
    """Contract the graph until each component is a star centered on its smallest node."""
    oriented_df = edges_df.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    with Scratch(edges_df.sparkSession, "components") as scratch:
        edges_df = scratch.stage(oriented_df.where("high <> low"))
        n_partitions = edges_df.count() // edges_per_task + MIN_TASKS
        # This leaves each node at most one smaller neighbor per partition, avoiding skew on `high`.
        edges_df = edges_df.repartition(n_partitions, "high", "low").mapInPandas(
            _contract_partition, edges_df.schema
        )
        edges_df = scratch.stage(_small_star(edges_df, n_partitions))
        while True:
            edges_df = scratch.stage(_small_star(_large_star(edges_df), n_partitions))
            if _is_star_forest(edges_df):
                return stage(edges_df, "components")


def _contract_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace a partition's edges with one edge from each node to its smallest locally reachable node."""
    batches = list(batches)
    if not batches:
        return
    edges = pd.concat(batches)
    codes, nodes = pd.factorize(pd.concat([edges["high"], edges["low"]]), sort=True)
    high, low = np.split(codes, 2)
    root = np.arange(len(nodes))
    while (root[high] != root[low]).any():
        np.minimum.at(
            root, np.maximum(root[high], root[low]), np.minimum(root[high], root[low])
        )
        while (root[root] != root).any():
            root = root[root]
    is_leaf = root != np.arange(len(nodes))
    yield pd.DataFrame({"high": nodes[is_leaf], "low": nodes[root[is_leaf]]})


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's smallest neighbor, if it is smaller."""
    min_neighbors_df = edges_df.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined_df = salted_join(
        edges_df, min_neighbors_df, ["low"], "left", spread_by=["high"]
    )
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame, n_partitions: int) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    return edges_df.repartition(n_partitions, "high").mapInPandas(
        _contract_partition, edges_df.schema
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_leaf", "node")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("edges")
    )
    return nodes_df.where("is_leaf = 1 AND edges > 1").isEmpty()
