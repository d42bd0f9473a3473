"""Connected components, in a number of iterations logarithmic in the longest path.

Each iteration runs the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Neither increases the edge count or collects a component in one task.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from roadlens.operators.lookup import lookup_join
from roadlens.sources.scratch import pin

# A task buffers about this many edges at a time, regardless of its partition size.
_BLOCK_EDGES = 1_000_000


def with_connected_components(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`, the smallest node in each row's component, which may be its own node.

    `edges` has two integer columns and is treated as undirected.
    """
    links = pin(_compute_local_components(edges.toDF("a", "b").distinct()))
    while not _has_converged(links):
        links = pin(_small_star(pin(_large_star(links))))
    labelled = lookup_join(df, links.toDF(node_col, output_col), [node_col])
    return labelled.select(
        *df.columns, coalesce(output_col, node_col).alias(output_col)
    )


def _compute_local_components(edges: DataFrame) -> DataFrame:
    """Replace each block of edges with links from each `child` to its local component's minimum.

    Nodes with nearby ids tend to be connected, so range partitioning resolves most nodes before
    the first iteration.
    """
    block_edges = _BLOCK_EDGES

    # Nested so that they are pickled by value and executors do not need to import this package.
    def union_find(block: list[np.ndarray]) -> pd.DataFrame:
        nodes, indices = np.unique(np.concatenate(block).ravel(), return_inverse=True)
        a, b = indices.reshape(-1, 2).T
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        return pd.DataFrame({"child": nodes, "parent": nodes[root]})

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block: list[np.ndarray] = []
        for batch in batches:
            block.append(batch.to_numpy())
            if sum(map(len, block)) >= block_edges:
                yield union_find(block)
                block = []
        if block:
            yield union_find(block)

    links = edges.repartitionByRange("a", "b").mapInPandas(
        process_partition, "child bigint, parent bigint"
    )
    return links.where(col("child") != col("parent")).distinct()


def _min_parents(links: DataFrame, key_col: str) -> DataFrame:
    return links.groupBy(col("child").alias(key_col)).agg(
        F.min("parent").alias("lowest")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's smallest parent."""
    joined = lookup_join(links, _min_parents(links, "parent"), ["parent"])
    return joined.select(
        "child", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that one."""
    joined = lookup_join(links, _min_parents(links, "child"), ["child"])
    child = when(col("parent") == col("lowest"), col("child")).otherwise(col("parent"))
    return joined.select(child.alias("child"), col("lowest").alias("parent")).distinct()


def _has_converged(links: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = links.select(
        posexplode(array("parent", "child")).alias("as_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("uses"), F.max("as_child").alias("as_child")
    )
    return degrees.where((col("as_child") == 1) & (col("uses") > 1)).isEmpty()
