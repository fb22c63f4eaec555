"""Connected components by star contraction.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the length of the longest path, and the number of edges never grows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.operators.group_lookup import GROUP_ROWS, GroupLookup
from tablewash.workspace import checkpoint, stage


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-root `node` in `links` with its `root`, the smallest node in its component.

    Args:
        links: A two-column edge list. Edge direction and duplicate edges are ignored.
    """
    edges = stage(_contract_locally(links.toDF("node", "root")))
    while not _is_star_forest(edges):
        edges = stage(_contract_locally(_small_star(checkpoint(_large_star(edges)))))
    return edges


def _contract_locally(edges: DataFrame) -> DataFrame:
    """Contract the edges within each Arrow batch into stars, which saves iterations without a shuffle."""
    return edges.mapInArrow(_contract_batches, edges.schema.toNullable())


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        endpoints = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        node_indices = node_indices.reshape(endpoints.shape)
        root = np.arange(len(nodes))
        while (root[node_indices[0]] != root[node_indices[1]]).any():
            np.minimum.at(
                root, root[node_indices].max(axis=0), root[node_indices].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.RecordBatch.from_pydict(
            {"node": nodes[leaves], "root": nodes[root[leaves]]}, batch.schema
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.count_if(F.col("end") == 0).alias("n_lower")
    )
    return degrees.where((F.col("n_lower") > 0) & (F.col("degree") > 1)).isEmpty()


def _find_min_neighbours(edges: DataFrame) -> GroupLookup:
    min_neighbours = edges.groupBy("node").agg(
        F.count("*").alias(GROUP_ROWS), F.min("root").alias("lowest")
    )
    return GroupLookup.measure(min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    by_smaller_endpoint = edges.select(
        F.col("node").alias("higher"), F.col("root").alias("node")
    )
    joined = _find_min_neighbours(edges).join(by_smaller_endpoint, "left")
    return joined.select(
        F.col("higher").alias("node"), F.coalesce("lowest", "node").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = _find_min_neighbours(edges).join(edges)
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("lowest").alias("root")).distinct()
