"""Distributed connected components for graphs too large for a single machine.

Following Kiveris et al. (2014), two steps alternate: each task contracts the edges in its partition,
then each edge is redirected to its target's smallest neighbour. Edges are partitioned by their larger
endpoint, which avoids skew when many of them point to the root of a large component.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.llm.tables import Scratch, store

EDGES_SCHEMA = "node bigint, target bigint"

# Number of edges a task buffers before contracting them.
_MAX_BUFFERED_EDGES = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Given ``edges(node, target)``, return one edge from each non-root ``node`` to its component's smallest node."""
    edges = edges.filter("node != target").selectExpr(
        "greatest(node, target) AS node", "least(node, target) AS target"
    )
    with Scratch() as scratch:
        # A retried task may connect its nodes with different edges, so materialise edges before every shuffle.
        edges = scratch.store(edges)
        while True:
            forest = scratch.store(
                edges.repartition("node").mapInArrow(
                    _contract_partition_edges, EDGES_SCHEMA
                )
            )
            unconverged = scratch.store(_find_unconverged_nodes(forest))
            if unconverged.isEmpty():
                return store(forest)
            scratch.keep_only(forest, unconverged)
            joined = forest.join(unconverged, "target", "left")
            edges = joined.selectExpr("node", "coalesce(smallest, target) AS target")


def spanning_edges(edge_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce edges, given as arrays of shape (2, n), to a smaller set with the same connectivity."""
    buffer, num_buffered = [], 0
    for edges in edge_arrays:
        buffer.append(edges)
        num_buffered += edges.shape[1]
        if num_buffered >= _MAX_BUFFERED_EDGES:
            yield _star_edges(np.hstack(buffer))
            buffer, num_buffered = [], 0
    if num_buffered:
        yield _star_edges(np.hstack(buffer))


def _find_unconverged_nodes(forest: DataFrame) -> DataFrame:
    """Return nodes with multiple out-edges or with both in- and out-edges, along with their smallest neighbour."""
    endpoints = forest.selectExpr(
        "stack(2, node, target, target, NULL) AS (node, target)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.min("target").alias("smallest"), F.count("*").alias("degree")
    )
    return degrees.filter("smallest IS NOT NULL AND degree > 1").selectExpr(
        "node AS target", "smallest"
    )


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return spanning_edges(
        np.stack([batch["node"].to_numpy(), batch["target"].to_numpy()])
        for batch in batches
    )


def _star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node reachable through ``edges``."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "target": nodes[parent[is_child]]})
