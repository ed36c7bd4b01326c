"""Distributed connected components for graphs of any size with 64-bit node ids.

Each task first reduces its partition to star graphs rooted at their smallest nodes. The algorithm then iterates to
convergence, following Kiveris et al. (2014): each edge is redirected to the smallest neighbour of its lower endpoint,
and each higher endpoint's edges are reduced again. Every iteration is checkpointed, so losing an executor only
requires retrying its running tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overpaint.operators.joins import lookup_join
from overpaint.runtime import materialize_with_metrics, ship_package

EDGE_SCHEMA = "node bigint, root bigint"


def find_connected_components(
    edges: DataFrame, links_per_task: int = 2_000_000
) -> DataFrame:
    """Map each non-root node to its root, the smallest node in its component. Input and output are ``node, root``.

    Edges are undirected and may include duplicates and self-loops. Edges with a null endpoint are ignored.
    """
    ship_package(edges.sparkSession)
    edges, edge_metrics = materialize_with_metrics(
        edges.select("node", "root").dropna(), "count(*) as links"
    )
    partitioned = edges.repartition(
        math.ceil(max(edge_metrics["links"], 1) / links_per_task)
    )
    while True:
        edges, edge_metrics = materialize_with_metrics(
            partitioned.mapInArrow(_reduce_partition, EDGE_SCHEMA), "count(*) as links"
        )
        nodes, node_metrics = materialize_with_metrics(
            _find_min_neighbours(edges), "count_if(unsettled) as unsettled"
        )
        if not node_metrics["unsettled"]:
            return nodes.select("node", "root")
        joined = lookup_join(
            edges, nodes.selectExpr("node as root", "root as lower"), ["root"]
        )
        # Each task emits one edge per higher endpoint, so rows per key are bounded by the previous partition count.
        num_partitions = math.ceil(edge_metrics["links"] / links_per_task)
        partitioned = joined.selectExpr(
            "node", "coalesce(lower, root) as root"
        ).repartition(num_partitions, "node")


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to star graphs, with one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    non_root_mask = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[non_root_mask], "root": nodes[roots[non_root_mask]]}
    )


def _reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        yield to_star_edges(
            *(column.to_numpy() for column in pa.Table.from_batches(buffered).columns)
        )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Find each higher endpoint's smallest neighbour, and flag it as ``unsettled`` if it has any other neighbour."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, root), struct(root as node, bigint(null) as root)))"
    )
    has_other_neighbours = (F.min("root") != F.max("root")) | F.bool_or(
        F.col("root").isNull()
    )
    return (
        endpoints.groupBy("node")
        .agg(F.min("root").alias("root"), has_other_neighbours.alias("unsettled"))
        .dropna()
    )
