"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from shiftgauge.llm.tables import join_salted, store
from shiftgauge.llm.tasks import Batches, Columns, map_batches
from shiftgauge.operators.frames import aggregate


def _to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace the edges with one from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        endpoints = roots[endpoints]
    non_root_mask = nodes[roots] != nodes
    return nodes[non_root_mask], nodes[roots][non_root_mask]


def _contract_edges(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Contract each partition into star graphs, colocating each node's edges to smaller nodes."""

    def contract_partition(batches: Batches) -> Iterator[Columns]:
        endpoints = [
            [batch["node"].to_numpy(), batch["root"].to_numpy()] for batch in batches
        ]
        if endpoints:
            yield _to_star_edges(*np.concatenate(endpoints, axis=1))

    partitioned = (
        edges.repartition(num_partitions, "node")
        if num_partitions > 1
        else edges.repartition(1)
    )
    return store(
        map_batches(partitioned, contract_partition, "node bigint, root bigint"),
        "stars",
    )


def connected_components(
    edges: DataFrame, edges_per_partition: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``edges`` must be a materialized two-column DataFrame. Root nodes are omitted from the result.
    Each iteration contracts the edges within partitions of bounded size, then applies pointer
    jumping, which halves the length of the remaining paths. To avoid skew, edges are never
    partitioned by a hub node.
    """
    src, dst = edges.columns
    star_edges = edges.selectExpr(
        f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS root"
    )
    edge_count = edges.count()
    while True:
        num_partitions = math.ceil(edge_count / edges_per_partition)
        star_edges = _contract_edges(star_edges, num_partitions)
        if num_partitions <= 1:
            return star_edges
        parents = aggregate(
            star_edges, ["node"], parent="min(root)", is_torn="min(root) < max(root)"
        )
        parents = store(parents, "parents")
        root_degrees = aggregate(star_edges, ["root"], weight="count(*)")
        root_updates = store(
            root_degrees.join(parents.selectExpr("node AS root", "parent"), "root"),
            "moves",
        )
        if root_updates.isEmpty() and parents.filter("is_torn").isEmpty():
            return parents.selectExpr("node", "parent AS root")
        edge_count = star_edges.count()
        joined_edges = join_salted(star_edges, root_updates, "root", "node", "left")
        star_edges = joined_edges.selectExpr("node", "coalesce(parent, root) AS root")
