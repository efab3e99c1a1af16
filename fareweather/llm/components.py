"""Distributed connected components using alternating large-star and small-star operations."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count

from fareweather.llm.frames import materialise_and_join
from fareweather.llm.tasks import Columns, map_partitions
from fareweather.session import materialize


def connected_components(links: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest node connected to it.

    ``links`` is an edge list with two integer columns. The root (smallest node) of each component
    gets no row of its own. In each iteration, every task contracts a bounded partition of the edges
    into stars. A large-star and a small-star step (Kiveris et al., 2014) then merge stars across
    partitions by aggregation, so no task has to collect a node's full adjacency list.
    """
    links = materialize(links.toDF("node", "component"), "links")
    while True:
        num_partitions = max(1, math.ceil(links.count() / links_per_task))
        partitioned = links.repartition(num_partitions)
        contracted = map_partitions(
            partitioned, _compute_partition_stars, "node long, component long"
        )
        links = materialize(contracted, "stars")
        if num_partitions == 1 or _are_disjoint_stars(links):
            return links
        links = materialize(
            _small_star(materialize(_large_star(links), "links")), "links"
        )


def stars(src: np.ndarray, dst: np.ndarray) -> Columns:
    """Compute ``connected_components`` in memory for the edges of a single partition."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = node_indices[: len(src)]
    right = node_indices[len(src) :]
    parent = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    is_leaf = nodes[parent] != nodes
    return {"node": nodes[is_leaf], "component": nodes[parent][is_leaf]}


def _compute_partition_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if edge_arrays := [np.column_stack(batch.columns) for batch in batches]:
        yield stars(*np.concatenate(edge_arrays).T)


def _are_disjoint_stars(links: DataFrame) -> bool:
    """Return whether every leaf (a node pointing to a smaller one) appears in exactly one edge."""
    endpoints = links.selectExpr(
        "stack(2, node, true, component, false) AS (node, is_leaf)"
    )
    is_shared_leaf = bool_or("is_leaf") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_shared_leaf.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest neighbour, if the target has a smaller one."""
    min_neighbours = (
        links.groupBy("node").agg(F.min("component")).toDF("component", "smallest")
    )
    return materialise_and_join(links, min_neighbours, "component", "left").select(
        "node", coalesce("smallest", "component").alias("component")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum, and deduplicate the edges.

    Duplicate edges would be sent to different partitions and prevent convergence.
    """
    min_neighbours = links.groupBy("node").agg(F.min("component").alias("smallest"))
    return (
        materialise_and_join(links, min_neighbours, "node")
        .selectExpr(
            "if(component = smallest, node, component) AS node", "smallest AS component"
        )
        .distinct()
    )
