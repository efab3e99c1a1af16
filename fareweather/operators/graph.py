"""Iterative graph algorithms over an edge list with ``source``, ``target`` and ``weight`` columns.

Both use joins and aggregations, and materialise intermediate results to the shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr, least, lit, when

from fareweather.operators.joins import fits_broadcast, join_lookup
from fareweather.session import materialize

_ITERATIONS_PER_CHECK = 9


def compute_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute weighted PageRank, returning each ``node``'s ``outflow``, ``inflow`` and rank (``share``).

    With probability ``damping`` the random walk follows an edge, chosen by weight. Otherwise, and
    always from a dangling node, it teleports to a random node. Iteration stops once the L1 error
    of the ranks is guaranteed to be below ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError(
            f"the chance to follow an edge lies between 0 and 1, got {damping}"
        )
    edges = materialize(edges, "walk-edges")
    nodes = (
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, out, in)"
        )
        .groupBy("node")
        .agg(F.sum("out").alias("outflow"), F.sum("in").alias("inflow"))
    )
    node_count = nodes.count()
    if not node_count:
        return nodes.withColumn("share", lit(0.0))
    transitions = materialize(_moves(edges, nodes, node_count, damping), "walk-moves")

    # Track two consecutive iterates; the distance between them bounds the remaining error.
    initial_rank = 1 / (node_count + 1)
    ranks = transitions.groupBy(col("target").alias("node")).agg(
        lit(initial_rank).alias("previous"),
        (F.sum("chance") * initial_rank).alias("share"),
    )
    if fits_broadcast(transitions):
        transitions = broadcast(transitions)
    while True:
        for _ in range(_ITERATIONS_PER_CHECK):
            ranks = _run_pagerank_iteration(transitions, ranks)
        metrics = Observation()
        ranks = ranks.observe(
            metrics,
            expr("sum(abs(share - previous)) AS moved"),
            expr("sum(if(node IS NULL, 0, share)) AS on_nodes"),
        )
        ranks = materialize(ranks, "walk-shares")
        l1_delta = metrics.get["moved"]
        total_node_rank = metrics.get["on_nodes"]
        if 2 * l1_delta * damping / (1 - damping) < tolerance * total_node_rank:
            normalised_ranks = ranks.select(
                "node", (col("share") / total_node_rank).alias("share")
            )
            return join_lookup(nodes, normalised_ranks, "node")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest distance (``best``) and ``direct`` edge weight for all connected pairs.

    Paths from a node to itself are excluded, and weights must be non-negative. Each iteration
    extends only the paths improved by the previous one, joining them to the best known paths, so
    the hop count doubles and the work shrinks as distances converge.
    """
    paths = edges.filter("source != target").selectExpr(
        "source", "target", "weight AS best", "weight AS direct", "true AS improved"
    )
    while True:
        metrics = Observation()
        paths = paths.observe(metrics, count_if("improved").alias("improved"))
        paths = materialize(paths, "shortest-paths")
        if not metrics.get["improved"]:
            return paths.drop("improved")
        prefixes = paths.filter("improved").selectExpr(
            "source", "target AS via", "best AS so_far"
        )
        suffixes = paths.selectExpr("source AS via", "target", "best AS onward")
        # The join fans out, so partitioning by the small input file sizes gives too little parallelism.
        prefixes = prefixes.repartition(
            edges.sparkSession.sparkContext.defaultParallelism, "source"
        )
        candidate_paths = (
            join_lookup(prefixes, suffixes, "via", "inner")
            .filter("source != target")
            .selectExpr("source", "target", "so_far + onward AS offer")
        )
        current_best = F.min("best")
        candidate_best = F.min("offer")
        paths = (
            paths.unionByName(candidate_paths, allowMissingColumns=True)
            .groupBy("source", "target")
            .agg(
                least(current_best, candidate_best).alias("best"),
                F.min("direct").alias("direct"),
                (~least(current_best, candidate_best).eqNullSafe(current_best)).alias(
                    "improved"
                ),
            )
        )


def _moves(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build the transition probabilities, routing teleports through a virtual hub node (null).

    This needs two rows per node, whereas all-pairs teleports would need ``node_count``. The hub
    also has a self-loop, so every iteration shrinks the error by at least a factor of ``damping``.
    """
    outflow = nodes.selectExpr("node AS source", "outflow")
    edge_transitions = join_lookup(edges, outflow, "source").select(
        "source", "target", (damping * col("weight") / col("outflow")).alias("chance")
    )
    hub = lit(None)
    to_hub = nodes.select(
        "node", hub, when(col("outflow") > 0, 1 - damping).otherwise(1.0)
    )
    from_hub = nodes.select(hub, "node", lit(damping / node_count))
    hub_self_loop = edges.sparkSession.range(1, numPartitions=1).select(
        hub, hub, lit(1 - damping)
    )
    return (
        edge_transitions.union(to_hub)
        .union(from_hub)
        .union(hub_self_loop)
        .hint("rebalance")
    )


def _run_pagerank_iteration(transitions: DataFrame, ranks: DataFrame) -> DataFrame:
    return (
        transitions.join(ranks, expr("source <=> node"))
        .groupBy(expr("target AS node"))
        .agg(
            expr("sum(chance * previous) AS previous"),
            expr("sum(chance * share) AS share"),
        )
    )
