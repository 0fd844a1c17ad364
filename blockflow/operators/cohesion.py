"""Exact cohesion metrics for many undirected graphs: degrees, triangle counts and core numbers.

``edges`` must be materialized, with one row per ``graph`` and pair of integer node ids ``a < b``. Node ids must be
unique across graphs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockflow.operators.joins import spread_by, with_group_aggregates
from blockflow.scratch import IterationCheckpoint, materialize
from blockflow.session import run_concurrently

ENDPOINTS_PER_PARTITION = 1_000_000


def compute_cohesion_metrics(
    edges: DataFrame, ends_per_share: int = ENDPOINTS_PER_PARTITION
) -> DataFrame:
    """Return each ``node`` with its ``graph``, ``degree``, ``triangles``, ``clustering`` and ``core_number``."""
    endpoints = edges.select("graph", F.explode(F.array("a", "b")).alias("node"))
    nodes = materialize(
        endpoints.groupBy("graph", "node").agg(F.count("*").alias("degree"))
    )
    triangles, cores = run_concurrently(
        edges.sparkSession,
        lambda: materialize(count_triangles(edges, nodes)),
        lambda: with_core_numbers(edges, nodes, ends_per_share),
    )
    clustering = F.expr(
        "coalesce(try_divide(2 * triangles, degree * (degree - 1)), 0D)"
    )
    return (
        cores.join(triangles, "node", "left")
        .fillna(0, "triangles")
        .withColumn("clustering", clustering)
    )


def count_triangles(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count ``triangles`` per ``node``, omitting nodes with none. ``nodes`` must provide every node's ``degree``.

    Each edge is directed towards its higher-degree endpoint. This bounds the out-degree by the square root of twice the
    graph's edge count and avoids pairing a hub's neighbours. Each common out-neighbour of an edge's endpoints forms a
    triangle.
    """
    for side in "ab":
        edges = edges.join(
            nodes.select(
                F.col("node").alias(side), F.col("degree").alias(f"degree_{side}")
            ),
            side,
        )
    directed_edges = edges.selectExpr(
        "IF(degree_a <= degree_b, a, b) AS low",
        "IF(degree_a <= degree_b, b, a) AS high",
    )
    out_neighbours = directed_edges.groupBy("low").agg(
        F.collect_list("high").alias("above_low")
    )
    triangles = (
        out_neighbours.filter("size(above_low) > 1")
        .withColumn("middle", F.explode("above_low"))
        .join(out_neighbours.toDF("middle", "above_middle").hint("rebalance"), "middle")
        .select(
            "low",
            "middle",
            F.explode(F.array_intersect("above_low", "above_middle")).alias("high"),
        )
    )
    triangle_nodes = triangles.select(
        F.explode(F.array("low", "middle", "high")).alias("node")
    )
    return triangle_nodes.groupBy("node").agg(F.count("*").alias("triangles"))


def with_core_numbers(
    edges: DataFrame, nodes: DataFrame, ends_per_share: int = ENDPOINTS_PER_PARTITION
) -> DataFrame:
    """Add ``core_number`` to ``nodes``, which must have ``graph`` and ``degree`` columns.

    The degree is the initial upper bound. Each graph's nodes are hashed into partitions of about ``ends_per_share``
    edge endpoints, and each partition runs k-core peeling using the current bounds of its external neighbours. Bounds
    never increase, and equal the core numbers once none changes (Montresor, De Pellegrini and Miorandi, 2013).
    Converged graphs are skipped in later iterations.
    """
    endpoints = edges.selectExpr(
        "inline(array(struct(a AS node, b AS partner), struct(b AS node, a AS partner)))"
    )
    partition_key = F.xxhash64("graph", F.pmod(F.xxhash64("node"), "n_shares"))
    state = with_group_aggregates(
        nodes, ["graph"], n_shares=F.ceil(F.sum("degree") / ends_per_share)
    )
    state = state.withColumns(
        {"share": partition_key, "bound": F.col("degree"), "fell": F.lit(True)}
    )
    checkpoint = IterationCheckpoint()
    while True:
        active_nodes = state.join(
            state.filter("fell").select("graph").distinct(), "graph", "left_semi"
        )
        with_bounds = endpoints.join(
            active_nodes.selectExpr("node AS partner", "bound"), "partner"
        )
        partitions = spread_by(
            with_bounds.join(active_nodes.select("node", "share"), "node"), "share"
        ).groupBy("share")
        updated = state.join(
            partitions.applyInArrow(_peel_partition, "node long, level long"),
            "node",
            "left",
        ).withColumns(
            {
                "bound": F.coalesce("level", "bound"),
                "fell": F.expr("n_shares > 1 AND level < bound"),
            }
        )
        state, metrics = checkpoint.replace_measured(
            updated.drop("level"), fell=F.count_if("fell")
        )
        if not metrics["fell"]:
            return state.select(
                *nodes.columns, F.col("bound").cast("int").alias("core_number")
            )


def _peel_partition(share: pa.Table) -> pa.Table:
    """Return the k-core peeling level of each node in a partition. External neighbours are removed at their bound."""
    ids, endpoint_indices = np.unique(
        [share["node"].to_numpy(), share["partner"].to_numpy()], return_inverse=True
    )
    src, dst = endpoint_indices.reshape(2, -1)
    degree, in_degree = (
        np.bincount(indices, minlength=len(ids)) for indices in (src, dst)
    )
    in_neighbours = src[np.argsort(dst)]
    end_offsets = np.cumsum(in_degree)
    is_local = degree > 0
    residual_degree = np.zeros_like(degree)
    residual_degree[dst] = share["bound"].to_numpy()
    residual_degree[is_local] = degree[is_local]

    peel_level = np.zeros_like(degree)
    while (remaining := np.flatnonzero(peel_level == 0)).size:
        level = residual_degree[remaining].min()
        candidates = remaining
        while (
            to_remove := candidates[
                (residual_degree[candidates] <= level) & (peel_level[candidates] == 0)
            ]
        ).size:
            peel_level[to_remove] = level
            counts = in_degree[to_remove]
            removed_edges = np.repeat(
                end_offsets[to_remove] - np.cumsum(counts), counts
            ) + np.arange(counts.sum())
            candidates, decrements = np.unique(
                in_neighbours[removed_edges], return_counts=True
            )
            residual_degree[candidates] -= decrements
    return pa.table({"node": ids[is_local], "level": peel_level[is_local]})
