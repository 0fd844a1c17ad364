"""Iterative algorithms that propagate values along weighted edges: PageRank, matrix balancing and embeddings.

Edges are materialized once. PageRank and balancing take many steps, so they also cache the edges partitioned by join
key. Each step then shuffles only per-node partial sums, never the edges.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockflow.scratch import (
    IterationCheckpoint,
    cached,
    materialize,
    materialize_with_metrics,
    read_in_session,
)
from blockflow.session import build_fixed_partition_session

_STEPS_PER_JOB = 12
_ANDERSON_HISTORY_SIZE = 5


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute a ``score`` per ``node`` from edges with ``origin``, ``destination`` and ``visitors``.

    Solves ``x = 1 + damping * P'x``, which equals PageRank up to a constant factor, so dangling nodes need no special
    handling. Self-loops are ignored. Nodes without incoming edges stay at 1 and are excluded from the iteration.
    ``tolerance`` is the maximum relative error in each score.
    """
    weight = "IF(origin = destination, 0, visitors) AS weight"
    edges = materialize(edges.selectExpr("origin AS node", "destination", weight))
    endpoints = edges.selectExpr(
        "stack(2, node, weight, false, destination, 0L, true) AS (node, weight, visited)"
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(
            F.sum("weight").alias("sent"), F.bool_or("visited").alias("visited")
        )
    )
    transitions = edges.join(nodes, "node").withColumn(
        "share", damping * F.col("weight") / F.greatest("sent", F.lit(1))
    )

    # Store each node's constant term on a self-loop: 1 plus the contributions from unvisited nodes.
    constants = transitions.groupBy("destination").agg(
        F.expr("1 + sum(IF(visited, 0, share)) AS constant")
    )
    self_loops = constants.selectExpr(
        "destination AS node", "destination", "0D AS share", "constant"
    )
    active_edges = transitions.filter("visited AND weight > 0").selectExpr(
        "node", "destination", "share", "0D AS constant"
    )
    matrix, metrics = materialize_with_metrics(active_edges.union(self_loops))

    matrix = read_in_session(
        matrix, build_fixed_partition_session(edges.sparkSession, metrics["rows"])
    )
    with cached(matrix.repartition("node")) as by_origin:
        solved = read_in_session(
            _solve_fixed_point(by_origin, damping, tolerance), edges.sparkSession
        ).select("node", "score")
    unvisited = nodes.filter("NOT visited").selectExpr("node", "1D")
    scores, metrics = materialize_with_metrics(
        solved.union(unvisited), total=F.sum("score")
    )
    return scores.withColumn("score", F.col("score") / F.lit(metrics["total"]))


def _solve_fixed_point(
    matrix: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Iterate ``score = constant + share * score`` over the edges until convergence.

    Each job starts from the combination of recent results that minimizes the residual (Anderson acceleration), which
    saves about a third of the steps.
    """
    destination = F.col("destination").alias("node")
    new_score = F.expr("sum(constant + share * score) AS score")
    contraction_factor = damping**_STEPS_PER_JOB
    checkpoint = IterationCheckpoint()
    state = matrix.filter("constant > 0").selectExpr("node", "constant AS start")
    for job in count():
        scores = state.selectExpr("node", "start AS score")
        for _ in range(_STEPS_PER_JOB):
            scores = (
                scores.hint("shuffle_hash")
                .join(matrix, "node")
                .groupBy(destination)
                .agg(new_score)
            )

        recent_jobs = range(max(0, job + 1 - _ANDERSON_HISTORY_SIZE), job + 1)
        history_cols = [
            f"{name}_{past_job}"
            for past_job in recent_jobs[:-1]
            for name in ("result", "change")
        ]
        latest_exprs = [f"score AS result_{job}", f"score - start AS change_{job}"]
        inner_products = ", ".join(
            f"sum(change_{a} * change_{b} / (score * score))"
            for a in recent_jobs
            for b in recent_jobs
        )
        state, metrics = checkpoint.replace_measured(
            scores.join(state, "node").selectExpr(
                "node", "greatest(score, 1) AS score", *history_cols, *latest_exprs
            ),
            largest=F.expr(f"coalesce(max(abs(change_{job}) / score), 0)"),
            products=F.expr(f"array({inner_products})"),
        )
        if (
            metrics["largest"] * contraction_factor / (1 - contraction_factor)
            <= tolerance
        ):
            return state
        weights = _compute_anderson_weights(
            np.reshape(metrics["products"], (len(recent_jobs), len(recent_jobs)))
        )
        weighted_sum = " + ".join(
            f"{weight!r}D * result_{past_job}"
            for weight, past_job in zip(weights, recent_jobs)
        )
        state = state.drop("score").withColumn("start", F.expr(weighted_sum))


def _compute_anderson_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return weights summing to 1 that minimize the norm of a weighted sum of vectors, given their Gram matrix."""
    norms = np.sqrt(gram_matrix.diagonal())
    cosines = gram_matrix / np.outer(norms, norms)
    weights = np.linalg.solve(cosines + 1e-12 * np.eye(len(norms)), 1 / norms) / norms
    return (weights / weights.sum()).tolist()


def balance_with_ipf(cells: DataFrame, n_iterations: int) -> DataFrame:
    """Add ``balanced``, the ``seed`` scaled towards both marginal targets by iterative proportional fitting.

    Each cell has an ``origin`` with its ``origin_target`` and a ``destination`` with its ``destination_target``. Each
    iteration fits the origins and then the destinations, updating only one scaling factor per origin and destination.
    """
    if n_iterations < 1:
        raise ValueError("Balancing takes at least one sweep")

    def fit_factors(
        matrix: DataFrame, factors: DataFrame, fixed_col: str, fitted_col: str
    ) -> DataFrame:
        factor = F.expr(
            f"max({fitted_col}_target) / sum(seed * {fixed_col}_factor) AS {fitted_col}_factor"
        )
        return (
            factors.hint("shuffle_hash")
            .join(matrix, fixed_col)
            .groupBy(fitted_col)
            .agg(factor)
        )

    cells, metrics = materialize_with_metrics(cells)
    matrix = read_in_session(
        cells, build_fixed_partition_session(cells.sparkSession, metrics["rows"])
    )
    checkpoint = IterationCheckpoint()
    col_factors = matrix.groupBy("destination").agg(
        F.lit(1.0).alias("destination_factor")
    )
    with cached(matrix.repartition("origin")) as by_origin, cached(
        matrix.repartition("destination")
    ) as by_destination:
        for iteration in range(1, n_iterations + 1):
            row_factors = fit_factors(
                by_destination, col_factors, "destination", "origin"
            )
            if iteration == n_iterations or 2 * iteration % _STEPS_PER_JOB == 0:
                row_factors = checkpoint.replace(row_factors)
            col_factors = fit_factors(by_origin, row_factors, "origin", "destination")
        row_factors, col_factors = (
            read_in_session(factors, cells.sparkSession)
            for factors in (row_factors, materialize(col_factors))
        )
    balanced = F.col("seed") * F.col("origin_factor") * F.col("destination_factor")
    return (
        cells.join(row_factors, "origin")
        .join(col_factors, "destination")
        .select(*cells.columns, balanced.alias("balanced"))
    )


def embed_nodes(
    edges: DataFrame, dimensions: int = 32, steps: int = 3, seed: int = 0
) -> DataFrame:
    """Compute a unit-length ``embedding`` for each ``node`` by fast random projection (Chen et al., 2019).

    Each node is initialized with random signs derived from its ID. Each step replaces every vector with the mean of
    its neighbours' vectors, weighted by log visitor count, and the embedding is the sum over all steps. Nodes whose
    visits lead to the same places therefore have high cosine similarity.
    """
    vector_cols = [f"v{index}" for index in range(dimensions)]
    norm = F.expr(
        "greatest(sqrt({}), 1e-300D)".format(
            " + ".join(f"{name} * {name}" for name in vector_cols)
        )
    )
    weighted_sums = [F.expr(f"sum(weight * {name}) AS {name}") for name in vector_cols]

    def sum_and_normalize(vectors: DataFrame, group_col: str) -> DataFrame:
        summed = (
            vectors.groupBy(F.col(group_col).alias("node"))
            .agg(*weighted_sums)
            .withColumn("length", norm)
        )
        return summed.selectExpr(
            "node", *[f"{name} / length AS {name}" for name in vector_cols]
        )

    both_directions = (
        "stack(2, origin, destination, destination, origin) AS (node, other)"
    )
    matrix = materialize(edges.selectExpr(both_directions, "log1p(visitors) AS weight"))
    signs = [
        f"IF(xxhash64(node, {seed}, {index}) < 0, -1D, 1D) AS {name}"
        for index, name in enumerate(vector_cols)
    ]
    messages = matrix.selectExpr("*", *signs)
    layers = []
    for _ in range(steps):
        layers.append(materialize(sum_and_normalize(messages, "other")))
        messages = matrix.join(layers[-1], "node")
    all_layers = reduce(DataFrame.union, layers).withColumn("weight", F.lit(1.0))
    return sum_and_normalize(all_layers, "node").select(
        "node", F.array(*vector_cols).alias("embedding")
    )
