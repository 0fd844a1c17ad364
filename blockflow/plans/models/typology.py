"""Neighbourhood typology from k-means clustering of each block group's place category shares."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.functions.expressions import deterministic_sum
from blockflow.operators.place_counts import COUNT_COLUMNS, sum_across_categories
from blockflow.plans.dataset import Dataset
from blockflow.scratch import materialize_with_metrics, create_scratch_folder
from blockflow.sources.versioned import VersionedTable

# Share vectors are binned on a lattice with this many steps per share, which gives fewer than 5,000 cells.
_LATTICE_STEPS = 16
_RESTARTS = 30
_CONVERGENCE_TOLERANCE = 1e-3
_MIX_EQUALITY_TOLERANCE = 1e-12


def type_means_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table holding each type's block group count and mean category shares."""
    schema = {
        "type_id": "int",
        "n_block_groups": "bigint",
        **dict.fromkeys(COUNT_COLUMNS, "double"),
    }
    return VersionedTable(spark, path, schema)


def block_group_typology(
    spark: SparkSession,
    data_dir: str,
    n_types: int = 6,
    min_places: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Return the type of each block group with at least ``min_places`` and its distance to the type's centroid.

    The features are the five categories' shares of the block group's places. The centroids, which describe each type,
    are written to ``output``.
    """
    counts = (
        Dataset(spark, data_dir)
        .place_counts()
        .withColumn("n_places", sum_across_categories())
    )
    shares = counts.filter(F.col("n_places") >= min_places).withColumns(
        {name: F.col(name) / F.col("n_places") for name in COUNT_COLUMNS}
    )
    return fit_typology(
        shares, n_types, type_means_table(spark, output or create_scratch_folder(spark))
    )


def fit_typology(
    shares: DataFrame, n_types: int, means_table: VersionedTable
) -> DataFrame:
    """Cluster share vectors into ``n_types``, numbered in order of smallest ``geoid``, and store the centroids.

    Multiple restarts run on a lattice summary of bounded size, then Lloyd's algorithm refines the best result on all
    rows. The result is independent of the input partitioning.
    """
    shares, minima = materialize_with_metrics(
        shares, **{name: F.coalesce(F.min(name), F.lit(0.0)) for name in COUNT_COLUMNS}
    )
    share_range = max(
        1 - sum(minima[name] for name in COUNT_COLUMNS),
        _MIX_EQUALITY_TOLERANCE / _CONVERGENCE_TOLERANCE,
    )
    cell_keys = [
        F.floor((F.col(name) - minima[name]) / share_range * _LATTICE_STEPS)
        for name in COUNT_COLUMNS[1:]
    ]
    summary = (
        shares.groupBy(*cell_keys)
        .agg(*_mean_mix(), F.count("*").alias("weight"))
        .select(*COUNT_COLUMNS, "weight")
    )
    cells = np.array(sorted(summary.collect())).reshape(-1, len(summary.columns))
    assigned, means = _run_kmeans(
        shares,
        _choose_initial_centres(cells[:, :-1], cells[:, -1], n_types),
        n_types,
        _CONVERGENCE_TOLERANCE * share_range,
    )

    type_id = F.array_position(F.lit(list(means)).cast("array<int>"), F.col("slot")) - 1
    labelled = assigned.withColumn("type_id", type_id.cast("int"))
    means_table.update(
        labelled.groupBy("type_id").agg(
            F.count("*").alias("n_block_groups"), *_mean_mix()
        )
    )
    distance = F.get(
        F.array(*map(_distance, means.values())).cast("array<double>"), "type_id"
    )
    return labelled.select("geoid", "n_places", "type_id", distance.alias("distance"))


def _run_kmeans(
    shares: DataFrame, centres: list[np.ndarray], n_types: int, tolerance: float
) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """Run Lloyd's algorithm and return the rows with their cluster index (``slot``) and each cluster's mean.

    Means are ordered by the cluster's smallest ``geoid``. While there are too few clusters, the point farthest from
    its centre seeds a new one.
    """
    aggregates = [
        F.min("geoid").alias("first"),
        F.max(F.array("gap", *COUNT_COLUMNS)).alias("worst"),
        *_mean_mix(),
    ]
    while True:
        assigned = _assign_clusters(shares, centres)
        clusters = sorted(
            assigned.groupBy("slot").agg(*aggregates).collect(),
            key=lambda row: row.first,
        )
        means = {
            row.slot: np.array([row[name] for name in COUNT_COLUMNS])
            for row in clusters
        }
        max_distance, *farthest_point = max(
            (row.worst for row in clusters), default=[0.0]
        )
        if len(clusters) < n_types and max_distance > _MIX_EQUALITY_TOLERANCE:
            centres = [*means.values(), np.array(farthest_point)]
        elif any(
            np.linalg.norm(mean - centres[label]) > tolerance
            for label, mean in means.items()
        ):
            centres = list(means.values())
        else:
            return assigned, means


def _mean_mix() -> list[Column]:
    return [
        (deterministic_sum(F.col(name)) / F.count("*")).alias(name)
        for name in COUNT_COLUMNS
    ]


def _assign_clusters(shares: DataFrame, centres: list[np.ndarray]) -> DataFrame:
    """Add the index of each row's nearest centre (``slot``) and the distance to it (``gap``)."""
    distances = shares.withColumn("gaps", F.array(*map(_distance, centres))).withColumn(
        "gap", F.array_min("gaps")
    )
    return distances.withColumn("slot", F.expr("int(array_position(gaps, gap)) - 1"))


def _distance(centre: np.ndarray) -> Column:
    sum_of_squares = " + ".join(
        f"pow({name} - {share!r}D, 2)"
        for name, share in zip(COUNT_COLUMNS, centre.tolist())
    )
    return F.expr(f"sqrt({sum_of_squares})")


def _choose_initial_centres(
    points: np.ndarray, weights: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return the lowest-inertia centres from several seeded k-means++ runs on the weighted summary."""
    if len(points) <= k:
        return list(points) or [np.zeros(points.shape[1])]
    rng = np.random.default_rng(0)

    def sq_distances(centres: np.ndarray) -> np.ndarray:
        return np.maximum(
            (points**2).sum(axis=1)[:, None]
            - 2 * points @ centres.T
            + (centres**2).sum(axis=1),
            0,
        )

    def fit() -> np.ndarray:
        centres = np.empty((0, points.shape[1]))
        sampling_weights = weights
        while len(centres) < k and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * sq_distances(centres).min(axis=1)
        while True:
            labels = sq_distances(centres).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centres, previous = (
                member_weights @ points / member_weights.sum(axis=1)[:, None],
                centres,
            )
            if (
                centres.shape == previous.shape
                and np.abs(centres - previous).max()
                <= _CONVERGENCE_TOLERANCE * points.std(axis=0).max()
            ):
                return centres

    return list(
        min(
            (fit() for _ in range(_RESTARTS)),
            key=lambda centres: weights @ sq_distances(centres).min(axis=1),
        )
    )
