"""Conditional logit model of residents' destination choice among the block groups of their metro."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.functions.months import Period
from blockflow.functions.sphere import EARTH_RADIUS_KM
from blockflow.operators.flows import links
from blockflow.operators.metros import with_metro, filter_intra_metro_flows
from blockflow.plans.dataset import STUDY_MONTHS, Dataset
from blockflow.scratch import cached, materialize_all, materialize_with_metrics
from blockflow.session import partitions_for

_ORIGIN_FIELDS = (
    "position.x",
    "position.y",
    "position.z",
    "visitors",
    "chosen_supply",
    "chosen_distance",
)
_OPTION_FIELDS = ("position.x", "position.y", "position.z", "n_places")
_N_SUMS = 7
_ORIGINS_PER_BATCH = 128
_PAIRS_PER_TASK = 2_000_000
_INITIAL_COEFFICIENTS = (1.0, -1.0)
# Newton's method converges quadratically, so the error left after a step of this size is far smaller.
_STEP_TOLERANCE = 1e-6
_TOLERANCE_PER_VISITOR = 1e-10
_MAX_ITERATIONS = 200
_RESULT_SCHEMA = pa.schema(
    {
        "category": pa.string(),
        "visitors": pa.int64(),
        "supply_coef": pa.float64(),
        "distance_coef": pa.float64(),
        "mean_log_likelihood": pa.float64(),
    }
)


def destination_choice_model(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTHS
) -> DataFrame:
    """Estimate, per category, how residents trade off a destination's place count A against its distance D.

    An origin's choice set is every block group in its metro with places of the category, visited or not. The choice
    probability is proportional to ``A ** supply_coef * (1 + D) ** distance_coef``.
    """
    data = Dataset(spark, data_dir)
    od_pairs = links(data.flow_parts(period), "category")
    centres = data.centres().select("geoid", "position")
    flows, supply, lookup = materialize_all(
        od_pairs, data.supply(), data.metro_lookup()
    )
    options = with_metro(supply, lookup, "destination").join(
        centres.toDF("destination", "position"), "destination"
    )
    observed_choices = filter_intra_metro_flows(flows, lookup).join(
        supply, ["destination", "category"]
    )
    visitors = F.col("visitors")
    origins = (
        data.with_distance(observed_choices)
        .groupBy("category", "msa", "origin")
        .agg(
            F.sum(visitors).alias("visitors"),
            F.sum(visitors * F.log("n_places")).alias("chosen_supply"),
            F.sum(visitors * F.log1p("km")).alias("chosen_distance"),
        )
    )
    return fit_choice_model(
        origins.join(centres.toDF("origin", "position"), "origin"), options
    )


def fit_choice_model(origins: DataFrame, options: DataFrame) -> DataFrame:
    """Maximise each category's L2-regularised log likelihood with Newton's method.

    The penalty is half the sum of squared coefficients. ``origins`` holds each origin's ``visitors`` and the sums of
    both features over its observed choices; ``options`` holds each destination's ``n_places``. Each iteration runs
    one Spark job for all unconverged categories, and each task returns seven partial sums per category.
    """
    batches, categories = _build_origin_batches(origins, options)
    solvers = {
        category: _NewtonSolver(np.array(_INITIAL_COEFFICIENTS))
        for category in sorted(categories)
    }
    with cached(batches):
        while trials := {
            category: solver.trial
            for category, solver in solvers.items()
            if not solver.converged
        }:
            for category, sums in _compute_likelihood_sums(batches, trials).items():
                solvers[category].advance(sums)
    rows = [
        dict(
            zip(
                _RESULT_SCHEMA.names,
                (
                    category,
                    solver.visitors,
                    *solver.trial,
                    solver.likelihood / solver.visitors,
                ),
            )
        )
        for category, solver in solvers.items()
    ]
    return batches.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _RESULT_SCHEMA)
    )


@dataclass
class _NewtonSolver:
    """Newton's method with step halving for a single category."""

    trial: np.ndarray
    accepted: np.ndarray | None = None
    objective: float = -np.inf
    likelihood: float = np.nan
    visitors: int = 0
    passes: int = 0
    converged: bool = False

    def advance(self, sums: np.ndarray) -> None:
        """Update ``trial`` using the result of :func:`_compute_likelihood_sums` at its current value."""
        self.passes += 1
        if self.passes > _MAX_ITERATIONS:
            raise RuntimeError("The choice model does not converge")
        log_likelihood, gradient, neg_hessian, self.visitors = (
            sums[0],
            sums[1:3],
            sums[[[3, 4], [4, 5]]],
            int(sums[6]),
        )
        objective = log_likelihood - self.trial @ self.trial / 2
        if objective < self.objective - _TOLERANCE_PER_VISITOR * self.visitors:
            self.trial = (self.trial + self.accepted) / 2
            return
        step = np.linalg.solve(neg_hessian + np.eye(2), gradient - self.trial)
        self.accepted, self.objective, self.trial = (
            self.trial,
            objective,
            self.trial + step,
        )
        self.likelihood = (
            log_likelihood + gradient @ step - step @ neg_hessian @ step / 2
        )
        self.converged = np.abs(step).max() < _STEP_TOLERANCE


def _build_origin_batches(
    origins: DataFrame, options: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return small origin batches joined to the options of their metro and category, plus the list of categories.

    Origins and options are stored as flat numeric arrays. Options are the block groups of one metro, so their count
    is bounded by the census and does not grow with visit volume. The origin-option cross product is only built
    inside a task, one batch at a time.
    """
    market_keys = ["category", "msa"]
    origins, origin_metrics = materialize_with_metrics(
        origins, categories=F.collect_set("category")
    )
    batch_counts = origins.groupBy(*market_keys).agg(
        F.ceil(F.count("*") / _ORIGINS_PER_BATCH).alias("n_packs")
    )
    origin = F.array(*_ORIGIN_FIELDS)
    option = F.array(*_OPTION_FIELDS)
    batches, batch_metrics = materialize_with_metrics(
        origins.join(batch_counts, market_keys)
        .groupBy(
            *market_keys, F.pmod(F.xxhash64("origin"), F.col("n_packs")).alias("pack")
        )
        .agg(F.flatten(F.collect_list(origin)).alias("origins"))
        .join(
            options.groupBy(*market_keys).agg(
                F.flatten(F.collect_list(option)).alias("options")
            ),
            market_keys,
        ),
        pairs=F.sum(
            F.size("origins")
            / len(_ORIGIN_FIELDS)
            * F.size("options")
            / len(_OPTION_FIELDS)
        ),
    )
    n_partitions = partitions_for(
        batches.sparkSession, batch_metrics["pairs"] or 0, _PAIRS_PER_TASK
    )
    return (
        batches.repartition(n_partitions, *market_keys, "pack"),
        origin_metrics["categories"],
    )


def _compute_likelihood_sums(
    origin_batches: DataFrame, coefficients: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Return each category's log likelihood, gradient (2 entries), negative Hessian (3 entries) and visitor count."""

    def compute_batch_sums(
        origins: np.ndarray, options: np.ndarray, beta: np.ndarray
    ) -> np.ndarray:
        *origin_xyz, visitors, chosen_supply, chosen_distance = origins.reshape(
            -1, len(_ORIGIN_FIELDS)
        ).T
        *destination_xyz, n_places = options.reshape(-1, len(_OPTION_FIELDS)).T
        observed = np.array([chosen_supply.sum(), chosen_distance.sum()])
        supply = np.log(n_places)
        chords = np.sqrt(
            sum(
                np.subtract.outer(src, dst) ** 2
                for src, dst in zip(origin_xyz, destination_xyz)
            )
        )
        distance = np.log1p(
            2
            * EARTH_RADIUS_KM
            * np.arcsin(np.minimum(chords / (2 * EARTH_RADIUS_KM), 1))
        )
        utility = beta[0] * supply + beta[1] * distance
        max_utility = utility.max(axis=1)
        weights = np.exp(utility - max_utility[:, None])
        total_weight = weights.sum(axis=1)
        weighted_distance = weights * distance
        mean_supply = weights @ supply / total_weight
        mean_distance = weighted_distance.sum(axis=1) / total_weight
        expected = [
            -max_utility - np.log(total_weight),
            -mean_supply,
            -mean_distance,
            weights @ supply**2 / total_weight - mean_supply**2,
            weighted_distance @ supply / total_weight - mean_supply * mean_distance,
            (weighted_distance * distance).sum(axis=1) / total_weight
            - mean_distance**2,
            np.ones_like(visitors),
        ]
        return np.array(expected) @ visitors + [observed @ beta, *observed, 0, 0, 0, 0]

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {category: np.zeros(_N_SUMS) for category in coefficients}
        for batch in batches:
            for category, origins, options in zip(
                batch["category"].to_pylist(), batch["origins"], batch["options"]
            ):
                arrays = origins.values.to_numpy(), options.values.to_numpy()
                totals[category] += compute_batch_sums(*arrays, coefficients[category])
        yield pa.record_batch({"category": list(totals), "sums": list(totals.values())})

    active_batches = origin_batches.filter(F.col("category").isin(list(coefficients)))
    partials = active_batches.mapInArrow(
        evaluate_partition, "category string, sums array<double>"
    ).collect()
    return {
        category: sum(np.array(sums) for name, sums in partials if name == category)
        for category in coefficients
    }
