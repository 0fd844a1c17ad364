"""Test models against reference solutions and held-out data."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blockflow.operators.place_counts import COUNT_COLUMNS
from blockflow.plans.models.categories import impute_place_category
from blockflow.plans.models.censoring import (
    estimate_censored_flows,
    estimate_uncensored_flows,
)
from blockflow.plans.models.forecast import forecast_place_visitors
from blockflow.plans.models.interaction import fit_least_squares
from blockflow.plans.models.typology import (
    block_group_typology,
    fit_typology,
    type_means_table,
)
from tests.support import (
    run_duckdb_query,
    create_df,
    pattern,
    place,
    collect_sorted_rows,
    write_tables,
)


def load_study_flows(data_dir, query_name):
    flows = run_duckdb_query(data_dir, query_name).to_pandas(date_as_object=False)
    return flows[(flows.month.dt.year == 2024) & flows.msa.notna()]


def test_least_squares_returns_nulls_for_degenerate_inputs(spark):
    values = np.random.default_rng(1).random((40, 3)).tolist()
    rows = [("constant response", 0.7, a, b, c) for a, b, c in values]
    rows += [("constant predictor", a, b, 0.1, c) for a, b, c in values]
    rows += [("dependent", a, b, c, 0.3 * b - c + 2) for a, b, c in values]
    rows += [("too few", a, b, c, a * b) for a, b, c in values[:3]]
    observations_df = create_df(
        spark,
        rows,
        category="string",
        response="double",
        origin="double",
        supply="double",
        distance="double",
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            fit_least_squares(observations_df.repartition(7))
        )
    ] == [(None,) * 5] * 4


def assert_valid_types(actual, features, n_clusters):
    labels = np.array([row[2] for row in actual])
    n_clusters = min(n_clusters, len(np.unique(features, axis=0)))
    assert list(dict.fromkeys(labels)) == list(range(n_clusters))
    centroids = np.array(
        [features[labels == label].mean(axis=0) for label in range(n_clusters)]
    )
    distance_matrix = np.linalg.norm(features[:, None] - centroids, axis=2)
    distances = np.array([row[3] for row in actual])
    assert distances == pytest.approx(
        distance_matrix[np.arange(len(features)), labels], abs=1e-12
    )
    assert (distances <= distance_matrix.min(axis=1) + 0.01).all()

    def compute_kmeans_inertia(seed):
        centres = np.random.default_rng(seed).choice(
            np.unique(features, axis=0), n_clusters, replace=False
        )
        for _ in range(100):
            sq_distances = ((features[:, None] - centres) ** 2).sum(axis=2)
            centres = np.array(
                [
                    features[sq_distances.argmin(axis=1) == label].mean(axis=0)
                    for label in set(sq_distances.argmin(axis=1))
                ]
            )
        return sq_distances.min(axis=1).sum()

    assert (distances**2).sum() <= 1.1 * min(
        map(compute_kmeans_inertia, range(20))
    ) + 1e-20
    return centroids


def test_typology_clusters_block_groups_and_saves_centroids(
    spark, sample_dir, tmp_path
):
    counts = (
        run_duckdb_query(sample_dir, "place_counts_by_block_group")
        .to_pandas()
        .set_index("geoid")
        .sort_index()
    )
    counts = counts[counts.sum(axis=1) >= 3]
    actual = collect_sorted_rows(
        block_group_typology(spark, sample_dir, output=str(tmp_path))
    )
    assert [row[:2] for row in actual] == list(counts.sum(axis=1).items())
    centroids = assert_valid_types(
        actual, counts.div(counts.sum(axis=1), axis=0).to_numpy(), 6
    )
    assert np.array(collect_sorted_rows(type_means_table(spark, str(tmp_path)).read()))[
        :, 2:
    ] == pytest.approx(centroids)


@pytest.mark.parametrize("n_distinct", [1, 4, 60])
def test_typology_is_deterministic_for_near_identical_features(
    spark, tmp_path, n_distinct
):
    distinct_features = np.random.default_rng(2).dirichlet(
        np.full(5, 20_000), n_distinct
    )
    features = np.tile(distinct_features, (3, 1))
    rows = [
        (f"{index:03d}", 9, *shares) for index, shares in enumerate(features.tolist())
    ]
    features_df = create_df(
        spark,
        rows,
        geoid="string",
        n_places="bigint",
        **dict.fromkeys(COUNT_COLUMNS, "double"),
    )
    first, second = (
        collect_sorted_rows(
            fit_typology(
                features_df.repartition(n), 6, type_means_table(spark, str(tmp_path))
            )
        )
        for n in (1, 5)
    )
    assert first == second
    assert_valid_types(first, features, 6)


def test_forecast_outperforms_naive_baseline(spark, sample_dir):
    forecasts = forecast_place_visitors(spark, sample_dir).toPandas()
    records = run_duckdb_query(sample_dir, "upsert_restated_patterns").to_pandas()
    records = records[records.raw_visitor_counts > 0].sort_values("month")
    year_to_date = records[
        (records.month >= date(2024, 1, 1)) & (records.month < date(2024, 6, 1))
    ]
    assert dict(zip(forecasts.place_id, forecasts.last_visitors)) == dict(
        zip(year_to_date.place_id, year_to_date.raw_visitor_counts)
    )
    assert (
        np.isfinite(np.log(forecasts.forecast)).all()
        and forecasts.actual.count() >= 500
    )
    model_error, naive_error = (
        np.abs(np.log(predicted / forecasts.actual)).mean()
        for predicted in (forecasts.forecast, forecasts.last_visitors)
    )
    assert model_error <= 0.9 * naive_error


def test_forecast_does_not_leak_future_data(spark, tmp_path):
    history = [
        pattern(f"Foot-{year}-0{month}-01", 1, "722", "1", {}, raw=10 * month)
        for year in (2019, 2024)
        for month in (3, 4, 5)
    ]
    future = [
        pattern("Foot-2024-06-01", 1, "611", "1", {}, raw=9000),
        pattern("Foot-2024-07-01", 1, "611", "1", {}, raw=1),
    ]
    without_future, with_future = (
        forecast_place_visitors(
            spark, write_tables(tmp_path / str(len(rows)), patterns=rows)
        ).first()
        for rows in (history, history + future)
    )
    assert (without_future.forecast, without_future.actual, with_future.actual) == (
        with_future.forecast,
        None,
        9000,
    )


def test_category_imputation_meets_holdout_accuracy_threshold(spark, sample_dir):
    predictions = impute_place_category(spark, sample_dir).toPandas()
    named_places = [
        row
        for row in run_duckdb_query(sample_dir, "current_places").to_pylist()
        if row["location_name"]
    ]
    assert sorted(predictions.place_id) == sorted(
        row["place_id"]
        for row in named_places
        if not row["naics_code"] or row["place_id"] % 5 == 0
    )
    holdout = predictions[predictions.role == "holdout"]
    assert (
        predictions.predicted.notna().all()
        and (holdout.predicted == holdout.label).mean() >= 0.75
    )


def test_holdout_labels_are_excluded_from_training(spark, tmp_path):
    places = [
        place(1, "722", 0, 0, "Zelo Grill"),
        place(2, "522", 0, 0, "Bra Bank"),
        place(3, "522", 0, 0, "Ulm Bank"),
    ]
    places += [
        place(5, "611", 0, 0, " ULM GRILL GRILL "),
        place(10, "611", 0, 0, "grill"),
        place(6, None, 0, 0, "?!"),
    ]
    predictions = collect_sorted_rows(
        impute_place_category(spark, write_tables(tmp_path, places=places))
    )
    assert predictions[1:] == [
        (6, "unlabelled", None, "Other"),
        (10, "holdout", "Education", "Dining"),
    ]
    assert predictions[0][3] != "Education"


def test_censoring_correction_reduces_error_against_ground_truth(spark):
    rng = random.Random(13)
    ground_truth = Counter()
    reports = []
    for place_id in range(120):
        destination = place_id // 4
        for month in range(1, 6):
            counts = {
                origin: int(rng.expovariate(1 / (1.5 + 12 / (1 + origin))))
                for origin in range(40)
            }
            ground_truth.update(
                {
                    (date(2024, month, 1), destination, origin): count
                    for origin, count in counts.items()
                }
            )
            base_row = (
                place_id,
                date(2024, month, 1),
                "Dining",
                destination,
                sum(counts.values()) + 20,
            )
            reports += [
                (*base_row, origin, max(count, 4), origin / 2)
                for origin, count in counts.items()
                if count > 1
            ]
    columns = dict.fromkeys(
        ["destination", "raw_visitor_counts", "origin", "visitors"], "bigint"
    )
    censored_df = create_df(
        spark,
        reports,
        place_id="bigint",
        month="date",
        category="string",
        **columns,
        km="double",
    )
    estimates = estimate_uncensored_flows(censored_df).collect()

    def sum_squared_errors(column):
        values = {
            (row.month, row.destination, row.origin): row[column] for row in estimates
        }
        return sum(
            (values.get(flow, 0) - ground_truth[flow]) ** 2
            for flow in ground_truth.keys() | values.keys()
        )

    assert sum_squared_errors("estimated_visitors") < 0.6 * sum_squared_errors(
        "reported_visitors"
    )
    assert sum(row.estimated_visitors for row in estimates) == pytest.approx(
        ground_truth.total(), rel=0.02
    )


def test_censored_flow_estimates_are_consistent_with_reported_flows(spark, odd_dir):
    estimates_df = estimate_censored_flows(spark, odd_dir)
    reported_rows = collect_sorted_rows(
        estimates_df.where("reported_visitors > 0"),
        "month",
        "visitor_home_cbgs",
        "category",
        "poi_cbg",
        "reported_visitors",
    )
    assert reported_rows == sorted(
        tuple(row.values())
        for row in run_duckdb_query(odd_dir, "stream_restated_flows").to_pylist()
    )
    floor_correction = (
        F.col("reported_visitors")
        + F.col("hidden_visitors")
        - F.col("estimated_visitors")
    )
    within_bounds = floor_correction.between(
        -1e-9, 2 * F.col("n_floor_reports") + 1e-9
    ) & (F.col("hidden_visitors") >= 0)
    assert collect_sorted_rows(estimates_df.select(within_bounds).distinct()) == [
        (True,)
    ]
