"""Test sketch error bounds and compare order statistics with a sort-based reference."""

import random
from collections import Counter

import numpy as np

from blockflow.operators.heavy_hitters import heavy_hitters
from blockflow.operators.ordered import weighted_percentiles
from tests.support import create_df, collect_sorted_rows


def assert_heavy_hitters(actual, weights, min_share, max_error):
    totals = Counter()
    for (group, *_), weight in weights.items():
        totals[group] += weight
    assert {
        key for key, weight in weights.items() if weight >= min_share * totals[key[0]]
    } <= {row[:-2] for row in actual}
    for *key, estimate, total in actual:
        assert total == totals[key[0]]
        assert (
            (min_share - max_error) * total
            <= estimate
            <= weights[tuple(key)]
            <= estimate + max_error * total
        )


def test_heavy_hitters_stay_within_error_bounds_when_sketch_is_full(spark):
    rng, weights = random.Random(14), Counter()
    rows = [
        (rng.choice([1, 2]), int(rng.paretovariate(0.3)) % 10**9, rng.randint(1, 9))
        for _ in range(90_000)
    ]
    for group, item, weight in rows:
        weights[group, item] += weight
    df = create_df(spark, rows, year="int", item="bigint", weight="bigint").repartition(
        3
    )
    actual = collect_sorted_rows(
        heavy_hitters(df, "year", ["item"], "weight", 0.02, 0.005, buffer_rows=5000)
    )
    assert_heavy_hitters(actual, weights, 0.02, 0.005)
    assert any(estimate < weights[group, item] for group, item, estimate, _ in actual)


def test_weighted_percentiles_are_exact(spark):
    rng = random.Random(15)
    rows = [
        ("wide", rng.choice([0.0, rng.expovariate(0.01)]), rng.randint(1, 9))
        for _ in range(3000)
    ]
    rows += [("narrow", 5 + rng.random() * 1e-6, 1) for _ in range(100)]
    rows += [("single", 2.0, 7), ("halves", 1.0, 5), ("halves", 9.0, 5)]
    percentiles = (1, 25, 50, 99, 100)
    expected = []
    for name in sorted({row[0] for row in rows}):
        expanded_values = np.sort(
            [
                value
                for group, value, weight in rows
                if group == name
                for _ in range(weight)
            ]
        )
        expected += [
            (
                name,
                percentile,
                expanded_values[-(-len(expanded_values) * percentile // 100) - 1],
            )
            for percentile in percentiles
        ]
    result_df = weighted_percentiles(
        create_df(spark, rows, name="string", km="double", n="bigint"),
        ["name"],
        "km",
        "n",
        percentiles,
    )
    assert collect_sorted_rows(result_df, "name", "percentile", "km") == expected
