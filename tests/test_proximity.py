"""Compare proximity searches with brute force on dense, polar and antimeridian points."""

import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from blockflow.functions.sphere import to_position
from blockflow.operators.access import count_within_radii, find_nearest_places
from blockflow.operators.clusters import density_clusters
from blockflow.operators.duplicates import find_earlier_matches
from blockflow.operators.similar_names import candidate_pairs, join_similar_names
from blockflow.plans.places.access import place_clusters
from tests.support import (
    run_duckdb_query,
    find_connected_components,
    create_df,
    haversine_km,
    collect_sorted_rows,
    get_shuffle_row_counts,
)


def generate_gaussian_points(rng, n, x, y, std_x, std_y):
    return [
        ((rng.gauss(x, std_x) + 180) % 360 - 180, min(90.0, rng.gauss(y, std_y)))
        for _ in range(n)
    ]


def generate_edge_case_points(rng):
    return [
        *generate_gaussian_points(rng, 700, -99.38, 35.63, 0.0002, 0.0002),
        *generate_gaussian_points(rng, 60, -99.3762, 35.63, 0.0001, 0.0001),
        *generate_gaussian_points(rng, 500, -99.38, 35.63, 0.02, 0.02),
        *generate_gaussian_points(rng, 150, 180, 52, 0.006, 0.004),
        *generate_gaussian_points(rng, 60, 0, 89.997, 100, 0.002),
        *generate_gaussian_points(rng, 40, 0, 0, 90, 25),
        *[(-90 + step * 0.0009, 10 + step * 0.0004) for step in range(90)],
        *[(-99.4, 35.6)] * 300,
    ]


def generate_point_ids(rng, points):
    return rng.sample(range(-1000, 10**13), len(points))


@pytest.fixture(scope="module")
def search(spark):
    rng = random.Random(4)
    points = generate_edge_case_points(rng)
    ids = np.array(generate_point_ids(rng, points))
    categories = np.array(rng.choices("ABC", [90, 9.8, 0.2], k=len(points)))
    centres = (
        rng.sample(points, 20)
        + rng.sample(generate_edge_case_points(rng), 150)
        + generate_gaussian_points(rng, 60, 0, 0, 90, 25)
    )
    rows = [
        (place_id, category, *point)
        for place_id, category, point in zip(ids.tolist(), categories.tolist(), points)
    ]
    places_df = create_df(
        spark,
        rows,
        place_id="bigint",
        category="string",
        longitude="double",
        latitude="double",
    )
    centre_rows = [(geoid, *centre) for geoid, centre in enumerate(centres)]
    centres_df = create_df(
        spark, centre_rows, geoid="bigint", longitude="double", latitude="double"
    )
    centres_df = centres_df.withColumn("position", to_position())
    distances_km = haversine_km(centres, points)
    ground_truth = {
        (geoid, category): (
            distances_km[geoid, categories == category],
            ids[categories == category],
        )
        for geoid in range(len(centres))
        for category in sorted(set(categories.tolist()))
    }
    return centres_df, places_df, ground_truth


@pytest.mark.parametrize("joins", ["spark", "without_broadcasts"])
def test_counts_within_radii_match_brute_force(search, request, joins):
    request.getfixturevalue(joins)
    centres_df, places_df, ground_truth = search
    counts_df = count_within_radii(centres_df, places_df, {"near": 1, "far": 5}).filter(
        "far > 0"
    )
    assert collect_sorted_rows(counts_df) == [
        (*key, (distances_km <= 1).sum(), (distances_km <= 5).sum())
        for key, (distances_km, _) in ground_truth.items()
        if distances_km.min() <= 5
    ]


@pytest.mark.parametrize("joins", ["spark", "without_broadcasts"])
def test_nearest_places_match_brute_force(search, request, joins):
    request.getfixturevalue(joins)
    centres_df, places_df, ground_truth = search
    actual = collect_sorted_rows(find_nearest_places(centres_df, places_df))
    assert [row[:2] for row in actual] == list(ground_truth)
    for geoid, category, place_id, nearest_km in actual:
        distances_km, ids = ground_truth[geoid, category]
        assert nearest_km == pytest.approx(distances_km.min(), abs=1e-8)
        assert distances_km[ids == place_id].item() <= distances_km.min() + 1e-9
    min_id_by_category_and_position = {
        row[1:]: row[0] for row in reversed(collect_sorted_rows(places_df))
    }
    assert {row[2] for row in actual} <= set(min_id_by_category_and_position.values())


def brute_force_clusters(ids, points, radius_km, min_places):
    within_radius = haversine_km(points, points) <= radius_km
    is_core = within_radius.sum(axis=1) >= min_places
    core_indices = np.flatnonzero(is_core)
    component_by_id = find_connected_components(
        [ids[i] for i in core_indices],
        [
            (ids[i], ids[j])
            for i, j in np.argwhere(within_radius & is_core & is_core[:, None])
        ],
    )
    clusters = [
        min(
            (component_by_id[ids[j]] for j in np.flatnonzero(row & is_core)),
            default=None,
        )
        for row in within_radius
    ]
    sizes = Counter(cluster for cluster in clusters if cluster is not None)
    roles = [
        "core" if core else "noise" if cluster is None else "border"
        for core, cluster in zip(is_core, clusters)
    ]
    return sorted(
        zip(ids, roles, clusters, [sizes.get(cluster) for cluster in clusters])
    )


@pytest.mark.parametrize(("radius_km", "min_places"), [(0.25, 4), (0.1, 2)])
def test_density_clusters_match_brute_force(spark, radius_km, min_places):
    rng = random.Random(5)
    points = generate_edge_case_points(rng)
    # Add pairs of dense parallel streets separated by a few centimetres more or less than the radius.
    for street, gap_km in enumerate((radius_km - 5e-5, radius_km + 5e-5)):
        offset = gap_km / 111.19492664455873 / 2**0.5
        points += [
            (street + step * 1e-5 + side * offset, step * 1e-5 - side * offset)
            for step in range(60)
            for side in (0, 1)
        ]
    ids = generate_point_ids(rng, points)
    places_df = create_df(
        spark,
        [(i, *point) for i, point in zip(ids, points)],
        place_id="bigint",
        longitude="double",
        latitude="double",
    )
    assert collect_sorted_rows(
        density_clusters(places_df, radius_km, min_places)
    ) == brute_force_clusters(ids, points, radius_km, min_places)


def test_cluster_query_uses_current_places_with_category(spark, odd_dir):
    valid_rows = [
        row
        for row in run_duckdb_query(odd_dir, "current_places").to_pylist()
        if row["category"] and row["usable_point"]
    ]
    points = [(row["longitude"], row["latitude"]) for row in valid_rows]
    expected = brute_force_clusters(
        [row["place_id"] for row in valid_rows], points, 0.25, 4
    )
    assert {row[1] for row in expected} == {"core", "border", "noise"}
    assert collect_sorted_rows(place_clusters(spark, odd_dir)) == expected


@cache
def edits(a, b):
    if not a or not b:
        return len(a) + len(b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_duplicate_detection_matches_brute_force(spark, max_edits):
    rng = random.Random(6)

    def add_typos(name):
        for _ in range(rng.choice([0, 0, 0, 1, 2])):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", "a", "é", "😀"])
                + name[pos + rng.randint(0, 1) :]
            )
        return name or "a"

    points = [
        *generate_gaussian_points(rng, 500, -99.38, 35.63, 0.0007, 0.0007),
        *generate_gaussian_points(rng, 150, 180, 52, 0.001, 0.001),
        *[(5.0, 5.0)] * 150,
    ]
    names = [
        add_typos(rng.choice(["zelogrill", "zelogrill", "marketé", "ab"]))
        for _ in points
    ]
    ids = generate_point_ids(rng, points)
    rows = [
        (place_id, name, *point) for place_id, name, point in zip(ids, names, points)
    ]
    places_df = create_df(
        spark,
        rows,
        place_id="bigint",
        name="string",
        longitude="double",
        latitude="double",
    )
    earlier_matches = {
        ids[i]: [
            ids[j]
            for j in np.flatnonzero(within_radius)
            if ids[j] < ids[i] and edits(names[i], names[j]) <= max_edits
        ]
        for i, within_radius in enumerate(haversine_km(points, points) <= 0.1)
    }
    expected = sorted(
        (place_id, min(match_ids), len(match_ids))
        for place_id, match_ids in earlier_matches.items()
        if match_ids
    )
    assert (
        collect_sorted_rows(
            find_earlier_matches(places_df, 0.1, max_edits, places_per_range=50)
        )
        == expected
    )


def test_candidate_pruning_in_large_block_preserves_all_matches(spark):
    rng = random.Random(16)
    names = {
        "".join(rng.choices("abé", k=rng.randint(0, 6))) + rng.choice(["", "market"])
        for _ in range(300)
    }
    a, b = (
        create_df(
            spark,
            [(1, name) for name in names],
            key="int",
            **{f"name_{side}": "string"},
        )
        for side in "ab"
    )
    pairs_df = join_similar_names(
        a, b, "key", F.lit(True), 2, max_comparisons_per_row=3
    )
    expected = {
        (shorter, longer)
        for shorter in names
        for longer in names
        if len(shorter) <= len(longer) and edits(shorter, longer) <= 2
    }
    assert collect_sorted_rows(pairs_df, "name_a", "name_b") == sorted(expected)


@pytest.mark.parametrize("padding", ["", "xé😀" * 325], ids=["short", "long"])
def test_near_duplicate_names_do_not_cause_join_explosion(spark, padding):
    suites = [f"{number:03d}" for number in range(300)]
    names = [
        f"{padding}universitymedicalcenterphysiciansgroupoutpatientsuite{suite}{padding}"
        for suite in suites
    ]
    a, b = (
        create_df(
            spark,
            [(1, name) for name in names],
            key="int",
            **{f"name_{side}": "string"},
        )
        for side in "ab"
    )
    assert candidate_pairs(a, b, "key", F.lit(True), 2).count() < 3 * len(names) ** 2

    rows = [(place_id, name, 5.0, 5.0) for place_id, name in enumerate(names)]
    places_df = create_df(
        spark,
        rows,
        place_id="bigint",
        name="string",
        longitude="double",
        latitude="double",
    )
    earlier_matches = {
        i: [j for j in range(i) if edits(suites[i], suites[j]) <= 2]
        for i in range(1, 300)
    }
    assert collect_sorted_rows(find_earlier_matches(places_df, 0.1, 2)) == [
        (i, match_ids[0], len(match_ids)) for i, match_ids in earlier_matches.items()
    ]


def test_names_sharing_only_a_suffix_are_not_shuffled_as_pairs(spark):
    rng = random.Random(17)
    names = [
        "".join(rng.choices("abcdefghijklmnop", k=12)) + "market" for _ in range(150)
    ]
    a, b = (
        create_df(
            spark,
            [(1, name) for name in names],
            key="int",
            **{f"name_{side}": "string"},
        )
        for side in "ab"
    )
    pairs_df = join_similar_names(a, b, "key", F.lit(True), 2)
    assert sum(get_shuffle_row_counts(pairs_df)) < 25 * len(names)
    assert collect_sorted_rows(pairs_df, "name_a", "name_b") == sorted(
        zip(names, names)
    )


def test_names_match_across_length_threshold(spark):
    names = ["m" * length for length in range(126, 132)]
    a, b = (
        create_df(
            spark,
            [(1, name) for name in names],
            key="int",
            **{f"name_{side}": "string"},
        )
        for side in "ab"
    )
    expected = [
        (shorter, longer)
        for shorter in names
        for longer in names
        if 0 <= len(longer) - len(shorter) <= 2
    ]
    assert (
        collect_sorted_rows(
            join_similar_names(a, b, "key", F.lit(True), 2), "name_a", "name_b"
        )
        == expected
    )
