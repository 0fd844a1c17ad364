"""Test point-in-polygon joins, place counts and adjacency."""

import math
import random
from fractions import Fraction

import pytest

from blockflow.operators.place_counts import merge_counts
from blockflow.operators.shapes import (
    ShapeIndex,
    decode_boundaries,
    find_adjacent_pairs,
)
from blockflow.plans.places.boundaries import boundaries_table, store_boundaries
from blockflow.plans.places.counts import (
    file_counts_table,
    read_count_files,
    run_place_counts,
)
from tests.support import create_df, to_geojson, ring, collect_sorted_rows, write_csv


def decode_geometries(spark, geometries):
    return decode_boundaries(
        create_df(spark, list(geometries.items()), geoid="string", geometry="string")
    )


def holds(shape, x, y):
    """Return whether the point is inside the shape or on its boundary, by brute-force ray casting in exact arithmetic."""
    x, y = Fraction(x), Fraction(y)
    for rings in shape:
        inside = []
        for ring_coords in rings:
            crossings = 0
            for start, end in zip(ring_coords, ring_coords[1:]):
                if min(start[1], end[1]) <= y <= max(start[1], end[1]):
                    x1, y1, x2, y2 = map(Fraction, (*start, *end))
                    if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(
                        x1, x2
                    ) <= x <= max(x1, x2):
                        return True
                    crossings += (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (
                        x2 - x1
                    ) / (y2 - y1)
            inside.append(crossings % 2)
        if inside[0] and not any(inside[1:]):
            return True
    return False


def star(rng, x, y, radius, n_vertices):
    angles = [2 * math.pi * i / n_vertices for i in range(n_vertices)]
    vertices = [
        [
            x + (vertex_radius := radius * rng.uniform(0.4, 1)) * math.cos(angle),
            y + vertex_radius * math.sin(angle),
        ]
        for angle in angles
    ]
    return [*vertices, vertices[0]][:: rng.choice([1, -1])]


@pytest.mark.parametrize("joins", ["spark", "without_broadcasts"])
def test_point_in_polygon_matches_brute_force(spark, request, joins):
    request.getfixturevalue(joins)
    rng = random.Random(3)
    radii = [0.0004, 0.003, 0.02, 0.3, 9]
    shapes = {
        f"star {radius} {n_vertices}": [
            [
                star(rng, -100, 40, radius, n_vertices),
                star(rng, -100, 40, radius / 6, 5),
            ]
        ]
        for radius in radii
        for n_vertices in (6, 150)
    }
    shapes["split"] = [[ring(179, 50, 180, 51)], [ring(-180, 50, -179.5, 51)]]
    shapes["overlapping parts"] = [[ring(0, 0, 2, 2)], [ring(1, 1, 3, 3)]]
    shapes["island in a lake"] = [
        [ring(0, 0, 8, 8), ring(1, 1, 7, 7)],
        [ring(2, 2, 3, 3)],
    ]
    shapes["flat"] = [[ring(0, 5, 2, 5)]]
    vertices = [
        tuple(vertex)
        for shape in shapes.values()
        for rings in shape
        for ring_coords in rings
        for vertex in ring_coords[:8]
    ]
    shapes["beyond the globe"] = [[ring(170, 89, 400, 95)]]
    random_points = [
        (-100 + rng.uniform(-radius, radius), 40 + rng.uniform(-radius, radius))
        for radius in radii * 60
    ]
    points = [
        *vertices,
        *random_points,
        (1.5, 1.5),
        (2.5, 2.5),
        (5, 5),
        (1, 5),
        (1, 4),
        (170, 89),
        (180, 90),
        (0, 50.5),
        (-179.75, 50.5),
    ]

    invalid_points = [(None, 1), (float("nan"), 1), (200, 89.5), (400, 89), (170, 95)]
    rows = [
        (point_id, *point) for point_id, point in enumerate(points + invalid_points)
    ]
    index = ShapeIndex.build(
        decode_geometries(
            spark, {name: to_geojson(*shape) for name, shape in shapes.items()}
        )
    )
    located_df = index.locate(
        create_df(spark, rows, number="int", longitude="double", latitude="double")
    )
    expected = [
        (point_id, name)
        for point_id, point in enumerate(points)
        for name, shape in shapes.items()
        if holds(shape, *point)
    ]
    assert collect_sorted_rows(located_df, "number", "geoid") == sorted(expected)


def test_aggregates_place_files_into_national_counts(spark, tmp_path):
    boundaries = {
        "01": to_geojson([ring(0, 0, 4, 4), ring(1, 1, 2, 2)]),
        "02": to_geojson([ring(4, 0, 8, 4)], [ring(10, 0, 11, 1)]),
        "03": to_geojson([ring(20, 20, 21, 21)]),
        # Intentionally truncated GeoJSON.
        "04": '{"type":"Polygon","coor',
    }
    table = boundaries_table(spark, str(tmp_path / "shapes"))
    store_boundaries(decode_geometries(spark, boundaries), table)
    stored_df = table.read()
    assert collect_sorted_rows(
        stored_df.filter("status = 'unusable'"), "geoid", "rejected_text"
    ) == [("04", boundaries["04"])]
    index = ShapeIndex.build(stored_df)

    header = "NAICS_CODE,LONGITUDE,LATITUDE"
    write_csv(
        tmp_path / "in/a.csv.gz",
        header,
        [722511, 3, 3],
        [722511, 1.5, 1.5],
        [611110, 1, 1.5],
        [621111, 4, 2],
    )
    write_csv(
        tmp_path / "in/b.csv",
        header,
        [722511, 3, 3],
        [713940, 10.5, 0.5],
        [445110, "", 1],
        [449110, 3, 3],
    )
    write_csv(tmp_path / "in/c.csv", header, [445110, 9, 9])
    for _ in range(2):
        counts_df = run_place_counts(
            spark, str(tmp_path / "in"), index, str(tmp_path / "out")
        )
        assert collect_sorted_rows(counts_df) == [
            ("01", 2, 1, 1, 0, 0),
            ("02", 0, 0, 1, 0, 1),
        ]
    per_file_table = file_counts_table(spark, str(tmp_path / "out/by_file"))
    assert per_file_table.keys() == ["a.csv.gz", "b.csv", "c.csv"]
    assert (
        per_file_table.reports.entries() == [{"files": 3, "unusable_boundaries": 1}] * 2
    )


def test_merges_count_files_with_missing_categories_and_index_column(spark, tmp_path):
    write_csv(tmp_path / "a.csv", ",GEOID,Dining,Health", [0, "01", "1.0", "2.0"])
    write_csv(tmp_path / "b.csv", "GEOID,Health", ["01", 7], ["02", 3], ["03", ""])
    merged_df = merge_counts(read_count_files(spark, str(tmp_path)))
    assert collect_sorted_rows(merged_df) == [
        ("01", 1, 0, 9, 0, 0),
        ("02", 0, 0, 3, 0, 0),
        ("03", 0, 0, 0, 0, 0),
    ]


def test_adjacency_distinguishes_shared_vertices_from_shared_edges(spark):
    boundaries = {
        "home": to_geojson(
            [[[0, 0], [4, 0], [4, 4], [4, 4], [0, 4], [0, 0]], ring(1, 1, 2, 2)]
        ),
        "enclave": to_geojson([ring(1, 1, 2, 2)]),
        "corner": to_geojson([[[4, 4], [4, 4], [5, 4], [5, 5], [4, 4]]]),
        "two corners": to_geojson([[[0, 0], [2, -1], [4, 0], [2, -2], [0, 0]]]),
        "west": to_geojson([ring(-1, -0.0, -0.0, 4)]),
        "island": to_geojson([ring(9, 9, 10, 10)]),
    }
    neighbours_df = find_adjacent_pairs(decode_geometries(spark, boundaries)).filter(
        "geoid IN ('home', 'island')"
    )
    expected = [
        ("corner", False),
        ("enclave", True),
        ("two corners", False),
        ("west", True),
    ]
    assert collect_sorted_rows(neighbours_df, "neighbour", "shares_edge") == expected
