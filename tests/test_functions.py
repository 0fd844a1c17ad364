"""Tests for column expressions. All malformed inputs are synthetic."""

import json
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from blockflow.functions.geoid import (
    COUNTY,
    county_fips,
    parent_geoid,
    flow_id,
    pad_geoid,
    parse_geoid,
)
from blockflow.functions.missing import MISSING_TOKENS, text_or_null
from blockflow.functions.months import Period, file_month, parse_file_month
from blockflow.functions.origin_maps import strip_inner_braces
from blockflow.functions.polygons import decode_shape, planar_area
from blockflow.functions.sphere import chord_to_arc_km, chord, to_position
from blockflow.functions.taxonomy import CORRECTED, PUBLISHED, Taxonomy, naics_prefix
from blockflow.operators.maps import with_entry_arrays, with_map_tokens
from tests.support import create_df, to_geojson, haversine_km, ring, collect_sorted_rows


def evaluate_column_function(spark, function, texts):
    return dict(
        create_df(spark, zip(texts), text="string")
        .select("text", function(F.col("text")))
        .collect()
    )


def assert_function_results(spark, function, expected):
    assert evaluate_column_function(spark, function, expected) == expected


def assert_decoded_maps(spark, expected):
    decoded_df = with_entry_arrays(
        with_map_tokens(create_df(spark, zip(expected), text="string"), "text")
    )
    assert (
        dict(decoded_df.select("text", F.arrays_zip("origins", "counts")).collect())
        == expected
    )


def test_only_exact_missing_tokens_become_null(spark):
    assert_function_results(
        spark,
        text_or_null,
        {
            **dict.fromkeys(MISSING_TOKENS),
            None: None,
            " NA": " NA",
            "na": "na",
            "0": "0",
        },
    )


def test_block_group_ids_are_padded(spark):
    valid = dict.fromkeys(
        ["010730001001", "10730001001", "10730001001.0"], "010730001001"
    )
    invalid = dict.fromkeys(
        [
            None,
            "",
            ".0",
            "1234567890123",
            "1.00",
            "1.5",
            "+1",
            "-1",
            " 1",
            "1\n",
            "١٢",
            "CA:1",
            "1e3",
        ]
    )
    assert_function_results(
        spark,
        lambda text: pad_geoid(parse_geoid(text)),
        {**valid, **invalid, "0": "000000000000"},
    )


def test_leading_zero_is_kept_in_county_fips_and_dropped_in_flow_id(spark):
    assert_function_results(
        spark,
        lambda text: pad_geoid(parent_geoid(parse_geoid(text), COUNTY), COUNTY),
        {"10730001001": "01073"},
    )
    assert_function_results(
        spark,
        lambda text: flow_id(parse_geoid(text), F.lit("Dining"), F.lit(7)),
        {"011170002002": "11170002002Dining7"},
    )


def test_county_fips_is_padded_without_truncation(spark):
    fips_parts_df = create_df(
        spark, [(1, 73), (48, 1000), (None, 1), (1, None)], state="int", county="int"
    )
    codes = [
        row[0]
        for row in fips_parts_df.select(
            county_fips(F.col("state"), F.col("county"))
        ).collect()
    ]
    assert codes == ["01073", "481000", None, None]


def test_published_taxonomy_drops_furniture_stores(spark):
    common = {
        "722511": "Dining",
        "722": "Dining",
        "456110.0": "Health",
        "72": None,
        " 722": None,
        "522110": None,
        None: None,
    }
    assert_function_results(spark, PUBLISHED.category, {**common, "449110": None})
    assert_function_results(
        spark, CORRECTED.category, {**common, "449110": "Maintenance"}
    )
    assert_function_results(
        spark,
        lambda code: PUBLISHED.label(naics_prefix(code)),
        {"449110": "Matainance", "522110": "522", "nan": None},
    )


def test_custom_taxonomy_returns_only_selected_categories(spark):
    bank_taxonomy = Taxonomy({"522": "Banks", "722": "Dining"}, ("Banks", "Unused"))
    assert_function_results(
        spark, bank_taxonomy.category, {"522110": "Banks", "722511": None}
    )


def test_file_month_parsing_matches_between_spark_and_python(spark):
    expected = {
        "Foot-3-2019-01-01.csv.gz": date(2019, 1, 1),
        "a-2010-01-01-2024-02-01": date(2010, 1, 1),
        "Foot-2019-13-01-2019-01-01": None,
        "Foot-2019-01-02": None,
        "Foot-0000-01-01": None,
        "undated": None,
    }
    assert_function_results(spark, file_month, expected)
    assert {name: parse_file_month(name) for name in expected} == expected


def test_period_bounds_are_inclusive(spark):
    period = Period(date(2024, 1, 1), date(2025, 2, 1), (1, 2))
    expected = {
        "2023-02-01": False,
        "2024-01-01": True,
        "2024-03-01": False,
        "2025-02-01": True,
        "2026-01-01": False,
    }
    assert_function_results(
        spark, lambda name: period.covers(file_month(name)), expected
    )
    assert {name: parse_file_month(name) in period for name in expected} == expected
    assert None not in period


def test_duplicate_map_keys_keep_first_position_and_last_count(spark):
    expected = {
        '{"B":1,"A":2,"B":3}': [("B", 3), ("A", 2)],
        "{'A':3}": [("A", 3)],
        """ { 'a"b' : 1 ,\n"a'b":2147483647 }\n""": [('a"b', 1), ("a'b", 2147483647)],
        '{"x\\":1,\\"y":2,"\\u0031":5,"1":6}': [('x":1,"y', 2), ("1", 6)],
        """{'a","b\\'\\n':7}""": [('a","b\'\n', 7)],
        '{"":4}': [("", 4)],
        "{}": [],
    }
    assert_decoded_maps(spark, expected)


def test_map_decoding_matches_strict_json_parser(spark):
    def parse_strict(text):
        try:
            pairs = json.loads(text, object_pairs_hook=tuple)
        except ValueError:
            return None
        if isinstance(pairs, tuple) and all(
            type(count) is int and 1 <= count <= 2**31 - 1 for _, count in pairs
        ):
            return list(dict(pairs).items())
        return None

    rng, texts = random.Random(1), set()
    while len(texts) < 3000:
        text = rng.choice(
            ['{"01":4,"CA:2":50,"01":7}', '{"a": 214748364, "": 1}', "{}"]
        )
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:.-0789 \n\\ue😀'])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.add(text)
    assert_decoded_maps(spark, {text: parse_strict(text) for text in texts})


def test_large_map_is_decoded_without_truncation(spark):
    entries = [(f"{i % 19_000:012d}", i + 1) for i in range(20_000)]
    texts = [
        "{" + separator.join(f'"{key}":{count}' for key, count in entries) + "}"
        for separator in (",", ", ")
    ]
    assert_decoded_maps(spark, dict.fromkeys(texts, list(dict(entries).items())))


def test_strip_inner_braces_keeps_only_outer_braces(spark):
    assert_function_results(
        spark,
        strip_inner_braces,
        {"{a},{},{b}": "{a,,b}", "{": "{", "{}": "{}", "\n{a}\n": "\na\n"},
    )


def test_invalid_geometries_decode_to_null(spark):
    square = ring(0, 0, 1, 1)
    invalid = [
        None,
        "",
        to_geojson([square])[:-1],
        to_geojson([square]) + "x",
        to_geojson([]),
        to_geojson([square], []),
        to_geojson([square[:-1]]),
        to_geojson([square, [[0, 0], [1, 1], [0, 0]]]),
        to_geojson([[[0, 0], [1], [1, 1], [0, 0]]]),
        to_geojson([[[0, 0], [1, None], [1, 1], [0, 0]]]),
        to_geojson([[[0, 0], [1, float("nan")], [1, 1], [0, 0]]]),
        json.dumps({"type": "MultiPolygon", "coordinates": []}),
        json.dumps({"type": "MultiPolygon", "coordinates": [square]}),
        json.dumps({"type": "MultiLineString", "coordinates": [square]}),
    ]
    valid = {
        to_geojson([square]): [[square]],
        to_geojson([square], [square[::-1]]) + "\n": [[square], [square[::-1]]],
    }
    assert_function_results(
        spark, lambda _: decode_shape("text"), {**dict.fromkeys(invalid), **valid}
    )


def test_area_subtracts_holes_regardless_of_winding_order(spark):
    shapes = [
        to_geojson([ring(0, 0, 4, 4)[::step], ring(1, 1, 2, 2)], [ring(9, 9, 11, 10)])
        for step in (1, -1)
    ]
    decoded_df = create_df(spark, zip(shapes), text="string").withColumn(
        "shape", decode_shape("text")
    )
    assert collect_sorted_rows(decoded_df, planar_area("shape")) == [(17.0,), (17.0,)]


def test_great_circle_distances_match_haversine(spark):
    pairs = [
        (0, 0, 0, 0),
        (179.99, 52, -179.99, 52),
        (10, 90, -70, 89),
        (-87, 33.5, -87.000001, 33.5),
        (30, 10, -150, -10),
    ]
    endpoints_df = create_df(
        spark, pairs, a="double", b="double", c="double", d="double"
    )
    endpoints_df = endpoints_df.withColumns(
        {"start": to_position("a", "b"), "finish": to_position("c", "d")}
    )
    distance_km = chord_to_arc_km(chord("start", "finish"))
    expected = [haversine_km([pair[:2]], [pair[2:]]).item() for pair in pairs]
    assert [
        row[0] for row in endpoints_df.select(distance_km).collect()
    ] == pytest.approx(expected, rel=1e-7, abs=1e-10)
