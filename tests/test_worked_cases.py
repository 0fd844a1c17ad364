"""Report tests on small inputs with hand-computed results, covering ties, exact thresholds and missing data.

Block groups A, B and C are adjacent in metro X, spaced GRID_STEP_KM apart. D is far away in metro Y. U (in A's tract)
and R (rural) have no boundary record.
"""

import math
from datetime import date
from itertools import count
from unittest.mock import patch

import pytest

from blockflow.catalog import queries
from blockflow.operators import flows
from blockflow.plans.dataset import Dataset
from tests.support import (
    LANDED_AT,
    to_geojson,
    pattern,
    ring,
    collect_sorted_rows,
    write_tables,
)

A = "010730001001"
B = "010730001002"
C = "010730002001"
D = "010970001001"
U = "010730001009"
R = "040010001001"
X, Y = "13820", "33660"
WEST_LONGITUDES = {A: 0.0, B: 0.01, C: 0.02, D: 1.0}
GRID_STEP_KM = 6371 * math.radians(0.01)
JAN, FEB, MAR, APR, MAY = (date(2024, month, 1) for month in range(1, 6))
LOOKUP_TABLES = {
    "block_groups": [
        (geoid, x + 0.005, 0.0, to_geojson([ring(x, -0.005, x + 0.01, 0.005)]))
        for geoid, x in WEST_LONGITUDES.items()
    ],
    "crosswalk": [
        (n, msa, 1, county, "Metropolitan Statistical Area")
        for n, msa, county in ((1, X, 73), (2, Y, 97))
    ],
    "msa_pop": [(X, 2000), (Y, 0)],
    "msa_boundaries": [(X,), (Y,)],
}
_line_counter = count(1)


def make_pattern_row(
    destination, home_origins, month=JAN, naics="722", place_id=None, **kwargs
):
    row_seq = next(_line_counter)
    return pattern(
        f"Foot-{month}",
        row_seq,
        naics,
        destination,
        home_origins,
        place_id=place_id or -row_seq,
        **kwargs,
    )


def make_place_row(place_id, longitude, naics="722", month=JAN, name="Shop"):
    return (
        place_id,
        name,
        naics,
        longitude,
        0.001,
        f"Places-{month}",
        next(_line_counter),
        LANDED_AT,
    )


def approx_rows(*rows):
    return [pytest.approx(row, abs=1e-9) for row in rows]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, patterns=(), columns=(), options=None, **tables):
        data_dir = write_tables(
            tmp_path / str(next(_line_counter)),
            **{**LOOKUP_TABLES, **tables},
            patterns=patterns,
        )
        return collect_sorted_rows(
            queries()[name](spark, data_dir, **(options or {})), *columns
        )

    return run_query


def test_null_origin_row_is_emitted_only_when_all_destination_maps_are_empty(run):
    patterns = [
        make_pattern_row(A, {}),
        make_pattern_row(A, {}),
        make_pattern_row(B, {}),
        make_pattern_row(B, {"": 4}),
        make_pattern_row(B, {"": 6}),
        make_pattern_row(C, "{broken"),
    ]
    edges = run(
        "od_edges_outer", patterns, ["poi_cbg", "visitor_home_cbgs", "visitor_count"]
    )
    assert edges == [(A, None, None), (B, "", 6)]


@pytest.mark.parametrize("lines_per_chunk", [1, 2, 1024])
def test_concatenated_maps_keep_only_outermost_braces(run, lines_per_chunk):
    maps_by_destination = {
        A: ["{}", '{"a":4}', ' {"a":5}\n', "{}"],
        B: ["{", "}", "{", "}"],
        C: ["{"],
        D: ["x{", None, "NA", "}y"],
    }
    patterns = [
        make_pattern_row(destination, raw_map)
        for destination, raw_maps in maps_by_destination.items()
        for raw_map in raw_maps
    ]
    options = {"lines_per_chunk": lines_per_chunk}
    result = run(
        "concat_origin_maps", patterns, ["poi_cbg", "n_lines", "merged_text"], options
    )
    assert result == [
        (A, 4, '{,"a":4, "a":5\n,}'),
        (B, 4, "{,,,}"),
        (C, 1, "{"),
        (D, 2, "x,y"),
    ]


def test_home_and_daytime_maps_are_exploded_independently(run):
    patterns = [
        make_pattern_row(None, '{"7":4,"CA:1":5,"7":9}', naics=None, daytime={}),
        make_pattern_row(A, "{", daytime=None),
    ]
    assert run(
        "explode_origins",
        patterns,
        ["origin_kind", "origin", "origin_cbg", "visitor_count"],
    ) == [
        ("daytime", None, None, None),
        ("home", "7", "000000000007", 9),
        ("home", "CA:1", None, 5),
    ]


def test_place_version_spans_missing_month_and_reverted_value_starts_new_version(run):
    names = [(JAN, "Old"), (MAR, "Old"), (APR, "Typo"), (APR, "NA"), (MAY, "Old")]
    places = [make_place_row(1, 0.005, month=month, name=name) for month, name in names]
    assert run(
        "place_history",
        columns=["valid_from", "valid_to", "location_name"],
        places=places,
    ) == [(JAN, APR, "Old"), (APR, MAY, None), (MAY, None, "Old")]


def test_population_ties_break_by_code_and_missing_metro_leaves_ranking(run):
    ranking = run(
        "metro_population_ranking",
        msa_pop=[(Y, 4), (Y, 6), (X, 10)],
        msa_pop_later=[(Y, None), ("1", 9)],
    )
    assert ranking == [(X, 10, None, 1, None, "leaves"), (Y, 10, 0, 2, 1, "stays")]


def test_reports_undercount_from_last_wins_deduplication(run):
    patterns = [make_pattern_row(A, {B: 10, C: 5}), make_pattern_row(A, {B: 5})]
    assert run("last_wins_undercount", patterns) == [
        (JAN, "01073", "Dining", 2, 1, 10, 20, 0.5)
    ]


def test_including_furniture_stores_can_reduce_flow_count(run):
    patterns = [
        make_pattern_row(A, {A: 7, B: 10}, naics="445"),
        make_pattern_row(A, {A: 7, B: 4, C: 5}, naics="449"),
    ]
    assert run("taxonomy_fix_impact", patterns) == [
        (JAN, B, A, 10, 4, -6),
        (JAN, C, A, 0, 5, 5),
    ]


def test_coverage_counts_empty_maps_and_floor_share_is_null_without_entries(run):
    patterns = [
        make_pattern_row(A, {A: 4, B: 6, "CA:1": 5, "?": 7}, raw=15),
        make_pattern_row(A, {}, raw=5),
        make_pattern_row(R, {}, raw=3),
    ]
    assert run("origin_coverage", [*patterns, make_pattern_row(A, {A: 9}, raw=0)]) == [
        (JAN, "01", "Dining", 2, 20, 10, 5, 7, 0.5, 0.5),
        (JAN, "04", "Dining", 1, 3, 0, 0, 0, 0.0, None),
    ]


def test_flow_within_unknown_block_group_counts_as_inflow_and_outflow(run):
    patterns = [make_pattern_row(U, {U: 4}), make_pattern_row(A, {U: 5, R: 6}, MAR)]
    assert run("unknown_block_groups", patterns) == [
        (U, 9, 4, JAN, MAR, True),
        (R, 6, 0, MAR, MAR, False),
    ]


def test_place_on_shared_boundary_matches_either_block_group(run):
    patterns = [
        make_pattern_row(reported_cbg, {}, place_id=place_id)
        for place_id, reported_cbg in ((1, B), (2, C), (3, A), (4, A))
    ]
    assert run(
        "poi_cbg_mismatch",
        patterns,
        places=[
            make_place_row(1, 0.01),
            make_place_row(2, 0.01),
            make_place_row(3, 50.0),
        ],
    ) == [
        (1, B, B, "match"),
        (2, C, A, "mismatch"),
        (3, A, None, "unlocated"),
        (4, A, None, "no_place"),
    ]


def test_counts_exactly_at_threshold_are_not_anomalies(run):
    totals_by_place = {1: (10, 30, 30, 90), 2: (9, 29, 31, 91), 3: (1, 30, 900)}
    patterns = [
        make_pattern_row(A, {}, month, place_id=place_id, raw=total)
        for place_id, monthly_totals in totals_by_place.items()
        for month, total in zip((JAN, FEB, MAR, APR), monthly_totals)
    ]
    assert run("visitor_anomalies", patterns) == approx_rows(
        (2, JAN, 9, 30, 0.3, "drop"), (2, APR, 91, 30, 91 / 30, "spike")
    )


def test_totals_match_across_geography_levels(run):
    result = run(
        "od_by_geography",
        [make_pattern_row(A, {B: 4, D: 5}), make_pattern_row(A, {B: 6}, naics="611")],
    )
    assert [(row[0], *row[2:4], *row[5:]) for row in result if row[4] == "All"] == [
        ("county", A[:5], A[:5], 10, 2),
        ("county", D[:5], A[:5], 5, 1),
        ("state", "01", "01", 15, 3),
        ("tract", A[:11], A[:11], 10, 2),
        ("tract", D[:11], A[:11], 5, 1),
    ]


def test_inter_metro_net_flows_sum_to_zero_and_missing_direction_is_omitted(run):
    patterns = [
        make_pattern_row(A, {D: 9, R: 50}),
        make_pattern_row(D, {A: 4}),
        make_pattern_row(D, {B: 6}, FEB),
    ]
    assert run("inter_metro_flows", patterns) == [
        (JAN, "Dining", X, Y, 4, 9, -5),
        (JAN, "Dining", Y, X, 9, 4, 5),
        (FEB, "Dining", X, Y, 6, 0, 6),
    ]


def test_self_containment_is_null_for_metro_with_only_inflow(run):
    assert run(
        "metro_self_containment",
        [
            make_pattern_row(A, {B: 30, R: 7}),
            make_pattern_row(D, {A: 4}),
            make_pattern_row(R, {A: 6}),
        ],
    ) == [
        (JAN, X, "Dining", 30, 10, 7, 0.75, 15.0),
        (JAN, Y, "Dining", 0, 0, 4, None, None),
    ]


def test_tied_recovery_ratios_share_a_rank(run):
    baseline_month = date(2019, 1, 1)
    patterns = [
        make_pattern_row(A, {A: 8}, baseline_month),
        make_pattern_row(A, {A: 4}),
        make_pattern_row(D, {D: 20}, baseline_month),
        make_pattern_row(D, {D: 10}),
    ]
    assert run("metro_recovery", [*patterns, make_pattern_row(A, {A: 5}, FEB)]) == [
        (X, "Dining", 1, 8, 4, 0.5, 1),
        (X, "Dining", 2, 0, 5, None, None),
        (Y, "Dining", 1, 20, 10, 0.5, 1),
    ]


def test_month_without_flows_reports_previous_links_as_lost(run):
    assert run(
        "flow_persistence",
        [
            make_pattern_row(A, {B: 4, C: 4}),
            make_pattern_row(A, {B: 9}, FEB),
            make_pattern_row(C, {A: 4}, FEB),
        ],
    ) == approx_rows((FEB, X, "Dining", 1, 1, 1, 1 / 3), (MAR, X, "Dining", 0, 0, 2, 0))


def test_growth_rate_is_null_when_previous_inflow_is_zero(run):
    assert [
        row[2:]
        for row in run(
            "monthly_inflow_change",
            [make_pattern_row(A, {B: 8}), make_pattern_row(A, {B: 5}, MAR)],
        )
    ] == [
        (JAN, 8, None, None, 8),
        (FEB, 0, -8, -1, 8),
        (MAR, 5, 5, None, 13),
        (APR, 0, -5, -1, 13),
        (MAY, 0, 0, None, 13),
    ]


def test_overlap_of_home_and_daytime_origins(run):
    patterns = [
        make_pattern_row(A, {A: 5, B: 15}, daytime={A: 4, C: 4}),
        make_pattern_row(B, {A: 4}, daytime={B: 4}),
        make_pattern_row(C, {A: 4}),
    ]
    assert [(row[1], *row[3:]) for row in run("home_vs_daytime_flows", patterns)] == [
        (A, 20, 8, 1, 0.25),
        (B, 4, 4, 0, 0),
        (C, 4, 0, 0, None),
    ]


def test_tied_origins_rank_by_id_and_share_denominator_includes_all_origins(run):
    home_origins = {f"{number:012d}": 5 for number in range(20, 0, -1)}
    assert [
        row[3:]
        for row in run(
            "top_origins_per_destination", [make_pattern_row(A, home_origins)]
        )
    ] == [(rank, f"{rank:012d}", 5, 0.05) for rank in range(1, 11)]


def test_trade_area_stops_at_exactly_80_percent_cumulative_share(run):
    patterns = [
        make_pattern_row(A, {D: 20, C: 10}, place_id=1),
        make_pattern_row(A, {D[1:]: 10, B: 10, "CA:1": 99}, FEB, place_id=1),
    ]
    assert run("place_trade_areas", patterns) == [(1, 2024, 3, 50, [D, B], 40)]


def test_destination_entropy_aggregates_across_categories(run):
    patterns = [
        make_pattern_row(A, {A: 4, B: 7}),
        make_pattern_row(A, {A: 6}, naics="621"),
        make_pattern_row(C, {A: 10}),
    ]
    assert run("origin_activity_profile", patterns) == approx_rows(
        (JAN, A, 14, 0, 6, 0, 0, 2, math.log(2)), (JAN, B, 7, 0, 0, 0, 0, 1, 0)
    )


def test_visitors_per_place_keeps_block_groups_without_places_or_visitors(run):
    places = [
        make_place_row(1, 0.005),
        make_place_row(2, 0.006),
        make_place_row(3, 0.015),
    ]
    assert run(
        "visitors_per_place",
        [make_pattern_row(A, {B: 9}), make_pattern_row(U, {B: 4})],
        places=places,
    ) == [(A, "Dining", 9, 2, 4.5), (B, "Dining", 0, 1, 0), (U, "Dining", 4, 0, None)]


def test_distance_bands_and_local_trips(run):
    patterns = [
        make_pattern_row(A, {A: 10, U: 99}),
        make_pattern_row(B, {A: 6}),
        make_pattern_row(C, {A: 4}),
    ]
    assert [row[2:] for row in run("distance_decay", patterns)] == approx_rows(
        (0, 1, 10, 0.5, 0.5), (1, 1, 6, 0.3, 0.8), (2, 1, 4, 0.2, 1)
    )
    assert run("local_trip_share", patterns) == approx_rows(
        (JAN, A, X, 20, 16, 0.8, GRID_STEP_KM * math.sqrt((6 + 4 * 4) / 20))
    )


def test_category_mix_is_zero_for_single_category_and_one_for_uniform_distribution(run):
    places = [
        make_place_row(place_id, 0.005, naics)
        for place_id, naics in enumerate(("722", "611", "621", "445", "711"))
    ] + [make_place_row(9, 0.015)]
    area = 1.11195**2
    assert run("place_density", places=places) == approx_rows(
        (A, 5, area, 5 / area, 1), (B, 1, area, 1 / area, 0)
    )


def test_hot_spot_score_is_null_when_neighbourhood_covers_entire_metro(run):
    # The mean is 3 and the standard deviation is sqrt(18), so A scores (9 - 6) / sqrt(18) and C (0 - 6) / sqrt(18).
    assert run(
        "inflow_hot_spots",
        [make_pattern_row(A, {B: 9})],
        ["geoid", "n_nearby", "z_score", "hot"],
    ) == approx_rows(
        (A, 2, 0.5**0.5, False),
        (B, 3, None, False),
        (C, 2, -(2**0.5), False),
        (D, 1, None, False),
    )


def test_dominant_flow_parent_requires_strictly_greater_inflow(run):
    assert run(
        "dominant_flow_regions",
        [
            make_pattern_row(A, {B: 5, C: 5}),
            make_pattern_row(B, {A: 5, C: 5}),
            make_pattern_row(C, {U: 4}),
        ],
    ) == [(A, 10, None, A, 0), (B, 10, None, B, 0), (U, 0, C, A, 2), (C, 4, A, A, 1)]


def test_files_are_selected_by_name_and_month(run):
    file_names = [
        "Foot-2024-02-01",
        "Foot-2024-06-01",
        "Foot-2024-13-01",
        "foot-2024-01-01",
    ]
    columns = [
        "source_file",
        "month_label",
        "selected",
        "in_home_flows",
        "in_daytime_flows",
    ]
    patterns = [pattern(name, 1, "722", A, {}) for name in file_names]
    assert [row[1:] for row in run("scan_files_by_month", patterns, columns)] == [
        ("02", True, True, False),
        ("06", True, False, False),
        (None, True, False, False),
        ("01", False, False, False),
    ]


def test_restated_records_and_redelivered_places_are_deduplicated(run):
    patterns = [
        make_pattern_row(A, {B: 50, C: 4}, place_id=1),
        make_pattern_row(A, {B: 5}, place_id=1),
        make_pattern_row(A, {B: 6}, place_id=2),
    ]
    assert run(
        "monthly_od_home_restated", patterns, ["visitor_home_cbgs", "visitor_count"]
    ) == [(B, 11)]
    places = [
        make_place_row(1, 0.005),
        make_place_row(1, 0.015, month=FEB),
        make_place_row(2, 0.015),
        make_place_row(2, 0.015),
    ]
    assert [row[:4] for row in run("count_places", places=places)] == [
        (A, "Dining", 1, 0),
        (B, "Dining", 3, 2),
    ]


def test_turnover_is_null_when_previous_month_is_missing(run):
    visitors_by_month = {JAN: {1: 10, 2: 20}, FEB: {1: 15, 3: 7, 4: 8}, APR: {1: 9}}
    patterns = [
        make_pattern_row(A, {}, month, place_id=place_id, raw=total)
        for month, place_totals in visitors_by_month.items()
        for place_id, total in place_totals.items()
    ]
    assert run(
        "place_turnover", [*patterns, make_pattern_row(A, {}, naics="611", raw=5)]
    ) == [
        (JAN, "Dining", 2, None, None, 30, None),
        (JAN, "Education", 1, None, None, 5, None),
        (FEB, "Dining", 3, 2, 1, 30, 0.5),
        (FEB, "Education", 0, 0, 1, 0, None),
        (APR, "Dining", 1, None, None, 9, None),
    ]


def test_excess_travel_is_zero_when_all_visits_are_to_nearest_place(run):
    result = run(
        "excess_travel",
        [make_pattern_row(A, {A: 10, C: 10})],
        places=[make_place_row(1, 0.0001)],
    )
    assert (
        result == approx_rows((X, "Dining", 20, GRID_STEP_KM, GRID_STEP_KM, 0))
        and result[0][-1] == 0
    )


def test_travel_beyond_nearest_place_is_excess_even_if_visited_place_is_unlisted(run):
    result = run(
        "excess_travel",
        [make_pattern_row(C, {A: 10, C: 30})],
        places=[make_place_row(1, 0.019), make_place_row(2, 0.005, "611")],
    )
    assert result == approx_rows(
        (X, "Dining", 40, GRID_STEP_KM / 2, GRID_STEP_KM / 4, GRID_STEP_KM / 4)
    )


def test_censored_visitors_are_estimated_for_places_without_floor_counts(run):
    patterns = [
        make_pattern_row(A, {}, raw=3),
        make_pattern_row(B, {A: 9, "CA:1": 5}, raw=16),
        make_pattern_row(C, "{broken", raw=8),
    ]
    assert run(
        "estimate_censored_flows",
        patterns,
        ["poi_cbg", "visitor_home_cbgs", "hidden_visitors"],
    ) == approx_rows((A, None, 3), (B, None, 2), (B, A, 0))


def test_valid_geometry_requires_exactly_one_geojson_object(run):
    square = to_geojson([ring(0, 0, 1, 1)])
    geometries = [
        f" {square}\n",
        square + " junk}",
        square + square,
        f"{square},{square}",
        square + ',{"type":""}]',
        f"[{square}]",
        square.replace('"', "'"),
        f'{{"type":"Polygon","coordinates":"{[ring(0, 0, 1, 1)]}"}}',
    ]
    block_groups = [
        (f"{index:012d}", 0.0, 0.0, geometry)
        for index, geometry in enumerate(geometries)
    ]
    assert [row[1] for row in run("scan_boundaries", block_groups=block_groups)] == [
        True
    ] + [False] * 7


def test_non_metro_flows_are_filtered_before_shuffle(spark, tmp_path):
    flow_parts_df = Dataset(
        spark,
        write_tables(tmp_path, **LOOKUP_TABLES, patterns=[make_pattern_row(A, {B: 4})]),
    ).metro_flow_parts()
    post_shuffle_plan, pre_shuffle_plan = (
        flow_parts_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Exchange hashpartitioning", 1)
    )
    assert "Join" not in post_shuffle_plan and "Filter" not in post_shuffle_plan
    assert "BroadcastHashJoin" in pre_shuffle_plan.partition("Generate posexplode")[2]


def test_with_empty_destinations_explodes_maps_only_once(spark, tmp_path):
    patterns_df = Dataset(
        spark, write_tables(tmp_path, patterns=[make_pattern_row(A, {})])
    ).pattern_lines()
    with patch.object(flows, "materialize", wraps=flows.materialize) as materialize_spy:
        dfs = [
            flows.with_empty_destinations(patterns_df),
            *(call.args[0] for call in materialize_spy.call_args_list),
        ]
    assert (
        sum(
            df._jdf.queryExecution().executedPlan().toString().count("Generate")
            for df in dfs
        )
        == 1
    )
