"""Tests for triangle counts, k-cores and contact matrices against brute force and hand-computed cases."""

import random
from collections import defaultdict
from datetime import datetime
from itertools import combinations, pairwise

import pytest

from blockflow.operators.cohesion import compute_cohesion_metrics
from blockflow.operators.mixing import compute_homogeneous_contacts
from blockflow.plans.networks.structure import county_contact_matrix
from tests.support import create_df, pattern, collect_sorted_rows, write_tables

METRIC_COLUMNS = ["degree", "triangles", "clustering", "core_number"]


def brute_force_cohesion(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    core_numbers, remaining, k = {}, set(adjacency), 1
    while remaining:
        while low_degree_nodes := {
            node for node in remaining if len(adjacency[node] & remaining) < k
        }:
            remaining -= low_degree_nodes
        core_numbers |= dict.fromkeys(remaining, k)
        k += 1
    metrics = {}
    for node, neighbours in adjacency.items():
        triangle_flags = [b in adjacency[a] for a, b in combinations(neighbours, 2)]
        metrics[node] = (
            len(neighbours),
            sum(triangle_flags),
            sum(triangle_flags) / max(len(triangle_flags), 1),
            core_numbers[node],
        )
    return metrics


def create_links_df(spark, **graphs):
    rows = [(graph, *edge) for graph, edges in graphs.items() for edge in edges]
    return create_df(spark, rows, graph="string", a="bigint", b="bigint")


def test_metrics_for_clique_with_leaf_node(spark):
    edges_df = create_links_df(spark, metro=[*combinations(range(4), 2), (3, 4)])
    expected = [
        (0, 3, 3, 1.0, 3),
        (1, 3, 3, 1.0, 3),
        (2, 3, 3, 1.0, 3),
        (3, 4, 3, 0.5, 3),
        (4, 1, 0, 0.0, 1),
    ]
    assert (
        collect_sorted_rows(compute_cohesion_metrics(edges_df), "node", *METRIC_COLUMNS)
        == expected
    )


def test_metrics_are_exact_for_graphs_spanning_many_partitions(
    spark, without_broadcasts
):
    rng = random.Random(3)
    random_edges = {tuple(sorted(rng.sample(range(120), 2))) for _ in range(300)}
    large_graph = {
        *random_edges,
        *combinations(range(12), 2),
        *[(node, 500) for node in range(300)],
        *pairwise(range(500, 505)),
    }
    small_graph = [*pairwise(range(1000, 1100)), (1000, 1002)]
    metrics_df = compute_cohesion_metrics(
        create_links_df(spark, large=large_graph, small=small_graph), ends_per_share=300
    )
    assert {
        node: tuple(metrics)
        for node, *metrics in collect_sorted_rows(metrics_df, "node", *METRIC_COLUMNS)
    } == brute_force_cohesion([*large_graph, *small_graph])


def test_contacts_use_latest_record_and_last_value_of_duplicate_key(spark, tmp_path):
    january_file = "Foot-0-2024-01-01.csv.gz"
    june_file = "Foot-0-2024-06-01.csv.gz"
    restated_json = (
        '{"010730001001":50,"010730001001":4,"10730001001":2,"131210001001":4,"CA:1":9}'
    )
    rows = [
        pattern(january_file, 1, "722511", None, {"480010001001": 7}),
        pattern(
            "Foot-1-2024-01-01.csv.gz",
            1,
            "722511",
            None,
            restated_json,
            landed=datetime(2024, 3, 1),
        ),
        pattern(january_file, 2, "522110", None, {"131210001001": 8}, place_id=2),
        pattern(june_file, 1, "722511", None, {"131210001001": 5}),
    ]
    assert collect_sorted_rows(
        county_contact_matrix(spark, write_tables(tmp_path, patterns=rows))
    ) == [
        (2024, "01073", "01073", 1, pytest.approx(3.6)),
        (2024, "01073", "13121", 1, pytest.approx(2.4)),
        (2024, "13121", "13121", 2, pytest.approx(6.6)),
    ]


def test_chunking_long_vector_covers_each_pair_once(spark):
    rows = [(1, group, group) for group in range(1, 31)]
    contacts_df = compute_homogeneous_contacts(
        create_df(spark, rows, place="int", group="int", visitors="bigint"),
        ["place"],
        [],
        7,
    )
    expected = [
        (a, b, 1, pytest.approx(a * b / 465))
        for a in range(1, 31)
        for b in range(a, 31)
    ]
    assert collect_sorted_rows(contacts_df) == expected
