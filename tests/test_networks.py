"""Test graph algorithms against brute-force reference implementations and result invariants."""

import heapq
import random
from collections import Counter, defaultdict
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest

from blockflow.operators import similarity
from blockflow.operators.agglomeration import (
    agglomerate,
    compact_districts,
    modularity_gain,
)
from blockflow.operators.districts import build_districts
from blockflow.operators.graphs import (
    resolve_roots,
    connected_components,
    hops_to_sources,
)
from blockflow.operators.propagation import embed_nodes, pagerank
from blockflow.operators.similarity import find_top_k_similar
from blockflow.plans.places.access import hops_to_health_care
from blockflow.scratch import materialize, get_scratch_root
from blockflow.session import temporary_settings
from tests.support import (
    SimulatedJobFailure,
    get_broadcast_row_counts,
    run_duckdb_query,
    find_connected_components,
    create_df,
    collect_sorted_rows,
)

LINK_SCHEMA = {"origin": "bigint", "destination": "bigint", "visitors": "bigint"}
PAIR_SCHEMA = {
    "graph": "string",
    "a": "bigint",
    "b": "bigint",
    "weight": "bigint",
    "contact": "bigint",
}


def study_links(data_dir):
    return [
        (row["origin"], row["destination"], row["visitors"])
        for row in run_duckdb_query(data_dir, "study_links").to_pylist()
    ]


def test_connected_components_across_multiple_tasks(spark):
    rng = random.Random(7)
    chain_links = [(node, node + 1) for node in range(400)]
    hub_links = [(5000, node) for node in range(4000, 4400)]
    random_links = [
        (rng.randrange(1000, 1600), rng.randrange(1000, 1600)) for _ in range(350)
    ]
    links = [*chain_links, *hub_links, *random_links, (-9, -9)]
    expected = find_connected_components(
        {node for link in links for node in link}, links
    )
    assert collect_sorted_rows(
        connected_components(create_df(spark, links, a="bigint", b="bigint"), 150)
    ) == sorted(expected.items())


def test_resolve_roots_handles_deep_trees(spark):
    forest_df = create_df(
        spark,
        [(0, None), (500, None), *[(node, node - 1) for node in range(1, 70)]],
        node="bigint",
        parent="bigint",
    )
    assert collect_sorted_rows(resolve_roots(forest_df), "node", "root", "depth") == [
        (node, 0, node) for node in range(70)
    ] + [(500, 500, 0)]


def breadth_first_search(links, sources):
    visited, frontier, hops = {}, {source: source for source in sources}, 0
    while frontier:
        visited.update({node: (hops, source) for node, source in frontier.items()})
        candidates = sorted(
            ((frontier[a], b) for a, b in links if a in frontier and b not in visited),
            reverse=True,
        )
        frontier, hops = {node: source for source, node in candidates}, hops + 1
    return visited


def test_hops_to_sources_matches_bfs_across_multiple_tasks(spark):
    rng = random.Random(8)
    grid_links = [
        (node, node + step)
        for node in range(600)
        for step in (1, 10)
        if rng.random() < 0.7
    ]
    links = grid_links + [(b, a) for a, b in grid_links]
    sources = [3, 7, 250, 9999]
    hops_df = hops_to_sources(
        create_df(spark, links, a="bigint", b="bigint"),
        create_df(spark, zip(sources), node="bigint"),
        400,
    )
    assert collect_sorted_rows(hops_df, "node", "hops", "source") == sorted(
        (node, *label) for node, label in breadth_first_search(links, sources).items()
    )


def test_hops_to_health_care(spark, odd_dir):
    links = [
        (row["geoid"], row["neighbour"])
        for row in run_duckdb_query(odd_dir, "block_group_adjacency").to_pylist()
    ]
    health_care_geoids = [
        row["geoid"]
        for row in run_duckdb_query(odd_dir, "place_counts_by_block_group").to_pylist()
        if row["health"]
    ]
    expected = breadth_first_search(links, health_care_geoids)
    geoids = sorted(run_duckdb_query(odd_dir, "scan_boundaries")["geoid"].to_pylist())
    assert collect_sorted_rows(hops_to_health_care(spark, odd_dir)) == [
        (geoid, *expected.get(geoid, (None, None))) for geoid in geoids
    ]


def exact_pagerank(links):
    nodes = sorted({node for link in links for node in link[:2]})
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for origin, destination, visitors in links:
        transition_matrix[nodes.index(origin), nodes.index(destination)] += visitors * (
            origin != destination
        )
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - 0.85 * transition_matrix.T,
                np.full(len(nodes), 0.15 / len(nodes)),
            ),
        )
    )


def test_pagerank_handles_cycles_dangling_nodes_and_self_loops(spark):
    links = [
        (1, 2, 5),
        (2, 1, 1),
        (3, 4, 1),
        (4, 5, 1),
        (5, 3, 1),
        (6, 6, 9),
        (7, 8, 2),
        (7, 1, 6),
        (7, 7, 50),
        (40, 3, 1),
    ]
    links += [(node, node + 1, 1) for node in range(10, 40)]
    original_conf = spark.conf.getAll
    assert dict(
        collect_sorted_rows(pagerank(create_df(spark, links, **LINK_SCHEMA)))
    ) == pytest.approx(exact_pagerank(links), rel=2e-8)
    assert spark.conf.getAll == original_conf


def assert_top_k_similar(actual, links, k):
    origins, destinations = (
        sorted({link[endpoint] for link in links}) for endpoint in (0, 1)
    )
    catchments = np.zeros((len(destinations), len(origins)))
    for origin, destination, visitors in links:
        catchments[destinations.index(destination), origins.index(origin)] = visitors
    catchments /= np.linalg.norm(catchments, axis=1, keepdims=True)
    similarity_matrix = catchments @ catchments.T * (1 - np.eye(len(destinations)))
    for destination, row in zip(destinations, similarity_matrix):
        matches = sorted(
            (rank, score, neighbour)
            for query_id, neighbour, score, rank in actual
            if query_id == destination
        )
        assert [rank for rank, _, _ in matches] == list(
            range(1, len({neighbour for _, _, neighbour in matches}) + 1)
        )
        assert [score for _, score, _ in matches] == pytest.approx(
            sorted(row[row > 0], reverse=True)[:k]
        )
        assert [score for _, score, _ in matches] == pytest.approx(
            [row[destinations.index(neighbour)] for _, _, neighbour in matches]
        )


def test_top_k_similar_handles_origin_shared_by_many_destinations(spark):
    rng = random.Random(9)
    links = [
        (origin, place, rng.randint(1, 30))
        for place in range(120)
        for origin in {0, *rng.sample(range(200), place % 6)}
    ]
    links += [(900, 500, 4), (901, 501, 4), (901, 502, 8)]
    assert_top_k_similar(
        collect_sorted_rows(
            find_top_k_similar(
                create_df(spark, links, **LINK_SCHEMA), 3, champions_per_origin=120
            )
        ),
        links,
        3,
    )


def test_candidate_pruning_keeps_high_recall_and_exact_cosine_similarity(spark):
    rng, catchments = np.random.default_rng(17), np.zeros((800, 400))
    for place, catchment in enumerate(catchments):
        origins = (place // 2 + rng.normal(0, 8, 25).astype(int)) % 400
        catchment[origins], catchment[0] = 4 + rng.pareto(1.5, 25) // 0.2, rng.integers(
            4, 40
        )
    links = [
        (int(origin), int(place), int(catchments[place, origin]))
        for place, origin in np.argwhere(catchments)
    ]
    catchments /= np.linalg.norm(catchments, axis=1, keepdims=True)
    similarity_matrix = catchments @ catchments.T * (1 - np.eye(800))
    actual = collect_sorted_rows(
        find_top_k_similar(
            create_df(spark, links, **LINK_SCHEMA), 5, champions_per_origin=24
        )
    )
    assert [row[2] for row in actual] == pytest.approx(
        [similarity_matrix[place, neighbour] for place, neighbour, _, _ in actual]
    )
    fifth_best = np.sort(similarity_matrix)[:, -5]
    assert (
        sum(score >= fifth_best[place] - 1e-9 for place, _, score, _ in actual)
        >= 0.9 * 5 * 800
    )


@pytest.mark.parametrize("hub_shares", [[1 / 10], [1 / 3], [1 / 10, 1 / 10, 1 / 5]])
def test_high_weight_hubs_do_not_reduce_top_k_recall(spark, hub_shares):
    rng, links = random.Random(3), []
    for place in range(400):
        origins = {(place // 2 + int(rng.gauss(0, 25))) % 600 for _ in range(20)}
        local_links = [
            (origin, place, int(4 * rng.paretovariate(2))) for origin in origins
        ]
        total = sum(visitors for _, _, visitors in local_links) / (1 - sum(hub_shares))
        links += local_links + [
            (1000 + hub, place, round(share * total))
            for hub, share in enumerate(hub_shares)
        ]
    assert_top_k_similar(
        collect_sorted_rows(
            find_top_k_similar(create_df(spark, links, **LINK_SCHEMA), 5)
        ),
        links,
        5,
    )


def test_top_k_similar_finds_neighbours_outside_top_candidates_per_origin(spark):
    rng = random.Random(5)
    links = [
        (origin, place, rng.randint(1, 99))
        for place in range(600)
        for origin in rng.sample(range(6), 4)
    ]
    assert_top_k_similar(
        collect_sorted_rows(
            find_top_k_similar(create_df(spark, links, **LINK_SCHEMA), 5)
        ),
        links,
        5,
    )


def test_hub_candidate_pairs_scale_linearly_with_destinations(spark):
    def count_candidate_pairs(n_places):
        links = [
            (origin, place, 4 + place % 7)
            for place in range(n_places)
            for origin in (0, 1 + place // 3)
        ]
        with patch.object(similarity, "_best", wraps=similarity._best) as ranking_spy:
            find_top_k_similar(create_df(spark, links, **LINK_SCHEMA), 5)
        return max(call.args[0].count() for call in ranking_spy.call_args_list)

    assert count_candidate_pairs(1200) == pytest.approx(
        4 * count_candidate_pairs(300), rel=0.1
    )


def compute_group_shares(links, group_by_node):
    """Return each group's share of total weighted degree and each group pair's share of total link weight."""
    total_weight = sum(link[2] for link in links)
    degree = Counter()
    adjacency = defaultdict(Counter)
    for a, b, weight in links:
        for group, neighbour in (
            (group_by_node[a], group_by_node[b]),
            (group_by_node[b], group_by_node[a]),
        ):
            degree[group] += weight / total_weight / 2
            adjacency[group][neighbour] += weight / total_weight
    return degree, adjacency


def greedy_modularity(links):
    degree, adjacency = compute_group_shares(
        links, {node: node for link in links for node in link[:2]}
    )

    def modularity_loss(a, b):
        return 2 * degree[a] * degree[b] - adjacency[a][b]

    modularity = -sum(share**2 for share in degree.values())
    queue = sorted(
        (modularity_loss(a, b), a, b) for a in adjacency for b in adjacency[a] if a < b
    )
    while queue and queue[0][0] < 0:
        queued_loss, a, b = heapq.heappop(queue)
        if b not in adjacency.get(a, ()):
            continue
        if modularity_loss(a, b) > queued_loss:
            heapq.heappush(queue, (modularity_loss(a, b), a, b))
            continue
        modularity -= modularity_loss(a, b)
        source, target = sorted((a, b), key=lambda group: len(adjacency[group]))
        degree[target] += degree[source]
        for neighbour, share in adjacency.pop(source).items():
            del adjacency[neighbour][source]
            if neighbour != target:
                adjacency[target][neighbour] = adjacency[neighbour][target] = (
                    adjacency[target][neighbour] + share
                )
                heapq.heappush(
                    queue, (modularity_loss(target, neighbour), target, neighbour)
                )
    return modularity


def assert_valid_communities(links, community_by_node):
    """Assert the community invariants for a single graph and return its modularity."""
    nodes = {node for link in links for node in link[:2]}
    intra_community_links = [
        (a, b) for a, b, _ in links if community_by_node[a] == community_by_node[b]
    ]
    assert find_connected_components(nodes, intra_community_links) == {
        node: community_by_node[node] for node in nodes
    }
    degree, adjacency = compute_group_shares(links, community_by_node)
    assert all(
        adjacency[a][b] - 2 * degree[a] * degree[b] <= 1e-12
        for a in adjacency
        for b in adjacency[a]
        if a != b
    )
    modularity = sum(
        adjacency[group][group] / 2 - degree[group] ** 2 for group in degree
    )
    assert modularity >= greedy_modularity(links) - 0.05
    return modularity


def generate_planted_partition_pairs(rng, n_nodes=240, community_size=20):
    pairs = [(a, b) for b in range(n_nodes) for a in range(b)]
    return [
        (a, b, rng.randint(4, 30))
        for a, b in pairs
        if rng.random() < (0.4 if a // community_size == b // community_size else 0.005)
    ]


def test_communities_in_large_graph_with_hub_are_independent_of_partitioning(spark):
    rng, weights = random.Random(10), Counter()
    for node in range(1, 4500):
        local_neighbours = [node // 50 * 50 + rng.randrange(50) for _ in range(4)]
        for neighbour in {
            *local_neighbours,
            *[rng.randrange(4500)] * (node % 4 == 0),
            *[0] * (node % 3 == 0),
        } - {node}:
            weights[min(node, neighbour), max(node, neighbour)] += rng.randint(4, 30)
    links = [(*pair, weight) for pair, weight in weights.items()] + [
        (0, leaf, 4) for leaf in range(5000, 5300)
    ]

    def detect_communities(n_partitions):
        with temporary_settings(
            spark, {"spark.sql.shuffle.partitions": str(n_partitions)}
        ):
            pairs_df = create_df(
                spark, [("metro", *link, 0) for link in links], **PAIR_SCHEMA
            ).repartition(n_partitions)
            return dict(
                collect_sorted_rows(
                    agglomerate(materialize(pairs_df), modularity_gain()),
                    "node",
                    "group",
                )
            )

    community_by_node = detect_communities(5)
    assert_valid_communities(links, community_by_node)
    assert detect_communities(1) == community_by_node


def assert_valid_districts(district_by_node, borders, max_size):
    assert (
        find_connected_components(
            district_by_node,
            [(a, b) for a, b in borders if district_by_node[a] == district_by_node[b]],
        )
        == district_by_node
    )
    sizes = Counter(district_by_node.values())
    assert max(sizes.values()) <= max_size
    assert all(
        sizes[district_by_node[a]] + sizes[district_by_node[b]] > max_size
        for a, b in borders
        if district_by_node[a] != district_by_node[b]
    )


def generate_adjacent_pairs():
    weights = {
        (a, b): weight
        for a, b, weight in generate_planted_partition_pairs(random.Random(11))
    }
    borders = {(a, a + step) for a in range(235) for step in (1, 5)}
    return [
        ("metro", *pair, weights.get(pair, 0), int(pair in borders))
        for pair in borders | weights.keys()
    ], borders


def test_border_refinement_increases_intra_district_weight_regardless_of_partitioning(
    spark,
):
    pairs, borders = generate_adjacent_pairs()

    def assign_districts(border_passes, n_partitions):
        with temporary_settings(
            spark, {"spark.sql.shuffle.partitions": str(n_partitions)}
        ):
            pairs_df = materialize(
                create_df(spark, pairs, **PAIR_SCHEMA).repartition(n_partitions)
            )
            return dict(
                collect_sorted_rows(
                    build_districts(pairs_df, 6, border_passes), "node", "group"
                )
            )

    def sum_intra_district_weight(district_by_node):
        return sum(
            weight
            for _, a, b, weight, _ in pairs
            if district_by_node[a] == district_by_node[b]
        )

    refined_districts = assign_districts(2, 5)
    assert_valid_districts(refined_districts, borders, 6)
    assert sum_intra_district_weight(refined_districts) > sum_intra_district_weight(
        assign_districts(0, 1)
    )
    assert assign_districts(2, 1) == refined_districts


def test_build_districts_does_not_broadcast_links(spark):
    n_nodes = 40
    pairs = [
        ("town", a, b, 1, int(b == a + 1)) for b in range(n_nodes) for a in range(b)
    ]
    with patch(
        "blockflow.operators.districts.spread_by", side_effect=SimulatedJobFailure
    ) as mock_spread_by, pytest.raises(SimulatedJobFailure):
        build_districts(materialize(create_df(spark, pairs, **PAIR_SCHEMA)), max_size=1)
    assert max(get_broadcast_row_counts(mock_spread_by.call_args.args[0])) <= n_nodes


def test_agglomerate_builds_maximal_districts_and_cleans_up_intermediate_tables(spark):
    pairs, borders = generate_adjacent_pairs()
    tables_before = set(Path(get_scratch_root(spark)).iterdir())
    members_df = agglomerate(
        create_df(spark, pairs, **PAIR_SCHEMA), compact_districts(6)
    )
    assert len(set(Path(get_scratch_root(spark)).iterdir()) - tables_before) == 1
    assert_valid_districts(
        dict(collect_sorted_rows(members_df, "node", "group")), borders, 6
    )


def test_embeddings_rank_held_out_links_above_random_pairs(spark):
    rng = random.Random(12)
    links = generate_planted_partition_pairs(rng)
    rng.shuffle(links)
    holdout_links = links[:150]
    train_links = links[150:]
    embeddings = {
        node: np.array(vector)
        for node, vector in embed_nodes(
            create_df(spark, train_links, **LINK_SCHEMA)
        ).collect()
    }
    holdout_scores = np.array(
        [embeddings[a] @ embeddings[b] for a, b, _ in holdout_links]
    )
    random_scores = np.array(
        [
            embeddings[a] @ embeddings[b]
            for a, b in (rng.sample(sorted(embeddings), 2) for _ in range(500))
        ]
    )
    assert (holdout_scores[:, None] > random_scores).mean() > 0.85
