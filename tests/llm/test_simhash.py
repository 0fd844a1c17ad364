"""Tests for SimHash against a reference implementation, and anchor covering against an all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from blockflow.llm.anchors import find_spanning_edges
from blockflow.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from blockflow.scratch import materialize
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_documents,
    get_executed_plan,
    generate_prose,
)
from tests.support import find_connected_components, create_df, collect_sorted_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_hamming_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def flip_bits(value, positions):
    return value ^ sum(1 << position for position in positions)


@pytest.mark.parametrize("distance", [0, 1, 4, 5])
def test_matches_brute_force_for_every_split_of_differing_bits(spark, distance):
    rng = random.Random(distance)
    fingerprints = {0, 1, 2**63, 2**64 - 1}
    for n_low_bits in range(distance + 2):
        for n_high_bits in range(distance + 2 - n_low_bits):
            for base in (rng.getrandbits(64) for _ in range(25)):
                positions = rng.sample(range(32), n_low_bits) + rng.sample(
                    range(32, 64), n_high_bits
                )
                fingerprints |= {base, flip_bits(base, positions)}
    fingerprints = list(map(signed, fingerprints))
    edges = collect_sorted_rows(
        find_spanning_edges(
            create_df(spark, zip(fingerprints), fingerprint="bigint"), distance
        )
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, brute_force_hamming_pairs(fingerprints, distance)
    )


def test_tiling_skewed_anchor_preserves_connected_components(spark):
    rng = random.Random(6)
    bases = [
        rng.getrandbits(32) << 32 | flip_bits(12345, rng.sample(range(32), n % 2))
        for n in range(400)
    ]
    neighbours = [
        flip_bits(value, [rng.randrange(32), *rng.sample(range(32, 64), 3)])
        for value in bases
    ]
    fingerprints = list(map(signed, {*bases, *neighbours}))
    edges = collect_sorted_rows(
        find_spanning_edges(
            create_df(spark, zip(fingerprints), fingerprint="bigint"), 4, tile_side=40
        )
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, brute_force_hamming_pairs(fingerprints, 4)
    )


def test_dense_component_does_not_emit_all_pairs(spark):
    variable_bits = [3, 9, 14, 20, 27, 35, 41, 50, 58, 62]
    fingerprints = [
        flip_bits(2**40 + 77, positions)
        for size in range(11)
        for positions in combinations(variable_bits, size)
    ]
    edges = collect_sorted_rows(
        find_spanning_edges(
            create_df(spark, zip(fingerprints), fingerprint="bigint"), 4
        )
    )
    assert len(set(find_connected_components(fingerprints, edges).values())) == 1
    assert len(edges) < len(brute_force_hamming_pairs(fingerprints, 4)) / 10


def make_near_duplicates():
    words = generate_prose("base", 400).split()
    return [(100 + n, " ".join(words[: len(words) - 3 * n])) for n in range(40)]


def test_near_duplicate_groups_match_brute_force(spark):
    rows = [
        (doc_id, reference_simhash(text))
        for doc_id, text in make_edge_case_documents() + make_near_duplicates()
    ]
    fingerprints = {value for _, value in rows}
    components = find_connected_components(
        fingerprints, brute_force_hamming_pairs(fingerprints, 4)
    )
    assert len(set(components.values())) < len(fingerprints)

    def get_min_doc_id(value):
        return min(
            (
                doc_id
                for doc_id, other in rows
                if doc_id is not None and components[other] == components[value]
            ),
            default=None,
        )

    assert collect_sorted_rows(
        near_duplicate_groups(
            documents(spark, make_edge_case_documents() + make_near_duplicates())
        )
    ) == sort_rows(
        (doc_id, f"{value:016x}", get_min_doc_id(value)) for doc_id, value in rows
    )


def test_bit_counters_do_not_overflow_on_long_text():
    assert simhash(b"word " * 140_000) == reference_simhash("word word word word")


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = make_edge_case_documents()
    corpus_df = documents(
        spark, [*rows, (11, generate_prose("copy").upper().replace("É", "é"))]
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    dropped_rows = [(2, ""), rows[3], (None, None), (9, generate_prose("copy"))]
    assert deduplicated_df.dtypes == corpus_df.dtypes
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        documents(spark, set(rows).difference(dropped_rows))
    )


def test_texts_are_shuffled_only_once(spark, without_broadcasts):
    deduplicated_df = drop_near_duplicates(
        materialize(documents(spark, [(1, "a"), (2, "a")]))
    )
    assert "Exchange" not in get_executed_plan(deduplicated_df).partition("LeftSemi")[0]
