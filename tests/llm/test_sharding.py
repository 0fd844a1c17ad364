"""Tests that shards are balanced with contiguous slots, and that label propagation co-locates linked documents."""

import random
import zlib
from collections import Counter, defaultdict

from blockflow.llm.sharding import shard_documents
from tests.llm.support import documents, sort_rows, make_edge_case_documents
from tests.support import create_df


def validate_shard_layout(result_df, rows, n_shards):
    assignments = result_df.collect()
    slots_by_shard = defaultdict(list)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert sort_rows(row[:3] for row in assignments) == sort_rows(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded
    )
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    shard_sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) - min(shard_sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return assignments


def count_shards_per_text(assignments):
    return Counter(
        crc for crc, _ in {(row.text_crc32, row.shard) for row in assignments}
    )


def test_colocates_duplicates_regardless_of_input_partitioning(spark):
    rows = make_edge_case_documents() + [
        (100 + n, f"text {n % 40 if n < 130 else n}") for n in range(700)
    ]
    assignments = validate_shard_layout(
        shard_documents(documents(spark, rows)), rows, 8
    )
    assert set(count_shards_per_text(assignments).values()) == {1}
    assert sort_rows(
        shard_documents(documents(spark, rows[::-1], 5)).collect()
    ) == sort_rows(assignments)


def test_shards_stay_balanced_when_duplicate_group_exceeds_capacity(
    spark, without_broadcasts
):
    rows = [
        (n, "the same" if n % 3 == 0 else f"text {n % 30 if n < 90 else n}")
        for n in range(603)
    ]
    assignments = validate_shard_layout(
        shard_documents(documents(spark, rows)), rows, 8
    )
    ((top_shard, n_duplicates),) = Counter(
        row.shard for row in assignments if row.doc_id % 3 == 0
    ).most_common(1)
    assert n_duplicates >= 65
    assert all(
        row.doc_id % 3 == 0 or row.doc_id < 90
        for row in assignments
        if row.shard == top_shard
    )
    assert sum(count > 1 for count in count_shards_per_text(assignments).values()) == 1


def test_full_shards_swap_documents_to_reduce_edge_cut(spark):
    rng = random.Random(9)
    rows = [(n, f"text {n}") for n in range(240)]
    edges = [
        (a, b)
        for a in range(240)
        for b in range(a)
        if rng.random() < (0.6 if a // 12 == b // 12 else 0.002)
    ]
    edges_df = create_df(
        spark, [*edges, (1, 1), (2, None), (3, 9999)], citing="bigint", cited="bigint"
    )
    assignments = validate_shard_layout(
        shard_documents(documents(spark, rows), 4, edges_df, max_passes=5), rows, 4
    )
    shard_by_doc_id = {row.doc_id: row.shard for row in assignments}
    # Random assignment would cut 75% of the edges.
    assert sum(shard_by_doc_id[a] != shard_by_doc_id[b] for a, b in edges) < 0.35 * len(
        edges
    )


def test_fewer_documents_than_shards(spark):
    rows = [(1, "a"), (2, "a"), (3, None)]
    validate_shard_layout(shard_documents(documents(spark, rows)), rows, 8)
