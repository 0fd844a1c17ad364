"""Shard documents evenly by row count while co-locating linked ones, using balanced label propagation.

Documents are initially assigned round-robin. In each pass, joins find the shard that holds most of each linked
document's neighbours and propose a move there (Ugander and Backstrom, 2013). Each pair of shards then gets a quota: the
number of moves proposed in the opposite direction, plus the target's free capacity. The highest-gain moves take
priority. Unlinked documents never affect the edge cut, so they skip the passes and fill the remaining capacity last.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockflow.llm.batches import lengths_to_offsets
from blockflow.llm.corpus import create_local_df, text_or_empty
from blockflow.operators.joins import broadcast_if_small, join_aggregates
from blockflow.operators.ordered import range_bucket, with_positions
from blockflow.scratch import IterationCheckpoint, materialize, materialize_with_metrics

N_SHARDS = 8
MAX_PASSES = 12

_UNLINKED = -1
_BUCKETS_PER_DOUBLING = 4
_BYTES_PER_QUOTA = 128


def shard_documents(
    documents: DataFrame,
    n_shards: int = N_SHARDS,
    links: DataFrame | None = None,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Assign each document a ``shard`` and a contiguous, zero-based ``slot``. Shard sizes differ by at most one row.

    Identical texts are linked, as are the id pairs in the two columns of ``links``; unknown and null ids are ignored.
    A group too large for one shard is split. The result also includes ``doc_id``, ``size`` (UTF-8 byte length plus 1)
    and ``text_crc32``. Null texts are treated as empty, and duplicate rows each get their own slot. Ties are broken by
    content hashes, so the result does not depend on the partitioning.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    text = text_or_empty().cast("binary")
    metadata = documents.select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    numbered = with_positions(
        materialize(metadata), [], ["doc_id", "text_hash"]
    ).withColumnRenamed("position", "node")
    nodes, metrics = materialize_with_metrics(numbered)
    capacities = metrics["rows"] // n_shards + (
        np.arange(n_shards) < metrics["rows"] % n_shards
    )
    edges = _build_duplicate_edges(nodes, capacities)
    if links is not None:
        src_nodes, dst_nodes = (
            nodes.select(
                F.col("doc_id").alias(side), F.col("node").alias(f"node_{side}")
            )
            for side in "ab"
        )
        link_edges = links.toDF("a", "b").join(src_nodes, "a").join(dst_nodes, "b")
        edges = edges.union(
            link_edges.selectExpr(
                "greatest(node_a, node_b)", "least(node_a, node_b)", "1D"
            )
        )
    assignments = propagate_labels(edges, capacities, max_passes)
    return _assign_slots(nodes, assignments, capacities).select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )


def propagate_labels(
    edges: DataFrame, capacities: np.ndarray, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Assign each linked ``node`` a ``shard`` within ``capacities``, using the pass with the lowest cut weight.

    ``edges`` holds (follower, leader, weight) rows. Node n starts in shard n mod k, which must fit the capacities.
    Neighbours moving simultaneously would only swap shards, so nodes that lead all their edges, such as star centres,
    alternate passes with the rest. Iteration stops when no edge is cut or two consecutive passes fail to lower the cut.
    """
    n_shards = len(capacities)
    edges = edges.toDF("a", "b", "weight").filter("a != b")
    directed_edges = materialize(
        edges.selectExpr(
            "stack(2, a, b, false, b, a, true) AS (node, neighbour, leads)", "weight"
        )
    )
    assignments = materialize(
        directed_edges.select("node")
        .distinct()
        .withColumn("shard", (F.col("node") % n_shards).cast("int"))
    )
    best_assignments = assignments
    best_cut = np.inf
    best_pass = 0
    best_checkpoint = IterationCheckpoint()
    checkpoint = IterationCheckpoint()
    for pass_index in range(max_passes + 1):
        proposals, metrics = checkpoint.replace_measured(
            _propose_moves(directed_edges, assignments), cut=F.sum("cut")
        )
        if (cut := metrics["cut"] or 0) < best_cut:
            best_assignments = proposals
            best_cut = cut
            best_pass = pass_index
            best_checkpoint, checkpoint = checkpoint, best_checkpoint
        if not cut or pass_index - best_pass >= 2 or pass_index == max_passes:
            break
        candidates = proposals.filter(
            (F.col("gain") > 0) & (F.col("leads") == bool(pass_index % 2))
        )
        accepted_moves = _apply_move_quotas(
            candidates, capacities - _count_shard_sizes(proposals, n_shards)
        ).select("node", F.col("target").alias("moved_to"))
        assignments = proposals.join(accepted_moves, "node", "left").select(
            "node", F.coalesce("moved_to", "shard").alias("shard")
        )
    checkpoint.release()
    return best_assignments.select("node", "shard")


def _build_duplicate_edges(nodes: DataFrame, capacities: np.ndarray) -> DataFrame:
    """Connect each group of duplicates as a star around one centre node, avoiding pairwise edges.

    A star's edge weights sum to about 1, so a large group cannot force small ones apart. Weights are powers of two, so
    sums do not depend on order. There are at most as many shard-filling groups as shards; other groups choose a centre
    outside those shards where possible.
    """
    text_key = ["text_hash", "text_crc32", "size"]
    initial_shard = F.col("node") % len(capacities)
    groups = nodes.groupBy(*text_key)
    fills_shard = F.count("*") >= int(capacities[0])
    large_groups = groups.agg(
        F.min("node").alias("node"), fills_shard.alias("fills")
    ).filter("fills")
    reserved_shards = [
        shard for (shard,) in large_groups.select(initial_shard).collect()
    ]
    preferred_centre = F.when(
        ~fills_shard, F.min(F.when(~initial_shard.isin(reserved_shards), F.col("node")))
    )
    stars = groups.agg(
        F.coalesce(preferred_centre, F.min("node")).alias("centre"),
        (F.count("*") - 1).alias("n_edges"),
    )
    weight = F.pow(0.5, F.length(F.bin("n_edges")) - 1)
    return join_aggregates(nodes, stars.filter("n_edges > 0"), text_key).select(
        "node", "centre", weight
    )


def _propose_moves(directed_edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each node's ``shard``, its ``cut`` edge weight, and the ``gain`` from moving to its best ``target``."""
    neighbours = directed_edges.join(
        assignments.toDF("neighbour", "shard"), "neighbour"
    )
    by_shard = (
        neighbours.unionByName(assignments, allowMissingColumns=True)
        .groupBy("node", "shard")
        .agg(
            F.coalesce(F.sum("weight"), F.lit(0.0)).alias("links"),
            F.bool_and("leads").alias("leads"),
            F.bool_or(F.isnull("neighbour")).alias("is_own"),
        )
    )
    internal_weight = F.max(F.when(F.col("is_own"), F.col("links")))
    return by_shard.groupBy("node").agg(
        F.max(F.when(F.col("is_own"), F.col("shard"))).alias("shard"),
        F.max_by("shard", F.struct("links", F.xxhash64("node", "shard"))).alias(
            "target"
        ),
        (F.max("links") - internal_weight).alias("gain"),
        (F.sum("links") - internal_weight).alias("cut"),
        F.bool_and("leads").alias("leads"),
    )


def _apply_move_quotas(candidates: DataFrame, free_capacity: np.ndarray) -> DataFrame:
    """Keep the moves within each shard pair's quota. Only counts per pair and gain bucket are collected."""
    candidates = candidates.withColumn(
        "band", F.floor(-F.log2("gain") * _BUCKETS_PER_DOUBLING)
    )
    bucket_counts = sorted(
        candidates.groupBy("band", "shard", "target").count().collect()
    )
    free_capacity = free_capacity.tolist()
    requested = Counter()
    quotas = Counter()
    for _, shard, target, count in bucket_counts:
        requested[shard, target] += count
    swaps = {
        (shard, target): min(count, requested[target, shard])
        for (shard, target), count in requested.items()
    }
    for _, shard, target, count in bucket_counts:
        n_swapped = min(count, swaps[shard, target])
        n_added = min(count - n_swapped, free_capacity[target])
        swaps[shard, target] -= n_swapped
        free_capacity[target] -= n_added
        free_capacity[shard] += n_added
        quotas[shard, target] += n_swapped + n_added
    if quotas == requested:
        return candidates
    quota_rows = [(*pair, quota) for pair, quota in quotas.items()]
    quotas_df = create_local_df(
        candidates.sparkSession, quota_rows, "shard int, target int, quota long"
    )
    ranked = with_positions(candidates, ["shard", "target"], ["node"], ["band"])
    quotas_df = broadcast_if_small(quotas_df, len(quota_rows) * _BYTES_PER_QUOTA)
    return ranked.join(quotas_df, ["shard", "target"]).filter("position < quota")


def _count_shard_sizes(assignments: DataFrame, n_shards: int) -> np.ndarray:
    counts = dict(assignments.groupBy("shard").count().collect())
    return np.array([counts.get(shard, 0) for shard in range(n_shards)])


def _assign_slots(
    nodes: DataFrame, assignments: DataFrame, capacities: np.ndarray
) -> DataFrame:
    """Number linked nodes within each shard. Number unlinked nodes globally and range-partition them into free slots."""
    shard_sizes = _count_shard_sizes(assignments, len(capacities))
    available_shards = np.flatnonzero(capacities > shard_sizes)
    range_starts = lengths_to_offsets((capacities - shard_sizes)[available_shards])[:-1]
    rows = zip(
        range(len(range_starts)),
        available_shards.tolist(),
        (shard_sizes[available_shards] - range_starts).tolist(),
    )
    free_ranges = create_local_df(
        nodes.sparkSession, list(rows), "share int, free_shard int, shift long"
    )

    labelled = materialize(
        nodes.join(assignments, "node", "left").fillna({"shard": _UNLINKED})
    )
    range_id = F.when(
        F.col("shard") == _UNLINKED, range_bucket("position", range_starts[1:].tolist())
    )
    return (
        with_positions(labelled, ["shard"], ["node"])
        .withColumn("share", range_id)
        .join(F.broadcast(free_ranges), "share", "left")
        .withColumns(
            {
                "shard": F.coalesce("free_shard", "shard"),
                "slot": F.expr("position + coalesce(shift, 0)"),
            }
        )
    )
