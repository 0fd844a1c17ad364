"""Hamming-distance similarity join on 64-bit fingerprints using anchor points (Afrati et al., 2012).

Anchors are the codewords of a covering code: every value is within the covering radius of one anchor, its home anchor.
Each value is replicated to the anchors within that radius plus the distance threshold, which always include the home
anchors of all its matches. Each anchor then compares its replicas with the values whose home anchor it is.

A code over all 64 bits would need tens of thousands of replicas. However, if two fingerprints differ in at most d bits,
their low halves differ in at most d // 2 bits or their high halves in at most (d - 1) // 2. Each half is therefore
covered separately by the perfect Hamming code on 31 of its bits (radius 1, 2^27 anchors). In a matching pair, only the
value with the lower home anchor is replicated to the other's, giving about 95 replicas at d = 4 with no loss of recall.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockflow.functions.expressions import sum_columns
from blockflow.llm.batches import positions_in_runs, slice_by_weight
from blockflow.llm.corpus import create_local_df
from blockflow.operators.graphs import find_roots
from blockflow.operators.joins import broadcast_if_small
from blockflow.scratch import materialize_with_metrics

MAX_DISTANCE = 7
TILE_SIDE = 2048

_HALF_BITS = 32
_SYNDROME_BITS = 5
_COVERING_RADIUS = 1
_SAMPLES_PER_TILE = 64
_COMPARISONS_PER_BATCH = 1 << 19
_BYTES_PER_SKEWED_ANCHOR = 256


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return edges ``(a, b)`` that span each cluster of distinct, near-duplicate ``fingerprint`` values.

    The edges have the same connected components as the set of all pairs within ``max_distance``. Tasks reduce their
    matches to a spanning forest, which avoids emitting every pair in a dense cluster. Skewed anchors are split across
    tasks into tiles of about ``tile_side`` replicas by ``tile_side`` home fingerprints.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    skewed_anchors = _find_skewed_anchors(fingerprints, max_distance, tile_side)
    n_rows = F.coalesce("n_rows", F.lit(1))
    n_columns = F.coalesce("n_columns", F.lit(1))
    row, column = (
        F.pmod(F.xxhash64("fingerprint", "anchor"), count)
        for count in (n_rows, n_columns)
    )
    row_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    column_tiles = F.sequence(column, column + (n_rows - 1) * n_columns, n_columns)
    tiles = F.when(
        F.col("is_home") & (n_rows > 1), F.array_union(row_tiles, column_tiles)
    ).otherwise(row_tiles)
    is_home_tile = F.col("is_home") & (F.col("tile") % n_columns == column)
    return (
        _replicate_to_anchors(fingerprints, max_distance)
        .join(skewed_anchors, "anchor", "left")
        .withColumn("tile", F.explode(tiles))
        .select("anchor", "tile", "fingerprint", is_home_tile.alias("resides"))
        .repartition("anchor", "tile")
        .sortWithinPartitions("anchor", "tile")
        .mapInArrow(partial(_compare_tiles, max_distance), "a long, b long")
    )


def _replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per ``fingerprint`` and target ``anchor``. Bit 32 of the anchor identifies the half it covers."""
    # Safe to broadcast: MAX_DISTANCE limits the lookup to about 83,000 XOR masks.
    masks_df = create_local_df(
        fingerprints.sparkSession,
        _steps(max_distance),
        "half int, syndrome int, steps array<long>",
    )
    value = F.expr(
        "shiftrightunsigned(fingerprint, 32 * half) & 4294967295 | shiftleft(bigint(half), 32)"
    )
    return (
        fingerprints.select("fingerprint", F.explode(F.lit([0, 1])).alias("half"))
        .withColumn("value", value)
        .withColumn("syndrome", _syndrome(F.col("value")))
        .withColumn(
            "home", F.expr("IF(syndrome = 0, value, value ^ shiftleft(1L, syndrome))")
        )
        .join(F.broadcast(masks_df), ["half", "syndrome"])
        .withColumn("step", F.explode("steps"))
        .withColumn("anchor", F.expr("value ^ step"))
        .filter("anchor >= home")
        .selectExpr("anchor", "fingerprint", "anchor = home AS is_home")
    )


def _syndrome(value: Column) -> Column:
    """Return the XOR of the set bit positions: 0 for an anchor, otherwise the bit to flip to reach one."""
    parity_masks = [
        sum(1 << pos for pos in range(_HALF_BITS) if pos >> bit & 1)
        for bit in range(_SYNDROME_BITS)
    ]
    return sum_columns(
        F.bit_count(value.bitwiseAND(mask)) % 2 * (1 << bit)
        for bit, mask in enumerate(parity_masks)
    )


def _steps(max_distance: int) -> list[tuple[int, int, list[int]]]:
    """List the XOR masks that reach an anchor within the replication radius, for each half and syndrome."""
    masks_by_key = defaultdict(list)
    for half in (0, 1):
        for n_flips in range(_COVERING_RADIUS + (max_distance - half) // 2 + 1):
            for positions in combinations(range(_HALF_BITS), n_flips):
                masks_by_key[half, reduce(xor, positions, 0)].append(
                    sum(1 << pos for pos in positions)
                )
    return [(*key, masks) for key, masks in masks_by_key.items()]


def _find_skewed_anchors(
    fingerprints: DataFrame, max_distance: int, tile_side: int
) -> DataFrame:
    """Estimate the tile grid (``n_rows``, ``n_columns``) for each skewed anchor. Tiling does not affect the matches."""
    stride = max(1, tile_side // _SAMPLES_PER_TILE)
    sample_df = _replicate_to_anchors(
        fingerprints.filter(F.xxhash64("fingerprint") % stride == 0), max_distance
    )
    grid_sizes = sample_df.groupBy("anchor").agg(
        F.ceil(F.count("*") * stride / tile_side).alias("n_rows"),
        F.greatest(F.ceil(F.count_if("is_home") * stride / tile_side), F.lit(1)).alias(
            "n_columns"
        ),
    )
    skewed_anchors, metrics = materialize_with_metrics(grid_sizes.filter("n_rows > 1"))
    return broadcast_if_small(
        skewed_anchors, metrics["rows"] * _BYTES_PER_SKEWED_ANCHOR
    )


def _compare_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges from batches sorted by anchor and tile.

    The last tile of each batch is buffered because it may continue in the next batch.
    """
    buffered_rows = np.empty((4, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack(
            [buffered_rows, np.stack([np.asarray(column) for column in batch.columns])]
        )
        last_tile_start = _tile_starts(rows)[-1]
        yield from _build_spanning_forests(rows[:, :last_tile_start], max_distance)
        buffered_rows = rows[:, last_tile_start:]
    yield from _build_spanning_forests(buffered_rows, max_distance)


def _tile_starts(rows: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(rows[:2], prepend=-1).any(axis=0))


def _build_spanning_forests(
    rows: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    starts = _tile_starts(rows)
    fingerprints = rows[2]
    home_indices = np.flatnonzero(rows[3])
    tile_indices = np.searchsorted(starts, home_indices, "right") - 1
    offsets = starts[tile_indices]
    sizes = np.diff(starts, append=len(fingerprints))[tile_indices]
    for chunk in slice_by_weight(sizes, _COMPARISONS_PER_BATCH):
        a = np.repeat(fingerprints[home_indices[chunk]], sizes[chunk])
        b = fingerprints[
            np.repeat(offsets[chunk], sizes[chunk]) + positions_in_runs(sizes[chunk])
        ]
        is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
            a != b
        )
        if is_match.any():
            nodes, roots = find_roots(np.stack([a[is_match], b[is_match]]))
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )
