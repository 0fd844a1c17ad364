"""Connectivity algorithms for graphs with integer node IDs.

All algorithms iterate until convergence and checkpoint their state after each iteration, so losing an executor costs
at most one iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockflow.operators.joins import join_aggregates
from blockflow.operators.ordered import materialize_with_range_bounds, range_bucket
from blockflow.scratch import IterationCheckpoint
from blockflow.session import run_concurrently

EDGES_PER_TASK = 100_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (two columns) with the smallest node ID in its ``component``.

    Each task finds the local roots of its partition. Nodes that appear in several partitions connect their roots, and
    those edges form the next, smaller graph. Edges are range-partitioned by endpoint hashes that are reseeded every
    iteration, so even a long chain shrinks by a constant factor each time.
    """
    edge_checkpoint = IterationCheckpoint()
    root_checkpoint = IterationCheckpoint()
    label_checkpoint = IterationCheckpoint()
    edges, metrics = edge_checkpoint.replace_measured(edges.toDF("a", "b"))
    labels, seed = None, 0
    while True:
        n_tasks = max(1, math.ceil(metrics["rows"] / edges_per_task))
        hashes = F.xxhash64("a", F.lit(seed)), F.xxhash64("b", F.lit(seed))
        partitioned = edges.repartitionByRange(
            n_tasks, F.least(*hashes), F.greatest(*hashes)
        )
        roots = root_checkpoint.replace(
            partitioned.mapInArrow(_find_partition_roots, "node long, root long")
        )
        if n_tasks == 1:
            edge_checkpoint.release()
            return (
                roots.toDF("node", "component")
                if labels is None
                else relabel(labels, "component", roots)
            )
        min_roots = roots.groupBy("node").agg(F.min("root").alias("component"))
        labels = label_checkpoint.replace(
            min_roots if labels is None else relabel(labels, "component", min_roots)
        )
        root_edges = (
            roots.join(min_roots, "node")
            .filter("root != component")
            .select("root", "component")
        )
        edges, metrics = edge_checkpoint.replace_measured(
            root_edges.distinct().toDF("a", "b")
        )
        seed += 1


def find_roots(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory 2 x N ``edges`` array and the smallest node reachable from each."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    return nodes, nodes[root]


def _find_partition_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if chunks := [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        yield pa.record_batch(list(find_roots(np.hstack(chunks))), ["node", "root"])


def relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values of ``column`` using the two-column (old, new) ``mapping``. Unmatched values are unchanged."""
    joined = join_aggregates(df, mapping.toDF(column, "new_label"), [column], "left")
    return joined.withColumn(column, F.coalesce("new_label", column)).select(
        *df.columns
    )


def resolve_roots(forest: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to rows of ``node`` and ``parent`` (null for a root), using pointer jumping."""
    has_parent = F.col("parent").isNotNull()
    checkpoint = IterationCheckpoint()
    state = checkpoint.replace(
        forest.withColumns(
            {"root": F.coalesce("parent", "node"), "depth": has_parent.cast("int")}
        )
    )
    while True:
        ancestors = state.filter(has_parent).selectExpr(
            "node AS root", "root AS higher", "depth AS further"
        )
        updated = state.join(ancestors, "root", "left").withColumns(
            {
                "root": F.coalesce("higher", "root"),
                "depth": F.col("depth") + F.coalesce("further", F.lit(0)),
            }
        )
        checkpointed, metrics = checkpoint.replace_measured(
            updated, moved=F.count("higher")
        )
        state = checkpointed.drop("higher", "further")
        if not metrics["moved"]:
            return state


def hops_to_sources(
    edges: DataFrame, sources: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each reachable ``node`` with the ``hops`` from its nearest ``source``, breaking ties by smallest source.

    ``edges`` has two columns and must list both directions. Nodes with nearby IDs are assumed to be close in the
    graph, as census IDs are. Each task searches its node range to convergence, so a path needs one iteration per
    range it enters rather than one per hop.
    """

    def relax_edges(table: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            [table["node"].to_numpy(), table["next"].to_numpy()], return_inverse=True
        )
        src, dst = endpoints.reshape(2, -1)
        has_label = table["hops"].is_valid().to_numpy()
        source_ids, source_rank = np.unique(
            table["source"].drop_null().to_numpy(), return_inverse=True
        )
        # Pack hops and source rank into one integer that sorts by hops first.
        one_hop = max(1, len(source_ids))
        unreached = np.iinfo(np.int64).max // 2
        label = np.full(len(nodes), unreached)
        label[src[has_label]] = (
            table["hops"].drop_null().to_numpy() * one_hop + source_rank
        )
        while (improved := label[src] + one_hop < label[dst]).any():
            np.minimum.at(label, dst[improved], label[src[improved]] + one_hop)
        reached = label < unreached
        hops, rank = np.divmod(label[reached], one_hop)
        return pa.table(
            {"node": nodes[reached], "hops": hops, "source": source_ids[rank]}
        )

    checkpoint = IterationCheckpoint()
    (edges, bounds), labels = run_concurrently(
        edges.sparkSession,
        lambda: materialize_with_range_bounds(
            edges.toDF("node", "next"), "next", edges_per_task
        ),
        lambda: checkpoint.replace(
            sources.toDF("node").selectExpr("node", "0L AS hops", "node AS source")
        ),
    )
    edges = edges.withColumn("range", range_bucket("next", bounds))
    while True:
        ranges = (
            edges.join(labels, "node", "left")
            .repartitionById(len(bounds) + 1, "range")
            .groupBy("range")
        )
        new_labels = ranges.applyInArrow(
            relax_edges, "node long, hops long, source long"
        )
        candidates = labels.withColumn("is_new", F.lit(False)).unionByName(
            new_labels.withColumn("is_new", F.lit(True))
        )
        best = candidates.groupBy("node").agg(
            F.min(F.struct("hops", "source", "is_new")).alias("best")
        )
        checkpointed, metrics = checkpoint.replace_measured(
            best.select("node", "best.*"), improved=F.count_if("is_new")
        )
        labels = checkpointed.drop("is_new")
        if not metrics["improved"]:
            return labels
