"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) using Spark aggregations and joins.

Each byte is modeled as eight binary decisions, each identified by the preceding bits. Every decision has a tree in
which a node at depth d counts the zeros and ones observed after a given d-byte context. A node's Krichevsky-Trofimov
estimate Pe is the probability of all its bits, assuming they share one unknown bias. Its weighted probability is

    Pw = Pe at the maximum depth, and otherwise Pe / 2 + (the product of its children's Pw) / 2,

so the root is a mixture over all prunings of the tree. Pe and Pw depend only on the counts, not on input order, so the
trees can be built by distributed aggregation. The probability of the next bit is the ratio of the root's Pw with that
bit to its Pw without it. This is equivalent to a weighted average of the node estimates along the context path, where
each node has weight ``Pe / (2 Pw)`` and the remaining weight goes to deeper nodes.

A gram is a byte and its context packed into one integer: the byte in the lowest position, then the preceding byte,
and so on.

Deep nodes far outnumber the grams, so they are neither stored nor shuffled. Instead, grams are partitioned by
*branch*, the most recent bytes of their context, and each task computes the nodes of its branches on demand. Only the
shallow nodes above all branches, the *trunk*, are materialized as tables.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockflow.operators.joins import broadcast_if_small, spread_by
from blockflow.scratch import materialize_with_metrics

MAX_DEPTH = 6

_NODE_KEY = ["context", "decision"]
_BYTES_PER_NODE = 256
_ROOT_SCHEMA = "context long, decision long, zeros long, ones long, log_pw double"
_PROBABILITY_SCHEMA = "gram long, decision long, bit long, probability double"

_ColumnOrArray = Column | np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """A fitted model holding the ``count`` of each ``gram`` with ``depth`` bytes of context, and the derived trunk.

    The trunk has one node table per depth, starting at 0, with ``zeros``, ``ones`` and the mixing weight ``own_share``.
    """

    gram_counts: DataFrame
    depth: int
    trunk: tuple[DataFrame, ...]

    @classmethod
    def fit(cls, gram_counts: DataFrame, depth: int) -> ContextTree:
        """Build the trees bottom-up from the ``count`` of each ``gram`` with ``depth`` bytes of context."""
        gram_counts = gram_counts.select("gram", "count")
        children = _partition_by_branch(gram_counts, depth).mapInArrow(
            partial(_branch_roots, depth), _ROOT_SCHEMA
        )
        trunk = []
        for level in reversed(range(_branch_depth(depth))):
            child_sums = children.groupBy(
                _last_bytes(F.col("context"), level).alias("context"), "decision"
            ).agg(
                F.sum("zeros").alias("zeros"),
                F.sum("ones").alias("ones"),
                F.sum("log_pw").alias("log_children"),
            )
            log_pe = F.col("log_pe")
            log_children = F.col("log_children")
            log_sum = F.greatest(log_pe, log_children) + F.log1p(
                F.exp(-F.abs(log_pe - log_children))
            )
            weight_columns = {
                "log_pw": log_sum - math.log(2),
                "own_share": F.exp(log_pe - log_sum),
            }
            log_estimate = _log_estimate(
                F.col("zeros").cast("double"), F.col("ones").cast("double"), F.log
            )
            nodes = child_sums.withColumn("log_pe", log_estimate).withColumns(
                weight_columns
            )
            children, metrics = materialize_with_metrics(
                nodes.drop("log_pe", "log_children")
            )
            trunk.append(
                broadcast_if_small(
                    children.drop("log_pw"), metrics["rows"] * _BYTES_PER_NODE
                )
            )
        return cls(gram_counts, depth, tuple(reversed(trunk)))

    def log_probabilities(self, grams: DataFrame) -> DataFrame:
        """Return the ``log10`` probability of each ``gram``'s last byte. Grams must be distinct and may be unseen."""
        query_grams = grams.selectExpr("gram", "0L AS count", "true AS wanted")
        rows = _partition_by_branch(
            self.gram_counts.withColumn("wanted", F.lit(False)).unionByName(
                query_grams
            ),
            self.depth,
        )
        decisions = rows.mapInArrow(
            partial(_branch_probabilities, self.depth), _PROBABILITY_SCHEMA
        )
        estimate = (F.expr("IF(bit = 1, ones, zeros)") + 0.5) / (
            F.col("zeros") + F.col("ones") + 1
        )
        mixture = F.col("own_share") * estimate + (1 - F.col("own_share")) * F.col(
            "probability"
        )
        for level, nodes in reversed(list(enumerate(self.trunk))):
            decisions = (
                decisions.withColumn(
                    "context", _last_bytes(F.shiftright("gram", 8), level)
                )
                .join(nodes, _NODE_KEY, "left")
                .select(
                    "gram",
                    "decision",
                    "bit",
                    F.coalesce(mixture, "probability").alias("probability"),
                )
            )
        return decisions.groupBy("gram").agg(
            F.sum(F.log10("probability")).alias("log10")
        )


def _branch_depth(depth: int) -> int:
    """Return the branch root depth. Branches span at most three levels, so the alphabet, not the corpus, bounds their size."""
    return max(depth - 2, min(depth, 3))


def _partition_by_branch(grams: DataFrame, depth: int) -> DataFrame:
    branch = _last_bytes(F.shiftright("gram", 8), _branch_depth(depth))
    return (
        spread_by(grams, branch)
        .withColumn("branch", branch)
        .sortWithinPartitions("branch")
    )


def _rebatch_by_branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by branch so that no branch is split across tables."""
    buffer = []
    for batch in filter(len, batches):
        branches = batch["branch"].to_numpy()
        last_branch_start = int(np.searchsorted(branches, branches[-1]))
        if last_branch_start or (
            buffer and buffer[-1]["branch"][-1].as_py() != branches[-1]
        ):
            yield pa.Table.from_batches([*buffer, batch[:last_branch_start]])
            buffer = []
        buffer.append(batch[last_branch_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _branch_roots(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_branch(batches):
        yield pa.record_batch(_compute_branch_weights(rows, depth)[0])


def _branch_probabilities(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_branch(batches):
        yield pa.record_batch(_compute_branch_weights(rows, depth)[1]).filter(
            np.repeat(rows["wanted"].to_numpy(), 8)
        )


def _compute_branch_weights(
    rows: pa.Table, depth: int
) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Return the branch root nodes and the within-branch probabilities of each gram's eight bits.

    A bit's ``decision`` is the higher bits of its byte prefixed with a 1. Grams with a zero count affect no nodes.
    """
    grams, counts = (np.repeat(rows[name].to_numpy(), 8) for name in ("gram", "count"))
    bit_positions = np.tile(np.arange(8), len(rows))
    decisions = (grams & 255 | 256) >> bit_positions + 1
    bits = grams >> bit_positions & 1
    nodes = grams & ~255 | decisions
    zeros = counts * (1 - bits)
    ones = counts * bits
    node_indices = np.arange(len(grams))
    log_pw = None
    probabilities = np.full(len(grams), 0.5)
    for level in range(depth, _branch_depth(depth) - 1, -1):
        nodes, parents = np.unique(
            nodes & (1 << 8 * (level + 1)) - 1, return_inverse=True
        )
        zeros = np.bincount(parents, zeros)
        ones = np.bincount(parents, ones)
        node_indices = parents[node_indices]
        log_pe = np.where(zeros + ones > 0, _log_estimate(zeros, ones, np.log), 0.0)
        if level == depth:
            log_pw, mixing_weight = log_pe, 1.0
        else:
            log_sum = np.logaddexp(log_pe, np.bincount(parents, log_pw))
            log_pw = log_sum - math.log(2)
            mixing_weight = np.exp(log_pe - log_sum)[node_indices]
        estimates = (np.where(bits, ones[node_indices], zeros[node_indices]) + 0.5) / (
            zeros + ones + 1
        )[node_indices]
        probabilities = mixing_weight * estimates + (1 - mixing_weight) * probabilities
    bit_counts = {"zeros": zeros.astype(np.int64), "ones": ones.astype(np.int64)}
    roots = {
        "context": nodes >> 8,
        "decision": nodes & 255,
        **bit_counts,
        "log_pw": log_pw,
    }
    return roots, {
        "gram": grams,
        "decision": decisions,
        "bit": bits,
        "probability": probabilities,
    }


def _last_bytes(context: Column, n_bytes: int) -> Column:
    return context.bitwiseAND((1 << 8 * n_bytes) - 1)


def _log_estimate(
    zeros: _ColumnOrArray,
    ones: _ColumnOrArray,
    log: Callable[[_ColumnOrArray], _ColumnOrArray],
) -> _ColumnOrArray:
    log_beta = (
        _log_gamma(zeros + 0.5, log)
        + _log_gamma(ones + 0.5, log)
        - _log_gamma(zeros + ones + 1, log)
    )
    return log_beta - math.log(math.pi)


def _log_gamma(
    x: _ColumnOrArray, log: Callable[[_ColumnOrArray], _ColumnOrArray]
) -> _ColumnOrArray:
    """Compute log-gamma using Stirling's series at x + 8 (accurate to 1e-12) and the gamma recurrence to shift back."""
    z = x + 8
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * z * z)) / (z * z)) / (z * z)
    ) / z
    rising_factorial = reduce(mul, [x + step for step in range(8)])
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )
