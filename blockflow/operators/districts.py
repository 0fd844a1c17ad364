"""Partition graphs into contiguous, size-limited districts with high internal edge weight.

Agglomerative clustering builds the initial districts but never undoes a merge, so their borders are then refined by
local search. Each pass groups nearby districts into *patches*, and a task moves and swaps a patch's border nodes while
that increases the internal weight. It runs the same search on a reclustered copy of the patch and keeps the better one.

Patches are reassigned in each pass using id hashes, so the result is independent of the Spark partitioning. A patch
contains at most one district and its neighbours, regardless of the graph's size.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockflow.operators.agglomeration import agglomerate, compact_districts
from blockflow.operators.joins import broadcast_if_small, spread_by
from blockflow.scratch import IterationCheckpoint

BORDER_PASSES = 4
_BYTES_PER_ASSIGNED_NODE = 128


def build_districts(
    edges: DataFrame, max_size: int, border_passes: int = BORDER_PASSES
) -> DataFrame:
    """Return each ``node`` with its ``graph`` and ``group`` (the group's smallest node id), like :func:`agglomerate`.

    Every group is connected by edges with positive ``contact`` and has at most ``max_size`` nodes. No two adjacent
    groups can be merged without exceeding that limit.
    """

    def refine_patch(patch: pa.Table) -> pa.Table:
        current = _Patch(patch, max_size)
        reclustered = _Patch(patch, max_size)
        reclustered.divide_anew()
        return max(current, reclustered, key=_Patch.settle).as_table()

    arcs = edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, other)", "weight", "contact"
    )
    rule = compact_districts(max_size)
    checkpoint = IterationCheckpoint()
    members, metrics = checkpoint.replace_measured(
        agglomerate(edges, rule).select("node", "group")
    )
    for seed in range(border_passes):
        patches = spread_by(
            _assign_patches(arcs, members, metrics["rows"], seed), "patch"
        ).groupBy("patch")
        reassigned = members.join(
            patches.applyInArrow(refine_patch, "node long, moved_to long"),
            "node",
            "left",
        )
        members = checkpoint.replace(
            reassigned.select("node", F.coalesce("moved_to", "group").alias("group"))
        )
    # Districts that shrank during refinement may now be small enough to merge.
    merged = agglomerate(edges, rule, start=members)
    checkpoint.release()
    return merged


def _assign_patches(
    arcs: DataFrame, members: DataFrame, n_nodes: int, seed: int
) -> DataFrame:
    """Return the arcs within each ``patch``. A district's patch id is the minimum hash of itself and its neighbours."""
    adjacency = (
        arcs.filter("contact > 0")
        .join(members, "node")
        .join(members.toDF("other", "beside"), "other")
    )
    min_hash = F.min(
        F.least(F.xxhash64("group", F.lit(seed)), F.xxhash64("beside", F.lit(seed)))
    )
    assignments = members.join(
        adjacency.groupBy("group").agg(min_hash.alias("patch")), "group"
    )
    # Spark overestimates the join's output size. Without a hint, it broadcasts all arcs and joins them in one task.
    assignments = broadcast_if_small(assignments, n_nodes * _BYTES_PER_ASSIGNED_NODE)
    return arcs.join(assignments, "node").join(
        assignments.selectExpr("node AS other", "patch"), ["other", "patch"]
    )


class _Patch:
    """In-memory weighted subgraph of a few districts, refined within a single task."""

    def __init__(self, arcs: pa.Table, max_size: int) -> None:
        self._max_size, self._district_of = max_size, {}
        self._members = defaultdict(set)
        self._beside = defaultdict(set)
        self._ties = defaultdict(dict)
        # Edge weight from each node to each district. All adjacency bonuses sum to less than one unit of input weight.
        self._pull = defaultdict(Counter)
        columns = (
            arcs[name].to_pylist()
            for name in ("node", "group", "other", "weight", "contact")
        )
        for node, district, neighbour, weight, contact in zip(*columns):
            self._district_of[node] = district
            self._members[district].add(node)
            self._ties[node][neighbour] = weight * len(arcs) + bool(contact)
            self._pull[neighbour][district] += self._ties[node][neighbour]
            if contact:
                self._beside[node].add(neighbour)

    def divide_anew(self) -> None:
        """Recluster from singletons, greedily merging the adjacent districts with the most weight per member pair."""

        def score_merges(district: int) -> None:
            members = self._members[district]
            for other in {
                self._district_of[node]
                for member in members
                for node in self._beside[member]
            } - {district}:
                if (
                    len(members) + (other_size := len(self._members[other]))
                    <= self._max_size
                ):
                    weight = sum(self._pull[member][other] for member in members)
                    scores[min(district, other), max(district, other)] = weight / (
                        len(members) * other_size
                    )

        scores = {}
        for node in self._district_of:
            self._move(node, node)
        for node in self._district_of:
            score_merges(node)
        while scores:
            _, (target, source) = max(zip(scores.values(), scores))
            for node in list(self._members[source]):
                self._move(node, target)
            scores = {
                pair: score
                for pair, score in scores.items()
                if target not in pair and source not in pair
            }
            score_merges(target)

    def settle(self) -> int:
        """Run local search until no move improves the score, and return the total intra-district edge weight."""
        while sum(map(self._improve, sorted(self._district_of))):
            pass
        return sum(
            self._pull[node][district] for node, district in self._district_of.items()
        )

    def as_table(self) -> pa.Table:
        """Return each ``node`` with the smallest node id of its district as ``moved_to``."""
        nodes = list(self._district_of)
        return pa.table(
            {
                "node": nodes,
                "moved_to": [
                    min(self._members[self._district_of[node]]) for node in nodes
                ],
            }
        )

    def _improve(self, node: int) -> bool:
        """Try to move ``node`` to an adjacent district for a net gain, evicting a node if the target overflows."""
        source = self._district_of[node]
        for gain, _, target in sorted(self._steps(node), reverse=True):
            if gain <= 0 or not self._can_leave(node):
                return False
            self._move(node, target)
            if len(self._members[target]) <= self._max_size or self._give_up_one(
                target, gain
            ):
                return True
            self._move(node, source)
        return False

    def _give_up_one(self, district: int, prior_gain: int) -> bool:
        moves = [
            move for member in self._members[district] for move in self._steps(member)
        ]
        for gain, member, target in sorted(moves, reverse=True):
            if (
                gain + prior_gain > 0
                and len(self._members[target]) < self._max_size
                and self._can_leave(member)
            ):
                self._move(member, target)
                return True
        return False

    def _steps(self, node: int) -> Iterator[tuple[int, int, int]]:
        """Return a candidate move ``(gain, node, target)`` for each other district adjacent to ``node``."""
        source = self._district_of[node]
        weights = self._pull[node]
        targets = {self._district_of[neighbour] for neighbour in self._beside[node]} - {
            source
        }
        return ((weights[target] - weights[source], node, target) for target in targets)

    def _can_leave(self, node: int) -> bool:
        """Return whether the district of ``node`` stays connected without it."""
        unvisited = self._members[self._district_of[node]] - {node}
        stack = [unvisited.pop()] if unvisited else []
        while stack:
            neighbours = self._beside[stack.pop()] & unvisited
            unvisited -= neighbours
            stack += neighbours
        return not unvisited

    def _move(self, node: int, target: int) -> None:
        source, self._district_of[node] = self._district_of[node], target
        self._members[source].remove(node)
        self._members[target].add(node)
        for neighbour, weight in self._ties[node].items():
            self._pull[neighbour][source] -= weight
            self._pull[neighbour][target] += weight
