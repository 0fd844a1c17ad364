"""Parallel agglomerative clustering of many weighted graphs.

In each iteration, every group selects the neighbour with the highest merge score. A group that selects a higher-ranked
neighbour becomes a merge source; one that selects a lower-ranked neighbour becomes a merge target. A target accepts its
own best candidate first and then the other sources by score, unless the preceding sources reduce their score too much.
A hub can therefore absorb its neighbours in one iteration, and the best merge of each graph is always applied.

The algorithm uses only joins and aggregations over the edges. No task loads a whole graph, and ties are broken by id
hashes, so the result is independent of the partitioning and of the other graphs in the input.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockflow.operators.graphs import relabel
from blockflow.operators.joins import with_group_aggregates
from blockflow.scratch import IterationCheckpoint
from blockflow.session import run_concurrently

# Defer a merge to the next iteration if preceding merges into the same target reduce its score below this fraction.
_MIN_REMAINING_SCORE_RATIO = 0.5
# Pre-aggregate each target's sources by score band and hash bucket, so its window stays small for any number of them.
_BANDS_PER_E_FOLD, _LOTS_PER_BAND = 16, 64


@dataclass(frozen=True)
class MergeRule:
    """Scoring and ranking criteria for merging groups.

    ``merit`` is the merge score. It must be symmetric, and positive for a merge to happen. It may reference ``weight``
    and ``contact`` (summed over the edges between the two groups), ``degree_a``, ``degree_b``, ``size_a``, ``size_b``
    and the graph's ``total`` weight. ``greater_by`` lists which of ``size`` and ``degree`` are used to rank groups.
    """

    merit: Column
    greater_by: tuple[str, ...]


def modularity_gain() -> MergeRule:
    """Return a rule that scores merges by weighted modularity gain (Clauset, Newman and Moore, 2004).

    The gain is damped by the groups' degrees, so large groups do not absorb small ones before those can merge together.
    """
    degree_product = F.col("degree_a") * F.col("degree_b")
    return MergeRule(
        F.try_divide(
            2 * F.col("weight") * F.col("total") - degree_product,
            F.sqrt(F.sqrt(degree_product)),
        ),
        ("degree",),
    )


def compact_districts(max_size: int) -> MergeRule:
    """Return a rule that scores adjacent groups by visits per member pair, up to a combined size of ``max_size``.

    A longer shared border adds up to one extra visit, which keeps districts compact where there are no flows.
    """
    density = F.expr("(weight + contact / (contact + 1)) / (size_a * size_b)")
    can_merge = (F.col("contact") > 0) & (F.col("size_a") + F.col("size_b") <= max_size)
    return MergeRule(F.when(can_merge, density), ("size", "degree"))


def agglomerate(
    edges: DataFrame, rule: MergeRule, start: DataFrame | None = None
) -> DataFrame:
    """Merge groups until no merge has a positive score, and return each ``node`` with its ``graph`` and ``group``.

    ``edges`` must be materialized, with one row per ``graph`` and node pair ``a < b`` and integer ``weight`` and
    ``contact`` columns. Node ids must be unique across graphs. Nodes start as singletons unless ``start`` provides a
    materialized node-to-group mapping. In both ``start`` and the result, a group's id is its smallest node id.
    """
    edges = edges.selectExpr(
        "graph", "a", "b", "double(weight) AS weight", "double(contact) AS contact"
    )
    endpoints = edges.selectExpr("graph", "explode(array(a, b)) AS node", "weight")
    nodes = (
        endpoints.groupBy("graph", "node")
        .agg(F.sum("weight").alias("degree"))
        .withColumn("group", F.col("node"))
    )
    if start is not None:
        nodes = relabel(nodes, "group", start)
        edges = _contract_edges(edges, start)
    member_checkpoint, edge_checkpoint, candidate_checkpoint, merge_checkpoint = (
        IterationCheckpoint() for _ in range(4)
    )
    members = member_checkpoint.replace(
        with_group_aggregates(nodes, ["graph"], total=F.sum("degree") / 2)
    )
    while True:
        candidates, metrics = candidate_checkpoint.replace_measured(
            _find_merge_candidates(edges, members, rule)
        )
        if not metrics["rows"]:
            break
        merges = merge_checkpoint.replace(_select_merges(candidates, rule))
        members, edges = run_concurrently(
            edges.sparkSession,
            partial(member_checkpoint.replace, relabel(members, "group", merges)),
            partial(edge_checkpoint.replace, _contract_edges(edges, merges)),
        )
    for checkpoint in (edge_checkpoint, candidate_checkpoint, merge_checkpoint):
        checkpoint.release()
    return with_group_aggregates(members, ["group"], first=F.min("node")).selectExpr(
        "graph", "node", "first AS `group`"
    )


def _find_merge_candidates(
    edges: DataFrame, members: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return each mergeable group ``a``, its best neighbour ``b`` and their statistics. ``joins`` flags sources."""
    group_stats = members.groupBy("group").agg(
        F.sum("degree"), F.count("*").cast("double"), F.max("total")
    )
    for side in "ab":
        edges = edges.join(
            group_stats.toDF(
                side, f"degree_{side}", f"size_{side}", f"total_{side}"
            ).hint("rebalance"),
            side,
        )
    scored_edges = edges.withColumn(
        "total", F.greatest("total_a", "total_b")
    ).withColumn("merit", rule.merit)

    def orient_edge(src: str, dst: str) -> Column:
        sides = {"a": src, "b": dst}
        prefixes = ("", "degree_", "size_")
        return F.struct(
            *[
                F.col(prefix + sides[side]).alias(prefix + side)
                for side in sides
                for prefix in prefixes
            ]
        )

    def rank_key(side: str) -> Column:
        return F.struct(
            *[F.col(f"{name}_{side}").alias(name) for name in rule.greater_by],
            F.col(side).alias("id"),
        )

    both_directions = F.inline(F.array(orient_edge("a", "b"), orient_edge("b", "a")))
    candidates = scored_edges.filter("merit > 0").select(
        "merit",
        F.xxhash64("a", "b").alias("tie"),
        "weight",
        "contact",
        "total",
        both_directions,
    )
    best = (
        candidates.groupBy("a")
        .agg(F.max(F.struct(*candidates.columns)).alias("best"))
        .select("best.*")
    )
    return best.withColumn("joins", rank_key("b") > rank_key("a"))


def _select_merges(candidates: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the merges to apply in this iteration, as source group ``a`` and target group ``b``."""
    targets = candidates.filter("NOT joins").selectExpr("a AS b", "b AS favourite")
    merge_order = F.struct(
        (F.col("a") != F.col("favourite")).alias("waits"),
        F.floor(-F.log("merit") * _BANDS_PER_E_FOLD).alias("band"),
        F.pmod("tie", _LOTS_PER_BAND).alias("lot"),
    )
    sources = (
        candidates.filter("joins").join(targets, "b").withColumn("turn", merge_order)
    )
    running_window = Window.partitionBy("b").orderBy("turn")
    totals = sources.groupBy("b", "turn").agg(
        F.sum("degree_a").alias("degree"), F.sum("size_a").alias("size")
    )
    totals = totals.withColumns(
        {name: F.sum(name).over(running_window) for name in ("degree", "size")}
    )
    target_stats = {
        f"{name}_b": F.col(f"{name}_b") + F.col(name) - F.col(f"{name}_a")
        for name in ("degree", "size")
    }
    updated_candidates = sources.join(totals, ["b", "turn"]).withColumns(target_stats)
    return updated_candidates.filter(
        rule.merit >= _MIN_REMAINING_SCORE_RATIO * F.col("merit")
    ).select("a", "b")


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    cross_edges = relabel(relabel(edges, "a", merges), "b", merges).filter("a != b")
    edge_key = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return cross_edges.groupBy(*edge_key).agg(
        F.sum("weight").alias("weight"), F.sum("contact").alias("contact")
    )
