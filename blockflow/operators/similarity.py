"""Exact top-k cosine similarity between destination catchments, using bounds to prune candidate pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockflow.operators.joins import join_aggregates, spread_by, with_group_aggregates
from blockflow.scratch import materialize, materialize_all

CHAMPIONS_PER_ORIGIN = 64
_ENTRIES_PER_BLOCK = 256
_ROUNDING_TOLERANCE = 1e-12


def find_top_k_similar(
    links: DataFrame, k: int, champions_per_origin: int = CHAMPIONS_PER_ORIGIN
) -> DataFrame:
    """For each ``destination``, rank the ``k`` most similar ``other`` destinations by ``visitors`` per ``origin``.

    An origin's champion list holds the destinations where it has the highest weight; the rest form its tail. Each
    destination is first scored against its origins' champion lists, giving a lower bound on its k-th best
    ``similarity``. The tails are scored next, skipping the longest as long as their combined contribution cannot put an
    unseen candidate above that bound. The skipped contributions are then added for candidates that can still reach it.

    The result is exact up to ties; ``champions_per_origin`` only affects performance. The tail of a single origin linked
    to every destination is always skipped. Several high-weight origins can force an all-pairs comparison, run in blocks.
    """
    links = with_group_aggregates(
        materialize(links), ["destination"], length=F.sqrt(F.sum(F.pow("visitors", 2)))
    )
    entries = materialize(
        links.selectExpr("origin", "destination", "visitors / length AS value")
    )
    other_entries = entries.toDF("origin", "other", "other_value")

    champions = materialize(
        _best(
            other_entries, "origin", "other_value", max(champions_per_origin, k + 1)
        ).drop("rank")
    )
    tails, champion_scores = materialize_all(
        other_entries.join(champions, ["origin", "other"], "left_anti"),
        _sum_similarities(
            _compute_partial_similarities(entries.join(champions, "origin"))
        ),
    )
    initial_top_k = _best(champion_scores, "destination", "similarity", k)
    lower_bounds = materialize(
        initial_top_k.groupBy("destination").agg(F.min("similarity").alias("floor"))
    )
    bounded = materialize(_with_tail_bounds(entries, tails, lower_bounds))
    skipped = bounded.filter("skipped")

    scored_pairs = _sum_similarities(
        champion_scores.unionByName(
            _compute_partial_similarities(
                _join_in_blocks(bounded.filter("NOT skipped"), tails)
            )
        )
    )
    candidates = materialize(
        _prune_by_upper_bound(scored_pairs, lower_bounds, skipped, tails)
    )
    skipped_matches = candidates.join(skipped, "destination").join(
        tails, ["other", "origin"]
    )
    return _best(
        _sum_similarities(
            candidates.unionByName(_compute_partial_similarities(skipped_matches))
        ),
        "destination",
        "similarity",
        k,
    )


def _with_tail_bounds(
    entries: DataFrame, tails: DataFrame, lower_bounds: DataFrame
) -> DataFrame:
    """Return the entries whose origin has a tail, flagging whether that tail can be ``skipped``.

    ``slack`` is an upper bound on the cosine contribution of this tail and the destination's longer ones. ``norm`` is
    the L2 norm of the destination's entries for those origins.
    """
    tail_stats = tails.groupBy("origin").agg(
        F.count("*").alias("tail_size"), F.max("other_value").alias("heaviest")
    )
    longest_first = Window.partitionBy("destination").orderBy(
        F.desc("tail_size"), "origin"
    )
    norm = F.sqrt(F.sum(F.pow("value", 2)).over(longest_first))
    max_contribution = F.least(
        F.sum(F.col("value") * F.col("heaviest")).over(longest_first), norm
    )
    return (
        join_aggregates(entries, tail_stats, ["origin"])
        .withColumns({"norm": norm, "slack": max_contribution})
        .join(lower_bounds, "destination")
        .withColumn("skipped", F.col("slack") <= F.col("floor") + _ROUNDING_TOLERANCE)
    )


def _join_in_blocks(entries: DataFrame, tails: DataFrame) -> DataFrame:
    """Join each entry to its origin's full tail, splitting long tails into blocks to spread them across tasks."""
    n_blocks = F.ceil(F.col("tail_size") / _ENTRIES_PER_BLOCK)
    join_keys = ["origin", "block"]
    replicated_entries = entries.select(
        "origin",
        "destination",
        "value",
        F.explode(F.sequence(F.lit(1), n_blocks)).alias("block"),
    )
    sized_tails = with_group_aggregates(tails, ["origin"], tail_size=F.count("*"))
    tail_blocks = sized_tails.select(
        *tails.columns, (F.pmod(F.xxhash64("other"), n_blocks) + 1).alias("block")
    )
    return spread_by(replicated_entries, *join_keys).join(
        spread_by(tail_blocks, *join_keys), join_keys
    )


def _prune_by_upper_bound(
    scored_pairs: DataFrame,
    lower_bounds: DataFrame,
    skipped: DataFrame,
    tails: DataFrame,
) -> DataFrame:
    """Keep pairs that can reach their destination's lower bound given the maximum contribution of the skipped tails."""
    skipped_bounds = skipped.groupBy("destination").agg(
        F.max("slack").alias("slack"), F.max("norm").alias("norm")
    )
    other_norms = tails.groupBy("other").agg(
        F.sqrt(F.sum(F.pow("other_value", 2))).alias("other_norm")
    )
    pairs = join_aggregates(
        scored_pairs,
        lower_bounds.join(skipped_bounds, "destination", "left"),
        ["destination"],
    )
    pairs = join_aggregates(pairs, other_norms, ["other"], "left").fillna(
        0, ["slack", "norm", "other_norm"]
    )
    upper_bound = F.col("similarity") + F.least(
        "slack", F.col("norm") * F.col("other_norm")
    )
    return pairs.filter(upper_bound >= F.col("floor") - _ROUNDING_TOLERANCE).select(
        *scored_pairs.columns
    )


def _compute_partial_similarities(matched: DataFrame) -> DataFrame:
    return matched.filter("destination != other").selectExpr(
        "destination", "other", "value * other_value AS similarity"
    )


def _sum_similarities(products: DataFrame) -> DataFrame:
    return products.groupBy("destination", "other").agg(
        F.least(F.sum("similarity"), F.lit(1.0)).alias("similarity")
    )


def _best(rows: DataFrame, group: str, score: str, n: int) -> DataFrame:
    """Return the top ``n`` rows per group. Each task applies the limit before the shuffle, which avoids skew."""
    rank_window = Window.partitionBy(group).orderBy(F.desc(score), "other")
    return rows.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= n
    )
