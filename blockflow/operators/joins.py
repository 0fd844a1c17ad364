"""Helpers for join strategy, skew handling and repartitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 128 << 20


def broadcast_if_small(df: DataFrame, size_in_bytes: float) -> DataFrame:
    """Mark ``df`` for broadcast if its measured size is within the broadcast limit.

    Otherwise hint a sort-merge join, which shuffles both sides and lets adaptive execution split skewed partitions.
    """
    return F.broadcast(df) if size_in_bytes <= MAX_BROADCAST_BYTES else df.hint("merge")


def join_aggregates(
    df: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate over the same ``keys``, allowing skewed keys to be split across tasks.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle. The aggregate is already
    partitioned by the join keys and would not be shuffled, so a rebalance hint forces a shuffle of its few rows.
    """
    return df.join(aggregated.hint("rebalance"), list(keys), how)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this never needs a whole group in one task."""
    aggregated = df.groupBy(*keys).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return join_aggregates(df, aggregated, keys)


def spread_by(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Repartition into all shuffle partitions so that Spark does not coalesce small but compute-heavy inputs."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns
    )
