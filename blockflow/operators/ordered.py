"""Order statistics for groups that are too large to sort in one task.

A plain window sorts each group in a single task. These operators first split each group into range buckets. Only the
bucket totals are gathered in one task, and each bucket is sorted independently.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockflow.scratch import materialize, materialize_with_metrics

_BUCKETS_PER_LOG_UNIT = 32
_BUCKETS_PER_PARTITION = 8


def weighted_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Return, per group and ``percentile``, the smallest value whose cumulative weight reaches that percentage.

    Values must be non-negative and weights must be integers. Each row also includes its group's ``total`` weight and
    weighted ``mean``.
    """
    bucket = F.floor(F.log1p(value_col) * _BUCKETS_PER_LOG_UNIT)
    bucketed = materialize(
        df.groupBy(*group_cols, value_col).agg(F.sum(weight_col).alias(weight_col))
    ).withColumn("bucket", bucket)
    histogram = bucketed.groupBy(*group_cols, "bucket").agg(
        F.sum(weight_col).alias("inside"),
        F.sum(F.col(weight_col) * F.col(value_col)).alias("moment"),
    )

    group_window = Window.partitionBy(*group_cols)
    total = F.sum("inside").over(group_window)
    weight_below = F.col("below")
    target = F.col("total") * F.col("percentile")
    target_buckets = (
        histogram.withColumns(
            {
                "total": total,
                "mean": F.sum("moment").over(group_window) / total,
                "below": F.sum("inside").over(group_window.orderBy("bucket"))
                - F.col("inside"),
            }
        )
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .filter(
            (weight_below * 100 < target)
            & (target <= (weight_below + F.col("inside")) * 100)
        )
    )
    cumulative_weight = weight_below + F.sum(weight_col).over(
        Window.partitionBy(*group_cols, "percentile").orderBy(value_col)
    )
    return (
        bucketed.join(materialize(target_buckets), [*group_cols, "bucket"])
        .groupBy(*group_cols, "percentile", "total", "mean", "below", value_col)
        .agg(F.sum(weight_col).alias(weight_col))
        .withColumn("reached", cumulative_weight * 100 >= target)
        .filter("reached")
        .groupBy(*group_cols, "percentile")
        .agg(
            F.min(value_col).alias(value_col),
            F.max("total").alias("total"),
            F.max("mean").alias("mean"),
        )
    )


def range_bucket(column: str, bounds: Sequence[int]) -> Column:
    """Return the number of distinct ``bounds`` at or below an integer column, using binary search. Null maps to 0."""
    bounds = sorted(set(bounds))
    if not bounds:
        return F.lit(0)
    bounds_array = _literal_array(bounds, "bigint")

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(bounds_array, index + stride) <= F.col(column),
            index + stride,
        ).otherwise(index)

    strides = [1 << power for power in reversed(range(len(bounds).bit_length()))]
    return F.aggregate(F.lit(strides), F.lit(0), advance)


def compute_range_bounds(df: DataFrame, column: str, n_ranges: int) -> list[int]:
    """Return ascending bounds on ``column`` at which :func:`range_bucket` splits ``df`` into roughly equal ranges."""
    if n_ranges < 2:
        return []
    quantiles = _literal_array(
        [index / n_ranges for index in range(1, n_ranges)], "double"
    )
    return (
        df.agg(
            F.percentile_approx(column, quantiles, max(10_000, 10 * n_ranges))
        ).first()[0]
        or []
    )


def materialize_with_range_bounds(
    df: DataFrame, column: str, rows_per_range: int, min_ranges: int = 1
) -> tuple[DataFrame, list[int]]:
    """Materialize ``df`` and compute :func:`range_bucket` bounds that give about ``rows_per_range`` rows per bucket."""
    materialized, metrics = materialize_with_metrics(df)
    n_ranges = min(
        max(min_ranges, math.ceil(metrics["rows"] / rows_per_range)), metrics["rows"]
    )
    return materialized, compute_range_bounds(materialized, column, n_ranges)


def with_preceding_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    bounds: Sequence[int],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Add one column per named condition, counting the group's matching rows that come earlier by ``order_col``.

    ``order_col`` must be unique within a group, and ``bounds`` split it into buckets.
    """
    bucketed = df.withColumn("bucket", range_bucket(order_col, bounds))
    preceding_buckets = (
        Window.partitionBy(*group_cols)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        bucketed.groupBy(*group_cols, "bucket")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .withColumns(
            {
                name: F.coalesce(F.sum(name).over(preceding_buckets), F.lit(0))
                for name in conditions
            }
        )
    )
    preceding_rows = (
        Window.partitionBy(*group_cols, "bucket")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = {
        name: F.col(name) + F.count_if(condition).over(preceding_rows)
        for name, condition in conditions.items()
    }
    return (
        bucketed.join(offsets, [*group_cols, "bucket"])
        .withColumns(counts)
        .drop("bucket")
    )


def with_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    id_cols: Sequence[str],
    order_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``position``, a consecutive zero-based row number within each group.

    Rows are ordered by ``order_cols``, which should have low cardinality, and then by a hash of ``id_cols``, so the
    numbering is independent of partitioning. Only ``id_cols`` may contain nulls. ``df`` is read twice.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_hash = F.xxhash64(*id_cols)
    bucket_keys = [*group_cols, *order_cols, "bucket"]
    bucketed = df.withColumn(
        "bucket",
        F.shiftright(
            id_hash, 64 - (n_partitions * _BUCKETS_PER_PARTITION).bit_length()
        ),
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(*order_cols, "bucket")
    )
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, (cumulative_count - F.col("count")).alias("position"))
    )
    row_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(id_hash, *id_cols)
    )
    return bucketed.join(offsets, bucket_keys).select(
        *df.columns, (F.col("position") + row_in_bucket - 1).alias("position")
    )


def _literal_array(values: Sequence[float], element_type: str) -> Column:
    """Build an array that is a single literal in the query plan, regardless of its length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )
