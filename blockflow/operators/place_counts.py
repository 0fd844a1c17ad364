"""Tables with one count column per activity category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockflow.functions.expressions import sum_columns, sum_where
from blockflow.functions.taxonomy import CATEGORIES, PUBLISHED, Taxonomy
from blockflow.operators.shapes import ShapeIndex

COUNT_COLUMNS = [category.lower() for category in CATEGORIES]
COUNTS_SCHEMA = {"geoid": "string", **dict.fromkeys(COUNT_COLUMNS, "bigint")}


def sum_per_category(value: Column) -> list[Column]:
    """Return aggregates that sum ``value`` per category, as a single-pass pivot. Absent categories get 0."""
    return [
        sum_where(F.col("category") == category, value).alias(category.lower())
        for category in CATEGORIES
    ]


def sum_across_categories() -> Column:
    """Return the row-wise sum of the five category columns."""
    return sum_columns(F.col(name) for name in COUNT_COLUMNS)


def locate_places(
    places: DataFrame, index: ShapeIndex, taxonomy: Taxonomy = PUBLISHED
) -> DataFrame:
    """Return one row per place and containing block group, dropping places without a ``category``."""
    return index.locate(
        places.withColumn("category", taxonomy.category(F.col("naics_code"))).dropna(
            subset="category"
        )
    )


def count_places(located: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Count located places per block group and category. Places are not deduplicated."""
    return located.groupBy(*extra_group_cols, "geoid").agg(*sum_per_category(F.lit(1)))


def merge_counts(counts: DataFrame) -> DataFrame:
    """Sum partial counts per block group, treating null as 0."""
    return counts.groupBy("geoid").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNT_COLUMNS]
    )
