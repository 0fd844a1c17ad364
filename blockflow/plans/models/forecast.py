"""Forecast next month's visitor count for each place."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockflow.functions.expressions import deterministic_sum
from blockflow.functions.months import Period
from blockflow.plans.dataset import Dataset
from blockflow.scratch import materialize

FORECAST_MONTH = date(2024, 6, 1)
# Monthly values are clipped to within this distance of the place's median, on the log scale.
_OUTLIER_LIMIT = 0.4
# Seasonal effects are shrunk towards zero as if this many additional places had shown no effect.
_SEASON_PRIOR_PLACES = 10


def forecast_place_visitors(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Forecast ``month`` for each place seen earlier that year, alongside its last observed and actual counts.

    Only earlier months are used for training. ``actual`` is included for evaluation and is null until the data arrives.
    """
    records = Dataset(spark, data_dir).current_patterns(
        "category", "raw_visitor_counts", period=Period(last=month)
    )
    records = materialize(
        records.withColumnRenamed("raw_visitor_counts", "visitors").filter(
            "visitors > 0"
        )
    )
    actual = records.filter(F.col("month") == month).select(
        "place_id", F.col("visitors").alias("actual")
    )
    return forecast(records.filter(F.col("month") < month), month).join(
        actual, "place_id", "left"
    )


def forecast(history: DataFrame, month: date) -> DataFrame:
    """Forecast from one row per ``place_id`` and ``month``, with ``category`` and positive ``visitors``.

    The log count is modelled as the place's level for the year, plus a seasonal effect per category and month of
    year estimated across all places, plus noise with outliers.
    """
    # Each window partition has at most twelve rows, one per month.
    place_year = Window.partitionBy("place_id", F.year("month"))
    season_keys = ["category", "month_of_year"]
    log_counts = history.withColumns(
        {"value": F.log("visitors"), "month_of_year": F.month("month")}
    )
    log_counts = log_counts.fillna("Other", "category")
    seasonal_effects = (
        log_counts.withColumn(
            "swing",
            _clip(
                F.col("value") - F.median("value").over(place_year), 2 * _OUTLIER_LIMIT
            ),
        )
        .groupBy(*season_keys)
        .agg(
            (
                deterministic_sum(F.col("swing"))
                / (F.count("*") + _SEASON_PRIOR_PLACES)
            ).alias("effect")
        )
    )

    level = F.col("level")
    median = F.col("usual")
    effect = F.coalesce("effect", F.lit(0.0))
    place_levels = (
        log_counts.filter(F.year("month") == month.year)
        .join(seasonal_effects, season_keys)
        .withColumn("level", F.col("value") - effect)
        .withColumn("usual", F.median(level).over(place_year))
        .groupBy("place_id")
        .agg(
            (
                deterministic_sum(median + _clip(level - median, _OUTLIER_LIMIT))
                / F.count("*")
            ).alias("level"),
            F.max_by("visitors", "month").alias("last_visitors"),
            F.max_by("category", "month").alias("category"),
            F.lit(month.month).alias("month_of_year"),
        )
    )
    with_effects = place_levels.join(seasonal_effects, season_keys, "left")
    return with_effects.select(
        "place_id", "last_visitors", F.exp(level + effect).alias("forecast")
    )


def _clip(value: Column, limit: float) -> Column:
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))
