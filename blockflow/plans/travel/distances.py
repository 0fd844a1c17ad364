"""Travel distance reports, using the great-circle distance between block groups' internal points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockflow.functions.expressions import bucket_lower_bound, sum_where
from blockflow.functions.geoid import pad_geoid
from blockflow.functions.months import Period
from blockflow.operators.access import find_nearest_places
from blockflow.operators.flows import HOME, links
from blockflow.operators.ordered import weighted_percentiles
from blockflow.plans.dataset import STUDY_MONTHS, Dataset
from blockflow.scratch import materialize

BAND_STARTS_KM = (0, 1, 2, 5, 10, 20, 50, 100, 500)
QUARTER_HOUR_WALK_KM = 1.2


def travel_distance_by_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean, median and 90th percentile of travel distance within each metro.

    Returns one row per month, metro and category. Flows are weighted by visitors, and percentiles are not interpolated.
    """
    dataset = Dataset(spark, data_dir)
    group_cols = ["month", "msa", "category"]
    percentiles = weighted_percentiles(
        dataset.with_distance(dataset.metro_flow_parts()),
        group_cols,
        "km",
        "visitors",
        (50, 90),
    )
    return percentiles.groupBy(*group_cols).agg(
        F.max("total").alias("visitors"),
        F.max("mean").alias("mean_km"),
        F.min("km").alias("median_km"),
        F.max("km").alias("p90_km"),
    )


def approx_distance_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute nationwide travel distance percentiles per month and category.

    A histogram narrows each percentile to one bucket, and a second pass over that bucket finds the exact value.
    """
    dataset = Dataset(spark, data_dir)
    group_cols = ["month", "category"]
    quantiles = weighted_percentiles(
        dataset.with_distance(dataset.flow_parts()),
        group_cols,
        "km",
        "visitors",
        percentiles,
    )
    return quantiles.select(
        *group_cols,
        "percentile",
        F.col("total").alias("visitors"),
        F.col("km").alias("distance_km"),
    )


def distance_decay(
    spark: SparkSession, data_dir: str, band_starts_km: Sequence[int] = BAND_STARTS_KM
) -> DataFrame:
    """Compute flow counts, visitors and visitor share per distance-from-home band, month and category.

    A band runs from its ``from_km`` up to the next. ``cumulative_share`` includes the shorter bands.
    """
    dataset = Dataset(spark, data_dir)
    window = Window.partitionBy("month", "category")
    total = F.sum("visitors").over(window)
    running_total = F.sum("visitors").over(window.orderBy("from_km"))
    return (
        dataset.with_distance(dataset.flows())
        .groupBy(
            "month",
            "category",
            bucket_lower_bound(F.col("km"), band_starts_km).alias("from_km"),
        )
        .agg(F.count("*").alias("n_flows"), F.sum("visitors").alias("visitors"))
        .withColumns(
            {
                "share": F.col("visitors") / total,
                "cumulative_share": running_total / total,
            }
        )
    )


def excess_travel(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTHS
) -> DataFrame:
    """Compare each metro's travel distance with the distance from home to the nearest place of the same category.

    Both distances are measured between internal points. Candidates for the nearest are all block groups that have a
    place of the category or receive its visitors within a metro, so ``excess_km`` is never negative, and is 0 if
    everyone visits the nearest. A large ``excess_km`` means that visitors bypass nearby places by choice; a large
    ``nearest_km`` means that there are none nearby.
    """
    dataset = Dataset(spark, data_dir)
    trips = materialize(
        dataset.with_distance(
            links(dataset.metro_flow_parts(period), "msa", "category")
        )
    )
    destinations = (
        dataset.supply()
        .unionByName(trips, allowMissingColumns=True)
        .select("destination", "category")
        .distinct()
    )
    candidates = destinations.join(
        dataset.centres(), F.expr("destination = geoid")
    ).withColumnRenamed("geoid", "place_id")
    origins = dataset.centres().join(trips, F.expr("origin = geoid"), "left_semi")
    nearest_places = find_nearest_places(
        origins, candidates.select("place_id", "category", "longitude", "latitude")
    )

    def weighted_mean(km: Column) -> Column:
        return F.sum(F.col("visitors") * km) / F.sum("visitors")

    km = F.col("km")
    nearest_km = F.least("distance_km", "km")
    return (
        trips.join(
            nearest_places.withColumnRenamed("geoid", "origin"), ["origin", "category"]
        )
        .groupBy("msa", "category")
        .agg(
            F.sum("visitors").alias("visitors"),
            weighted_mean(km).alias("mean_km"),
            weighted_mean(nearest_km).alias("nearest_km"),
            weighted_mean(km - nearest_km).alias("excess_km"),
        )
    )


def local_trip_share(
    spark: SparkSession, data_dir: str, local_km: float = QUARTER_HOUR_WALK_KM
) -> DataFrame:
    """Compute each origin's share of visits within walking distance and its root-mean-square travel distance."""
    dataset = Dataset(spark, data_dir)
    km, visitors = F.col("km"), F.col("visitors")
    total_visitors = F.sum(visitors)
    local_visitors = sum_where(km <= local_km, visitors)
    return (
        dataset.with_distance(dataset.metro_flow_parts())
        .groupBy("month", F.col("origin").alias(HOME), "msa")
        .agg(
            total_visitors.alias("visitors"),
            local_visitors.alias("local_visitors"),
            (local_visitors / total_visitors).alias("local_share"),
            F.sqrt(F.sum(visitors * km * km) / total_visitors).alias("range_km"),
        )
        .withColumn(HOME, pad_geoid(F.col(HOME)))
    )
