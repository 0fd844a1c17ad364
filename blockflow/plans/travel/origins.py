"""Origin-destination reports on visitor inflows and outflows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockflow.functions.expressions import (
    sum_columns,
    entropy,
    array_or_empty,
    ratio,
    sum_where,
)
from blockflow.functions.geoid import COUNTY, STATE, TRACT, parent_geoid, pad_geoid
from blockflow.functions.taxonomy import CATEGORIES
from blockflow.operators.flows import DAYTIME, HOME, published, explode_record_origins
from blockflow.operators.joins import with_group_aggregates
from blockflow.operators.place_counts import (
    COUNT_COLUMNS,
    sum_across_categories,
    sum_per_category,
)
from blockflow.plans.dataset import DAYTIME_MONTHS, HOME_MONTHS, Dataset

ALL_CATEGORIES = "All"


def od_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly flows to tract, county and state OD matrices, per category and for ``All`` combined.

    ``level`` is the geographic level of both endpoints. ``n_flows`` counts the block-group flows aggregated in a row.
    """

    def build_od_pair(digits: int) -> Column:
        geoids = [
            parent_geoid(F.col(endpoint), digits).alias(endpoint)
            for endpoint in ("origin", "destination")
        ]
        return F.struct(F.lit(digits).alias("digits"), *geoids)

    def aggregate_category(category: str) -> Column:
        in_category = (
            F.lit(True) if category == ALL_CATEGORIES else F.col("category") == category
        )
        metrics = sum_where(in_category, F.col("visitors")).alias(
            "visitor_count"
        ), F.count_if(in_category).alias("n_flows")
        return F.struct(F.lit(category).alias("category"), *metrics)

    # Aggregate all categories in one wide row so that the shuffle is much smaller than the exploded result.
    digits = F.col("digits")
    return (
        Dataset(spark, data_dir)
        .flows()
        .select(
            "month",
            "category",
            "visitors",
            F.inline(
                F.array(
                    build_od_pair(TRACT), build_od_pair(COUNTY), build_od_pair(STATE)
                )
            ),
        )
        .groupBy(digits, "month", "origin", "destination")
        .agg(
            F.array(*map(aggregate_category, (*CATEGORIES, ALL_CATEGORIES))).alias(
                "totals"
            )
        )
        .select(
            F.when(digits == TRACT, "tract")
            .when(digits == COUNTY, "county")
            .otherwise("state")
            .alias("level"),
            "month",
            pad_geoid(F.col("origin"), digits).alias("origin"),
            pad_geoid(F.col("destination"), digits).alias("destination"),
            F.inline(array_or_empty(F.col("totals"))),
        )
        .filter(F.col("n_flows") > 0)
    )


def monthly_inflow_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly series of each destination's visitors, with change, growth and year-to-date total.

    A destination and category with any flow in a year gets all of that year's months, with missing ones filled with 0.
    Years are independent, so ``change`` is null in the first month of each.
    """
    month_numbers = HOME_MONTHS.months_of_year
    pivoted = (
        Dataset(spark, data_dir)
        .flow_parts()
        .groupBy("destination", "category", F.year("month").alias("year"))
        .agg(
            *[
                sum_where(F.month("month") == month, F.col("visitors")).alias(
                    f"in_{month}"
                )
                for month in month_numbers
            ]
        )
    )
    counts = [F.col(f"in_{month}") for month in month_numbers]
    month_structs = [
        F.struct(
            F.make_date("year", F.lit(month), F.lit(1)).alias("month"),
            count.alias("visitors"),
            (count - previous).alias("change"),
            ratio(count - previous, previous).alias("growth"),
            sum_columns(counts[: index + 1]).alias("year_to_date"),
        )
        for index, (month, count, previous) in enumerate(
            zip(month_numbers, counts, [F.lit(None).cast("long"), *counts])
        )
    ]
    return pivoted.select(
        pad_geoid(F.col("destination")).alias("poi_cbg"),
        "category",
        F.inline(F.array(*month_structs)),
    )


def home_vs_daytime_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap between each destination's daytime and home origin distributions, from 0 to 1.

    ``overlap`` sums the smaller of each origin's two shares, and is null if either side has no visitors. A low value
    indicates a destination that people visit from work rather than from home.
    """
    dataset = Dataset(spark, data_dir)
    group_cols = ["month", "destination", "category"]
    home_flows = dataset.flow_parts(DAYTIME_MONTHS, HOME).withColumn(
        "at_home", F.lit(True)
    )
    daytime_flows = dataset.flow_parts(DAYTIME_MONTHS, DAYTIME).withColumn(
        "at_home", F.lit(False)
    )
    origins = (
        home_flows.unionByName(daytime_flows)
        .groupBy(*group_cols, "origin")
        .agg(
            sum_where(F.col("at_home"), F.col("visitors")).alias("home"),
            sum_where(~F.col("at_home"), F.col("visitors")).alias("daytime"),
        )
    )
    home, daytime, home_total, daytime_total = map(
        F.col, ("home", "daytime", "home_visitors", "daytime_visitors")
    )
    min_share = F.when(
        (home_total > 0) & (daytime_total > 0),
        F.least(home / home_total, daytime / daytime_total),
    )
    return (
        with_group_aggregates(
            origins,
            group_cols,
            home_visitors=F.sum(home),
            daytime_visitors=F.sum(daytime),
        )
        .groupBy(
            "month",
            pad_geoid(F.col("destination")).alias("poi_cbg"),
            "category",
            home_total,
            daytime_total,
        )
        .agg(
            F.count_if((home > 0) & (daytime > 0)).alias("n_shared_origins"),
            F.sum(min_share).alias("overlap"),
        )
    )


def top_origins_per_destination(
    spark: SparkSession, data_dir: str, n_origins: int = 10
) -> DataFrame:
    """Return each destination's top home block groups by visitor count, with their share of its total visitors.

    Totals are aggregated separately so that the window is only used for ranking. Spark can then apply the top-N limit
    in each task before the shuffle, which avoids skew from high-traffic destinations.
    """
    flows = Dataset(spark, data_dir).flows()
    group_cols = ["month", "destination", "category"]
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("visitors"), "origin")
    )
    top_origins = flows.withColumn("origin_rank", rank).filter(
        F.col("origin_rank") <= n_origins
    )
    totals = flows.groupBy(*group_cols).agg(F.sum("visitors").alias("total"))
    share = (F.col("visitors") / F.col("total")).alias("share")
    return published(top_origins.join(totals, group_cols)).select(
        "month", "poi_cbg", "category", "origin_rank", HOME, "visitor_count", share
    )


def place_trade_areas(
    spark: SparkSession, data_dir: str, percent: int = 80
) -> DataFrame:
    """Compute each place's trade area: the fewest home block groups that cover ``percent`` of its yearly visitors.

    ``trade_area`` is sorted by visitors descending, then GEOID ascending. Only each month's current record is used.
    """
    # A place has at most twelve records a year. Repartitioning them before the explode avoids any further shuffle.
    group_cols = ["place_id", "year"]
    records = (
        Dataset(spark, data_dir)
        .current_patterns(HOME)
        .withColumn("year", F.year("month"))
        .repartition(*group_cols)
    )
    origins = (
        explode_record_origins(records)
        .groupBy(*group_cols, "origin")
        .agg(F.sum("visitors").alias("visitors"))
    )

    visitors = F.col("visitors")
    window = Window.partitionBy(*group_cols).orderBy(visitors.desc(), "origin")
    running_total = F.sum(visitors).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum(visitors).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    trade_area_entry = F.when(
        F.col("needed"), F.struct(-visitors, pad_geoid(F.col("origin")).alias("id"))
    )
    return (
        origins.withColumn("needed", (running_total - visitors) * 100 < total * percent)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_origins"),
            F.sum(visitors).alias("visitors"),
            F.sort_array(F.collect_list(trade_area_entry))["id"].alias("trade_area"),
            sum_where(F.col("needed"), visitors).alias("trade_area_visitors"),
        )
    )


def origin_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each home block group's monthly visitors by category and the diversity of their destinations.

    Returns one visitor column per category. ``destination_entropy`` is in nats, and is 0 for a single destination.
    """
    flow_parts = Dataset(spark, data_dir).flow_parts()
    return (
        flow_parts.groupBy("month", "origin", "destination")
        .agg(*sum_per_category(F.col("visitors")))
        .groupBy("month", F.col("origin").alias(HOME))
        .agg(
            *[F.sum(name).alias(name) for name in COUNT_COLUMNS],
            F.count("*").alias("n_destinations"),
            entropy(sum_across_categories()).alias("destination_entropy"),
        )
        .withColumn(HOME, pad_geoid(F.col(HOME)))
    )
