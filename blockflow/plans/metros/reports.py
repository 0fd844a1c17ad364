"""Reports on home-origin flows within and between the largest metros."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockflow.functions.expressions import ratio, sum_where
from blockflow.functions.geoid import COUNTY
from blockflow.operators.flows import HOME, published
from blockflow.operators.metros import with_both_metros, filter_intra_metro_flows
from blockflow.plans.dataset import BASE_YEAR, HOME_MONTHS, STUDY_YEAR, Dataset


def lookup_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each monthly flow with the county and metro of its destination (``poi_``) and origin (``bg_``).

    No flows are dropped or duplicated. An endpoint outside the largest metros has a null metro.
    """
    dataset = Dataset(spark, data_dir)
    return published(with_both_metros(dataset.flows(), dataset.metro_lookup())).select(
        "month",
        HOME,
        "category",
        "poi_cbg",
        "visitor_count",
        F.substring("poi_cbg", 1, COUNTY).alias("poi_county"),
        F.substring(HOME, 1, COUNTY).alias("bg_county"),
        F.col("destination_msa").alias("poi_msa"),
        F.col("origin_msa").alias("bg_msa"),
    )


def flow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly flow and visitor totals before and after the intra-metro filter, and the count of metros kept."""
    dataset = Dataset(spark, data_dir)
    shared_metro = F.when(
        F.col("origin_msa") == F.col("destination_msa"), F.col("origin_msa")
    ).alias("msa")
    metro_totals = (
        with_both_metros(dataset.flows(), dataset.metro_lookup())
        .groupBy("month", shared_metro)
        .agg(F.count("*").alias("n_flows"), F.sum("visitors").alias("visitors"))
    )
    is_intra_metro = F.col("msa").isNotNull()
    return metro_totals.groupBy("month").agg(
        F.sum("n_flows").alias("n_input_flows"),
        F.sum("visitors").alias("input_visitors"),
        F.count("msa").alias("n_metros"),
        sum_where(is_intra_metro, F.col("n_flows")).alias("n_flows"),
        sum_where(is_intra_metro, F.col("visitors")).alias("visitors"),
    )


def inter_metro_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the monthly flows between metros, which the intra-metro filter discards, with each pair's net flow.

    ``reverse_count`` is the flow in the opposite direction for the same month and category, and ``net_count`` is the
    difference. Directions with no flows are omitted.
    """
    dataset = Dataset(spark, data_dir)
    origin_msa = F.col("origin_msa")
    destination_msa = F.col("destination_msa")
    visitor_count = F.col("visitor_count")
    pair_window = Window.partitionBy(
        "month",
        "category",
        F.least(origin_msa, destination_msa),
        F.greatest(origin_msa, destination_msa),
    )
    return (
        with_both_metros(dataset.flow_parts(), dataset.metro_lookup())
        .filter(origin_msa != destination_msa)
        .groupBy("month", "category", origin_msa, destination_msa)
        .agg(F.sum("visitors").alias("visitor_count"))
        .withColumn(
            "reverse_count", F.sum(visitor_count).over(pair_window) - visitor_count
        )
        .withColumn("net_count", visitor_count - F.col("reverse_count"))
    )


def metro_self_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each metro's internal, outbound and inbound visits per month and category.

    ``containment`` is the share of residents' visits that are internal, and ``internal_per_1000`` is internal visits per
    1,000 residents. An endpoint outside the largest metros counts as external.
    """
    dataset = Dataset(spark, data_dir)
    lookup = dataset.metro_lookup()
    origin_msa = F.col("origin_msa")
    destination_msa = F.col("destination_msa")
    msa = F.col("msa")
    visitors = F.col("visitors")
    is_origin = origin_msa.eqNullSafe(msa)
    is_destination = destination_msa.eqNullSafe(msa)
    totals = (
        with_both_metros(dataset.flow_parts(), lookup)
        .withColumn(
            "msa",
            F.explode(
                F.when(origin_msa == destination_msa, F.array(origin_msa)).otherwise(
                    F.array(origin_msa, destination_msa)
                )
            ),
        )
        .groupBy("month", "msa", "category")
        .agg(
            sum_where(is_origin & is_destination, visitors).alias("internal"),
            sum_where(~is_destination, visitors).alias("outbound"),
            sum_where(~is_origin, visitors).alias("inbound"),
        )
    )
    internal = F.col("internal")
    return totals.join(lookup.select("msa", "pop").distinct(), "msa").select(
        *totals.columns,
        ratio(internal, internal + F.col("outbound")).alias("containment"),
        ratio(internal * 1000.0, F.col("pop")).alias("internal_per_1000"),
    )


def metro_recovery(
    spark: SparkSession,
    data_dir: str,
    base_year: int = BASE_YEAR,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Compare each metro's internal visitors with the same month of the base year, ranked per category and month.

    ``recovery`` is the ratio of the two, or null if the base year has no visitors. Equal ratios share a rank.
    """
    base_col = f"visitors_{base_year}"
    study_col = f"visitors_{year}"
    flow_year = F.year("month")
    visitors = F.col("visitors")
    recovery = F.col("recovery")
    # Window partitions stay small: one row per top metro.
    rank = F.rank().over(
        Window.partitionBy("category", "month_of_year").orderBy(
            recovery.desc_nulls_last()
        )
    )
    return (
        Dataset(spark, data_dir)
        .metro_flow_parts()
        .filter(flow_year.isin(base_year, year))
        .groupBy("msa", "category", F.month("month").alias("month_of_year"))
        .agg(
            sum_where(flow_year == base_year, visitors).alias(base_col),
            sum_where(flow_year == year, visitors).alias(study_col),
        )
        .withColumn("recovery", ratio(F.col(study_col), F.col(base_col)))
        .withColumn("recovery_rank", F.when(recovery.isNotNull(), rank))
    )


def flow_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each metro's retained, new and lost origin-destination links month over month.

    Each link's yearly activity is encoded as a bitmask with one bit per month, which avoids a self-join.
    """
    dataset = Dataset(spark, data_dir)
    activity_masks = (
        dataset.visits()
        .groupBy(F.year("month").alias("year"), "origin", "category", "destination")
        .agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1), F.month("month"))).alias(
                "active"
            )
        )
    )
    mask_counts = (
        filter_intra_metro_flows(activity_masks, dataset.metro_lookup())
        .groupBy("year", "msa", "category", "active")
        .count()
    )

    month_of_year = F.col("later")
    n_links = F.col("count")
    is_active = F.getbit("active", month_of_year) == 1
    was_active = F.getbit("active", month_of_year - 1) == 1
    return (
        mask_counts.withColumn(
            "later", F.explode(F.lit(list(HOME_MONTHS.months_of_year[1:])))
        )
        .filter(is_active | was_active)
        .groupBy(
            F.make_date("year", month_of_year, F.lit(1)).alias("month"),
            "msa",
            "category",
        )
        .agg(
            sum_where(is_active & was_active, n_links).alias("n_kept"),
            sum_where(~was_active, n_links).alias("n_new"),
            sum_where(~is_active, n_links).alias("n_lost"),
            (sum_where(is_active & was_active, n_links) / F.sum(n_links)).alias(
                "stability"
            ),
        )
    )
