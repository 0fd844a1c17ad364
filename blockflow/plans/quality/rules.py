"""Measure the impact of the published taxonomy and the last-count-wins rule on the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.functions.geoid import COUNTY, parent_geoid, pad_geoid
from blockflow.functions.taxonomy import CORRECTED, PUBLISHED, Taxonomy, naics_prefix
from blockflow.operators import flows
from blockflow.operators.flows import FILE_GROUP_KEY, FLOW_KEY, HOME
from blockflow.plans.dataset import HOME_MONTHS, Dataset


def recode_category(
    spark: SparkSession, data_dir: str, taxonomy: Taxonomy = PUBLISHED
) -> DataFrame:
    """Summarize each feed's NAICS prefixes: the label, whether it is retained, and the row and place counts.

    This shows what the taxonomy filters out. An unmapped prefix is used as its own label, and a missing code has a
    null prefix.
    """
    dataset = Dataset(spark, data_dir)
    prefix = naics_prefix(F.col("naics_code")).alias("prefix")
    patterns, places = (
        dataset.table(name).select(F.lit(name).alias("dataset"), prefix, "place_id")
        for name in ("patterns", "places")
    )
    label = taxonomy.label(F.col("prefix"))
    return (
        patterns.unionByName(places)
        .groupBy("dataset", "prefix")
        .agg(
            label.alias("label"),
            F.coalesce(label.isin(*taxonomy.categories), F.lit(False)).alias("kept"),
            F.count("*").alias("n_rows"),
            F.count_distinct("place_id").alias("n_places"),
        )
    )


def last_wins_undercount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the visitor undercount of last-count-wins versus summing, per month, destination county and category.

    ``n_changed`` counts the flows where the two rules differ, and ``lost_share`` is the undercount divided by the sum.
    """
    entries = flows.repartition_by_link(
        flows.domestic(
            flows.explode_map_entries(
                Dataset(spark, data_dir).pattern_lines(HOME_MONTHS)
            )
        )
    )
    file_counts = entries.groupBy(*FILE_GROUP_KEY, "key", "origin").agg(
        flows.last_count().alias("last"), F.sum("visitors").alias("summed")
    )
    last_visitors = F.sum("last")
    summed_visitors = F.sum("summed")
    return (
        file_counts.groupBy(*FLOW_KEY)
        .agg(last_visitors.alias("last"), summed_visitors.alias("summed"))
        .groupBy(
            "month",
            parent_geoid(F.col("destination"), COUNTY).alias("county"),
            "category",
        )
        .agg(
            F.count("*").alias("n_flows"),
            F.count_if(F.col("last") != F.col("summed")).alias("n_changed"),
            last_visitors.alias("last_visitors"),
            summed_visitors.alias("summed_visitors"),
            ((summed_visitors - last_visitors) / summed_visitors).alias("lost_share"),
        )
        .withColumn("county", pad_geoid(F.col("county"), COUNTY))
    )


def taxonomy_fix_impact(
    spark: SparkSession,
    data_dir: str,
    before: Taxonomy = PUBLISHED,
    after: Taxonomy = CORRECTED,
    category: str = "Maintenance",
) -> DataFrame:
    """Return the monthly flows of one category that differ between two taxonomies.

    A row reclassified into the category can override an earlier row's count, so a flow can shrink as well as grow.
    Both versions are computed in a single pass over the rows that either taxonomy assigns to the category.
    """
    combined_labels = {
        prefix: label
        for taxonomy in (before, after)
        for prefix, label in taxonomy.labels.items()
        if label == category
    }
    category_filters = {
        "count_before": before.category(F.col("naics_code")) == category,
        "count_after": after.category(F.col("naics_code")) == category,
    }
    lines = Dataset(spark, data_dir).pattern_lines(HOME_MONTHS)
    lines = lines.withColumns(
        {
            f"in_{count_col}": condition
            for count_col, condition in category_filters.items()
        }
    )
    file_counts = (
        flows.repartition_by_link(
            flows.domestic(
                flows.explode_map_entries(
                    lines, taxonomy=Taxonomy(combined_labels, (category,))
                )
            )
        )
        .groupBy(*FILE_GROUP_KEY, "key", "origin")
        .agg(
            *[
                flows.last_count(among=F.col(f"in_{count_col}")).alias(count_col)
                for count_col in category_filters
            ]
        )
    )
    return (
        file_counts.groupBy("month", "origin", "destination")
        .agg(
            *[
                F.coalesce(F.sum(count_col), F.lit(0)).alias(count_col)
                for count_col in category_filters
            ]
        )
        .filter(F.col("count_after") != F.col("count_before"))
        .select(
            "month",
            pad_geoid(F.col("origin")).alias(HOME),
            pad_geoid(F.col("destination")).alias("poi_cbg"),
            *category_filters,
            (F.col("count_after") - F.col("count_before")).alias("difference"),
        )
    )
