"""Population rankings and county lookups for the largest metros."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockflow.operators.metros import (
    NON_CONTIGUOUS_STATE_FIPS,
    TOP_METROS,
    sum_area_populations,
    filter_eligible_areas,
    filter_metropolitan_counties,
)
from blockflow.plans.dataset import Dataset


def top_metro_counties(
    spark: SparkSession,
    data_dir: str,
    n_metros: int = TOP_METROS,
    excluded_states: Collection[int] = NON_CONTIGUOUS_STATE_FIPS,
) -> DataFrame:
    """Return the counties of the most populous mainland metros, with one row per crosswalk record.

    Eligible areas have a boundary and a metropolitan county outside ``excluded_states``. Ties are broken by the lowest
    area code. ``pop`` is the area's total population across all its states.
    """
    counties = Dataset(spark, data_dir).metro_counties(n_metros, excluded_states)
    return counties.select("cbsacode", "countyfips", "msa", "pop")


def county_metro_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each county in the largest metros to exactly one metro, and report crosswalk conflicts.

    The county's last crosswalk row is used. ``n_lines`` counts its rows, and ``n_metros`` above 1 indicates a conflict.
    """
    return Dataset(spark, data_dir).metro_lookup()


def metro_population_ranking(
    spark: SparkSession, data_dir: str, n_metros: int = TOP_METROS
) -> DataFrame:
    """Rank eligible metros by both population tables to show which would enter or leave the top ``n_metros``.

    ``status`` is ``stays``, ``leaves``, ``enters`` or ``outside``. Population and rank are null for a table that
    lacks the area's code.
    """
    dataset = Dataset(spark, data_dir)
    census = sum_area_populations(dataset.table("msa_pop")).withColumn(
        "later", F.lit(False)
    )
    estimate = sum_area_populations(dataset.table("msa_pop_later")).withColumn(
        "later", F.lit(True)
    )
    counties = filter_metropolitan_counties(dataset.table("crosswalk"))
    areas = filter_eligible_areas(
        census.unionByName(estimate), counties, dataset.table("msa_boundaries")
    )

    is_estimate = F.col("later")
    pop = F.col("pop")
    rank = F.col("rank")
    # Window partitions stay small: one row per five-digit area code.
    ranked = areas.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy(is_estimate).orderBy(pop.desc(), "msa")),
    )
    was_top = F.bool_or(~is_estimate & (rank <= n_metros))
    is_top = F.bool_or(is_estimate & (rank <= n_metros))
    status = (
        F.when(was_top & is_top, "stays")
        .when(was_top, "leaves")
        .when(is_top, "enters")
        .otherwise("outside")
    )
    return ranked.groupBy("msa").agg(
        F.max(F.when(~is_estimate, pop)).alias("pop"),
        F.max(F.when(is_estimate, pop)).alias("pop_later"),
        F.max(F.when(~is_estimate, rank)).alias("pop_rank"),
        F.max(F.when(is_estimate, rank)).alias("pop_rank_later"),
        status.alias("status"),
    )
