"""Select the largest metropolitan areas and assign block groups and flows to them."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockflow.functions.geoid import COUNTY, county_fips, parent_geoid

METROPOLITAN = "Metropolitan Statistical Area"
# Alaska, Hawaii and Puerto Rico.
NON_CONTIGUOUS_STATE_FIPS = (2, 15, 72)
TOP_METROS = 100


def filter_metropolitan_counties(
    crosswalk: DataFrame, excluded_states: Collection[int] = NON_CONTIGUOUS_STATE_FIPS
) -> DataFrame:
    """Return the metropolitan crosswalk rows outside the excluded states. Rows with a null state are kept."""
    state = F.col("fipsstatecode")
    return (
        crosswalk.filter(F.col("metropolitanmicropolitanstatis") == METROPOLITAN)
        .filter(state.isNull() | ~state.isin(list(excluded_states)))
        .select(
            "row_seq",
            "cbsacode",
            county_fips(state, F.col("fipscountycode")).alias("countyfips"),
        )
    )


def sum_area_populations(population_by_state: DataFrame) -> DataFrame:
    """Sum each area's population across the states it spans."""
    return population_by_state.groupBy("msa").agg(
        F.coalesce(F.sum("pop"), F.lit(0)).alias("pop")
    )


def filter_eligible_areas(
    areas: DataFrame, counties: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Return the areas that have both a row in ``counties`` and a boundary."""
    with_county = areas.join(
        counties.select(F.col("cbsacode").alias("msa")), "msa", "left_semi"
    )
    return with_county.join(
        boundaries.select(F.col("geoid").alias("msa")), "msa", "left_semi"
    )


def select_top_metro_counties(
    crosswalk: DataFrame,
    population: DataFrame,
    boundaries: DataFrame,
    n_metros: int = TOP_METROS,
    excluded_states: Collection[int] = NON_CONTIGUOUS_STATE_FIPS,
) -> DataFrame:
    """Return the crosswalk rows of the most populous eligible areas, breaking ties by lowest MSA code."""
    counties = filter_metropolitan_counties(crosswalk, excluded_states)
    areas = filter_eligible_areas(
        sum_area_populations(population), counties, boundaries
    )
    top_metros = areas.orderBy(F.desc("pop"), "msa").limit(n_metros)
    return counties.join(top_metros, F.col("cbsacode") == F.col("msa"))


def build_county_lookup(metro_counties: DataFrame) -> DataFrame:
    """Map each county to the metro in its last row by ``row_seq``. ``n_metros`` above 1 indicates a conflict."""
    return (
        metro_counties.dropna(subset="countyfips")
        .groupBy("countyfips")
        .agg(
            F.max_by("msa", "row_seq").alias("msa"),
            F.max_by("pop", "row_seq").alias("pop"),
            F.count("*").alias("n_lines"),
            F.count_distinct("msa").alias("n_metros"),
        )
    )


def with_metro(
    df: DataFrame, lookup: DataFrame, geoid_col: str, output_col: str = "msa"
) -> DataFrame:
    """Add the metro of the block group in ``geoid_col``, or null if unmatched. No rows are dropped or duplicated."""
    # Safe to broadcast: one row per five-digit code means at most 100,000 rows.
    counties = lookup.filter(F.col("countyfips").rlike(r"\A[0-9]{5}\z")).select(
        F.col("countyfips").try_cast("long").alias("lookup_county"),
        F.col("msa").alias(output_col),
    )
    same_county = parent_geoid(F.col(geoid_col), COUNTY) == F.col("lookup_county")
    return df.join(F.broadcast(counties), same_county, "left").drop("lookup_county")


def with_both_metros(flows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``origin_msa`` and ``destination_msa`` to flows."""
    return with_metro(
        with_metro(flows, lookup, "origin", "origin_msa"),
        lookup,
        "destination",
        "destination_msa",
    )


def filter_intra_metro_flows(flows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Keep flows that start and end in the same metro, and add it as ``msa``. Two unmapped endpoints do not match."""
    intra_metro = with_both_metros(flows, lookup).filter(
        F.col("origin_msa") == F.col("destination_msa")
    )
    return intra_metro.withColumnRenamed("origin_msa", "msa").drop("destination_msa")
