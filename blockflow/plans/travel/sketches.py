"""Approximate reports based on sketches, whose size does not depend on the number of flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.functions.geoid import COUNTY, TRACT, parent_geoid, pad_geoid
from blockflow.operators.heavy_hitters import heavy_hitters
from blockflow.plans.dataset import Dataset
from blockflow.scratch import create_scratch_folder
from blockflow.sources.partitioned import PartitionedTable

# 2 ** 14 registers give a standard error of 0.8% in at most 16 KB.
_SKETCH_BITS = 14


def origin_sketches_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of HyperLogLog sketches of home origins per destination county, category and month."""
    schema = {
        "county": "string",
        "category": "string",
        "month": "date",
        "origins": "binary",
    }
    return PartitionedTable(spark, path, schema, "month", "parquet")


def build_origin_sketches(visits: DataFrame) -> DataFrame:
    """Build the rows of :func:`origin_sketches_table`. Sketches ignore duplicates, so visits need no deduplication."""
    return (
        visits.groupBy(
            parent_geoid(F.col("destination"), COUNTY).alias("county"),
            "category",
            "month",
        )
        .agg(F.hll_sketch_agg("origin", _SKETCH_BITS).alias("origins"))
        .withColumn("county", pad_geoid(F.col("county"), COUNTY))
    )


def estimate_origins(sketches: DataFrame) -> DataFrame:
    """Estimate distinct origins per month (``yyyy-MM``) and, by merging the monthly sketches, per year (``yyyy``)."""
    periods = F.array(F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("county", "category", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("origins")).alias("n_origins"))
    )


def approx_distinct_origins(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct home block groups per destination county, category and month or year.

    Monthly sketches are stored in ``output``, and yearly estimates use only those sketches, so adding a month does not
    require reprocessing earlier flows.
    """
    table = origin_sketches_table(spark, output or create_scratch_folder(spark))
    table.replace(build_origin_sketches(Dataset(spark, data_dir).visits()))
    return estimate_origins(table.read())


def approx_heavy_flows(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.001,
    max_error: float = 0.0001,
) -> DataFrame:
    """Find tract-to-tract flows with at least ``min_share`` of a year's visitors, within ``max_error`` of that total.

    Visitors are aggregated under the sum rule in a single pass, without building the flow matrix. Flows just below
    ``min_share`` may appear as false positives. ``year_visitors`` is exact.
    """
    tract_cols = {
        f"{endpoint}_tract": parent_geoid(F.col(endpoint), TRACT)
        for endpoint in ("origin", "destination")
    }
    visits = (
        Dataset(spark, data_dir)
        .visits()
        .withColumns({"year": F.year("month"), **tract_cols})
    )
    return heavy_hitters(
        visits, "year", list(tract_cols), "visitors", min_share, max_error
    ).select(
        "year",
        *[pad_geoid(F.col(name), TRACT).alias(name) for name in tract_cols],
        "visitors",
        F.col("total").alias("year_visitors"),
    )
