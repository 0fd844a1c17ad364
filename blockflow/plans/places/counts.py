"""Aggregate place files into the national table of place counts per block group."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.functions.expressions import sum_columns, ratio
from blockflow.functions.geoid import pad_geoid
from blockflow.functions.months import Period
from blockflow.functions.polygons import KM_PER_DEGREE, planar_area
from blockflow.functions.taxonomy import PUBLISHED, Taxonomy
from blockflow.operators import place_counts
from blockflow.operators.place_counts import COUNT_COLUMNS, COUNTS_SCHEMA
from blockflow.operators.shapes import ShapeIndex
from blockflow.plans.dataset import STUDY_MONTHS, Dataset
from blockflow.scratch import materialize, create_scratch_folder
from blockflow.sources import filesystem
from blockflow.sources.csv_files import (
    READ_OPTIONS,
    WRITE_OPTIONS,
    CsvFile,
    list_csv_files,
    read_csv_files,
)
from blockflow.sources.landing import list_landed_files, read_lines_balanced
from blockflow.sources.partitioned import PartitionedTable
from blockflow.sources.replay import restored_landing
from blockflow.sources.schemas import PLACES, to_ddl


def file_counts_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the CSV table of place counts, partitioned by source file."""
    return PartitionedTable(
        spark, path, {"source_file": "string", **COUNTS_SCHEMA}, "source_file"
    )


def count_file_places(
    files: Sequence[CsvFile],
    index: ShapeIndex,
    output: PartitionedTable,
    taxonomy: Taxonomy = PUBLISHED,
) -> None:
    """Count each file's places per block group and category, and overwrite those files' partitions."""
    lines = read_lines_balanced(
        output.spark, files, PLACES, ["naics_code", "longitude", "latitude"]
    )
    counts = place_counts.count_places(
        place_counts.locate_places(lines, index, taxonomy), "source_file"
    )
    output.replace(counts, [file.name for file in files])
    output.record({"files": len(files), "unusable_boundaries": index.n_unusable})


def read_count_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all count files in a folder, allowing an extra index column and missing category columns."""
    return read_csv_files(
        spark, list_csv_files(spark, folder), COUNTS_SCHEMA, optional=COUNT_COLUMNS
    )


def run_place_counts(
    spark: SparkSession,
    landing_dir: str,
    index: ShapeIndex,
    output: str,
    taxonomy: Taxonomy = PUBLISHED,
) -> DataFrame:
    """Write each landed file's counts to ``<output>/by_file`` and their sum to ``<output>/by_block_group``."""
    file_counts = file_counts_table(spark, filesystem.join(output, "by_file"))
    count_file_places(
        list_landed_files(spark, landing_dir, PLACES), index, file_counts, taxonomy
    )
    totals_path = filesystem.join(output, "by_block_group")
    totals = place_counts.merge_counts(read_count_files(spark, file_counts.path))
    totals.write.options(**WRITE_OPTIONS).csv(totals_path, mode="overwrite")
    return spark.read.options(**READ_OPTIONS).csv(totals_path, to_ddl(COUNTS_SCHEMA))


def place_counts_by_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count places per source file and block group, with one column per category.

    A row counts in every block group that contains its point. Empty categories are 0, and block groups with no places
    are omitted.
    """
    dataset = Dataset(spark, data_dir)
    table = file_counts_table(spark, output or create_scratch_folder(spark))
    with restored_landing(dataset.table("places"), PLACES) as landing_dir:
        count_file_places(
            list_landed_files(spark, landing_dir, PLACES), dataset.shape_index(), table
        )
    return table.read()


def place_counts_by_block_group(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count places per block group across all files, with one column per category.

    Rows are not deduplicated: a place delivered twice counts twice, and one on a boundary counts on both sides.
    """
    dataset = Dataset(spark, data_dir)
    with restored_landing(dataset.table("places"), PLACES) as landing_dir:
        return run_place_counts(
            spark,
            landing_dir,
            dataset.shape_index(),
            output or create_scratch_folder(spark),
        )


def count_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows and deduplicated places (latest record only) per block group and category.

    The published counts include every row, so the difference shows how much repeated deliveries inflate them.
    """
    dataset = Dataset(spark, data_dir)
    lines = dataset.all_place_lines().withColumn("is_current", F.lit(False))
    current = dataset.current_places("naics_code", "longitude", "latitude").withColumn(
        "is_current", F.lit(True)
    )
    located = place_counts.locate_places(
        lines.select(*current.columns).union(current), dataset.shape_index()
    )
    return located.groupBy("geoid", "category").agg(
        F.count_if(~F.col("is_current")).alias("n_lines"),
        F.count_if("is_current").alias("n_places"),
    )


def point_in_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join each place row to the block groups that contain its coordinates, boundary included.

    A point on a shared edge or vertex yields one row per block group. Unmatched points are dropped.
    """
    dataset = Dataset(spark, data_dir)
    category = PUBLISHED.category(F.col("naics_code")).alias("category")
    located = dataset.shape_index().locate(dataset.all_place_lines())
    return located.select("source_file", "row_seq", "geoid", "place_id", category)


def place_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each block group's places per square kilometre and category mix (normalized entropy, 0 to 1)."""
    dataset = Dataset(spark, data_dir)
    area_km2 = planar_area("shape") * KM_PER_DEGREE**2 * F.cos(F.radians("intptlat"))
    n_places = place_counts.sum_across_categories()
    entropy_terms = [
        F.when(count > 0, count * F.log(n_places / count)).otherwise(0.0)
        for count in map(F.col, COUNT_COLUMNS)
    ]
    shapes = materialize(dataset.boundaries().drop("geometry"))
    return (
        place_counts.count_places(
            place_counts.locate_places(
                dataset.all_place_lines(), ShapeIndex.build(shapes)
            )
        )
        .join(shapes.select("geoid", area_km2.alias("area_km2")), "geoid")
        .select(
            "geoid",
            n_places.alias("n_places"),
            "area_km2",
            ratio(n_places, F.col("area_km2")).alias("places_per_km2"),
            F.least(
                sum_columns(entropy_terms) / n_places / math.log(len(COUNT_COLUMNS)),
                F.lit(1.0),
            ).alias("mix"),
        )
    )


def visitors_per_place(
    spark: SparkSession, data_dir: str, period: Period = STUDY_MONTHS
) -> DataFrame:
    """Compute visitors per place in each block group, to identify crowded and unvisited places.

    Returns a row for each category with visitors or places. The ratio is null where there are no places.
    """
    dataset = Dataset(spark, data_dir)
    demand = (
        dataset.flow_parts(period)
        .groupBy("destination", "category")
        .agg(F.sum("visitors").alias("visitors"))
    )
    joined = demand.join(dataset.supply(), ["destination", "category"], "full").fillna(
        0, ["visitors", "n_places"]
    )
    return joined.select(
        pad_geoid(F.col("destination")).alias("geoid"),
        "category",
        "visitors",
        "n_places",
        ratio(F.col("visitors"), F.col("n_places")).alias("visitors_per_place"),
    )
