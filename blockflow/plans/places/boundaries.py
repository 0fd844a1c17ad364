"""Validation and adjacency of block group boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.functions.geoid import pad_geoid
from blockflow.functions.polygons import EXTENT_TYPE, SHAPE_TYPE, overall_extent
from blockflow.plans.dataset import Dataset
from blockflow.scratch import create_scratch_folder
from blockflow.sources.partitioned import PartitionedTable


def boundaries_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of decoded shapes, in the format the spatial operators expect.

    Invalid geometries are stored in a separate partition with their raw text.
    """
    schema = {
        "geoid": "string",
        "shape": SHAPE_TYPE,
        "extents": f"array<{EXTENT_TYPE}>",
        "n_positions": "int",
        "rejected_text": "string",
        "status": "string",
    }
    return PartitionedTable(spark, path, schema, "status", "parquet")


def store_boundaries(decoded: DataFrame, table: PartitionedTable) -> None:
    """Overwrite a :func:`boundaries_table` with the decoded boundaries."""
    is_usable = F.col("shape").isNotNull()
    with_status = decoded.withColumns(
        {
            "rejected_text": F.when(~is_usable, F.col("geometry")),
            "status": F.when(is_usable, "usable").otherwise("unusable"),
        }
    )
    table.replace(with_status, table.keys())


def scan_boundaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode and store the boundaries, and return each one's extent and its polygon, hole and position counts.

    A shape is ``usable`` if it is a GeoJSON Polygon or MultiPolygon whose rings are all closed and have at least four
    positions. Otherwise, the remaining columns are null.
    """
    table = boundaries_table(spark, output or create_scratch_folder(spark))
    store_boundaries(Dataset(spark, data_dir).boundaries(), table)
    n_polygons = F.array_size("shape")
    return (
        table.read()
        .withColumn("extent", overall_extent("extents"))
        .select(
            "geoid",
            (F.col("status") == "usable").alias("usable"),
            n_polygons.alias("n_polygons"),
            (F.array_size(F.flatten("shape")) - n_polygons).alias("n_holes"),
            "n_positions",
            "extent.*",
        )
    )


def block_group_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordered pairs of adjacent block groups and whether they share an edge or only vertices.

    Two block groups are adjacent if their boundaries share an identical vertex. Each pair appears in both directions,
    as required for neighbour lists in spatial statistics.
    """
    padded_ids = {name: pad_geoid(F.col(name)) for name in ("geoid", "neighbour")}
    return Dataset(spark, data_dir).neighbours().withColumns(padded_ids)
