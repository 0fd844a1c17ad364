"""Line-level queries on the visitor origin maps, before aggregation into flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.functions.expressions import let
from blockflow.functions.geoid import pad_geoid, parse_geoid
from blockflow.functions.missing import is_missing
from blockflow.functions.origin_maps import fuse_chunks, strip_inner_braces
from blockflow.operators.flows import DAYTIME, HOME
from blockflow.operators.maps import (
    with_entry_arrays,
    explode_distinct_entries,
    with_map_tokens,
)
from blockflow.operators.records import with_category_and_destination
from blockflow.plans.dataset import Dataset


def parse_origin_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's home map into parallel arrays of origins and counts, or flag it as missing or malformed.

    Raw keys are preserved, including foreign and invalid ones. A duplicate key keeps its first position and its last
    count. ``visitors`` is the sum of the counts.
    """
    is_valid = F.col("origins").isNotNull()
    status = (
        F.when(is_valid, "valid")
        .when(is_missing(F.col(HOME)), "missing")
        .otherwise("malformed")
    )
    visitors = F.aggregate(
        "counts", F.lit(0).cast("long"), lambda total, count: total + count
    )
    return with_entry_arrays(
        with_map_tokens(Dataset(spark, data_dir).all_pattern_lines(), HOME)
    ).select(
        "source_file",
        "row_seq",
        "place_id",
        status.alias("status"),
        "origins",
        "counts",
        visitors.alias("visitors"),
    )


def explode_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the home and daytime maps of each foot-traffic line into one row per origin.

    ``origin`` is the raw key, and ``origin_cbg`` is its zero-padded form if it is a block-group ID. An empty map
    produces one row with a null origin. A missing or malformed map produces no rows.
    """
    lines = (
        Dataset(spark, data_dir)
        .pattern_lines()
        .withColumnsRenamed({HOME: "home", DAYTIME: "daytime"})
    )
    maps = lines.unpivot(
        ["source_file", "row_seq", "place_id", "month"],
        ["home", "daytime"],
        "origin_kind",
        "text",
    )
    return explode_distinct_entries(
        with_map_tokens(maps, "text"), keep_empty=True
    ).select(
        "source_file",
        "row_seq",
        "origin_kind",
        F.col("key").alias("origin"),
        "place_id",
        "month",
        pad_geoid(parse_geoid(F.col("key"))).alias("origin_cbg"),
        F.col("visitors").alias("visitor_count"),
    )


def concat_origin_maps(
    spark: SparkSession, data_dir: str, lines_per_chunk: int = 1024
) -> DataFrame:
    """Concatenate the unparsed home map strings in line order, per file, destination and category.

    Each group ends up in a single value, so the result is meant for inspection and export and is never used to build
    flows. Chunks of lines are sorted and concatenated in parallel, so a group's final task only combines the chunks.
    """
    lines = with_category_and_destination(
        Dataset(spark, data_dir).pattern_lines()
    ).dropna(subset=["category", "destination"])
    chunk_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("row_seq", HOME)))[HOME], ","
    )
    return (
        lines.filter(~is_missing(F.col(HOME)))
        .groupBy(
            "source_file",
            "destination",
            "category",
            F.expr(f"row_seq div {lines_per_chunk}").alias("chunk"),
        )
        .agg(
            F.count("*").alias("n_lines"), strip_inner_braces(chunk_text).alias("text")
        )
        .groupBy(
            "source_file", pad_geoid(F.col("destination")).alias("poi_cbg"), "category"
        )
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sort_array(F.collect_list(F.struct("chunk", "text"))).alias("chunks"),
        )
        .withColumn("merged_text", let(F.col("chunks.text"), fuse_chunks))
        .drop("chunks")
    )
