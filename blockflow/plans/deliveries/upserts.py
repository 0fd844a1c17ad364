"""Tables of current records, maintained by upserting each delivery.

The latest record is kept whether it comes from the table or the batch, so merges are idempotent and independent of
batch order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.functions.geoid import pad_geoid
from blockflow.functions.missing import text_or_null
from blockflow.functions.months import Period
from blockflow.operators.flows import DAYTIME, HOME
from blockflow.operators.records import (
    PLACE_ATTRIBUTES,
    with_category_and_destination,
    get_latest_records,
    build_place_versions,
    with_missing_as_null,
)
from blockflow.plans.dataset import Dataset
from blockflow.scratch import create_scratch_folder
from blockflow.sources.landing import filter_feed_lines
from blockflow.sources.replay import in_arrival_order
from blockflow.sources.schemas import PATTERNS, PLACES
from blockflow.sources.versioned import VersionedTable, collect_distinct_months


def current_places_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table holding the latest record per place."""
    return VersionedTable(spark, path, {**PLACES.archive_columns, "month": "date"})


def current_patterns_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table holding the latest foot-traffic record per place and month, partitioned by month."""
    return VersionedTable(
        spark, path, {**PATTERNS.archive_columns, "month": "date"}, by_month=True
    )


def place_history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the SCD Type 2 history table for places."""
    schema = {
        "place_id": "bigint",
        "valid_from": "date",
        "valid_to": "date",
        **PLACES.columns,
    }
    return VersionedTable(spark, path, schema)


def merge_places(table: VersionedTable, batch: DataFrame) -> None:
    """Upsert a batch of places, inserting new ones and updating those with a newer record."""
    combined = table.read().unionByName(
        with_missing_as_null(filter_feed_lines(batch, PLACES))
    )
    table.update(get_latest_records(combined, ["place_id"], combined.columns))


def merge_patterns(table: VersionedTable, batch: DataFrame) -> None:
    """Upsert a batch of foot-traffic records, reading and writing only the month partitions present in the batch."""
    updates = filter_feed_lines(batch, PATTERNS, Period())
    months = collect_distinct_months(updates)
    combined = table.read(months).unionByName(updates.select(*table.schema))
    table.update(
        get_latest_records(combined, ["place_id", "month"], combined.columns), months
    )


def upsert_latest_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the releases in arrival order and return the current record for each place.

    Records are ordered by file month, then arrival time, so a late-arriving old release never overwrites newer data.
    All values come from the latest record: missing ones are null, not filled from older ones. Places are never deleted.
    """
    table = current_places_table(spark, create_scratch_folder(spark))
    for batch in in_arrival_order(Dataset(spark, data_dir).table("places")):
        merge_places(table, batch)
    return table.read().select("place_id", *PLACE_ATTRIBUTES, "source_file", "month")


def upsert_restated_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current foot-traffic record per place and month, with restatements replacing earlier values.

    The last record to arrive replaces the entire row, even if it has invalid values. ``category`` and the padded
    ``poi_cbg`` are null if that record lacks them, and its origin maps are preserved as delivered.
    """
    table = current_patterns_table(spark, create_scratch_folder(spark))
    for batch in in_arrival_order(Dataset(spark, data_dir).table("patterns")):
        merge_patterns(table, batch)
    return with_category_and_destination(table.read()).select(
        "place_id",
        "month",
        "source_file",
        "category",
        pad_geoid(F.col("destination")).alias("poi_cbg"),
        "raw_visitor_counts",
        *[text_or_null(F.col(map_col)).alias(map_col) for map_col in (HOME, DAYTIME)],
    )


def place_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each place, showing when it was renamed, reclassified or moved.

    A version runs from ``valid_from`` up to ``valid_to``, which is null for the current one. A month with no record
    does not close a version, and reverting to earlier values starts a new one.
    """
    table = place_history_table(spark, output or create_scratch_folder(spark))
    table.update(build_place_versions(Dataset(spark, data_dir).place_lines()))
    return table.read()
