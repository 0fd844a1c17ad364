"""Incremental file ingestion for the subscribed months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from blockflow.functions.months import Period
from blockflow.plans.dataset import Dataset
from blockflow.scratch import create_scratch_folder, staging_folder
from blockflow.sources.loaded import LoadedTable
from blockflow.sources.replay import in_arrival_order, restore_files
from blockflow.sources.schemas import PATTERNS, PLACES, Feed

SUBSCRIBED_MONTHS = Period(date(2024, 1, 1), date(2024, 5, 1))


def ingest_pattern_files(
    spark: SparkSession,
    data_dir: str,
    period: Period = SUBSCRIBED_MONTHS,
    output: str | None = None,
) -> DataFrame:
    """Incrementally ingest the foot-traffic files for ``period`` in arrival order and return the loaded rows.

    Missing values become null. All other values are preserved as delivered, even if malformed.
    """
    return _ingest_raw_feed(
        Dataset(spark, data_dir),
        PATTERNS,
        period,
        output or create_scratch_folder(spark),
    )


def ingest_place_files(
    spark: SparkSession,
    data_dir: str,
    period: Period = SUBSCRIBED_MONTHS,
    output: str | None = None,
) -> DataFrame:
    """Incrementally ingest the compressed or uncompressed place files for ``period`` and return the loaded rows."""
    return _ingest_raw_feed(
        Dataset(spark, data_dir), PLACES, period, output or create_scratch_folder(spark)
    )


def _ingest_raw_feed(
    dataset: Dataset, feed: Feed, period: Period, output: str
) -> DataFrame:
    table = LoadedTable(dataset.spark, output, feed)
    with staging_folder(dataset.spark) as landing_dir:
        for batch in in_arrival_order(dataset.table(feed.name)):
            restore_files(batch, feed, landing_dir)
            table.load_new_files(landing_dir, period)
    return table.read()
