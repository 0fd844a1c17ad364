"""Queries that backfill each streaming job from the feed archive.

The archive is replayed into a landing directory in batches. After each, the job resumes from its checkpoint and catches up.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from blockflow.plans.dataset import Dataset
from blockflow.scratch import materialize, create_scratch_folder, staging_folder
from blockflow.sources.replay import in_arrival_order, out_of_order
from blockflow.sources.schemas import PATTERNS, PLACES, Feed
from blockflow.sources.versioned import VersionedTable
from blockflow.streaming import jobs
from blockflow.streaming.feeds import read_archive_stream


def stream_monthly_od_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly home flows, summing visitor counts incrementally as foot-traffic files land."""
    batches = in_arrival_order(Dataset(spark, data_dir).all_pattern_lines())
    return _backfill(spark, batches, PATTERNS, jobs.keep_monthly_flows)


def stream_intra_metro_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly flow and visitor totals per metro from out-of-order input, using the last-count-wins rule."""
    dataset = Dataset(spark, data_dir)
    job = partial(jobs.keep_metro_totals, lookup=materialize(dataset.metro_lookup()))
    return _backfill(spark, out_of_order(dataset.all_pattern_lines()), PATTERNS, job)


def stream_restated_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly home flows in which a restated record replaces the earlier one instead of adding to it."""
    batches = in_arrival_order(Dataset(spark, data_dir).all_pattern_lines())
    return _backfill(spark, batches, PATTERNS, jobs.keep_restated_flows)


def stream_place_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return place counts per block group, updated incrementally as place files land."""
    dataset = Dataset(spark, data_dir)
    job = partial(jobs.keep_place_counts, index=dataset.shape_index())
    return _backfill(spark, in_arrival_order(dataset.all_place_lines()), PLACES, job)


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery volume, incomplete row counts and a late-arrival flag per landing date and data month."""
    batches = out_of_order(Dataset(spark, data_dir).table("patterns"))
    return _backfill(spark, batches, PATTERNS, jobs.keep_delivery_report)


def _backfill(
    spark: SparkSession,
    batches: list[DataFrame],
    feed: Feed,
    job: Callable[[DataFrame, str], VersionedTable],
) -> DataFrame:
    state_dir = create_scratch_folder(spark)
    with staging_folder(spark) as landing_dir:
        for batch_df in batches:
            batch_df.write.parquet(landing_dir, "append")
            table = job(read_archive_stream(spark, landing_dir, feed), state_dir)
    return table.read()
