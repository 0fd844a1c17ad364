"""Replay archived rows to rebuild or backfill the output of a file-based job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockflow.scratch import staging_folder
from blockflow.sources.csv_files import WRITE_OPTIONS
from blockflow.sources.schemas import Feed

REPLAY_BATCHES = 3
_MIN_LINES_PER_PART = 500
_PART_OPTIONS = {"maxRecordsPerFile": "25000", "zlib.compress.level": "BEST_SPEED"}


def restore_files(archive: DataFrame, feed: Feed, folder: str) -> None:
    """Append the archived rows to a landing folder as CSV with headers, gzipped if the file name ends in ``.gz``.

    Each file becomes a ``source_file=<name>`` folder, so that large files can be written and read in parallel. The
    part files include ``row_seq`` because they do not preserve the original row order.
    """
    df = archive.select(*feed.columns, "row_seq", "source_file")
    is_gzip = F.col("source_file").endswith(".gz")
    is_fragmented = _is_fragmented(archive)
    for file_filter, codec in ((is_gzip, "gzip"), (~is_gzip, "none")):
        subset = df.filter(file_filter)
        writer = (
            subset.hint("rebalance", "source_file") if is_fragmented else subset
        ).write.options(**WRITE_OPTIONS)
        writer.save(
            folder, "csv", "append", "source_file", compression=codec, **_PART_OPTIONS
        )


@contextmanager
def restored_landing(archive: DataFrame, feed: Feed) -> Iterator[str]:
    """Yield a temporary landing folder containing all of the archive's files."""
    with staging_folder(archive.sparkSession) as folder:
        restore_files(archive, feed, folder)
        yield folder


def in_arrival_order(
    archive: DataFrame, waves: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split the archive into batches with roughly equal numbers of arrival dates, keeping each file in one batch."""
    day = F.to_date("landed_at")
    files = archive.groupBy("source_file").agg(
        F.min(day).alias("start"), F.max(day).alias("end")
    )
    # Safe to collect: the result is bounded by the number of distinct date ranges, regardless of file count.
    date_ranges = files.select("start", "end").distinct().collect()
    days = sorted({start for start, _ in date_ranges})
    candidates = {
        days[index]
        for batch_id in range(1, waves)
        if (index := len(days) * batch_id // waves)
    }
    cutoffs = [
        cutoff
        for cutoff in sorted(candidates)
        if not any(start < cutoff <= end for start, end in date_ranges)
    ]
    landed_before = [
        "false",
        *[f"landed_at < TIMESTAMP_NTZ '{cutoff}'" for cutoff in cutoffs],
        "true",
    ]
    return [
        archive.filter(f"NOT {earlier} AND {later}")
        for earlier, later in pairwise(landed_before)
    ]


def out_of_order(archive: DataFrame, waves: int = REPLAY_BATCHES) -> list[DataFrame]:
    """Hash rows into batches, ignoring file boundaries and row order. Each row belongs to exactly one batch."""
    row_batch_id = F.pmod(F.xxhash64("source_file", "row_seq"), waves)
    return [archive.filter(row_batch_id == batch_id) for batch_id in range(waves)]


def _is_fragmented(archive: DataFrame) -> bool:
    """Return whether the current partitioning would produce part files small enough to justify a shuffle."""
    parts = (
        archive.select("source_file", F.spark_partition_id().alias("task"))
        .groupBy("source_file", "task")
        .count()
    )
    return (parts.agg(F.avg("count")).first()[0] or 0) < _MIN_LINES_PER_PART
