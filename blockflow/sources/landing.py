"""List and read vendor files in the landing folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.functions.months import Period, file_month, parse_file_month
from blockflow.sources import filesystem
from blockflow.sources.csv_files import CsvFile, list_csv_files, read_csv_files
from blockflow.sources.schemas import Feed

_SKEW_FACTOR = 2
# Maximum bytes of part files that Spark packs into one task by default.
_PARTS_BYTES_PER_TASK = 128 << 20


def list_landed_files(
    spark: SparkSession, folder: str, feed: Feed, period: Period | None = None
) -> list[CsvFile]:
    """List the feed's files, optionally limited to the months in ``period``. Filters on file name only."""
    return [
        file
        for file in list_csv_files(spark, folder)
        if feed.name_contains in file.name
        and (period is None or parse_file_month(file.name) in period)
    ]


def read_lines(
    spark: SparkSession,
    files: Sequence[CsvFile],
    feed: Feed,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read the feed's ``columns`` (all by default) plus ``source_file``, ``row_seq``, ``landed_at`` and ``month``."""
    schema = {name: feed.columns[name] for name in columns or feed.columns}
    return read_csv_files(spark, files, schema).withColumn(
        "month", file_month(F.col("source_file"))
    )


def read_lines_balanced(
    spark: SparkSession, files: Sequence[CsvFile], feed: Feed, columns: Sequence[str]
) -> DataFrame:
    """Like :func:`read_lines`, but rebalance skewed input ahead of expensive transformations.

    A large file is still read by a single task, but the downstream work is parallelized.
    """
    df = read_lines(spark, files, feed, columns)
    cores = spark.sparkContext.defaultParallelism
    sizes = {file: filesystem.total_size(spark, file.entry) for file in files}
    task_sizes = [
        min(size, _PARTS_BYTES_PER_TASK) if file.entry.is_folder else size
        for file, size in sizes.items()
    ]
    is_skewed = max(task_sizes, default=0) * cores > _SKEW_FACTOR * sum(sizes.values())
    return df.hint("rebalance", "source_file", "row_seq") if is_skewed else df


def filter_feed_lines(
    archive: DataFrame, feed: Feed, period: Period | None = None
) -> DataFrame:
    """Apply the filters of :func:`list_landed_files` to a table or stream of ingested rows, and add ``month``."""
    df = archive.withColumn("month", file_month(F.col("source_file")))
    if feed.name_contains:
        df = df.filter(F.col("source_file").contains(feed.name_contains))
    return df if period is None else df.filter(period.covers(F.col("month")))
