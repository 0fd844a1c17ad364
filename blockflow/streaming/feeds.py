"""Streaming sources for feed records, and helpers that run a query over all available data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blockflow.session import temporary_settings
from blockflow.sources import filesystem
from blockflow.sources.loaded import LoadedTable
from blockflow.sources.schemas import Feed, to_ddl

# Running aggregates have one row per source file or block group, so a few state store partitions are enough.
STATE_PARTITIONS = 4
FILES_PER_BATCH = 10_000
# By default, Spark ignores new files whose modification time is more than a week older than the latest file's.
_MAX_FILE_AGE = "36500d"


def read_archive_stream(
    spark: SparkSession,
    source_dir: str,
    feed: Feed,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that land in ``source_dir``, using the feed's archive schema."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    # Loaded tables are partitioned by month, and a streaming schema must include the partition columns.
    return (
        reader.schema(to_ddl({**feed.archive_columns, "month": "date"}))
        .parquet(source_dir)
        .drop("month")
    )


def read_vendor_stream(
    spark: SparkSession, landing_dir: str, feed: Feed, state_dir: str
) -> DataFrame:
    """Stream the CSV files that have landed so far, for a job that stores its state in ``state_dir``.

    The CSV streaming source cannot resolve columns by header or assign line numbers within a file, so new files are
    first loaded into ``<state_dir>/lines`` and streamed from there.
    """
    table = LoadedTable(spark, filesystem.join(state_dir, "lines"), feed)
    table.load_new_files(landing_dir)
    return read_archive_stream(spark, table.path, feed)


def for_each_batch(
    stream_df: DataFrame,
    state_dir: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
    _start_query(stream_df, state_dir, process_batch, "append").awaitTermination()


def for_each_aggregate_snapshot(
    aggregate_df: DataFrame,
    state_dir: str,
    write_snapshot: Callable[[DataFrame], None],
    state_partitions: int = STATE_PARTITIONS,
) -> None:
    """Call ``write_snapshot`` with the complete result of a small streaming aggregation after each micro-batch.

    ``state_partitions`` is fixed by the query's first run and cannot be changed on restart.
    """
    with temporary_settings(
        aggregate_df.sparkSession,
        {"spark.sql.shuffle.partitions": str(state_partitions)},
    ):
        query = _start_query(
            aggregate_df,
            state_dir,
            lambda snapshot_df, _: write_snapshot(snapshot_df),
            "complete",
        )
    query.awaitTermination()


def _start_query(
    stream_df: DataFrame,
    state_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str,
) -> StreamingQuery:
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", filesystem.join(state_dir, "progress")
    )
    return writer.foreachBatch(process_batch).trigger(availableNow=True).start()
