"""Write single, explicitly named CSV files for tools that do not support part files."""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockflow.scratch import IterationCheckpoint
from blockflow.sources import filesystem
from blockflow.sources.csv_files import WRITE_OPTIONS, CsvFile, list_csv_files

# Hadoop hides names starting with an underscore or a dot, and treats colons and slashes as path syntax.
_PLAIN_NAME = re.compile(r"[^_.:/][^:/]*")
_CONCAT_THREADS = 16


def write_named_files(
    df: DataFrame,
    folder: str,
    columns: Sequence[str],
    order_by: Sequence[str] = (),
    index: bool = False,
) -> None:
    """Write one CSV file with a header to ``folder`` per ``source_file``, gzipped if the name ends in ``.gz``.

    Each file contains ``columns``, sorted by ``order_by``. With ``index``, an unnamed first column holds a zero-based
    row number. Ranges of a file are sorted, formatted and compressed in parallel; only the final concatenation uses a
    single writer. An invalid file name is written as a ``source_file=<name>`` folder with one part file, which readers
    treat as that file. Existing files are never overwritten.
    """
    spark = df.sparkSession
    is_gzip = F.col("source_file").endswith(".gz")
    checkpoint = IterationCheckpoint()
    # The hash is a tiebreaker, so a file can be range-partitioned even if its sort keys are equal or absent.
    df = df.select(
        *dict.fromkeys(["source_file", *order_by, *columns]),
        F.xxhash64(*columns).alias("_scatter"),
    )
    order_by = [*order_by, "_scatter"]
    fields = list(columns)
    if index:
        df = _with_line_numbers(df, order_by, checkpoint)
        order_by = ["_line"]
        fields = [F.col("_line").alias(""), *columns]
    for file_filter, codec in ((is_gzip, "gzip"), (~is_gzip, "none")):
        with filesystem.TemporaryFolder(spark, folder) as staging_dir:
            sorted_df = _range_partition_and_sort(
                df.filter(file_filter), order_by
            ).select(*fields, "source_file")
            for staged_path, name in _write_staged_files(sorted_df, staging_dir, codec):
                filesystem.commit_file(
                    spark, staged_path, filesystem.join(folder, name)
                )
    checkpoint.release()


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort by source file and ``order_by`` into roughly equal partitions, regardless of file size."""
    n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(
        n_ranges, "source_file", *order_by
    ).sortWithinPartitions("source_file", *order_by)


def _with_line_numbers(
    df: DataFrame, order_by: Sequence[str], checkpoint: IterationCheckpoint
) -> DataFrame:
    """Add a per-file row number, ``_line``. Range bounds are sampled, so ``checkpoint`` pins them for both passes."""
    position_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint.replace(
        _range_partition_and_sort(df, order_by).withColumns(position_columns)
    )
    ranges = sorted_df.groupBy("source_file", "_range").agg(
        F.count("*").alias("size"), F.min("_place").alias("first")
    )
    preceding_rows = F.sum("size").over(
        Window.partitionBy("source_file").orderBy("_range")
    ) - F.col("size")
    offsets = ranges.select(
        "source_file", "_range", (preceding_rows - F.col("first")).alias("_offset")
    )
    return sorted_df.join(F.broadcast(offsets), ["source_file", "_range"]).withColumn(
        "_line", F.expr("_place + _offset")
    )


def _write_staged_files(
    df: DataFrame, staging_dir: str, codec: str
) -> list[tuple[str, str]]:
    """Write complete files under ``staging_dir`` and return each one's staged path and final name."""
    spark = df.sparkSession
    options = WRITE_OPTIONS | {"compression": codec, "maxRecordsPerFile": "0"}
    parts_dir, header_dir, concat_dir = (
        filesystem.join(staging_dir, name) for name in ("parts", "header", "joined")
    )
    df.write.options(**options).save(
        parts_dir, "csv", "append", "source_file", header="false"
    )
    files = list_csv_files(spark, parts_dir)
    if not files:
        return []
    df.drop("source_file").limit(0).write.options(**options).save(
        header_dir, "csv", "append"
    )
    (header,) = filesystem.list_folder(spark, header_dir)
    with ThreadPoolExecutor(_CONCAT_THREADS) as pool:
        return list(
            pool.map(partial(_concatenate_parts, spark, header, concat_dir), files)
        )


def _concatenate_parts(
    spark: SparkSession, header: filesystem.FileEntry, joined: str, file: CsvFile
) -> tuple[str, str]:
    """Concatenate the header and part files. Concatenated gzip streams are valid gzip, so nothing is decompressed."""
    parts = sorted(
        filesystem.list_folder(spark, file.entry.path),
        key=lambda part: int(part.name.split("-")[1]),
    )
    path = filesystem.join(joined, file.entry.name, header.name)
    filesystem.concatenate_files(spark, [part.path for part in (header, *parts)], path)
    return (
        (path, file.name)
        if _PLAIN_NAME.fullmatch(file.name)
        else (filesystem.parent(path), file.entry.name)
    )
