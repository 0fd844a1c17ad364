"""Size-based repartitioning: scale the partition count with the input to keep per-task memory bounded."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockflow.sources import filesystem

TEXT_BYTES_PER_TASK = 32 << 20
# Approximate ratio of plain-text size to stored size for Parquet and compressed files.
_COMPRESSION_RATIO = 4


def estimate_uncompressed_bytes(name: str, stored_bytes: int) -> int:
    """Estimate a file's size as uncompressed text."""
    return stored_bytes if name.endswith(".csv") else stored_bytes * _COMPRESSION_RATIO


def repartition_by_size(df: DataFrame, *columns: str, more_bytes: int = 0) -> DataFrame:
    """Repartition by ``columns``, deriving the partition count from the uncompressed input size plus ``more_bytes``.

    Use this before aggregating on high-cardinality keys, where partial aggregation would hold all of an input split's
    groups in memory for little benefit. Aggregations whose keys include ``columns`` need no further shuffle.
    """
    spark = df.sparkSession
    paths = map(unquote, df.inputFiles())
    total = more_bytes + sum(
        estimate_uncompressed_bytes(path, filesystem.file_size(spark, path))
        for path in paths
    )
    n_tasks = math.ceil(total / TEXT_BYTES_PER_TASK)
    default_tasks = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        df.repartition(n_tasks, *columns)
        if n_tasks > default_tasks
        else df.repartition(*columns)
    )


def repartition_by_file(
    df: DataFrame, sizes: Mapping[str, int], *columns: str
) -> DataFrame:
    """Repartition using the uncompressed ``sizes`` of each ``source_file``, adding the partition ID as ``share``.

    A small file stays in one partition. A large file is hashed on ``columns`` across as many as its size requires.
    """
    spark = df.sparkSession
    total = sum(sizes.values())
    task_bytes = min(
        TEXT_BYTES_PER_TASK,
        max(total // spark.sparkContext.defaultParallelism, TEXT_BYTES_PER_TASK // 16),
    )
    spans = {
        "source_file": pa.array(list(sizes), pa.string()),
        "span_start": pa.array(
            list(accumulate(sizes.values(), initial=0))[:-1], pa.int64()
        ),
        "span_width": pa.array(
            [size if size > task_bytes else 1 for size in sizes.values()], pa.int64()
        ),
    }
    offset = F.col("span_start") + F.pmod(F.xxhash64(*columns), "span_width")
    return (
        df.join(
            F.broadcast(spark.createDataFrame(pa.table(spans))), "source_file", "left"
        )
        .select(*df.columns, F.floor(offset / task_bytes).cast("int").alias("share"))
        .repartitionById(total // task_bytes + 1, "share")
    )
