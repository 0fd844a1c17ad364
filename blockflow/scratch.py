"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.counters import Counters
from blockflow.session import run_concurrently
from blockflow.sources.filesystem import TemporaryFolder, escape_glob, parent


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="blockflow-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under the scratch root for lazily read data. It is kept until the application ends."""
    return TemporaryFolder(spark, get_scratch_root(spark)).path


def staging_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a folder under the scratch root that is removed when its ``with`` block exits."""
    return TemporaryFolder(spark, get_scratch_root(spark))


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back, which computes it once and truncates its lineage."""
    return _write_and_reload(frame, create_scratch_folder(frame.sparkSession))


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *[partial(materialize, frame) for frame in frames]
    )


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also evaluate ``aggregates`` and a count named ``rows`` in the same pass."""
    return _write_with_metrics(
        frame, create_scratch_folder(frame.sparkSession), aggregates
    )


class IterationCheckpoint:
    """A scratch table that is replaced on each loop iteration to keep storage bounded.

    An iteration may read the previous checkpoint, which is removed as soon as the new one is fully written.
    """

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def replace(self, frame: DataFrame) -> DataFrame:
        """Replace the checkpoint with ``frame``. See :func:`materialize`."""
        with self._next_folder(frame.sparkSession) as folder:
            return _write_and_reload(frame, folder)

    def replace_measured(
        self, frame: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Replace the checkpoint with ``frame`` and collect metrics. See :func:`materialize_with_metrics`."""
        with self._next_folder(frame.sparkSession) as folder:
            return _write_with_metrics(frame, folder, aggregates)

    def release(self) -> None:
        """Remove the latest checkpoint. Call this only when nothing needs to read it any more."""
        if self._folder:
            self._folder.remove()
            self._folder = None

    @contextmanager
    def _next_folder(self, spark: SparkSession) -> Iterator[str]:
        folder = staging_folder(spark)
        yield folder.path
        self.release()
        self._folder = folder


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but remove the scratch table when the ``with`` block exits."""
    with staging_folder(frame.sparkSession) as folder:
        yield _write_and_reload(frame, folder)


def read_in_session(materialized: DataFrame, spark: SparkSession) -> DataFrame:
    """Read a scratch table returned by :func:`materialize` in another Spark session."""
    folders = {escape_glob(parent(unquote(file))) for file in materialized.inputFiles()}
    return spark.read.schema(materialized.schema).parquet(*folders)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the ``with`` block. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _write_and_reload(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(folder, "append")
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def _write_with_metrics(
    frame: DataFrame, folder: str, aggregates: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    counters = Counters()
    materialized = _write_and_reload(
        counters.attach(frame, rows=F.count("*"), **aggregates), folder
    )
    return materialized, counters.values()
