"""Helpers for writing files directly from tasks, in formats that Spark has no writer for.

Each task attempt writes to a unique file name and returns that name as a row. Spark commits those rows as the
folder's manifest, and readers open only the files it lists. Executor loss or speculative execution may therefore leave
an orphaned file, but never corrupt or duplicate output.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from blockflow.sources import filesystem

_MANIFEST = "manifest"
_WRITE_BUFFER_BYTES = 1 << 20


def attempt_file_name(extension: str) -> str:
    """Return a file name that is unique to this task attempt and sorts by partition id."""
    return f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.{extension}"


def create_file(folder: str, name: str) -> pa.NativeFile:
    """Open a new file for writing, without inferring compression from its extension."""
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    return fs.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=_WRITE_BUFFER_BYTES
    )


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for range reads."""
    fs, path = _resolve_filesystem(folder)
    return fs.open_input_file(f"{path}/{name}")


def commit_manifest(entries: DataFrame, folder: str) -> DataFrame:
    """Run the write tasks that produce ``entries`` and commit their rows as the manifest. Fails if one exists."""
    entries.write.parquet(filesystem.join(folder, _MANIFEST))
    return read_manifest(entries.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest written by :func:`commit_manifest`."""
    return spark.read.parquet(
        filesystem.escape_glob(filesystem.join(folder, _MANIFEST))
    )


def _resolve_filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for ``folder``.

    ``folder`` must be in the format returned by :func:`filesystem.qualify_path`, which leaves local paths unescaped.
    """
    if folder.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), folder.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
