"""File listing and marker file helpers. They use the Hadoop API to support any file system that Spark can read."""

from __future__ import annotations

import uuid
from contextlib import closing
from dataclasses import dataclass
from functools import cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 18


@dataclass(frozen=True)
class FileEntry:
    """A file or folder in a listing."""

    path: str
    is_folder: bool
    size: int
    modified: int

    @property
    def name(self) -> str:
        return _basename(self.path)


def join(folder: str, *names: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return "/".join([folder.rstrip("/"), *names])


def parent(path: str) -> str:
    """Return the parent folder of ``path``."""
    return path.rpartition("/")[0]


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers treat as glob syntax."""
    return "".join(
        f"\\{character}" if character in "\\*?[]{}" else character for character in path
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, so that it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_entry(spark: SparkSession, path: str) -> FileEntry | None:
    """Return the entry for ``path``, or ``None`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        _entry_from_status(path, fs.getFileStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else None
    )


def list_folder(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List entries sorted by name, skipping those Spark treats as hidden. A missing folder yields an empty list."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    by_path = {status.getPath().toString(): status for status in statuses}
    return [
        _entry_from_status(path, by_path[path])
        for path in sorted(by_path)
        if not _basename(path).startswith(("_", "."))
    ]


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def total_size(spark: SparkSession, entry: FileEntry) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    if not entry.is_folder:
        return entry.size
    fs, hadoop_path = _get_fs_and_path(spark, entry.path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read a text file's first line, inferring the codec from its extension. An empty file yields an empty string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    context = spark.sparkContext
    codec = _get_codec_factory(context).getCodec(hadoop_path)
    with closing(fs.open(hadoop_path)) as raw:
        reader = _get_java_class(context, "java.io.InputStreamReader")(
            codec.createInputStream(raw) if codec else raw, "UTF-8"
        )
        with closing(
            _get_java_class(context, "java.io.BufferedReader")(reader)
        ) as buffered_reader:
            return buffered_reader.readLine() or ""


def concatenate_files(spark: SparkSession, parts: list[str], path: str) -> None:
    """Stream the bytes of ``parts``, in order, into a new file. ``path`` must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    copy_bytes = _get_java_class(
        spark.sparkContext, "org.apache.hadoop.io.IOUtils"
    ).copyBytes
    with closing(fs.create(hadoop_path, False)) as output_stream:
        for part in parts:
            part_fs, part_path = _get_fs_and_path(spark, part)
            with closing(part_fs.open(part_path)) as input_stream:
                copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES)


def write_line_atomically(spark: SparkSession, path: str, line: str) -> None:
    """Atomically create a single-line file. ``path`` must not already exist."""
    staged_path = join(parent(path), f".{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, staged_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(f"{line}\n".encode())
    commit_file(spark, staged_path, path)


def commit_file(spark: SparkSession, staged_path: str, path: str) -> None:
    """Rename ``staged_path`` to its final ``path``, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, staged_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} exists already; is another run writing there?")


class ManagedFolder:
    """A new, uniquely named folder under ``root``. Only managed folders are ever deleted, and only by their creator."""

    def __init__(self, spark: SparkSession, root: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = join(root, self.name)
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)


class TemporaryFolder(ManagedFolder):
    """A :class:`ManagedFolder` that is deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, "blockflow")
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_: object) -> None:
        self.remove()


def _entry_from_status(path: str, status: JavaObject) -> FileEntry:
    return FileEntry(
        path, status.isDirectory(), status.getLen(), status.getModificationTime()
    )


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark.sparkContext, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark.sparkContext)), hadoop_path


@cache
def _get_hadoop_conf(context: SparkContext) -> JavaObject:
    return context._jsc.hadoopConfiguration()


@cache
def _get_codec_factory(context: SparkContext) -> JavaObject:
    return _get_java_class(
        context, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(_get_hadoop_conf(context))


@cache
def _get_java_class(context: SparkContext, name: str) -> JavaClass:
    return getattr(context._jvm, name)
