"""Read CSV files against a declared schema, resolving columns by header name.

Spark binds CSV columns by position, so a single scan over files with different columns would silently misalign them.
Each file's header is therefore read first, and files with the same header share one scan.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.functions.missing import nan_to_null, text_or_null
from blockflow.sources import filesystem
from blockflow.sources.schemas import Schema, to_ddl, empty_frame

# Escape quotes per RFC 4180 and preserve surrounding whitespace. Part files are not splittable, so cap their size.
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "500000",
}
# Fields may contain line breaks. With enforceSchema off, Spark fails if the header does not match the schema.
READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    # With the default value, the parser drops NUL characters in quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "enforceSchema": "false",
    # Override the session config so that corrupt or missing files fail instead of returning partial data.
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}

_PARTS_PREFIX = "source_file="
_PROVENANCE_SCHEMA = {"source_file": "string", "landed_at": "timestamp_ntz"}
_HEADER_THREADS = 32


class UnreadableFileError(ValueError):
    """Raised when a file cannot be opened or its header is missing a required column."""


@dataclass(frozen=True)
class CsvFile:
    """A file ``<name>``, or a folder ``source_file=<name>`` that holds one file's lines in several parts."""

    entry: filesystem.FileEntry

    @property
    def name(self) -> str:
        return (
            unquote(self.entry.name.removeprefix(_PARTS_PREFIX))
            if self.entry.is_folder
            else self.entry.name
        )


def list_csv_files(spark: SparkSession, folder: str) -> list[CsvFile]:
    """List the files in a folder without opening them."""
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"{folder} does not exist")
    entries = filesystem.list_folder(spark, folder)
    return [
        CsvFile(entry)
        for entry in entries
        if not entry.is_folder or entry.name.startswith(_PARTS_PREFIX)
    ]


def read_csv_files(
    spark: SparkSession,
    files: Sequence[CsvFile],
    schema: Schema,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read the columns in ``schema``, regardless of header order or case, and add provenance columns.

    Other columns are ignored. Missing values, unparseable numbers and absent ``optional`` columns become null.
    ``source_file`` is the file name and ``landed_at`` its modification time in UTC. ``row_seq`` orders the rows
    within a file; an existing column of that name is used if present.
    """
    columns = {"row_seq": "bigint", **schema}
    with ThreadPoolExecutor(_HEADER_THREADS) as pool:
        headers = list(pool.map(lambda file: _read_header(spark, file), files))

    paths_by_layout = defaultdict(list)
    for file, header in zip(files, headers):
        if not header:
            continue
        missing_columns = sorted(columns.keys() - {"row_seq", *header, *optional})
        if missing_columns:
            raise UnreadableFileError(
                f"{file.entry.path} has no column {', '.join(missing_columns)}"
            )
        base_path = filesystem.parent(file.entry.path) if file.entry.is_folder else None
        paths_by_layout[header, base_path].append(file.entry.path)

    if not paths_by_layout:
        return empty_frame(spark, {**_PROVENANCE_SCHEMA, **columns})
    scans = [
        _scan(spark, paths, header, base_path).select(
            *_PROVENANCE_SCHEMA,
            *[
                _parse_column(name, dtype, header).alias(name)
                for name, dtype in columns.items()
            ],
        )
        for (header, base_path), paths in paths_by_layout.items()
    ]
    return reduce(DataFrame.unionByName, scans)


def _read_header(spark: SparkSession, file: CsvFile) -> tuple[str, ...]:
    """Return the lowercased column names, or an empty tuple for an empty file."""
    parts = (
        filesystem.list_folder(spark, file.entry.path)
        if file.entry.is_folder
        else [file.entry]
    )
    first_nonempty = next((part for part in parts if part.size), None)
    try:
        line = (
            filesystem.read_first_line(spark, first_nonempty.path)
            if first_nonempty
            else ""
        )
    except Py4JJavaError as error:
        raise UnreadableFileError(
            f"{file.entry.path}: {error.java_exception.getMessage()}"
        ) from error
    return tuple(
        name.lower() for name in next(csv.reader([line.removeprefix("\ufeff")]))
    )


def _scan(
    spark: SparkSession,
    paths: list[str],
    header: tuple[str, ...],
    base_path: str | None,
) -> DataFrame:
    """Read all fields as strings and add provenance columns. Unnamed and duplicate columns get placeholder names."""
    names = tuple(
        name if name not in ("", *_PROVENANCE_SCHEMA, *header[:index]) else f"_c{index}"
        for index, name in enumerate(header)
    )
    raw_schema = dict.fromkeys(names, "string")
    reader = spark.read.options(**READ_OPTIONS).option("enforceSchema", names != header)
    paths = [filesystem.escape_glob(path) for path in paths]
    if base_path:
        df = reader.option("basePath", base_path).csv(
            paths, to_ddl({**raw_schema, "source_file": "string"})
        )
    else:
        unescaped_name = F.expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
        df = reader.csv(paths, to_ddl(raw_schema)).withColumn(
            "source_file", unescaped_name
        )
    return df.withColumn(
        "landed_at", F.expr("convert_timezone('UTC', _metadata.file_modification_time)")
    )


def _parse_column(name: str, dtype: str, header: tuple[str, ...]) -> Column:
    """Cast a raw string column to its declared type."""
    if name not in header:
        # A single task reads each file sequentially, even on retry, so the ID preserves row order.
        return (
            F.monotonically_increasing_id()
            if name == "row_seq"
            else F.lit(None).cast(dtype)
        )
    if dtype == "string":
        return text_or_null(F.col(name))
    if dtype == "double":
        return nan_to_null(F.col(name).try_cast(dtype))
    # Exports format integers as floats (4.0) when the column contains nulls.
    return F.regexp_replace(name, r"\.0*\z", "").try_cast(dtype)
