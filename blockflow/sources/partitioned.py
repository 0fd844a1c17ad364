"""Output tables partitioned by month or source file, where a rerun overwrites only its own partitions."""

from __future__ import annotations

import logging
import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import batched
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.counters import Counters
from blockflow.session import run_concurrently
from blockflow.sources import filesystem
from blockflow.sources.csv_files import READ_OPTIONS, WRITE_OPTIONS
from blockflow.sources.journal import Journal
from blockflow.sources.schemas import Schema, to_ddl, empty_frame

log = logging.getLogger(__name__)

PartitionValue = str | date
# The characters that Spark percent-encodes in the name of a partition folder.
_RESERVED_CHARS = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_MAX_CONCURRENT_EMPTY_WRITES = 32


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    file_format: str = "parquet",
    compression: str | None = None,
) -> None:
    """Write ``df`` with dynamic partition overwrite, replacing only the partitions for which it has rows."""
    options = WRITE_OPTIONS if file_format == "csv" else {}
    if compression:
        options = {
            **options,
            "compression": compression,
            "zlib.compress.level": "BEST_SPEED",
        }
    df.write.save(
        path,
        file_format,
        "overwrite",
        partition_by,
        partitionOverwriteMode="dynamic",
        **options,
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A CSV or Parquet table partitioned on one column into ``<key>=<value>`` folders.

    ``compression`` is the codec for new part files, falling back to the format's default. Reads support any codec.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: str
    file_format: str = "csv"
    compression: str | None = None

    @property
    def reports(self) -> Journal:
        """The journal of metrics from the runs that wrote to this table."""
        return Journal(self.spark, filesystem.join(self.path, "_reports"))

    def keys(self) -> list[PartitionValue]:
        """List the existing partition values."""
        prefix = f"{self.key}="
        folders = [
            entry.name for entry in filesystem.list_folder(self.spark, self.path)
        ]
        values = [
            unquote(name.removeprefix(prefix))
            for name in folders
            if name.startswith(prefix)
        ]
        return (
            [date.fromisoformat(value) for value in values]
            if self.schema[self.key] == "date"
            else values
        )

    def read(self, keys: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the table with its declared schema. With ``keys``, other partitions are pruned before file listing."""
        existing = set(self.keys())
        selected = existing if keys is None else existing.intersection(keys)
        if not selected:
            return empty_frame(self.spark, self.schema)
        paths = (
            [self.path]
            if selected == existing
            else [self._folder(key) for key in sorted(selected)]
        )
        options = (
            {**READ_OPTIONS, "mode": "FAILFAST"} if self.file_format == "csv" else {}
        )
        reader = (
            self.spark.read.format(self.file_format)
            .schema(to_ddl(self.schema))
            .options(**options)
        )
        return reader.load(
            [filesystem.escape_glob(path) for path in paths], basePath=self.path
        ).select(*self.schema)

    def replace(
        self,
        df: DataFrame,
        keys: Collection[PartitionValue] = (),
        *,
        arranged: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate any others listed in ``keys``.

        Set ``arranged`` to skip rebalancing when ``df`` is already partitioned for writing.
        """
        counters = Counters()
        output_df = df.select(*self.schema)
        if self.key == "source_file" and not arranged:
            # There are many source files. Rebalancing writes one part file per small one and still splits large ones.
            output_df = output_df.hint("rebalance", self.key)
        if keys:
            output_df = counters.attach(output_df, written=F.collect_set(self.key))
        replace_partitions(
            output_df, self.path, [self.key], self.file_format, self.compression
        )
        for batch in batched(
            set(keys).difference(counters.values().get("written", ())),
            _MAX_CONCURRENT_EMPTY_WRITES,
        ):
            run_concurrently(
                self.spark, *[partial(self._write_empty, key) for key in batch]
            )

    def record(self, report: dict[str, Any]) -> dict[str, Any]:
        """Log a run's metrics, persist them alongside the data, and return them."""
        log.info("Wrote %s: %s", self.path, report)
        self.reports.append(report)
        return report

    def _write_empty(self, key: PartitionValue) -> None:
        empty_df = empty_frame(self.spark, self.schema).drop(self.key)
        codec_options = {"compression": self.compression} if self.compression else {}
        empty_df.write.save(
            self._folder(key),
            self.file_format,
            "overwrite",
            header="true",
            **codec_options,
        )

    def _folder(self, key: PartitionValue) -> str:
        escaped = _RESERVED_CHARS.sub(
            lambda match: f"%{ord(match.group()):02X}", str(key)
        )
        return filesystem.join(self.path, f"{self.key}={escaped}")
