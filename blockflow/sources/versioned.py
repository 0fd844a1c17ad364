"""A versioned Parquet table that supports crash-safe read-modify-write updates.

Overwriting such a table in place would lose rows if the job failed mid-write. Instead, each update writes new files
and then commits a single-line manifest listing the current folders of every month. Nothing is ever overwritten.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.sources import filesystem
from blockflow.sources.filesystem import ManagedFolder, total_size
from blockflow.sources.journal import Journal
from blockflow.sources.schemas import Schema, to_ddl, empty_frame

KEEP_VERSIONS = 2

_WHOLE_TABLE = "all"
_LAYERS_PER_COMPACTION = 4

# Maps each partition (a month, or the whole table) to its layers, oldest first, as (folder, size in bytes).
_Parts = dict[str, list[tuple[str, int]]]


@dataclass(frozen=True)
class MergePolicy:
    """Defines how rows with the same ``key`` are merged.

    With ``latest_by``, keep the row with the greatest values in those columns. Otherwise, sum the non-key columns and
    drop rows whose sums are all zero.
    """

    key: list[str]
    latest_by: list[str] | None = None

    def __call__(self, rows: DataFrame) -> DataFrame:
        value_columns = [name for name in rows.columns if name not in self.key]
        grouped = rows.groupBy(*self.key)
        if self.latest_by:
            latest = F.max_by(
                F.struct(*value_columns), F.struct(*self.latest_by)
            ).alias("latest")
            merged = grouped.agg(latest).select(*self.key, "latest.*")
        else:
            summed = grouped.agg(*[F.sum(name).alias(name) for name in value_columns])
            merged = summed.filter(
                " OR ".join(f"`{name}` != 0" for name in value_columns)
            )
        return merged.select(*rows.columns)


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer versioned table. With ``by_month``, a write touches only the affected month partitions.

    The last ``keep_versions`` versions remain readable. An instance deletes the folders it wrote once no retained
    version references them. Use :meth:`superseded_folders` to list those left by earlier runs.
    """

    spark: SparkSession
    path: str
    schema: Schema
    by_month: bool = False
    merge: MergePolicy | None = None
    keep_versions: int = field(default=KEEP_VERSIONS, compare=False)
    _own_folders: dict[str, tuple[ManagedFolder, int]] = field(
        default_factory=dict, init=False, compare=False, repr=False
    )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> VersionedTable:
        """Open the existing table at ``path`` from its latest manifest."""
        manifest = cls(spark, path, {}).manifests.last()
        if manifest is None:
            raise FileNotFoundError(f"{path} holds no table")
        merge = manifest.get("merge")
        return cls(
            spark,
            path,
            manifest["schema"],
            manifest["by_month"],
            merge and MergePolicy(**merge),
        )

    @property
    def manifests(self) -> Journal:
        return Journal(self.spark, filesystem.join(self.path, "manifests"))

    def read(
        self,
        months: Collection[date] | None = None,
        matching: DataFrame | None = None,
        *,
        merged: bool = True,
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to ``months``.

        ``matching`` holds a subset of the key columns and filters the rows with a semi join before the merge.
        With ``merged=False``, a key has one row for each layer that contains it.
        """
        _, partitions = self._current()
        selected = sorted(
            partitions.keys()
            if months is None
            else partitions.keys() & {str(month) for month in months}
        )
        df = self._scan(
            [folder for partition in selected for folder, _ in partitions[partition]]
        )
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi").select(*self.schema)
        return (
            self.merge(df)
            if merged and any(len(partitions[partition]) > 1 for partition in selected)
            else df
        )

    def update(
        self, df: DataFrame, months: Collection[date] = (), version: int | None = None
    ) -> None:
        """Replace the table's contents with ``df``, or only those of ``months`` if it is partitioned by month.

        Streaming jobs pass their batch ID as ``version``, so replaying the last committed batch after a restart is
        a no-op.
        """
        if transaction := self._begin(version):
            version, partitions = transaction
            unchanged = {
                key: layers
                for key, layers in partitions.items()
                if key not in map(str, months)
            }
            self._publish(unchanged | self._write(df, version), version)

    def append(
        self, changes: DataFrame, version: int | None = None, *, merged: bool = False
    ) -> None:
        """Append ``changes`` as a new layer, to be merged on read using the table's ``merge`` policy.

        Compaction is size-tiered and runs once several layers of similar size accumulate. A row is therefore rewritten
        only when the data written after it doubles, and a small change does not rewrite a large partition.
        ``version`` works as in :meth:`update`. Set ``merged`` to skip the shuffle when ``changes`` already has one
        row per key.
        """
        if transaction := self._begin(version):
            version, partitions = transaction
            df = changes.select(*self.schema)
            for partition, layer in self._write(
                df if merged else self.merge(df), version
            ).items():
                partitions[partition] = self._compacted(
                    partition, partitions.get(partition, []) + layer, version
                )
            self._publish(partitions, version)

    def superseded_folders(self) -> list[str]:
        """List the data folders that the current version does not reference. They can be deleted between runs."""
        referenced = _referenced_folders(self._current()[1])
        entries = filesystem.list_folder(self.spark, filesystem.join(self.path, "data"))
        return [entry.path for entry in entries if entry.name not in referenced]

    def _begin(self, version: int | None) -> tuple[int, _Parts] | None:
        current, partitions = self._current()
        if version is not None and version < current:
            raise ValueError(
                f"{self.path} is at version {current}, past {version}; has the stream lost its progress?"
            )
        return (
            None
            if version == current
            else (current + 1 if version is None else version, partitions)
        )

    def _write(self, df: DataFrame, version: int) -> _Parts:
        folder = ManagedFolder(
            self.spark, filesystem.join(self.path, "data"), f"{version:08d}"
        )
        self._own_folders[folder.name] = folder, version
        partition = F.col("month") if self.by_month else F.lit(_WHOLE_TABLE)
        df.select(*self.schema, partition.alias("part")).write.parquet(
            folder.path, "append", partitionBy="part"
        )
        written = {
            entry.name.removeprefix("part="): [
                (f"data/{folder.name}/{entry.name}", total_size(self.spark, entry))
            ]
            for entry in filesystem.list_folder(self.spark, folder.path)
        }
        return written if self.by_month else {_WHOLE_TABLE: []} | written

    def _compacted(
        self, partition: str, layers: list[tuple[str, int]], version: int
    ) -> list[tuple[str, int]]:
        start = len(layers) - 1
        while start and layers[start - 1][1] <= 2 * sum(
            size for _, size in layers[start:]
        ):
            start -= 1
        if len(layers) - start < _LAYERS_PER_COMPACTION:
            return layers
        merged = self.merge(self._scan([folder for folder, _ in layers[start:]]))
        return layers[:start] + self._write(merged, version).get(partition, [])

    def _publish(self, partitions: _Parts, version: int) -> None:
        metadata = {
            "schema": dict(self.schema),
            "by_month": self.by_month,
            "merge": self.merge and asdict(self.merge),
        }
        self.manifests.append({**metadata, "layers": partitions}, version)
        referenced = _referenced_folders(partitions)
        for name, (folder, last_used) in list(self._own_folders.items()):
            if name in referenced:
                self._own_folders[name] = folder, version
            elif version - last_used >= self.keep_versions:
                self._own_folders.pop(name)
                folder.remove()

    def _scan(self, folders: list[str]) -> DataFrame:
        paths = [
            filesystem.escape_glob(filesystem.join(self.path, folder))
            for folder in folders
        ]
        reader = self.spark.read.schema(to_ddl(self.schema))
        return reader.parquet(*paths) if paths else empty_frame(self.spark, self.schema)

    def _current(self) -> tuple[int, _Parts]:
        version = self.manifests.last_number()
        manifest = self.manifests.entry(version) if version >= 0 else {}
        # Legacy manifests predate layers and list a single folder per partition.
        legacy_layers = {
            partition: [(folder, 0)]
            for partition, folder in manifest.get("parts", {}).items()
        }
        return version, manifest.get("layers", legacy_layers)


def collect_distinct_months(df: DataFrame) -> list[date]:
    """Collect the distinct ``month`` values. There are at most twelve per year, regardless of row count."""
    return sorted(row.month for row in df.select("month").dropna().distinct().collect())


def _referenced_folders(partitions: _Parts) -> set[str]:
    return {
        folder.split("/")[1] for layers in partitions.values() for folder, _ in layers
    }
