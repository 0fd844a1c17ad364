"""Incrementally load a feed's landed CSV files into a Parquet archive table, each file exactly once."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from blockflow.functions.months import Period
from blockflow.sources import filesystem
from blockflow.sources.journal import Journal
from blockflow.sources.landing import list_landed_files, read_lines
from blockflow.sources.partitioned import replace_partitions
from blockflow.sources.schemas import Feed, to_ddl, empty_frame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadedTable:
    """A feed's table at ``path``, partitioned by month and source file, with a journal of the files each run loaded.

    When stored at ``<data folder>/<feed>.parquet``, it serves as the archive that the queries read.
    """

    spark: SparkSession
    path: str
    feed: Feed

    @property
    def journal(self) -> Journal:
        return Journal(self.spark, filesystem.join(self.path, "_loaded"))

    def load_new_files(self, landing: str, period: Period | None = None) -> list[str]:
        """Append the files not yet loaded, optionally limited to ``period``, and return their names.

        No other files are opened. Loading is idempotent: if a run fails before committing to the journal, the next
        run overwrites the same partitions.
        """
        loaded = {name for names in self.journal.entries() for name in names}
        files = [
            file
            for file in list_landed_files(self.spark, landing, self.feed, period)
            if file.name not in loaded
        ]
        if files:
            replace_partitions(
                read_lines(self.spark, files, self.feed),
                self.path,
                ["month", "source_file"],
            )
        names = [file.name for file in files]
        self.journal.append(names)
        log.info("Loaded %d new files into %s", len(files), self.path)
        return names

    def read(self) -> DataFrame:
        """Read all loaded rows."""
        schema = {
            "source_file": "string",
            "row_seq": "bigint",
            "month": "date",
            **self.feed.columns,
        }
        if not filesystem.list_folder(self.spark, self.path):
            return empty_frame(self.spark, schema)
        return (
            self.spark.read.schema(to_ddl(schema))
            .parquet(filesystem.escape_glob(self.path))
            .select(*schema)
        )
