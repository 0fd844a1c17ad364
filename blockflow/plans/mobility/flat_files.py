"""Reader for externally produced flow files: an unpartitioned folder with one CSV per input file or per month."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockflow.functions.geoid import flow_id, pad_geoid, parse_geoid
from blockflow.functions.months import parse_file_month
from blockflow.sources import filesystem
from blockflow.sources.csv_files import (
    CsvFile,
    UnreadableFileError,
    list_csv_files,
    read_csv_files,
)
from blockflow.sources.partitioned import PartitionValue, PartitionedTable
from blockflow.sources.schemas import empty_frame

_MONTH_NUMBER_AT_END = r"(?<![0-9])(0[1-9]|1[0-2])\.csv(\.\w+)?$"
_YEAR_IN_BASENAME = r"(?<![0-9A-Za-z])([0-9]{4})(?![0-9A-Za-z])[^/]*/*$"


@dataclass(frozen=True)
class FlatFlowFiles:
    """Flat CSV flow files with the same read interface and schema as the stage output table ``like``.

    Columns are matched by header name, so an index column is ignored. Block-group IDs may lack their leading zero.
    Rows with an invalid destination ID are dropped.
    """

    like: PartitionedTable
    origins: str
    months: dict[CsvFile, date]

    def keys(self) -> list[PartitionValue]:
        """Return the partition values: file names or months, depending on how ``like`` is partitioned."""
        return sorted(set(map(self._key_of, self.months)))

    def read(self, keys: Collection[PartitionValue]) -> DataFrame:
        """Read the rows for the given partition values, opening only the matching files."""
        files_by_month = defaultdict(list)
        keys = set(keys)
        for file, month in self.months.items():
            if self._key_of(file) in keys:
                files_by_month[month].append(file)
        monthly_dfs = [
            self._read_month(files, month) for month, files in files_by_month.items()
        ]
        return reduce(
            DataFrame.unionByName,
            monthly_dfs,
            empty_frame(self.like.spark, self.like.schema),
        )

    def _key_of(self, file: CsvFile) -> PartitionValue:
        return self.months[file] if self.like.key == "month" else file.name

    def _read_month(self, files: list[CsvFile], month: date) -> DataFrame:
        csv_schema = {
            self.origins: "string",
            "category": "string",
            "poi_cbg": "string",
            "visitor_count": "bigint",
        }
        origin = parse_geoid(F.col(self.origins))
        destination = parse_geoid(F.col("poi_cbg"))
        derived_columns = {"month": F.lit(month), "poi_cbg": pad_geoid(destination)}
        if "id" in self.like.schema:
            derived_columns |= {
                self.origins: pad_geoid(origin),
                "id": flow_id(origin, F.col("category"), destination),
            }
        df = read_csv_files(self.like.spark, files, csv_schema).withColumns(
            derived_columns
        )
        return df.dropna(subset="poi_cbg").select(*self.like.schema)


FlowSource = PartitionedTable | FlatFlowFiles


def resolve_flow_source(
    table: PartitionedTable, origins: str, year: int | None = None
) -> FlowSource:
    """Return ``table`` if it has partitions, otherwise fall back to :func:`find_flat_flow_files` on its folder."""
    return (
        table
        if table.keys()
        else find_flat_flow_files(table, [table.path], origins, year)
    )


def find_flat_flow_files(
    like: PartitionedTable,
    folders: Sequence[str],
    origins: str,
    year: int | None = None,
) -> FlatFlowFiles:
    """Find the CSV flow files in ``folders``. Each folder must contain a non-empty file with a month in its name.

    A file's month is parsed from the ``yyyy-MM-01`` in its name, falling back to a trailing month number. That number
    is combined with ``year``, which defaults to the year in the folder name.
    """
    months = {}
    for folder in folders:
        year_match = re.search(_YEAR_IN_BASENAME, folder)
        folder_year = year or (int(year_match[1]) if year_match else None)
        file_months = {
            file: month
            for file in list_csv_files(like.spark, folder)
            if (month := _parse_file_month(file, folder_year))
        }
        if not file_months:
            raise UnreadableFileError(
                f"{folder} has no file with a month in its name; give the year if names end in a number"
            )
        if not any(
            filesystem.total_size(like.spark, file.entry) for file in file_months
        ):
            raise UnreadableFileError(f"{folder} has only blank flow files")
        months |= file_months
    return FlatFlowFiles(like, origins, months)


def _parse_file_month(file: CsvFile, year: int | None) -> date | None:
    month_match = year and re.search(_MONTH_NUMBER_AT_END, file.name)
    return parse_file_month(file.name) or (
        date(year, int(month_match[1]), 1) if month_match else None
    )
