"""Mobility pipeline stages. Each reads its input from storage and persists its output."""

from __future__ import annotations

from collections import Counter
from collections.abc import Container, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.counters import Counters
from blockflow.functions.geoid import COUNTY, parent_geoid, pad_geoid
from blockflow.functions.months import parse_file_month
from blockflow.functions.taxonomy import PUBLISHED, Taxonomy
from blockflow.operators import flows
from blockflow.operators.flows import HOME, DuplicateRule
from blockflow.operators.metros import filter_intra_metro_flows
from blockflow.plans.mobility.flat_files import FlowSource
from blockflow.sizing import (
    repartition_by_file,
    repartition_by_size,
    estimate_uncompressed_bytes,
)
from blockflow.sources import filesystem
from blockflow.sources.csv_files import CsvFile
from blockflow.sources.landing import read_lines_balanced
from blockflow.sources.partitioned import PartitionedTable
from blockflow.sources.schemas import PATTERNS

# A Period, or any set of month start dates.
Months = Container[date | None]


def file_flows_table(
    spark: SparkSession, path: str, origins: str = HOME
) -> PartitionedTable:
    """Return the CSV table of flows with raw origin keys, partitioned by source file."""
    schema = {
        "source_file": "string",
        "month": "date",
        origins: "string",
        "category": "string",
        "poi_cbg": "string",
        "visitor_count": "bigint",
    }
    return PartitionedTable(spark, path, schema, "source_file")


def monthly_flows_schema(origins: str = HOME) -> dict[str, str]:
    """Return the schema of the published monthly flows."""
    return {
        "month": "date",
        "id": "string",
        "visitor_count": "bigint",
        "poi_cbg": "string",
        origins: "string",
        "category": "string",
    }


def monthly_flows_table(
    spark: SparkSession, path: str, origins: str = HOME, file_format: str = "csv"
) -> PartitionedTable:
    """Return the table of flows between block groups, partitioned by month."""
    return PartitionedTable(
        spark, path, monthly_flows_schema(origins), "month", file_format
    )


def metro_flows_table(
    spark: SparkSession, path: str, origins: str = HOME, file_format: str = "csv"
) -> PartitionedTable:
    """Return the table of intra-metro flows, partitioned by month."""
    schema = {
        "month": "date",
        "poi_cbg": "string",
        "category": "string",
        origins: "string",
        "visitor_count": "bigint",
        "msa": "string",
        "id": "string",
    }
    return PartitionedTable(spark, path, schema, "month", file_format)


def as_file_flows(merged: DataFrame, origins: str = HOME) -> DataFrame:
    """Convert merged map entries to the schema of :func:`file_flows_table`."""
    renamed = merged.withColumnsRenamed({"key": origins, "visitors": "visitor_count"})
    poi_cbg = pad_geoid(F.col("destination")).alias("poi_cbg")
    return renamed.select(
        "source_file", "month", origins, "category", poi_cbg, "visitor_count"
    )


def list_stored_months(table: PartitionedTable, period: Months) -> list[date]:
    """List the months in ``period`` that have a partition in a monthly table."""
    return [month for month in table.keys() if month in period]


def extract_file_flows(
    files: Sequence[CsvFile],
    output: PartitionedTable,
    origins: str = HOME,
    taxonomy: Taxonomy = PUBLISHED,
    on_duplicate: DuplicateRule = "last",
    strict: bool = False,
) -> dict[str, Any]:
    """Extract the flows from each foot-traffic file, and report the lines dropped for a malformed ID or map."""
    counters, file_sizes = Counters(), Counter()
    for file in files:
        file_sizes[file.name] += estimate_uncompressed_bytes(
            file.name, filesystem.total_size(output.spark, file.entry)
        )
    lines = read_lines_balanced(
        output.spark, files, PATTERNS, ["naics_code", "poi_cbg", origins]
    )
    entries = flows.explode_map_entries(
        lines, origins, taxonomy, strict=strict, counters=counters
    )
    merged = flows.merge_entries(
        repartition_by_file(entries, file_sizes, "destination", "key"),
        on_duplicate,
        ["share"],
    )
    # Sorting clusters similar rows, which improves compression in both the output files and the next shuffle.
    sorted_entries = merged.sortWithinPartitions(
        "source_file", "destination", "category", "key"
    )
    output.replace(
        as_file_flows(sorted_entries, origins), file_sizes.keys(), arranged=True
    )
    return output.record({"files": len(files), **counters.values()})


def roll_up_months(
    source: FlowSource,
    output: PartitionedTable,
    period: Months,
    origins: str = HOME,
    strict: bool = False,
) -> dict[str, Any]:
    """Sum the per-file flows for each month in ``period``, and report the dropped origins."""
    files = [name for name in source.keys() if parse_file_month(name) in period]
    file_flows = source.read(files).dropna(subset="visitor_count")
    entries = file_flows.select(
        "month",
        "category",
        F.col("poi_cbg").cast("long").alias("destination"),
        F.coalesce(F.col(origins), F.lit("")).alias("key"),
        F.col("visitor_count").alias("visitors"),
    )
    counters = Counters()
    domestic_flows = flows.domestic(entries, strict=strict, counters=counters)
    # Each file has one row per flow, so the rows for a destination and origin county fit in a single partition.
    domestic_flows = domestic_flows.withColumn(
        "county", parent_geoid(F.col("origin"), COUNTY)
    )
    monthly_flows = flows.roll_up(
        repartition_by_size(
            domestic_flows, "month", "destination", "category", "county"
        ),
        "county",
    )
    monthly_flows = monthly_flows.sortWithinPartitions(
        "month", "destination", "category", "origin"
    )
    output.replace(
        flows.published(monthly_flows, origins),
        {parse_file_month(name) for name in files},
    )
    return output.record({"files": len(files), **counters.values()})


def filter_metro_flows(
    source: FlowSource,
    output: PartitionedTable,
    lookup: DataFrame,
    period: Months,
    origins: str = HOME,
) -> dict[str, Any]:
    """Filter monthly flows to intra-metro flows, and report the metro and row counts for each month."""
    months = list_stored_months(source, period)
    endpoints = {
        "origin": F.col(origins).cast("long"),
        "destination": F.col("poi_cbg").cast("long"),
    }
    output.replace(
        filter_intra_metro_flows(source.read(months).withColumns(endpoints), lookup),
        months,
    )
    return output.record(_kept_per_month(output, months))


def read_file_flows(table: PartitionedTable, origins: str = HOME) -> DataFrame:
    """Read the stored per-file flows, restoring empty-string origin keys.

    CSV does not distinguish an empty key from null, but only rows that had a key have a visitor count.
    """
    origin_key = F.when(
        F.col("visitor_count").isNotNull(), F.coalesce(F.col(origins), F.lit(""))
    )
    return table.read().withColumn(origins, origin_key)


def _kept_per_month(output: PartitionedTable, months: list[date]) -> dict[str, Any]:
    count_rows = (
        output.read(months)
        .groupBy("month")
        .agg(F.count_distinct("msa"), F.count("*"))
        .collect()
    )
    counts_by_month = {
        month: (n_metros, n_rows) for month, n_metros, n_rows in count_rows
    }
    return {
        str(month): dict(zip(("metros", "rows"), counts_by_month.get(month, (0, 0))))
        for month in months
    }
