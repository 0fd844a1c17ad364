"""Restartable entry point for the pipeline from landed foot-traffic files to intra-metro flows."""

from __future__ import annotations

import hashlib
import logging
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.functions.months import Period, parse_file_month
from blockflow.functions.taxonomy import PUBLISHED, Taxonomy
from blockflow.operators.flows import DAYTIME, HOME, DuplicateRule
from blockflow.plans.dataset import DAYTIME_MONTHS, HOME_MONTHS
from blockflow.plans.mobility import stages
from blockflow.scratch import materialize
from blockflow.session import run_concurrently
from blockflow.sources import filesystem
from blockflow.sources.csv_files import CsvFile
from blockflow.sources.journal import Journal
from blockflow.sources.landing import list_landed_files
from blockflow.sources.partitioned import PartitionedTable
from blockflow.sources.schemas import PATTERNS

log = logging.getLogger(__name__)

STAGES = {
    "od_home": (stages.file_flows_table, HOME),
    "monthly_od_home": (stages.monthly_flows_table, HOME),
    "intra_metro_flows": (stages.metro_flows_table, HOME),
    "od_daytime": (stages.file_flows_table, DAYTIME),
    "monthly_od_daytime": (stages.monthly_flows_table, DAYTIME),
}

# Per-month digest of a stage's inputs and settings. Files without a month are keyed by None.
Digests = dict[date | None, str]
Report = dict[str, Any]


class StageFailedError(RuntimeError):
    """Raised when a stage fails. Its marker records the error, and the next run retries the stage."""


@dataclass(frozen=True)
class MobilityRun:
    """Runs one pipeline per map column in ``origins``, writing each stage to its own folder under ``output``.

    A marker under ``_stages`` records a digest of the files and settings for each month a stage has completed. The next
    run processes only incomplete or changed months, so a late-arriving file triggers a rebuild of its month alone.

    Outputs are CSV, compressed with the ``compression`` codec. With ``"none"`` they are ten times the input size.
    """

    spark: SparkSession
    landing: str
    output: str
    lookup: DataFrame
    home_months: Period = HOME_MONTHS
    daytime_months: Period = DAYTIME_MONTHS
    taxonomy: Taxonomy = PUBLISHED
    on_duplicate: DuplicateRule = "last"
    strict: bool = False
    origins: tuple[str, ...] = (HOME, DAYTIME)
    compression: str = "gzip"

    def run(self) -> DataFrame:
        """Update all outputs and return their :meth:`reconciliation`. A failed pipeline does not stop the others."""
        files = list_landed_files(self.spark, self.landing, PATTERNS)

        def run_home() -> None:
            monthly_digests, lookup = run_concurrently(
                self.spark,
                lambda: self._roll_up(
                    "od_home", self._extract("od_home", files), self.home_months
                ),
                lambda: materialize(self.lookup),
            )
            self._keep_metro_flows(monthly_digests, lookup)

        def run_daytime() -> None:
            self._roll_up(
                "od_daytime", self._extract("od_daytime", files), self.daytime_months
            )

        run_concurrently(
            self.spark,
            *[
                {HOME: run_home, DAYTIME: run_daytime}[origins]
                for origins in dict.fromkeys(self.origins)
            ],
        )
        return self.reconciliation()

    def table(self, stage: str) -> PartitionedTable:
        """Return a stage's output table."""
        table_factory, origins = STAGES[stage]
        table = table_factory(self.spark, filesystem.join(self.output, stage), origins)
        return replace(table, compression=self.compression)

    def marker(self, stage: str) -> dict[str, Any]:
        """Return a stage's latest journal entry, with its ``state`` and report or error. Empty if it has never run."""
        return self._journal(stage).last(default={})

    def reconciliation(self) -> DataFrame:
        """Return stored row and visitor totals per stage and month. Neither total increases downstream."""
        stage_outputs = [
            self.table(stage)
            .read()
            .select(F.lit(stage).alias("stage"), "month", "visitor_count")
            for stage, (_, origins) in STAGES.items()
            if origins in self.origins
        ]
        totals = F.count("*").alias("n_rows"), F.sum("visitor_count").alias("visitors")
        return (
            reduce(DataFrame.unionByName, stage_outputs)
            .groupBy("stage", "month")
            .agg(*totals)
        )

    def _extract(self, stage: str, files: list[CsvFile]) -> Digests:
        settings = STAGES[stage][1], self.taxonomy, self.on_duplicate, self.strict
        files_by_month = defaultdict(list)
        for file in files:
            files_by_month[parse_file_month(file.name)].append(file)

        def extract(months: set[date | None]) -> Report:
            pending_files = [file for month in months for file in files_by_month[month]]
            return stages.extract_file_flows(
                pending_files, self.table(stage), *settings
            )

        return self._update(
            stage,
            {
                month: _digest(month_files, settings)
                for month, month_files in files_by_month.items()
            },
            extract,
        )

    def _roll_up(
        self, source_stage: str, source_digests: Digests, period: Period
    ) -> Digests:
        stage = f"monthly_{source_stage}"

        def roll_up(months: set[date]) -> Report:
            return stages.roll_up_months(
                self.table(source_stage),
                self.table(stage),
                months,
                STAGES[stage][1],
                self.strict,
            )

        return self._update(
            stage,
            {
                month: digest
                for month, digest in source_digests.items()
                if month in period
            },
            roll_up,
        )

    def _keep_metro_flows(self, source_digests: Digests, lookup: DataFrame) -> Digests:
        stage = "intra_metro_flows"
        lookup_hash = lookup.agg(F.bit_xor(F.xxhash64("countyfips", "msa"))).first()[0]

        def filter_flows(months: set[date]) -> Report:
            return stages.filter_metro_flows(
                self.table("monthly_od_home"), self.table(stage), lookup, months
            )

        return self._update(
            stage,
            {
                month: _digest(digest, lookup_hash)
                for month, digest in source_digests.items()
            },
            filter_flows,
        )

    def _update(
        self, stage: str, target_digests: Digests, write_months: Callable[[set], Report]
    ) -> Digests:
        """Write the months whose recorded digest is missing or stale, and return ``target_digests``."""
        recorded_digests = self.marker(stage).get("finished", {})
        pending_months = {
            month
            for month, digest in target_digests.items()
            if recorded_digests.get(str(month)) != digest
        }
        if not pending_months:
            log.info("Stage %s is up to date", stage)
            return target_digests

        journal = self._journal(stage)
        updated_digests = {
            str(month): target_digests[month] for month in pending_months
        }
        unchanged_digests = {
            month: digest
            for month, digest in recorded_digests.items()
            if month not in updated_digests
        }
        journal.append({"state": "started", "finished": unchanged_digests})
        try:
            report = write_months(pending_months)
        except Exception as error:
            journal.append(
                {"state": "failed", "finished": unchanged_digests, "error": str(error)}
            )
            raise StageFailedError(f"Stage {stage} failed: {error}") from error
        journal.append(
            {
                "state": "done",
                "finished": {**unchanged_digests, **updated_digests},
                "report": report,
            }
        )
        return target_digests

    def _journal(self, stage: str) -> Journal:
        return Journal(self.spark, filesystem.join(self.output, "_stages", stage))


def _digest(*inputs: object) -> str:
    return hashlib.sha256(repr(inputs).encode()).hexdigest()
