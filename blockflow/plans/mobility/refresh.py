"""Incremental refresh of stored monthly flows for late-arriving and restated files."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.functions.months import Period
from blockflow.operators import flows
from blockflow.plans.dataset import HOME_MONTHS, Dataset
from blockflow.plans.mobility.stages import monthly_flows_table
from blockflow.scratch import materialize_with_metrics, create_scratch_folder
from blockflow.sources import filesystem
from blockflow.sources.landing import filter_feed_lines
from blockflow.sources.partitioned import PartitionedTable
from blockflow.sources.schemas import PATTERNS
from blockflow.sources.versioned import VersionedTable

_LEDGER_SCHEMA = {
    "source_file": "string",
    "month": "date",
    "landed_at": "timestamp_ntz",
    "n_lines": "bigint",
}


@dataclass(frozen=True)
class MonthlyFlowStore:
    """Monthly home flows stored under ``path``, with a ledger of processed deliveries."""

    spark: SparkSession
    path: str
    period: Period = HOME_MONTHS

    @property
    def flows(self) -> PartitionedTable:
        return monthly_flows_table(
            self.spark, filesystem.join(self.path, "flows"), file_format="parquet"
        )

    @property
    def ledger(self) -> VersionedTable:
        return VersionedTable(
            self.spark, filesystem.join(self.path, "ledger"), _LEDGER_SCHEMA
        )

    def refresh(self, archive: DataFrame) -> list[date]:
        """Rebuild the months for which ``archive`` has deliveries not yet in the ledger, and return those months.

        The ledger is written last, so a retry after an interrupted run reprocesses the same months.
        """
        lines = filter_feed_lines(archive, PATTERNS, self.period)
        deliveries = lines.groupBy("source_file", "month", "landed_at").agg(
            F.count("*").alias("n_lines")
        )
        new_deliveries, metrics = materialize_with_metrics(
            deliveries.join(self.ledger.read(), list(_LEDGER_SCHEMA), "left_anti"),
            months=F.collect_set("month"),
        )
        affected_months = sorted(metrics["months"])
        if affected_months:
            entries = flows.explode_map_entries(
                lines.filter(F.col("month").isin(affected_months))
            )
            self.flows.replace(
                flows.published(
                    flows.roll_up(flows.deduplicate_domestic_entries(entries))
                ),
                affected_months,
            )
            self.ledger.update(self.ledger.read().unionByName(new_deliveries))
        return affected_months


def refresh_late_months(
    spark: SparkSession, data_dir: str, first_run_at: str = "2024-06-15 00:00:00"
) -> DataFrame:
    """Return the monthly home flows after an initial load as of ``first_run_at`` (UTC) and an incremental refresh.

    ``refreshed`` flags the months that the incremental refresh rebuilt.
    """
    archive = Dataset(spark, data_dir).all_pattern_lines()
    store = MonthlyFlowStore(spark, create_scratch_folder(spark))
    store.refresh(
        archive.filter(F.col("landed_at") < F.lit(first_run_at).cast("timestamp_ntz"))
    )
    refreshed_months = store.refresh(archive)
    return store.flows.read().withColumn(
        "refreshed", F.col("month").isin(refreshed_months)
    )
