"""Resume the home pipeline from existing flow files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from blockflow.functions.months import Period
from blockflow.operators.flows import HOME
from blockflow.plans.dataset import HOME_MONTHS
from blockflow.plans.mobility import stages
from blockflow.plans.mobility.flat_files import find_flat_flow_files
from blockflow.scratch import staged
from blockflow.sources import filesystem

_FLOW_KEY = ["month", HOME, "category", "poi_cbg"]


class ConflictingFlowsError(ValueError):
    """Raised when a month has both per-file and monthly flows, making its source ambiguous."""


def resume_home_chain(
    lookup: DataFrame,
    per_file_folders: Sequence[str],
    monthly_folders: Sequence[str],
    output: str,
    period: Period = HOME_MONTHS,
) -> DataFrame:
    """Roll up per-file flows by month, then apply the intra-metro filter to them and to the existing monthly flows.

    Inputs are read from flat folders and are not modified. The stages write to ``monthly_od_home`` and
    ``intra_metro_flows`` under ``output``. A folder without flow files, or a month present in both inputs, raises an
    error before anything is written. Returns every monthly flow in ``period`` with its stored ``msa``, which is null
    for flows that the filter dropped.
    """
    spark = lookup.sparkSession
    monthly_table = stages.monthly_flows_table(
        spark, filesystem.join(output, "monthly_od_home")
    )
    metro_table = stages.metro_flows_table(
        spark, filesystem.join(output, "intra_metro_flows")
    )
    per_file_source = find_flat_flow_files(
        stages.file_flows_table(spark, output), per_file_folders, HOME
    )
    monthly_source = find_flat_flow_files(monthly_table, monthly_folders, HOME)
    pending_months, aggregated_months = (
        {month for month in source.months.values() if month in period}
        for source in (per_file_source, monthly_source)
    )
    if conflicting_months := pending_months & aggregated_months:
        raise ConflictingFlowsError(
            f"There are both per-file and monthly flows for {min(conflicting_months):%Y-%m}"
        )

    stages.roll_up_months(per_file_source, monthly_table, pending_months)
    with staged(lookup) as staged_lookup:
        stages.filter_metro_flows(
            monthly_table, metro_table, staged_lookup, pending_months
        )
        stages.filter_metro_flows(
            monthly_source, metro_table, staged_lookup, aggregated_months
        )
    flows = monthly_table.read(pending_months).unionByName(
        monthly_source.read(aggregated_months)
    )
    return flows.join(
        metro_table.read(pending_months | aggregated_months).select(*_FLOW_KEY, "msa"),
        _FLOW_KEY,
        "left",
    ).select(*monthly_table.schema, "msa")
