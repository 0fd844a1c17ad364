"""Queries that run each mobility stage from the archive of raw input lines.

A query stages its input, runs the stage, and returns the rows written to ``output``, which defaults to a scratch
folder. Rerunning with the same ``output`` overwrites only the file or month partitions that the run covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockflow.counters import Counters
from blockflow.functions.months import Period
from blockflow.operators import flows
from blockflow.operators.flows import DAYTIME, HOME
from blockflow.operators.metros import filter_intra_metro_flows
from blockflow.plans.dataset import DAYTIME_MONTHS, HOME_MONTHS, Dataset
from blockflow.plans.mobility import stages
from blockflow.plans.mobility.run import MobilityRun
from blockflow.scratch import materialize, create_scratch_folder, staging_folder
from blockflow.session import run_concurrently
from blockflow.sources.landing import list_landed_files
from blockflow.sources.named_files import write_named_files
from blockflow.sources.replay import restored_landing
from blockflow.sources.schemas import PATTERNS


def od_home(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Return visitor counts per foot-traffic file, raw home origin, category and destination block group.

    When places with the same file, destination and category share an origin, the last count in the file is kept.
    """
    return _build_file_flows(
        Dataset(spark, data_dir), HOME, output or create_scratch_folder(spark)
    )


def od_daytime(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return visitor counts per foot-traffic file, raw daytime origin, category and destination block group."""
    return _build_file_flows(
        Dataset(spark, data_dir), DAYTIME, output or create_scratch_folder(spark)
    )


def od_edges_outer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return per-file home flows, plus a null-origin row for each destination whose places report no origins."""
    counters = Counters()
    lines = counters.attach(
        Dataset(spark, data_dir).pattern_lines(), files=F.collect_set("source_file")
    )
    edges = stages.as_file_flows(flows.with_empty_destinations(lines))
    table = stages.file_flows_table(spark, output or create_scratch_folder(spark))
    table.replace(edges, counters.values()["files"])
    return stages.read_file_flows(table)


def sum_od_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-file home flows, summing visitor counts across places that share an origin."""
    merged = flows.merge_entries(
        flows.explode_map_entries(Dataset(spark, data_dir).pattern_lines()),
        on_duplicate="sum",
    )
    return stages.as_file_flows(merged)


def monthly_od_home(
    spark: SparkSession,
    data_dir: str,
    period: Period = HOME_MONTHS,
    output: str | None = None,
) -> DataFrame:
    """Return monthly visitor counts per home block group, destination block group and category.

    Per-file flows are summed, including late-arriving and restated files. Foreign and invalid origins are dropped.
    """
    return _build_monthly_flows(
        Dataset(spark, data_dir), HOME, period, output or create_scratch_folder(spark)
    )


def monthly_od_daytime(
    spark: SparkSession,
    data_dir: str,
    period: Period = DAYTIME_MONTHS,
    output: str | None = None,
) -> DataFrame:
    """Return monthly visitor counts per daytime block group, destination block group and category."""
    return _build_monthly_flows(
        Dataset(spark, data_dir),
        DAYTIME,
        period,
        output or create_scratch_folder(spark),
    )


def monthly_od_home_summed(
    spark: SparkSession,
    data_dir: str,
    period: Period = HOME_MONTHS,
    output: str | None = None,
) -> DataFrame:
    """Return monthly home flows, summing visitors across all places instead of keeping the last count.

    Every entry is counted, so the result is independent of line order and file boundaries. Use this for new analysis.
    """
    table = stages.monthly_flows_table(
        spark, output or create_scratch_folder(spark), file_format="parquet"
    )
    monthly_flows = flows.roll_up(
        flows.repartition_by_link(Dataset(spark, data_dir).visits(period))
    )
    table.replace(
        flows.published(monthly_flows), stages.list_stored_months(table, period)
    )
    return table.read()


def monthly_od_home_restated(
    spark: SparkSession, data_dir: str, period: Period = HOME_MONTHS
) -> DataFrame:
    """Return monthly home flows from each place's latest record, so duplicate and restated lines count once."""
    records = Dataset(spark, data_dir).current_patterns(
        "category", "destination", HOME, period=period
    )
    visits = flows.explode_record_origins(
        records.dropna(subset=["category", "destination"])
    )
    return flows.published(flows.roll_up(visits)).select(*stages.monthly_flows_schema())


def intra_metro_flows(
    spark: SparkSession,
    data_dir: str,
    period: Period = HOME_MONTHS,
    output: str | None = None,
) -> DataFrame:
    """Return the monthly home flows that start and end in the same metro, for the 100 largest metros.

    Origins and destinations are mapped to metros by county, and ``msa`` is their shared metro. Flows within one block
    group are kept; flows with an endpoint outside these metros are dropped. Monthly metro and row counts are recorded
    with the output.
    """
    dataset = Dataset(spark, data_dir)
    table = stages.metro_flows_table(spark, output or create_scratch_folder(spark))
    with staging_folder(spark) as folder:
        source = stages.monthly_flows_table(spark, folder)
        _, lookup = run_concurrently(
            spark,
            lambda: source.replace(flows.published(dataset.flows(period))),
            lambda: materialize(dataset.metro_lookup()),
        )
        stages.filter_metro_flows(source, table, lookup, period)
    return table.read()


def intra_metro_daytime_flows(
    spark: SparkSession,
    data_dir: str,
    period: Period = DAYTIME_MONTHS,
    output: str | None = None,
) -> DataFrame:
    """Return the monthly daytime flows that start and end in the same metro, for the 100 largest metros."""
    dataset = Dataset(spark, data_dir)
    table = stages.metro_flows_table(
        spark, output or create_scratch_folder(spark), DAYTIME, "parquet"
    )
    metro_flows = filter_intra_metro_flows(
        dataset.flows(period, DAYTIME), dataset.metro_lookup()
    )
    table.replace(
        flows.published(metro_flows, DAYTIME), stages.list_stored_months(table, period)
    )
    return table.read()


def run_mobility_stages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the home and daytime pipelines end to end, and return stored row and visitor totals per stage and month."""
    dataset = Dataset(spark, data_dir)
    with restored_landing(dataset.table("patterns"), PATTERNS) as landing:
        return MobilityRun(
            spark,
            landing,
            output or create_scratch_folder(spark),
            dataset.metro_lookup(),
        ).run()


def run_home_chain(
    spark: SparkSession,
    data_dir: str,
    period: Period = HOME_MONTHS,
    output: str | None = None,
) -> DataFrame:
    """Run only the home pipeline, on files without daytime origins, and return the stored intra-metro flows.

    The files contain a NAICS code, a block group and a home map, but no line number, so a line's position in its file
    determines which count is last. Each of the three stages writes to its own folder under ``output``.
    """
    dataset = Dataset(spark, data_dir)
    with staging_folder(spark) as landing:
        write_named_files(
            dataset.table("patterns"),
            landing,
            ["naics_code", "poi_cbg", HOME],
            ["row_seq"],
        )
        pipeline = MobilityRun(
            spark,
            landing,
            output or create_scratch_folder(spark),
            dataset.metro_lookup(),
            period,
            origins=(HOME,),
        )
        pipeline.run()
    table = pipeline.table("intra_metro_flows")
    return table.read(stages.list_stored_months(table, period))


def _build_file_flows(dataset: Dataset, origins: str, output: str) -> DataFrame:
    table = stages.file_flows_table(dataset.spark, output, origins)
    with restored_landing(dataset.table("patterns"), PATTERNS) as landing:
        stages.extract_file_flows(
            list_landed_files(dataset.spark, landing, PATTERNS), table, origins
        )
    return stages.read_file_flows(table, origins)


def _build_monthly_flows(
    dataset: Dataset, origins: str, period: Period, output: str
) -> DataFrame:
    merged = flows.merge_entries(
        flows.explode_map_entries(dataset.pattern_lines(period), origins)
    )
    table = stages.monthly_flows_table(dataset.spark, output, origins)
    with staging_folder(dataset.spark) as folder:
        source = stages.file_flows_table(dataset.spark, folder, origins)
        source.replace(stages.as_file_flows(merged, origins))
        stages.roll_up_months(source, table, period, origins)
    return table.read()
