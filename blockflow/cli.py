"""Run the foot-traffic and place jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from blockflow import catalog
from blockflow.functions.months import Period
from blockflow.functions.taxonomy import CORRECTED, PUBLISHED
from blockflow.operators.flows import DAYTIME, HOME
from blockflow.operators.metros import (
    NON_CONTIGUOUS_STATE_FIPS,
    TOP_METROS,
    build_county_lookup,
)
from blockflow.operators.shapes import ShapeIndex
from blockflow.plans.dataset import DAYTIME_MONTHS, HOME_MONTHS, Dataset
from blockflow.plans.mobility import stages
from blockflow.plans.mobility.flat_files import resolve_flow_source
from blockflow.plans.mobility.refresh import MonthlyFlowStore
from blockflow.plans.mobility.resume import ConflictingFlowsError, resume_home_chain
from blockflow.plans.mobility.run import MobilityRun, StageFailedError
from blockflow.plans.places.boundaries import boundaries_table
from blockflow.plans.places.counts import run_place_counts
from blockflow.session import build_session
from blockflow.sources import filesystem
from blockflow.sources.csv_files import WRITE_OPTIONS, UnreadableFileError
from blockflow.sources.loaded import LoadedTable
from blockflow.sources.schemas import PATTERNS, PLACES
from blockflow.sources.versioned import VersionedTable
from blockflow.streaming import jobs
from blockflow.streaming.feeds import (
    STATE_PARTITIONS,
    read_archive_stream,
    read_vendor_stream,
)

FEEDS = {feed.name: feed for feed in (PATTERNS, PLACES)}
ORIGINS = {"home": HOME, "daytime": DAYTIME}
TAXONOMIES = {"published": PUBLISHED, "corrected": CORRECTED}
STREAMS = (
    "monthly-flows",
    "metro-totals",
    "restated-flows",
    "place-counts",
    "deliveries",
)
_STREAMS_REQUIRING_LOOKUPS = ("metro-totals", "place-counts")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in catalog.queries().items():
            print(f"{name}: {catalog.summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("blockflow").setLevel(logging.INFO)
    try:
        options.run(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except (
        ConflictingFlowsError,
        FileExistsError,
        FileNotFoundError,
        StageFailedError,
        UnreadableFileError,
    ) as error:
        raise SystemExit(f"blockflow: {error}") from None


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    table = LoadedTable(spark, options.table, FEEDS[options.feed])
    period = (
        Period(options.first, options.last) if options.first or options.last else None
    )
    table.load_new_files(options.landing, period)


def _mobility(spark: SparkSession, options: argparse.Namespace) -> None:
    period = Period(options.first, options.last)
    run = MobilityRun(
        spark,
        options.landing,
        options.output,
        _load_metro_lookup(spark, options),
        home_months=replace(period, months_of_year=tuple(options.home_months)),
        daytime_months=replace(period, months_of_year=tuple(options.daytime_months)),
        taxonomy=TAXONOMIES[options.taxonomy],
        on_duplicate=options.on_duplicate,
        strict=options.strict,
        origins=tuple(ORIGINS[name] for name in options.origins),
        compression=options.compression,
    )
    _show(run.run().orderBy("stage", "month"), 1000)


def _roll_up(spark: SparkSession, options: argparse.Namespace) -> None:
    origins = ORIGINS[options.origins]
    source = resolve_flow_source(
        stages.file_flows_table(spark, options.input, origins), origins
    )
    output = stages.monthly_flows_table(spark, options.output, origins)
    stages.roll_up_months(source, output, Period(options.first, options.last), origins)


def _metro_flows(spark: SparkSession, options: argparse.Namespace) -> None:
    origins = ORIGINS[options.origins]
    source = resolve_flow_source(
        stages.monthly_flows_table(spark, options.input, origins), origins, options.year
    )
    output = stages.metro_flows_table(spark, options.output, origins)
    stages.filter_metro_flows(
        source,
        output,
        _load_metro_lookup(spark, options),
        Period(options.first, options.last),
        origins,
    )


def _resume(spark: SparkSession, options: argparse.Namespace) -> None:
    if not options.per_file + options.monthly:
        raise SystemExit("resume needs --per-file or --monthly")
    paths = options.per_file, options.monthly, options.output
    resume_home_chain(
        _load_metro_lookup(spark, options), *paths, Period(options.first, options.last)
    )


def _load_metro_lookup(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return build_county_lookup(
        Dataset(spark, options.data).metro_counties(
            options.metros, options.exclude_states
        )
    )


def _place_counts(spark: SparkSession, options: argparse.Namespace) -> None:
    run_place_counts(
        spark,
        options.landing,
        _build_shape_index(spark, options),
        options.output,
        TAXONOMIES[options.taxonomy],
    )


def _build_shape_index(spark: SparkSession, options: argparse.Namespace) -> ShapeIndex:
    if not options.shapes:
        return Dataset(spark, options.data).shape_index()
    shapes_table = boundaries_table(spark, options.shapes)
    if not shapes_table.keys():
        raise FileNotFoundError(f"{options.shapes} holds no decoded shapes")
    return ShapeIndex.build(shapes_table.read())


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    months = MonthlyFlowStore(spark, options.output).refresh(
        Dataset(spark, options.data).all_pattern_lines()
    )
    print("Refreshed:", ", ".join(f"{month:%Y-%m}" for month in months) or "nothing")


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.job in _STREAMS_REQUIRING_LOOKUPS and not options.data:
        raise SystemExit(f"{options.job} needs --data")
    feed = PLACES if options.job == "place-counts" else PATTERNS
    if options.format == "csv":
        stream_df = read_vendor_stream(spark, options.landing, feed, options.output)
    else:
        stream_df = read_archive_stream(spark, options.landing, feed)
    match options.job:
        case "monthly-flows":
            table = jobs.keep_monthly_flows(stream_df, options.output)
        case "metro-totals":
            table = jobs.keep_metro_totals(
                stream_df, options.output, Dataset(spark, options.data).metro_lookup()
            )
        case "restated-flows":
            table = jobs.keep_restated_flows(stream_df, options.output)
        case "place-counts":
            table = jobs.keep_place_counts(
                stream_df,
                options.output,
                _build_shape_index(spark, options),
                options.state_tasks,
            )
        case _:
            table = jobs.keep_delivery_report(
                stream_df, options.output, options.state_tasks
            )
    _show(table.read())


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = catalog.queries()[options.name]
    if options.store:
        if "output" not in inspect.signature(query).parameters:
            raise SystemExit(f"{options.name} stores no tables of its own")
        query = partial(query, output=options.store)
    _show_or_write(spark, options, lambda: query(spark, options.data))


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    _show_or_write(spark, options, VersionedTable.open(spark, options.table).read)


def _show_or_write(
    spark: SparkSession, options: argparse.Namespace, build_df: Callable[[], DataFrame]
) -> None:
    if not options.output:
        _show(build_df())
    elif filesystem.exists(spark, options.output):
        raise FileExistsError(f"{options.output} exists already")
    else:
        build_df().write.save(
            options.output,
            options.format,
            **(WRITE_OPTIONS if options.format == "csv" else {}),
        )


def _show(df: DataFrame, n_rows: int = 20) -> None:
    df.show(n_rows, truncate=40)


def month(text: str) -> date:
    """Parse a ``yyyy-MM`` string into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    common_args = {
        "--landing": {"required": True, "help": "folder in which the files arrive"},
        "--data": {"required": True, "help": "folder with the input tables"},
        "--output": {"required": True, "help": "folder for the job's results"},
        "--first": {"type": month, "help": "first file month, as yyyy-MM"},
        "--last": {"type": month, "help": "last file month, as yyyy-MM"},
        "--taxonomy": {"choices": TAXONOMIES, "default": "published"},
    }
    parser = argparse.ArgumentParser(prog="blockflow", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable | None, help_text: str, *flags: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        command_parser.set_defaults(run=handler)
        for flag in flags:
            command_parser.add_argument(flag, **common_args[flag])
        return command_parser

    ingest = add_command(
        "ingest",
        _ingest,
        "load new files into a table",
        "--landing",
        "--first",
        "--last",
    )
    ingest.add_argument("feed", choices=FEEDS)
    ingest.add_argument(
        "--table",
        required=True,
        help="the table to add to, such as DATA/patterns.parquet",
    )

    mobility = add_command(
        "mobility",
        _mobility,
        "turn foot-traffic files into monthly and metro flows",
        *common_args,
    )
    mobility.add_argument(
        "--home-months", type=int, nargs="+", default=HOME_MONTHS.months_of_year
    )
    mobility.add_argument(
        "--daytime-months", type=int, nargs="+", default=DAYTIME_MONTHS.months_of_year
    )
    mobility.add_argument(
        "--origins",
        choices=ORIGINS,
        nargs="+",
        default=list(ORIGINS),
        help="the chains to run",
    )
    mobility.add_argument("--on-duplicate", choices=("last", "sum"), default="last")
    mobility.add_argument(
        "--compression",
        choices=["none", "gzip"],
        default="none",
        help="of the stages' CSV parts",
    )
    mobility.add_argument(
        "--strict", action="store_true", help="fail on a malformed id or map"
    )

    stage_flags = "--output", "--first", "--last"
    roll_up = add_command(
        "roll-up", _roll_up, "add up existing per-file flows by month", *stage_flags
    )
    metro_flows = add_command(
        "metro-flows",
        _metro_flows,
        "filter existing monthly flows by metro",
        "--data",
        *stage_flags,
    )
    metro_flows.add_argument(
        "--year", type=int, help="for files whose names end in just the month's number"
    )
    for stage_parser in (roll_up, metro_flows):
        stage_parser.add_argument(
            "--input",
            required=True,
            help="the earlier stage's output, or a flat folder of CSV files",
        )
        stage_parser.add_argument("--origins", choices=ORIGINS, default="home")
    resume = add_command(
        "resume",
        _resume,
        "roll up and filter an archive of home flow files",
        "--data",
        *stage_flags,
    )
    resume.add_argument(
        "--per-file", nargs="+", default=[], help="flat folders of per-file flows"
    )
    resume.add_argument(
        "--monthly",
        nargs="+",
        default=[],
        help="flat folders of monthly flows, named by their year",
    )
    for metro_parser in (mobility, metro_flows, resume):
        metro_parser.add_argument(
            "--metros",
            type=int,
            default=TOP_METROS,
            help="how many of the largest metros to keep",
        )
        metro_parser.add_argument(
            "--exclude-states", type=int, nargs="*", default=NON_CONTIGUOUS_STATE_FIPS
        )

    counts_help = "count the places of all files per block group"
    place_counts = add_command(
        "place-counts",
        _place_counts,
        counts_help,
        "--landing",
        "--data",
        "--output",
        "--taxonomy",
    )
    add_command(
        "refresh",
        _refresh,
        "rebuild the months that have new deliveries",
        "--data",
        "--output",
    )

    stream = add_command(
        "stream", _stream, "bring a streamed table up to date", "--landing", "--output"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--data", help="folder with the lookups, for metro-totals and place-counts"
    )
    stream.add_argument(
        "--format",
        choices=("csv", "parquet"),
        default="csv",
        help="the form in which lines land",
    )
    stream.add_argument(
        "--state-tasks",
        type=int,
        default=STATE_PARTITIONS,
        help="for place-counts and deliveries",
    )
    for spatial_parser in (place_counts, stream):
        spatial_parser.add_argument(
            "--shapes",
            help="what scan_boundaries has stored, to save decoding the boundaries again",
        )

    query = add_command(
        "query", _query, "run a report or model on the input tables", "--data"
    )
    query.add_argument(
        "name", choices=catalog.queries(), metavar="name", help="see the list command"
    )
    query.add_argument(
        "--store",
        help="folder for the tables that the query keeps, such as an audit's quarantine",
    )
    export = add_command(
        "export",
        _export,
        "copy out the current rows of a table that is kept in versions",
    )
    export.add_argument("table", help="its folder, such as OUTPUT/flows of a stream")
    for output_parser in (query, export):
        output_parser.add_argument(
            "--output",
            help="a new folder for the rows; without it, the first are shown",
        )
        output_parser.add_argument(
            "--format", choices=("parquet", "csv"), default="parquet"
        )

    add_command("list", None, "list the queries")
    return parser
