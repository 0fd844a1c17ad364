"""Test the mobility pipeline against hand-computed results. All corrupt records and files are synthetic."""

import gzip
from dataclasses import replace
from datetime import date, datetime

import pytest

from blockflow.functions.months import Period
from blockflow.functions.taxonomy import CORRECTED
from blockflow.operators import flows
from blockflow.operators.flows import HOME
from blockflow.operators.metros import build_county_lookup, select_top_metro_counties
from blockflow.plans.dataset import Dataset
from blockflow.plans.mobility import stages
from blockflow.plans.mobility.refresh import MonthlyFlowStore
from blockflow.plans.mobility.run import MobilityRun, StageFailedError
from blockflow.sources.journal import Journal
from blockflow.sources.landing import filter_feed_lines, list_landed_files
from blockflow.sources.schemas import PATTERNS, TABLES
from tests.support import (
    get_file_mtimes,
    create_df,
    pattern,
    collect_sorted_rows,
    stopping_at,
    write_csv,
)
from tests.world import METRO

A = "010730001001"
B = "011170002002"
C = "040130003003"
D = "010010004004"
JANUARY = date(2019, 1, 1)
FEBRUARY = date(2019, 2, 1)
HEADER = "NAICS_CODE,POI_CBG,VISITOR_HOME_CBGS,VISITOR_DAYTIME_CBGS"
FLOW_COLUMNS = ["month", HOME, "category", "poi_cbg", "visitor_count"]


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    write_csv(
        landing_dir / "Foot-0-2019-01-01.csv.gz",
        HEADER,
        [722511, A, f'{{"{A}":4,"{B}":5}}', f'{{"{B}":6}}'],
        [722511, A, "{}", ""],
        [722513, A, f'{{"{B}":7,"{C}":6,"CA:35200001":4,"":4}}', ""],
        [722511, A, f'{{"{B}":1', ""],
        [722511, "unknown", f'{{"{B}":1}}', ""],
        [449110, A, f'{{"{B}":9}}', ""],
        ["", A, f'{{"{B}":4}}', ""],
        [622110, D, f'{{"{D}":4}}', ""],
    )
    write_csv(
        landing_dir / "Foot-1-2019-01-01.csv.gz",
        HEADER.lower(),
        [722515, "10730001001.0", f"{{'{B}': 10}}", "{}"],
    )
    write_csv(
        landing_dir / "Foot-0-2019-02-01.csv.gz",
        HEADER,
        [445110, B, f'{{"{A}":4}}', f'{{"{A}":5}}'],
    )
    (landing_dir / "Other-0-2019-01-01.csv.gz").write_text("never opened")
    return landing_dir


@pytest.fixture
def run(spark, landing, tmp_path):
    lookup_df = create_df(
        spark,
        [("01073", "90001"), ("01117", "90001"), ("04013", "90002")],
        countyfips="string",
        msa="string",
    )
    return MobilityRun(spark, str(landing), str(tmp_path / "out"), lookup_df)


def test_pipeline_builds_metro_flows_end_to_end(run):
    assert collect_sorted_rows(run.run()) == [
        ("intra_metro_flows", JANUARY, 2, 21),
        ("intra_metro_flows", FEBRUARY, 1, 4),
        ("monthly_od_daytime", JANUARY, 1, 6),
        ("monthly_od_home", JANUARY, 4, 31),
        ("monthly_od_home", FEBRUARY, 1, 4),
        ("od_daytime", JANUARY, 1, 6),
        ("od_daytime", FEBRUARY, 1, 5),
        ("od_home", JANUARY, 7, 39),
        ("od_home", FEBRUARY, 1, 4),
    ]
    assert collect_sorted_rows(
        run.table("intra_metro_flows").read(), *FLOW_COLUMNS, "msa", "id"
    ) == [
        (JANUARY, A, "Dining", A, 4, "90001", "10730001001Dining10730001001"),
        (JANUARY, B, "Dining", A, 17, "90001", "11170002002Dining10730001001"),
        (
            FEBRUARY,
            A,
            "Maintenance",
            B,
            4,
            "90001",
            "10730001001Maintenance11170002002",
        ),
    ]
    assert run.marker("od_home")["report"] == {
        "files": 3,
        "lines": 10,
        "bad_destinations": 1,
        "bad_maps": 1,
    }
    assert run.marker("monthly_od_home")["report"] == {
        "files": 3,
        "foreign_origins": 1,
        "invalid_origins": 1,
    }
    assert run.marker("intra_metro_flows")["report"]["2019-01-01"] == {
        "metros": 1,
        "rows": 2,
    }
    assert len(run.table("od_daytime").keys()) == 3

    mtimes_before = get_file_mtimes(run.output)
    run.run()
    assert get_file_mtimes(run.output) == mtimes_before

    replace(run, on_duplicate="sum", taxonomy=CORRECTED).run()
    corrected_rows = collect_sorted_rows(
        run.table("intra_metro_flows").read(), *FLOW_COLUMNS
    )
    assert {(JANUARY, B, "Dining", A, 22), (JANUARY, B, "Maintenance", A, 9)} <= set(
        corrected_rows
    )


@pytest.mark.parametrize(
    ("settings", "open_part"), [({}, gzip.open), ({"compression": "none"}, open)]
)
def test_csv_output_is_gzipped_unless_compression_is_disabled(run, settings, open_part):
    replace(run, **settings).run()
    part_paths = [
        path for path in get_file_mtimes(run.output) if "2019-01-01" in path.parent.name
    ]
    assert len({path.parent.parent for path in part_paths}) == 5
    for path in part_paths:
        with open_part(path, "rt") as part_file:
            assert "visitor_count" in part_file.readline()


def test_only_large_inputs_are_split_into_multiple_part_files(
    spark, run, landing, monkeypatch
):
    monkeypatch.setattr("blockflow.sizing.TEXT_BYTES_PER_TASK", 20_000)
    large_file = "Foot-7-2019-03-01.csv"
    write_csv(
        landing / large_file,
        HEADER,
        *[[722511, A, f'{{"{i % 500}":{i + 1}}}', ""] for i in range(3000)],
    )
    table = run.table("od_home")
    stages.extract_file_flows(list_landed_files(spark, str(landing), PATTERNS), table)
    partition_dirs = [path.parent.name for path in get_file_mtimes(table.path)]
    assert (
        partition_dirs.count(f"source_file={large_file}") > 4
        and partition_dirs.count("source_file=Foot-0-2019-01-01.csv.gz") == 1
    )
    assert collect_sorted_rows(
        table.read([large_file]), HOME, "visitor_count"
    ) == sorted((str(key), key + 2501) for key in range(500))


def test_late_arriving_file_reprocesses_only_its_month(run, landing):
    run.run()
    mtimes_before = get_file_mtimes(run.output)
    write_csv(
        landing / "Foot-40-2019-02-01.csv.gz", HEADER, [445110, B, f'{{"{A}":30}}', ""]
    )
    assert ("intra_metro_flows", FEBRUARY, 1, 34) in collect_sorted_rows(run.run())
    unchanged_files = mtimes_before.items() & get_file_mtimes(run.output).items()
    assert {path for path, _ in unchanged_files} == {
        path for path in mtimes_before if "2019-01-01" in path.parent.name
    }


def test_restart_reruns_only_failed_stage(run, tmp_path):
    with stopping_at(stages, "_kept_per_month", StageFailedError):
        run.run()
    assert run.marker("intra_metro_flows")["state"] == "failed"
    failed_stage_mtimes, completed_stage_mtimes = (
        get_file_mtimes(tmp_path / "out" / stage)
        for stage in ("intra_metro_flows", "monthly_od_home")
    )
    assert ("intra_metro_flows", JANUARY, 2, 21) in collect_sorted_rows(run.run())
    assert (
        get_file_mtimes(tmp_path / "out" / "monthly_od_home") == completed_stage_mtimes
    )
    assert (
        failed_stage_mtimes
        and not failed_stage_mtimes.keys() & get_file_mtimes(run.output).keys()
    )


def test_truncated_file_fails_stage_and_is_named_in_error(run, landing):
    truncated_file = landing / "Foot-9-2019-02-01.csv.gz"
    write_csv(
        truncated_file,
        HEADER,
        *[[722511, A, f'{{"{i * 7919}":4}}', ""] for i in range(50_000)],
    )
    truncated_file.write_bytes(truncated_file.read_bytes()[:-5000])
    with pytest.raises(StageFailedError, match=truncated_file.name):
        run.run()
    assert truncated_file.name in run.marker("od_home")["error"]
    assert run.marker("monthly_od_home") == {}


def test_strict_mode_fails_on_malformed_record(spark, run, landing):
    with pytest.raises(Exception, match="Malformed id or map in Foot-0-2019-01-01"):
        stages.extract_file_flows(
            list_landed_files(spark, str(landing), PATTERNS),
            run.table("od_home"),
            strict=True,
        )


def test_rollup_does_not_read_or_rewrite_months_outside_period(
    spark, run, landing, tmp_path
):
    source = run.table("od_home")
    output = run.table("monthly_od_home")
    stages.extract_file_flows(list_landed_files(spark, str(landing), PATTERNS), source)
    with pytest.raises(Exception, match="Invalid origin"):
        stages.roll_up_months(source, output, Period(), strict=True)
    stages.roll_up_months(source, output, Period())
    january_mtimes = get_file_mtimes(tmp_path / "out/monthly_od_home/month=2019-01-01")
    for path in (tmp_path / "out/od_home").glob("*2019-01-01*/part-*"):
        path.write_text("must stay unread")
    stages.roll_up_months(source, output, Period(months_of_year=(2,)))
    assert (
        get_file_mtimes(tmp_path / "out/monthly_od_home/month=2019-01-01")
        == january_mtimes
    )
    assert output.read().count() == 5


def test_merge_entries_keeps_last_count_across_full_row_seq_range(spark):
    counts = {-(2**63): 1, 2**63 - 1: 2, 2**63 - 2: 3, 0: 4}
    rows = [
        pattern("Foot", row_seq, "722", A, f'{{"X":9,"Y":9,"X":{count}}}')
        for row_seq, count in counts.items()
    ]
    entries_df = flows.explode_map_entries(
        filter_feed_lines(
            create_df(spark, rows, **TABLES["patterns"]).repartition(3), PATTERNS
        )
    )
    assert collect_sorted_rows(flows.merge_entries(entries_df), "key", "visitors") == [
        ("X", 2),
        ("Y", 9),
    ]
    assert collect_sorted_rows(
        flows.merge_entries(entries_df, "sum"), "key", "visitors"
    ) == [("X", 46), ("Y", 36)]
    with pytest.raises(ValueError, match="on_duplicate"):
        flows.merge_entries(entries_df, "first")


def test_refresh_rewrites_only_affected_months_and_recovers_from_failure(
    spark, tmp_path
):
    on_time_rows = [
        pattern(f"Foot-0-{month}", 1, "722", A, {B: 4}) for month in (JANUARY, FEBRUARY)
    ]
    late_row = pattern(
        f"Foot-0-{FEBRUARY}", 2, "722", A, {B: 9}, landed=datetime(2024, 9, 1)
    )
    all_patterns_df = create_df(spark, [*on_time_rows, late_row], **TABLES["patterns"])
    store = MonthlyFlowStore(spark, str(tmp_path))
    assert store.refresh(create_df(spark, on_time_rows, **TABLES["patterns"])) == [
        JANUARY,
        FEBRUARY,
    ]
    january_mtimes = get_file_mtimes(tmp_path / f"flows/month={JANUARY}")
    with stopping_at(Journal, "append"):
        store.refresh(all_patterns_df)
    assert store.refresh(all_patterns_df) == [FEBRUARY]
    refreshed_mtimes = get_file_mtimes(tmp_path)
    assert store.refresh(all_patterns_df) == []
    assert (
        get_file_mtimes(tmp_path) == refreshed_mtimes
        and january_mtimes.items() <= refreshed_mtimes.items()
    )
    assert collect_sorted_rows(store.flows.read(), "month", "visitor_count") == [
        (JANUARY, 4),
        (FEBRUARY, 9),
    ]


def test_metros_are_filtered_before_top_n_selection(spark):
    areas = [
        ("90001", 1, 73, METRO, 300),
        ("90001", 1, 117, METRO, 300),
        ("90003", 6, 1, METRO, 500),
        ("90002", 4, 13, METRO, 500),
        ("90002", 1, 117, METRO, None),
        ("90004", 15, 3, METRO, 900),
        ("90005", 1, 1, "Micropolitan Statistical Area", 800),
        ("90006", 1, 73, METRO, 700),
    ]
    crosswalk_df = create_df(
        spark, [(i, *area[:4]) for i, area in enumerate(areas)], **TABLES["crosswalk"]
    )
    population_df = create_df(
        spark,
        [(area[0], area[4]) for area in areas] + [("90007", 950)],
        **TABLES["msa_pop"],
    )
    boundaries_df = create_df(
        spark, [(f"9000{digit}",) for digit in "123457"], geoid="string"
    )
    assert collect_sorted_rows(
        build_county_lookup(
            select_top_metro_counties(crosswalk_df, population_df, boundaries_df, 2)
        )
    ) == [
        ("01073", "90001", 600, 1, 1),
        ("01117", "90002", 500, 2, 2),
        ("04013", "90002", 500, 1, 1),
    ]
    assert collect_sorted_rows(
        select_top_metro_counties(crosswalk_df, population_df, boundaries_df, 1, ()),
        "countyfips",
    ) == [("15003",)]


def test_flows_plan_uses_column_pruning_and_partial_aggregation(spark, odd_dir):
    plan = (
        Dataset(spark, odd_dir).flows()._jdf.queryExecution().executedPlan().toString()
    )
    assert "visitor_daytime_cbgs" not in plan and "Contains(source_file" in plan
    assert (
        "partial_max_by" in plan
        and "SortAggregate" not in plan
        and "Python" not in plan
    )
