"""End-to-end CLI tests, from landing files to persisted results."""

import shutil
from pathlib import Path

import pytest

from blockflow.cli import main
from blockflow.sources.schemas import PATTERNS, PLACES
from tests.support import write_csv

A, B = "010730000003", "011170000001"
METRO_FLOW = f"{A},Dining,{B},7,13820,11170000001Dining10730000003"


@pytest.fixture
def folders(spark, odd_dir, tmp_path):
    # The CLI uses the active SparkSession, which is the one that last created a DataFrame.
    spark.createDataFrame([], "id int")
    shutil.copytree(
        odd_dir,
        tmp_path / "data",
        ignore=shutil.ignore_patterns("patterns*", "places*"),
    )
    write_csv(
        tmp_path / "patterns/Foot-0-2024-01-01.csv.gz",
        ",".join(PATTERNS.columns),
        [1, 722511, A, 9, f'{{"{B}":7}}', "{}"],
    )
    write_csv(
        tmp_path / "places/Places-0-2024-01-01.csv",
        ",".join(PLACES.columns),
        [1, "Shop", 449110, -86.999, 33.52],
    )
    return lambda command: main(command.format(tmp_path).split())


def read_output_lines(output_dir):
    return [
        line
        for path in Path(output_dir).rglob("part-*")
        for line in path.read_text().splitlines()
    ]


def test_ingest_then_query_and_refresh(folders, tmp_path, capsys):
    folders(
        "ingest patterns --landing {0}/patterns --table {0}/data/patterns.parquet --first 2024-01"
    )
    folders("query flow_summary --data {0}/data --output {0}/summary --format csv")
    assert read_output_lines(tmp_path / "summary")[1:] == ["2024-01-01,1,7,1,1,7"]
    folders(
        "query monthly_od_home --data {0}/data --store {0}/monthly --output {0}/copy"
    )
    assert len(read_output_lines(tmp_path / "monthly/month=2024-01-01")) == 2
    for _ in range(2):
        folders("refresh --data {0}/data --output {0}/store")
    assert capsys.readouterr().out.splitlines() == [
        "Refreshed: 2024-01",
        "Refreshed: nothing",
    ]


def test_mobility_and_place_counts_process_landing_files(folders, tmp_path):
    folders(
        "mobility --landing {0}/patterns --data {0}/data --output {0}/flows --home-months 1 --metros 2"
    )
    assert read_output_lines(tmp_path / "flows/intra_metro_flows") == [
        "poi_cbg,category,visitor_home_cbgs,visitor_count,msa,id",
        METRO_FLOW,
    ]
    folders(
        "place-counts --landing {0}/places --data {0}/data --output {0}/counts --taxonomy corrected"
    )
    assert read_output_lines(tmp_path / "counts/by_block_group") == [
        "geoid,dining,education,health,maintenance,recreation",
        f"{A},0,0,0,1,0",
    ]


def test_writes_metro_flows_when_daytime_column_is_missing(folders, tmp_path):
    header = "naics_code,poi_cbg,visitor_home_cbgs"
    write_csv(
        tmp_path / "home/Foot-0-2024-01-01.csv", header, [722511, A, f'{{"{B}":7}}']
    )
    with pytest.raises(SystemExit, match="no column visitor_daytime_cbgs"):
        folders("mobility --landing {0}/home --data {0}/data --output {0}/flows")
    assert read_output_lines(tmp_path / "flows/intra_metro_flows")[1:] == [METRO_FLOW]
    folders(
        "mobility --landing {0}/home --data {0}/data --output {0}/flows --origins home"
    )


def test_downstream_stages_read_flat_directories_with_index_column(folders, tmp_path):
    header = ",visitor_home_cbgs,category,poi_cbg,visitor_count"
    shards_dir = tmp_path / "shards"
    write_csv(
        shards_dir / "a-2024-01-01.csv",
        header,
        [0, B, "Dining", f"{A[1:]}.0", 3],
        [1, "CA:1", "Dining", A, 9],
    )
    write_csv(
        shards_dir / "b-2024-01-01.csv",
        "poi_cbg,visitor_count,category,visitor_home_cbgs",
        [A, 4, "Dining", B],
    )
    folders("roll-up --input {0}/shards --output {0}/monthly")
    folders("metro-flows --input {0}/monthly --data {0}/data --output {0}/from_stage")

    write_csv(
        tmp_path / "flat/flows_01.csv",
        header,
        [0, B[1:], "Dining", A[1:], 7],
        [1, 99, "Dining", A[1:], 5],
    )
    with pytest.raises(SystemExit, match="give the year"):
        folders("metro-flows --input {0}/flat --data {0}/data --output {0}/from_flat")
    folders(
        "metro-flows --input {0}/flat --data {0}/data --output {0}/from_flat --year 2024"
    )
    folders("resume --per-file {0}/shards --data {0}/data --output {0}/resumed")
    for output in ("from_stage", "from_flat", "resumed/intra_metro_flows"):
        assert read_output_lines(tmp_path / output / "month=2024-01-01")[1:] == [
            METRO_FLOW
        ]


def test_place_counts_from_stored_shapes(folders, tmp_path):
    folders("query scan_boundaries --data {0}/data --store {0}/shapes")
    folders(
        "place-counts --landing {0}/places --data {0} --shapes {0}/shapes --output {0}/counts --taxonomy corrected"
    )
    assert read_output_lines(tmp_path / "counts/by_block_group")[1:] == [
        f"{A},0,0,0,1,0"
    ]


def test_stream_export_and_list_commands(folders, capsys):
    folders("stream deliveries --landing {0}/patterns --output {0}/monitor")
    capsys.readouterr()
    folders("export {0}/monitor/report")
    folders("list")
    stdout = capsys.readouterr().out
    assert (
        "2024-01-01" in stdout
        and "nearest_place: Every block group's nearest place" in stdout
    )


@pytest.mark.parametrize(
    ("line", "message"),
    [
        (
            "stream metro-totals --landing {0}/patterns --output {0}/totals",
            "needs --data",
        ),
        ("query flow_summary --data {0}/data --store {0}/store", "stores no tables"),
        ("resume --data {0}/data --output {0}/resumed", "needs --per-file"),
        ("export {0}/data", "holds no table"),
        ("ingest places --landing {0}/typo --table {0}/table", "typo does not exist"),
        (
            "query top_metro_counties --data {0}/data --output {0}/data",
            "exists already",
        ),
    ],
)
def test_invalid_usage_exits_with_error_message(folders, line, message):
    with pytest.raises(SystemExit, match=message):
        folders(line)
