"""Tests for writing individually named files and resuming the pipeline from flat directories of flow files."""

import csv
import gzip
import io
import zlib
from datetime import date

import pytest

from blockflow.operators.flows import HOME
from blockflow.plans.mobility.queries import run_home_chain
from blockflow.plans.mobility.resume import ConflictingFlowsError, resume_home_chain
from blockflow.sources.csv_files import (
    UnreadableFileError,
    list_csv_files,
    read_csv_files,
)
from blockflow.sources.named_files import write_named_files
from tests.support import create_df, collect_sorted_rows, write_csv

A = "010730001001"
B = "010730002002"
C = "040130003003"
LINE_SCHEMA = {"source_file": "string", "row_seq": "bigint", "cell": "string"}
PER_FILE_HEADER = f"{HOME},category,poi_cbg,visitor_count"
MONTHLY_HEADER = f",id,visitor_count,poi_cbg,{HOME},category"


@pytest.fixture
def lookup(spark):
    return create_df(spark, [("01073", "13820")], countyfips="string", msa="string")


@pytest.fixture
def archive(tmp_path):
    per_file_dir = tmp_path / "archive" / "2019"
    monthly_dir = tmp_path / "archive" / "flows_2024"
    flows = (
        [B, "Dining", int(A), 4],
        ["CA:1", "Dining", int(A), 9],
        [C, "Dining", int(A), 6],
    )
    write_csv(per_file_dir / "Foot-0-2019-01-01.csv", PER_FILE_HEADER, *flows)
    reordered_header = f",POI_CBG,visitor_count,category,{HOME}"
    write_csv(
        per_file_dir / "Foot-1-2019-01-01.csv",
        reordered_header,
        [0, f"{int(A)}.0", 5, "Dining", int(B)],
    )
    write_csv(
        per_file_dir / "Foot-0-2019-06-01.csv",
        PER_FILE_HEADER,
        [B, "Dining", int(A), 4],
    )
    write_csv(
        monthly_dir / "monthly_pattern_02.csv",
        MONTHLY_HEADER,
        [0, "", 7, int(B), int(A), "Health"],
    )
    return per_file_dir, monthly_dir


def test_writes_one_sorted_file_per_name(spark, tmp_path):
    rows = [
        (name, row_seq, f"line {row_seq}")
        for row_seq in (30, -1, 4)
        for name in ("a 50%.csv.gz", "b.csv", "c:d.csv")
    ]
    input_df = create_df(spark, rows, **LINE_SCHEMA).repartition(3)
    write_named_files(input_df, str(tmp_path), ["cell"], ["row_seq"], index=True)
    expected = ['"",cell', "0,line -1", "1,line 4", "2,line 30"]
    assert (
        gzip.decompress((tmp_path / "a 50%.csv.gz").read_bytes()).decode().splitlines()
        == expected
    )
    assert (tmp_path / "b.csv").read_text().splitlines() == expected
    result_df = read_csv_files(
        spark, list_csv_files(spark, str(tmp_path)), {"cell": "string"}
    )
    assert collect_sorted_rows(result_df, "source_file", "cell") == collect_sorted_rows(
        input_df, "source_file", "cell"
    )


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


@pytest.mark.parametrize(
    ("order", "index"), [(["row_seq"], True), (["row_seq"], False), ([], True)]
)
def test_large_file_is_written_by_multiple_tasks(spark, tmp_path, order, index):
    row_counts = {
        "large.csv.gz": 6000,
        "large.csv": 3000,
        "small.csv.gz": 2,
        "odd:name.csv.gz": 1500,
    }
    cells_by_file = {
        name: [f'é "{i}",\n' for i in range(n_rows)]
        for name, n_rows in row_counts.items()
    }
    rows = [
        (name, i * i - 50, cell)
        for name in cells_by_file
        for i, cell in enumerate(cells_by_file[name])
    ]
    write_named_files(
        create_df(spark, rows, **LINE_SCHEMA).repartition(5),
        str(tmp_path),
        ["cell"],
        order,
        index,
    )

    member_sizes = [
        len(member)
        for member in iter_gzip_members((tmp_path / "large.csv.gz").read_bytes())
    ]
    assert max(member_sizes) < sum(member_sizes) / 3
    for name, decompress in (("large.csv.gz", gzip.decompress), ("large.csv", bytes)):
        header, *records = csv.reader(
            io.StringIO(decompress((tmp_path / name).read_bytes()).decode())
        )
        actual_cells = [record[-1] for record in records]
        assert header == (["", "cell"] if index else ["cell"])
        assert (
            actual_cells == cells_by_file[name]
            if order
            else sorted(actual_cells) == sorted(cells_by_file[name])
        )
        assert not index or [int(record[0]) for record in records] == list(
            range(row_counts[name])
        )
    result_df = read_csv_files(
        spark, list_csv_files(spark, str(tmp_path)), {"cell": "string"}
    )
    assert collect_sorted_rows(result_df, "source_file", "cell") == sorted(
        (name, cell) for name, _, cell in rows
    )


def test_does_not_overwrite_existing_file(spark, tmp_path):
    (tmp_path / "b.csv").write_text("earlier")
    with pytest.raises(FileExistsError):
        write_named_files(
            create_df(spark, [("b.csv", 1, "later")], **LINE_SCHEMA),
            str(tmp_path),
            ["cell"],
        )
    assert [(path.name, path.read_text()) for path in tmp_path.iterdir()] == [
        ("b.csv", "earlier")
    ]


def test_resume_reads_per_file_and_monthly_inputs_without_modifying_them(
    spark, lookup, archive, tmp_path
):
    def snapshot_inputs():
        return {
            path: path.read_bytes()
            for directory in archive
            for path in directory.iterdir()
        }

    initial_snapshot, (per_file_dir, monthly_dir) = snapshot_inputs(), archive
    assert collect_sorted_rows(
        resume_home_chain(
            lookup, [str(per_file_dir)], [str(monthly_dir)], str(tmp_path / "out")
        )
    ) == [
        (date(2019, 1, 1), "10730002002Dining10730001001", 9, A, B, "Dining", "13820"),
        (date(2019, 1, 1), "40130003003Dining10730001001", 6, A, C, "Dining", None),
        (date(2024, 2, 1), "10730001001Health10730002002", 7, B, A, "Health", "13820"),
    ]
    assert snapshot_inputs() == initial_snapshot


@pytest.mark.parametrize(
    "name, text", [("notes.txt", "no flows"), ("Foot-0-2020-01-01.csv", "")]
)
def test_resume_rejects_directory_without_flow_files(
    spark, lookup, archive, tmp_path, name, text
):
    (invalid_dir := tmp_path / "2020").mkdir()
    (invalid_dir / name).write_text(text)
    with pytest.raises(UnreadableFileError, match="2020 has"):
        resume_home_chain(
            lookup, [str(archive[0]), str(invalid_dir)], [], str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_resume_rejects_month_in_both_per_file_and_monthly_inputs(
    spark, lookup, archive, tmp_path
):
    write_csv(tmp_path / "2019" / "monthly_pattern_01.csv", MONTHLY_HEADER)
    with pytest.raises(ConflictingFlowsError, match="2019-01"):
        resume_home_chain(
            lookup, [str(archive[0])], [str(tmp_path / "2019")], str(tmp_path / "out")
        )


def test_home_chain_writes_three_stages_and_is_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = collect_sorted_rows(
        run_home_chain(spark, odd_dir, output=str(tmp_path))
    )
    assert {path.name for path in tmp_path.iterdir()} == {
        "_stages",
        "od_home",
        "monthly_od_home",
        "intra_metro_flows",
    }
    assert (
        collect_sorted_rows(run_home_chain(spark, odd_dir, output=str(tmp_path)))
        == first_run_rows
        != []
    )
