"""Test readers and persisted tables. The unusual file names and corrupt files are synthetic."""

import random
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from blockflow.functions.months import Period
from blockflow.scratch import (
    materialize,
    materialize_with_metrics,
    get_scratch_root,
    staging_folder,
)
from blockflow.session import temporary_settings
from blockflow.sources.csv_files import UnreadableFileError
from blockflow.sources.journal import Journal
from blockflow.sources.landing import list_landed_files, read_lines
from blockflow.sources.partitioned import PartitionedTable
from blockflow.sources.replay import in_arrival_order, out_of_order, restore_files
from blockflow.sources.schemas import PATTERNS, PLACES
from blockflow.sources.tables import read_table
from blockflow.sources.versioned import MergePolicy, VersionedTable
from tests.support import (
    get_file_mtimes,
    create_df,
    place,
    collect_sorted_rows,
    write_csv,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
MONTHLY_SCHEMA = {"month": "date", "n": "bigint"}


def test_resolves_columns_by_header_name(spark, tmp_path):
    write_csv(
        tmp_path / "a 1+%[x].csv",
        "\ufeffNAICS_CODE,Longitude,latitude",
        ["0722", "1.5", "NA"],
    )
    write_csv(
        tmp_path / "b.csv.gz",
        ",latitude,note,note,longitude,naics_code",
        [0, "2.5", "x,\ny", "", "junk", "n/a"],
    )
    (tmp_path / "empty.csv").touch()
    df = read_lines(
        spark,
        list_landed_files(spark, str(tmp_path), PLACES),
        PLACES,
        ["naics_code", "longitude", "latitude"],
    )
    assert collect_sorted_rows(
        df, "source_file", "naics_code", "longitude", "latitude"
    ) == [
        ("a 1+%[x].csv", "0722", 1.5, None),
        ("b.csv.gz", None, None, 2.5),
    ]


def test_rows_are_numbered_in_file_order(spark, tmp_path):
    for name in ("a.csv", "b.csv.gz"):
        write_csv(tmp_path / name, "place_id", *[[f"{i}.0"] for i in range(5000)])
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = read_lines(
            spark, list_landed_files(spark, str(tmp_path), PLACES), PLACES, ["place_id"]
        )
        assert [
            row[2]
            for row in collect_sorted_rows(df, "source_file", "row_seq", "place_id")
        ] == list(range(5000)) * 2


def test_filters_files_by_name_without_opening_them(spark, tmp_path):
    for name in (
        "Foot-2024-01-01.gz",
        "Foot-2024-02-01.gz",
        "foot-2024-01-01.gz",
        "Foot-undated.gz",
        "_Foot-2024-01-01",
    ):
        (tmp_path / name).write_text("not gzip")
    assert [
        file.name
        for file in list_landed_files(
            spark, str(tmp_path), PATTERNS, Period(last=JANUARY)
        )
    ] == ["Foot-2024-01-01.gz"]
    assert len(list_landed_files(spark, str(tmp_path), PATTERNS)) == 3


def test_unreadable_file_error_includes_file_name(spark, tmp_path):
    write_csv(tmp_path / "lacking" / "a.csv", "place_id", [1])
    with pytest.raises(UnreadableFileError, match="a.csv has no column latitude"):
        read_lines(
            spark, list_landed_files(spark, str(tmp_path / "lacking"), PLACES), PLACES
        )
    (tmp_path / "broken.csv.gz").write_text("not gzip")
    with pytest.raises(UnreadableFileError, match="broken.csv.gz"):
        read_lines(spark, list_landed_files(spark, str(tmp_path), PLACES), PLACES)
    with pytest.raises(FileNotFoundError):
        list_landed_files(spark, str(tmp_path / "absent"), PLACES)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(2)
    files = ["a-2024-01-01.csv.gz", "b: 100%=[x].csv"]
    rows = [
        place(i, " 7", rng.uniform(-400, 400), 1e-7 * i, name, rng.choice(files))
        for i in range(4000)
        for name in [
            "".join(
                rng.choices(
                    "\"\\,\n\r\t #'aé😀\0\x1a\x85\u2028\ufeff", k=rng.randint(1, 6)
                )
            )
        ]
    ]
    archive_df = create_df(spark, rows, **PLACES.archive_columns)
    restore_files(archive_df, PLACES, str(tmp_path))
    columns = ["source_file", "row_seq", *PLACES.columns]
    assert collect_sorted_rows(
        read_lines(spark, list_landed_files(spark, str(tmp_path), PLACES), PLACES),
        *columns,
    ) == collect_sorted_rows(archive_df, *columns)
    assert {path.suffix for path in tmp_path.glob("source_file=a*/part-*")} == {".gz"}
    assert {path.suffix for path in tmp_path.glob("source_file=b*/part-*")} == {".csv"}


def test_reads_lookup_table_from_csv(spark, tmp_path):
    write_csv(
        tmp_path / "msa_pop.csv",
        "MSA,Geo_NAME,pop",
        ["01230", "Ré, XY", "5.0"],
        ["01230", "", ""],
    )
    assert collect_sorted_rows(read_table(spark, str(tmp_path), "msa_pop")) == [
        ("01230", None),
        ("01230", 5),
    ]


def test_replay_batches_contain_each_row_exactly_once(spark, odd_dir):
    archive_df = read_table(spark, odd_dir, "patterns").select(
        "landed_at", "source_file", "row_seq"
    )
    ordered_batches, unordered_batches = (
        [
            collect_sorted_rows(batch_df, *archive_df.columns)
            for batch_df in split(archive_df)
        ]
        for split in (in_arrival_order, out_of_order)
    )
    assert len(ordered_batches) > 1 and sum(ordered_batches, []) == collect_sorted_rows(
        archive_df
    )
    assert len(unordered_batches) > 1 and sorted(
        sum(unordered_batches, [])
    ) == collect_sorted_rows(archive_df)


def test_file_landed_over_multiple_days_stays_in_one_batch(spark):
    arrivals = [
        ("slow", 1),
        ("slow", 5),
        *[(f"quick {day}", day) for day in range(2, 12)],
    ]
    rows = [
        place(day, "722", 0, 0, file=file, landed=datetime(2024, 1, day))
        for file, day in arrivals
    ]
    batches = in_arrival_order(create_df(spark, rows, **PLACES.archive_columns), 6)
    assert len(batches) > 2 and batches[0].filter("source_file = 'slow'").count() == 2


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_rerun_overwrites_only_target_partitions(spark, tmp_path, file_format):
    table = PartitionedTable(
        spark, str(tmp_path), {"name": "string", "n": "bigint"}, "name", file_format
    )
    table.replace(
        create_df(
            spark, [("kept", 1), ("changed", 2), ("../emptied: 5%", 3)], **table.schema
        )
    )
    mtimes_before = get_file_mtimes(tmp_path / "name=kept")
    table.replace(
        create_df(spark, [("changed", 4)], **table.schema),
        ["changed", "../emptied: 5%"],
    )
    assert collect_sorted_rows(table.read()) == [("changed", 4), ("kept", 1)]
    assert sorted(table.keys()) == ["../emptied: 5%", "changed", "kept"]
    assert get_file_mtimes(tmp_path / "name=kept") == mtimes_before
    assert all(
        "name=kept" in path for path in table.read(["kept", "absent"]).inputFiles()
    )


def test_update_is_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), MONTHLY_SCHEMA, by_month=True)
    table.update(
        create_df(spark, [(JANUARY, 1), (FEBRUARY, 2)], **MONTHLY_SCHEMA),
        [JANUARY, FEBRUARY],
        version=0,
    )
    with pytest.raises(Exception, match="stopped"):
        table.update(
            table.read([FEBRUARY]).withColumn(
                "n", F.raise_error("stopped").cast("long")
            ),
            [FEBRUARY],
            version=1,
        )
    assert collect_sorted_rows(table.read()) == [(JANUARY, 1), (FEBRUARY, 2)]
    for _ in range(2):
        table.update(
            table.read([FEBRUARY]).withColumn("n", F.col("n") + 10),
            [FEBRUARY],
            version=1,
        )
    assert collect_sorted_rows(table.read()) == [(JANUARY, 1), (FEBRUARY, 12)]
    with pytest.raises(ValueError, match="lost its progress"):
        table.update(table.read(), [JANUARY], version=0)
    table.update(table.read([]), [JANUARY])
    assert VersionedTable.open(spark, table.path) == table
    assert collect_sorted_rows(table.read()) == [(FEBRUARY, 12)]
    superseded_dirs = [
        folder.rpartition("/")[2] for folder in table.superseded_folders()
    ]
    assert superseded_dirs and not any(
        name in path for name in superseded_dirs for path in table.read().inputFiles()
    )


def test_compacts_small_deltas_without_rewriting_large_base(spark, tmp_path):
    schema = {"month": "date", "key": "bigint", "n": "bigint"}
    table = VersionedTable(
        spark,
        str(tmp_path),
        schema,
        True,
        MergePolicy(["month", "key"]),
        keep_versions=1,
    )
    table.append(
        create_df(spark, [(JANUARY, key, 1) for key in range(20_000)], **schema)
    )
    base_mtimes = get_file_mtimes(tmp_path)
    for key in range(9):
        table.append(
            create_df(spark, [(JANUARY, key, -1), (JANUARY, 100, 10)], **schema)
        )
    assert base_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert (
        len(list((tmp_path / "data").iterdir())) <= 4
        and table.superseded_folders() == []
    )
    assert collect_sorted_rows(
        table.read().filter("key < 10 OR n > 1"), "key", "n"
    ) == [(9, 1), (100, 91)]


def test_version_cleanup_preserves_files_from_earlier_runs(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), MONTHLY_SCHEMA).update(
        create_df(spark, [(JANUARY, 0)], **MONTHLY_SCHEMA)
    )
    mtimes_before = get_file_mtimes(tmp_path)
    table = VersionedTable(spark, str(tmp_path), MONTHLY_SCHEMA, keep_versions=2)
    for _ in range(4):
        previous_df = table.read()
        table.update(previous_df.withColumn("n", F.col("n") + 1))
    assert (collect_sorted_rows(previous_df), collect_sorted_rows(table.read())) == (
        [(JANUARY, 3)],
        [(JANUARY, 4)],
    )
    assert (
        mtimes_before.items() <= get_file_mtimes(tmp_path).items()
        and len(table.superseded_folders()) == 2
    )


def test_journal_rejects_duplicate_entry_number(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.append(["é\n"])
    with pytest.raises(FileExistsError):
        journal.append(["other"], number=0)
    assert journal.entries() == [["é\n"]]


def test_materializes_intermediate_results_in_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )
    assert materialize_with_metrics(spark.range(4), total=F.sum("id"))[1] == {
        "rows": 4,
        "total": 6,
    }


def test_staging_cleanup_removes_only_staging_dir(spark):
    materialized_df = materialize(spark.range(3))
    with staging_folder(spark) as staging_dir:
        spark.range(3).write.parquet(staging_dir, "append")
    assert not Path(staging_dir).exists() and materialized_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)
