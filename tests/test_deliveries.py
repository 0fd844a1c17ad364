"""Tests for ingesting and upserting deliveries across reruns and job failures. Corrupt files are synthetic."""

from datetime import date, datetime

from blockflow.plans.dataset import Dataset
from blockflow.plans.deliveries import upserts
from blockflow.plans.deliveries.ingest import SUBSCRIBED_MONTHS
from blockflow.plans.quality import audits
from blockflow.sources.journal import Journal
from blockflow.sources.loaded import LoadedTable
from blockflow.sources.schemas import PATTERNS, PLACES, TABLES
from tests.support import (
    get_file_mtimes,
    create_df,
    pattern,
    place,
    collect_sorted_rows,
    stopping_at,
    write_csv,
)

HEADER = "PLACE_ID,LOCATION_NAME,NAICS_CODE,LATITUDE,LONGITUDE"
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
LATER_DELIVERY_TIME = datetime(2024, 9, 1)


def test_each_file_is_loaded_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    table = LoadedTable(spark, str(tmp_path / "places.parquet"), PLACES)
    write_csv(
        landing_dir / "a-2024-01-01.csv.gz",
        HEADER,
        [1, "A", 722, 2, 1],
        [1, "A", 722, 2, 1],
    )
    (landing_dir / "old-2023-12-01.csv.gz").write_text("never opened")
    assert table.load_new_files(str(landing_dir), SUBSCRIBED_MONTHS) == [
        "a-2024-01-01.csv.gz"
    ]
    initial_mtimes = get_file_mtimes(table.path)

    (landing_dir / "a-2024-01-01.csv.gz").write_text("never opened again")
    write_csv(landing_dir / "b-2024-01-01.csv", HEADER, [2, "NA", "", "NaN", 3])
    with stopping_at(Journal, "append"):
        table.load_new_files(str(landing_dir), SUBSCRIBED_MONTHS)
    assert table.load_new_files(str(landing_dir), SUBSCRIBED_MONTHS) == [
        "b-2024-01-01.csv"
    ]
    assert table.load_new_files(str(landing_dir), SUBSCRIBED_MONTHS) == []

    assert initial_mtimes.items() <= get_file_mtimes(table.path).items()
    expected = [(1, "A", "722", 1.0, 2.0)] * 2 + [(2, None, None, 3.0, None)]
    assert collect_sorted_rows(table.read(), *PLACES.columns) == expected
    archive_df = Dataset(spark, str(tmp_path)).table("places")
    assert (
        collect_sorted_rows(
            archive_df.dropna(subset=["source_file", "row_seq", "landed_at"]),
            *PLACES.columns,
        )
        == expected
    )


def test_queries_prune_month_partitions(spark, tmp_path):
    for month in ("2024-01-01", "2024-06-01"):
        write_csv(
            tmp_path / f"landing/Foot-{month}.csv",
            ",".join(PATTERNS.columns),
            [1, 722, 1, 9, '{"2":4}', "{}"],
        )
    LoadedTable(spark, str(tmp_path / "patterns.parquet"), PATTERNS).load_new_files(
        str(tmp_path / "landing")
    )
    (june_file,) = get_file_mtimes(tmp_path / "patterns.parquet/month=2024-06-01")
    june_file.write_text("must stay unread")
    assert collect_sorted_rows(Dataset(spark, str(tmp_path)).flows()) == [
        (JANUARY, 2, "Dining", 1, 4)
    ]


def test_upserting_older_release_does_not_overwrite_newer_records(spark, tmp_path):
    newer_rows = [place(1, "NA", 1, 1, "New", "P-2024-02-01")]
    older_rows = [
        place(1, "722", 0, 0, "Old", "P-2024-01-01", landed=LATER_DELIVERY_TIME),
        place(2, "722", 0, 0, "Only", "P-undated"),
    ]
    table = upserts.current_places_table(spark, str(tmp_path))
    upserts.merge_places(table, create_df(spark, newer_rows, **TABLES["places"]))
    with stopping_at(Journal, "append"):
        upserts.merge_places(table, create_df(spark, older_rows, **TABLES["places"]))
    for batch in (older_rows, newer_rows, older_rows):
        upserts.merge_places(table, create_df(spark, batch, **TABLES["places"]))
    assert collect_sorted_rows(
        table.read(), "place_id", "location_name", "naics_code"
    ) == [(1, "New", None), (2, "Only", "722")]


def test_restatement_does_not_rewrite_other_month_partitions(spark, tmp_path):
    table = upserts.current_patterns_table(spark, str(tmp_path))
    initial_rows = [
        pattern(f"Foot-9-{month}", 1, "722", "1", {}, raw=10)
        for month in (JANUARY, FEBRUARY)
    ]
    upserts.merge_patterns(table, create_df(spark, initial_rows, **TABLES["patterns"]))
    january_files = table.read([JANUARY]).inputFiles()
    restated_rows = [
        pattern(
            f"Foot-0-{FEBRUARY}",
            1,
            None,
            None,
            None,
            raw=None,
            landed=LATER_DELIVERY_TIME,
        )
    ]
    upserts.merge_patterns(table, create_df(spark, restated_rows, **TABLES["patterns"]))
    assert collect_sorted_rows(table.read(), "month", "raw_visitor_counts") == [
        (JANUARY, 10),
        (FEBRUARY, None),
    ]
    assert table.read([JANUARY]).inputFiles() == january_files


def test_quarantine_tables_match_audit_counts(spark, odd_dir, tmp_path):
    for audit, feed, reasons in (
        (audits.pattern_row_audit, PATTERNS, audits.QUARANTINED_PATTERNS),
        (audits.place_row_audit, PLACES, audits.QUARANTINED_PLACES),
    ):
        quarantine_dir = str(tmp_path / feed.name)
        audit_counts = [
            row
            for row in collect_sorted_rows(
                audit(spark, odd_dir, quarantine_dir),
                "outcome",
                "source_file",
                "n_rows",
            )
            if row[0] in reasons
        ]
        quarantined_df = audits.quarantine_table(spark, quarantine_dir, feed).read()
        assert {row[0] for row in audit_counts} == set(reasons)
        assert (
            collect_sorted_rows(quarantined_df.groupBy("reason", "source_file").count())
            == audit_counts
        )
        source_df = (
            Dataset(spark, odd_dir)
            .table(feed.name)
            .select("source_file", "row_seq", *feed.columns)
        )
        assert (
            quarantined_df.select("source_file", "row_seq", "line.*")
            .exceptAll(source_df)
            .isEmpty()
        )
