"""Test streaming jobs with out-of-order records and failures between writes."""

from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from blockflow.operators.shapes import ShapeIndex, decode_boundaries
from blockflow.sources.journal import Journal
from blockflow.sources.schemas import PATTERNS, PLACES, TABLES
from blockflow.sources.versioned import VersionedTable
from blockflow.streaming import jobs
from blockflow.streaming.feeds import read_archive_stream, read_vendor_stream
from tests.support import (
    SimulatedJobFailure,
    get_file_mtimes,
    create_df,
    to_geojson,
    pattern,
    ring,
    collect_sorted_rows,
    stopping_at,
    write_csv,
)

A, B = "010730001001", "010730002002"
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
FILE = "Foot-0-2024-01-01.csv.gz"
RESTATED = "Foot-50-2024-01-01.csv.gz"
LATER_DELIVERY_TIME = datetime(2024, 4, 1)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends rows to the landing directory, runs a job on pending input and returns its table."""

    def run(job, *rows):
        landing_dir = str(tmp_path / "landing")
        if rows:
            create_df(spark, rows, **TABLES["patterns"]).coalesce(1).write.parquet(
                landing_dir, "append"
            )
        return job(
            read_archive_stream(spark, landing_dir, PATTERNS), str(tmp_path / "job")
        )

    return run


def test_replayed_batch_is_not_double_counted(deliver, monkeypatch):
    table = deliver(
        jobs.keep_monthly_flows,
        pattern(FILE, 1, "722", A, {B: 4}),
        pattern("Foot-2024-02-01", 1, "722", A, {B: 5}),
    )
    february_files = table.read([FEBRUARY]).inputFiles()
    original_append = Journal.append

    def fail_after_append(*args):
        original_append(*args)
        raise SimulatedJobFailure

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Journal, "append", fail_after_append)
        deliver(
            jobs.keep_monthly_flows,
            pattern(RESTATED, 1, "722", A, {B: 10}, landed=LATER_DELIVERY_TIME),
        )
    table = deliver(jobs.keep_monthly_flows)
    assert collect_sorted_rows(table.read(), "month", "visitor_count") == [
        (JANUARY, 14),
        (FEBRUARY, 5),
    ]
    assert table.read([FEBRUARY]).inputFiles() == february_files


@pytest.mark.parametrize(
    "job", [jobs.keep_monthly_flows, jobs.keep_metro_totals, jobs.keep_restated_flows]
)
def test_small_update_to_large_partition_writes_only_delta(
    spark, deliver, tmp_path, job
):
    if job is jobs.keep_metro_totals:
        job = partial(
            job,
            lookup=create_df(
                spark, [("01073", "13820")], countyfips="string", msa="string"
            ),
        )
    visitors_by_home = {f"01073{i:07d}": 4 for i in range(50)}
    deliver(
        job,
        *[
            pattern(FILE, n, "722", f"01073{n:07d}", visitors_by_home, place_id=n)
            for n in range(40)
        ],
    )
    mtimes_before = get_file_mtimes(tmp_path / "job")
    table = deliver(
        job,
        pattern(RESTATED, 1, "722", A, {B: 7}, place_id=99, landed=LATER_DELIVERY_TIME),
    )
    mtimes_after = get_file_mtimes(tmp_path / "job")
    assert mtimes_before.items() <= mtimes_after.items()
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in mtimes_after.keys() - mtimes_before.keys()
        )
        <= 2
    )
    result_df = (
        VersionedTable.open(spark, table.path)
        .read()
        .withColumnRenamed("visitor_count", "visitors")
    )
    assert sum(row.visitors for row in result_df.collect()) == 40 * 50 * 4 + 7


def test_later_record_can_decrease_metro_total(spark, deliver):
    job = partial(
        jobs.keep_metro_totals,
        lookup=create_df(
            spark, [("01073", "13820")], countyfips="string", msa="string"
        ),
    )
    table = deliver(
        job, pattern(FILE, 5, "722", A, {B: 50}), pattern(RESTATED, 1, "722", A, {B: 7})
    )
    assert collect_sorted_rows(table.read(), "n_flows", "visitors") == [(1, 57)]
    with stopping_at(Journal, "append", StreamingQueryException, after=1):
        deliver(job, pattern(FILE, 9, "722", A, {B: 4}))
    table = deliver(job, pattern(FILE, 7, "722", A, {B: 99, A: 6}))
    assert collect_sorted_rows(table.read()) == [(JANUARY, "13820", "Dining", 2, 17)]


def test_metro_totals_batch_is_shuffled_once(spark, deliver, without_broadcasts):
    def get_shuffle_rows_by_stage():
        sc = spark.sparkContext
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        no_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
        recent_stages = (
            sc._jsc.sc()
            .statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .take(100)
        )
        return {
            stage.stageId(): stage.shuffleWriteRecords()
            for stage in map(recent_stages.apply, range(recent_stages.size()))
        }

    def build_pattern_rows(start_row_seq, visitors, geoid_width):
        visitors_by_home = {
            f"{10730000000 + i:0{geoid_width}d}": visitors for i in range(50)
        }
        return [
            pattern(FILE, start_row_seq + n, "722", f"01073{n:07d}", visitors_by_home)
            for n in range(40)
        ]

    job = partial(
        jobs.keep_metro_totals,
        lookup=create_df(
            spark, [("01073", "13820")], countyfips="string", msa="string"
        ),
    )
    deliver(job, *build_pattern_rows(0, 9, 12))
    last_stage_id = max(get_shuffle_rows_by_stage())
    table = deliver(
        job, *build_pattern_rows(100, 4, 12), *build_pattern_rows(200, 1, 11)
    )
    assert (
        0
        < sum(
            n_rows
            for stage_id, n_rows in get_shuffle_rows_by_stage().items()
            if stage_id > last_stage_id
        )
        < 1.1 * 3 * 2000
    )
    assert collect_sorted_rows(table.read(), "n_flows", "visitors") == [
        (2000, 2000 * (4 + 1))
    ]


@pytest.mark.parametrize("writes_before_the_stop", [0, 1])
def test_restated_record_retracts_previous_version(deliver, writes_before_the_stop):
    job = jobs.keep_restated_flows
    deliver(
        job,
        pattern(FILE, 1, "722", A, {A: 4, B: 5}, place_id=1),
        pattern(FILE, 2, "722", A, {B: 20}, place_id=2),
    )
    with stopping_at(
        Journal, "append", StreamingQueryException, after=writes_before_the_stop
    ):
        deliver(
            job,
            pattern(
                RESTATED, 1, "722", A, {B: 6}, place_id=1, landed=LATER_DELIVERY_TIME
            ),
        )
    table = deliver(job, pattern(FILE, 3, "722", A, {A: 99}, place_id=1))
    assert collect_sorted_rows(table.read()) == [(JANUARY, B, "Dining", A, 26)]
    invalid_rows = [
        pattern(
            RESTATED,
            5 + place_id,
            None,
            A,
            {B: 6},
            place_id=place_id,
            landed=LATER_DELIVERY_TIME,
        )
        for place_id in (1, 2)
    ]
    assert collect_sorted_rows(deliver(job, *invalid_rows).read()) == []


def test_file_split_across_batches_is_reported_once(deliver):
    job = jobs.keep_delivery_report
    deliver(job, pattern(RESTATED, 2, "722", A, {}, landed=LATER_DELIVERY_TIME))
    with stopping_at(Journal, "append", StreamingQueryException):
        deliver(
            job,
            pattern(RESTATED, 1, "NA", A, {}, landed=LATER_DELIVERY_TIME),
            pattern(FILE, 1, "722", A, {}),
        )
    assert collect_sorted_rows(deliver(job).read()) == [
        (date(2024, 2, 7), JANUARY, 1, 1, 0, False),
        (LATER_DELIVERY_TIME.date(), JANUARY, 1, 2, 1, True),
    ]


def test_place_counts_include_redelivered_places_but_not_replayed_batches(
    spark, tmp_path
):
    landing_dir = tmp_path / "in"
    job_dir = str(tmp_path / "job")
    boundaries_df = create_df(
        spark, [(A, to_geojson([ring(0, 0, 2, 2)]))], geoid="string", geometry="string"
    )
    index = ShapeIndex.build(decode_boundaries(boundaries_df))

    def ingest_place_files(*files):
        for file in files:
            write_csv(
                landing_dir / file, ",".join(PLACES.columns), [1, "Grill", 722511, 1, 1]
            )
        return jobs.keep_place_counts(
            read_vendor_stream(spark, str(landing_dir), PLACES, job_dir), job_dir, index
        )

    ingest_place_files("Places-2024-01-01.csv")
    with stopping_at(VersionedTable, "update", StreamingQueryException):
        ingest_place_files("Places-undated.csv")
    assert collect_sorted_rows(ingest_place_files().read()) == [(A, 2, 0, 0, 0, 0)]


def test_vendor_stream_handles_header_variations(spark, tmp_path):
    landing_dir = tmp_path / "in"
    job_dir = str(tmp_path / "job")

    def run_and_collect():
        table = jobs.keep_restated_flows(
            read_vendor_stream(spark, str(landing_dir), PATTERNS, job_dir), job_dir
        )
        return collect_sorted_rows(table.read(), "month", "visitor_count")

    write_csv(landing_dir / "Other-2024-01-01.csv", "unrelated", [1])
    assert run_and_collect() == []
    rows = [[1, 722511, A, "NA", f'{{"{B}":{count}}}', ""] for count in (9, 5, 7)]
    write_csv(landing_dir / FILE, ",".join(PATTERNS.columns).upper(), *rows[:2])
    assert run_and_collect() == [(JANUARY, 5)]
    write_csv(
        landing_dir / RESTATED,
        ",".join(["opening hours", *reversed(PATTERNS.columns)]),
        ["", *reversed(rows[2])],
    )
    assert run_and_collect() == [(JANUARY, 7)]
