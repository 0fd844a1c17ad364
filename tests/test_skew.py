"""Test data skew handling when one hot key holds a third of all rows."""

from pyspark.sql import functions as F

from blockflow.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    with_group_aggregates,
)
from blockflow.operators.place_counts import count_places, locate_places
from blockflow.plans.dataset import Dataset
from blockflow.plans.travel.origins import top_origins_per_destination
from blockflow.session import temporary_settings
from blockflow.sources.landing import list_landed_files, read_lines_balanced
from blockflow.sources.partitioned import PartitionedTable
from blockflow.sources.replay import restore_files
from blockflow.sources.schemas import PLACES
from tests.support import get_file_mtimes, write_csv

SMALL_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


def create_skewed_df(spark):
    return spark.range(0, 60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id", "IF(id % 3 = 0, 0, id % 64) AS key"
    )


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_group_aggregate_join_splits_skewed_partition(spark, without_broadcasts):
    with temporary_settings(spark, SMALL_PARTITION_CONF):
        assert "skew=true" in get_executed_plan(
            with_group_aggregates(create_skewed_df(spark), ["key"], size=F.count("*"))
        )


def test_spatial_join_splits_skewed_partition_without_broadcast(
    spark, odd_dir, without_broadcasts
):
    points_df = create_skewed_df(spark).selectExpr(
        "'722' AS naics_code",
        "-86.999 + key % 8 / 128 + id / 1e24 AS longitude",
        "33.501 + key / 2200 AS latitude",
    )
    counts_df = count_places(
        locate_places(points_df, Dataset(spark, odd_dir).shape_index())
    )
    with temporary_settings(spark, SMALL_PARTITION_CONF):
        plan = get_executed_plan(counts_df)
    assert "skew=true" in plan and "Broadcast" not in plan


def test_large_source_file_is_written_by_multiple_tasks(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), {"id": "bigint", "source_file": "string"}, "source_file"
    )
    with temporary_settings(spark, SMALL_PARTITION_CONF):
        table.replace(create_skewed_df(spark).withColumnRenamed("key", "source_file"))
    assert len(get_file_mtimes(tmp_path / "source_file=0")) > 3


def test_repartitions_rows_only_when_file_sizes_are_skewed(
    spark, tmp_path, monkeypatch
):
    def is_shuffled():
        files = list_landed_files(spark, str(tmp_path), PLACES)
        return "Exchange" in get_executed_plan(
            read_lines_balanced(spark, files, PLACES, ["place_id"])
        )

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    for i in range(8):
        write_csv(tmp_path / f"{i}.csv", "place_id", [i])
    assert not is_shuffled()
    write_csv(tmp_path / "large.csv", "place_id", *zip(range(100)))
    assert is_shuffled()


def test_restore_merges_partitions_only_to_avoid_small_files(spark, tmp_path):
    column_exprs = [
        f"CAST(id AS {data_type}) AS {name}"
        for name, data_type in PLACES.columns.items()
    ]
    for n_rows, n_part_files in ((40, 1), (4000, 4)):
        archive_df = spark.range(0, n_rows, numPartitions=4).selectExpr(
            *column_exprs, "id AS row_seq", "'a.csv' AS source_file"
        )
        restore_files(archive_df, PLACES, output_dir := str(tmp_path / str(n_rows)))
        assert len(get_file_mtimes(output_dir)) == n_part_files
        assert (
            read_lines_balanced(
                spark,
                list_landed_files(spark, output_dir, PLACES),
                PLACES,
                ["place_id"],
            ).count()
            == n_rows
        )


def test_top_origins_applies_partial_limit_before_shuffle(spark, odd_dir):
    assert "row_number(), 10, Partial" in get_executed_plan(
        top_origins_per_destination(spark, odd_dir)
    )


def test_broadcasts_only_within_size_limit(spark):
    for size_bytes, is_broadcast in (
        (MAX_BROADCAST_BYTES, True),
        (MAX_BROADCAST_BYTES + 1, False),
    ):
        plan = get_executed_plan(
            spark.range(9).join(broadcast_if_small(spark.range(9), size_bytes), "id")
        )
        assert ("Broadcast" in plan) == is_broadcast
