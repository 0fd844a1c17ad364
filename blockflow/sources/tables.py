"""Read input tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockflow.sources import filesystem
from blockflow.sources.csv_files import list_csv_files, read_csv_files
from blockflow.sources.schemas import TABLES, to_ddl

# Below this size per core, a Parquet file has too few row groups to use all cores.
_BYTES_PER_CORE = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema, falling back to ``<name>.csv`` if only that exists."""
    schema = TABLES[name]
    parquet_path, csv_path = (
        filesystem.join(data_dir, f"{name}.{extension}")
        for extension in ("parquet", "csv")
    )
    if not filesystem.exists(spark, parquet_path) and filesystem.exists(
        spark, csv_path
    ):
        return read_csv_files(spark, list_csv_files(spark, csv_path), schema).select(
            *schema
        )
    return spark.read.schema(to_ddl(schema)).parquet(parquet_path).select(*schema)


def read_table_balanced(
    spark: SparkSession, data_dir: str, name: str, *row_key: str
) -> DataFrame:
    """Read a table that is expensive to decode, repartitioning a single small file across all cores by ``row_key``."""
    df = read_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    entry = filesystem.get_file_entry(
        spark, filesystem.join(data_dir, f"{name}.parquet")
    )
    is_small_file = (
        entry and not entry.is_folder and entry.size < cores * _BYTES_PER_CORE
    )
    return df.repartition(cores, *row_key) if is_small_file else df
