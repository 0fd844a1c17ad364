"""Shared helpers for building small test inputs and comparing results."""

import csv
import gzip
import json
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from blockflow.crosscheck import build_sql_query
from blockflow.sources.schemas import TABLES, to_ddl

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
LANDED_AT = datetime(2024, 2, 7)


def arrow_table(schema, rows):
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.table(
        {
            name: pa.array(values, ARROW_TYPES[dtype])
            for (name, dtype), values in zip(schema.items(), columns)
        }
    )


def create_df(spark, rows, **schema):
    return spark.createDataFrame(arrow_table(schema, rows), to_ddl(schema))


def write_tables(data_dir, **rows_by_table):
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            arrow_table(schema, rows_by_table.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def write_csv(path, header, *rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    with (gzip.open if path.suffix == ".gz" else open)(
        path, "wt", newline="", encoding="utf-8"
    ) as stream:
        csv.writer(stream, lineterminator="\n").writerows([header.split(","), *rows])


def pattern(
    file,
    row_seq,
    naics,
    poi_cbg,
    home,
    daytime=None,
    place_id=1,
    raw=100,
    landed=LANDED_AT,
):
    home, daytime = (
        json.dumps(value) if isinstance(value, dict) else value
        for value in (home, daytime)
    )
    return place_id, naics, poi_cbg, raw, home, daytime, file, row_seq, landed


def place(
    row_seq,
    naics,
    longitude,
    latitude,
    name="Shop",
    file="Places-0-2024-01-01.csv.gz",
    landed=LANDED_AT,
):
    return row_seq, name, naics, longitude, latitude, file, row_seq, landed


def ring(west, south, east, north):
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def to_geojson(*polygons):
    if len(polygons) == 1:
        return json.dumps({"type": "Polygon", "coordinates": polygons[0]})
    return json.dumps({"coordinates": polygons, "type": "MultiPolygon"})


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples (nulls first), optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        (tuple(row) for row in rows),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_shuffle_row_counts(df):
    """Execute ``df`` and return the number of rows written by each shuffle."""
    return _get_operator_metrics(df, "Exchange", "shuffleRecordsWritten")


def get_broadcast_row_counts(df):
    """Execute ``df`` and return the number of rows in each broadcast."""
    return _get_operator_metrics(df, "BroadcastExchange", "numOutputRows")


def _get_operator_metrics(df, operator_name, metric_name):
    def iter_metrics(node):
        if node.nodeName() == operator_name:
            yield node.metrics().apply(metric_name).value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_metrics(node.plan())
        for index in range(node.children().size()):
            yield from iter_metrics(node.children().apply(index))

    df.collect()
    return list(iter_metrics(df._jdf.queryExecution().executedPlan().executedPlan()))


def get_file_mtimes(directory):
    """Map each data file under ``directory`` to its modification time, to detect which files a job writes."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_at(owner, name, seen_as=SimulatedJobFailure, after=0):
    """Patch ``owner.name`` to fail after ``after`` calls, and assert that the block raises ``seen_as``."""
    original = getattr(owner, name)
    call_counter = count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) >= after:
            raise SimulatedJobFailure
        return original(*args, **kwargs)

    with patch.object(owner, name, inject_failure), pytest.raises(seen_as):
        yield


def run_duckdb_query(data_dir, name):
    """Run the named query in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(build_sql_query(name)).to_arrow_table()


def assert_tables_equal(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert len(actual) == len(expected)
    exact_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in exact_columns
        if not pa.types.is_nested(actual[name].type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in exact_columns:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            assert [pair for pair in pairs if pair[0] != pair[1]][:5] == [], name
        else:
            assert actual[name].null_count == expected[name].null_count, name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )


def haversine_km(a, b):
    """Return pairwise great-circle distances in km between the (longitude, latitude) rows of ``a`` and ``b``."""
    (lon_a, lat_a), (lon_b, lat_b) = np.radians(a).T[:, :, None], np.radians(b).T
    sin_half_dlat = np.sin((lat_a - lat_b) / 2)
    sin_half_dlon = np.sin((lon_a - lon_b) / 2)
    haversine = sin_half_dlat**2 + np.cos(lat_a) * np.cos(lat_b) * sin_half_dlon**2
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours = {node: [] for node in nodes}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    labels = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = start
                stack += neighbours[node]
    return labels
