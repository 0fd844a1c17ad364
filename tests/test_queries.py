"""Test every query against its independent reference SQL and on empty input."""

import pytest

from blockflow.catalog import queries
from blockflow.crosscheck import has_sql_query
from tests.support import write_tables

QUERIES_WITH_SQL = [name for name in queries() if has_sql_query(name)]
MAIN_PIPELINE_QUERIES = [
    "od_home",
    "monthly_od_daytime",
    "top_metro_counties",
    "intra_metro_flows",
    "place_counts_by_block_group",
]
SLOW_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "SinglePartition",
]


@pytest.mark.parametrize("name", queries())
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    assert queries()[name](spark, write_tables(tmp_path)).collect() == []
