"""Tests for greedy maximum-coverage site selection against a hand-computed case."""

import numpy as np
import pyarrow.parquet as pq
from blockflow.operators.coverage import greedy_cover
from tests.support import create_df, collect_sorted_rows


def test_selects_sites_by_uncovered_demand_and_breaks_ties_by_lowest_id(spark):
    demand = {"a": 5, "b": 5, "c": 4, "d": 3}
    clients_by_site = {1: "a", 2: "ab", 3: "ab", 4: "bc", 5: "cd", 6: "d"}
    rows = [
        ("metro", site, client, demand[client])
        for site, clients in clients_by_site.items()
        for client in clients
    ]
    coverage_df = create_df(
        spark,
        [*rows, ("other", 9, "a", 1)],
        msa="string",
        site="bigint",
        client="string",
        demand="bigint",
    )
    assert collect_sorted_rows(greedy_cover(coverage_df, ["msa"], 10)) == [
        ("metro", 1, 2, 10),
        ("metro", 2, 5, 7),
        ("other", 1, 9, 1),
    ]
    assert collect_sorted_rows(greedy_cover(coverage_df, ["msa"], 1)) == [
        ("metro", 1, 2, 10),
        ("other", 1, 9, 1),
    ]
