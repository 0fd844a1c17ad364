"""Test that the number of flow aggregation tasks scales with input size."""

import re

import pytest

from blockflow.catalog import queries
from blockflow.operators import flows
from blockflow.plans.dataset import Dataset
from blockflow.plans.quality.rules import last_wins_undercount
from tests.support import (
    SimulatedJobFailure,
    pattern,
    collect_sorted_rows,
    get_shuffle_row_counts,
    write_tables,
)

N_DESTINATIONS, N_HOMES = 200, 20
N_FLOWS = N_DESTINATIONS * N_HOMES
FLOW_QUERIES = [
    "approx_distance_quantiles",
    "balance_od_matrix",
    "block_group_embeddings",
    "block_group_pagerank",
    "contiguous_flow_regions",
    "destination_choice_model",
    "distance_decay",
    "flow_components",
    "flow_summary",
    "inflow_hot_spots",
    "inter_metro_flows",
    "intra_metro_flows",
    "lookup_metro",
    "metro_self_containment",
    "monthly_inflow_change",
    "monthly_od_home",
]


@pytest.fixture
def large_dir(tmp_path, monkeypatch):
    """Write tables that require many tasks. Each flow appears twice, first with 9 visitors and then with 4."""
    monkeypatch.setattr("blockflow.sizing.TEXT_BYTES_PER_TASK", 1000)
    home_geoids = [f"01073{i:07d}" for i in range(N_HOMES)]
    rows = [
        pattern(
            "Foot-0-2024-01-01.csv.gz",
            2 * n + occurrence,
            "722",
            f"01073{n:07d}",
            dict.fromkeys(home_geoids, visitors),
        )
        for n in range(N_DESTINATIONS)
        for occurrence, visitors in enumerate((9, 4))
    ]
    return write_tables(tmp_path, patterns=rows)


def count_first_aggregation_tasks(df):
    """Return the number of tasks in the first aggregation, or 0 if it runs in the scan stage."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*destination.*, (\d+)\)",
        plan.rpartition("HashAggregate")[2],
    )
    return int(partition_counts[0]) if partition_counts else 0


def test_last_wins_undercount_uses_bounded_partitions(spark, large_dir):
    result_df = last_wins_undercount(spark, large_dir)
    assert count_first_aggregation_tasks(result_df) > 16
    assert sum(get_shuffle_row_counts(result_df)) < 2.2 * N_FLOWS
    assert collect_sorted_rows(
        result_df, "n_changed", "last_visitors", "summed_visitors"
    ) == [(N_FLOWS, 4 * N_FLOWS, 13 * N_FLOWS)]


@pytest.mark.parametrize(
    "view",
    [
        Dataset.flow_parts,
        Dataset.flows,
        lambda dataset: flows.links(dataset.flow_parts()),
        lambda dataset: flows.merge_entries(
            flows.explode_map_entries(dataset.pattern_lines())
        ),
    ],
    ids=["parts", "monthly", "links", "per file"],
)
def test_flows_are_shuffled_once_into_bounded_partitions(spark, large_dir, view):
    result_df = view(Dataset(spark, large_dir))
    assert count_first_aggregation_tasks(result_df) > 16
    assert sum(get_shuffle_row_counts(result_df)) < 2.2 * N_FLOWS
    assert collect_sorted_rows(result_df, "visitors") == [(4,)] * N_FLOWS


@pytest.mark.parametrize("name", FLOW_QUERIES)
def test_query_merges_entries_in_bounded_partitions(
    spark, large_dir, monkeypatch, name
):
    merge_entries = flows.merge_entries

    def fail_after_merge(*args, **kwargs):
        raise SimulatedJobFailure(
            count_first_aggregation_tasks(merge_entries(*args, **kwargs))
        )

    monkeypatch.setattr(flows, "merge_entries", fail_after_merge)
    with pytest.raises(SimulatedJobFailure) as exc_info:
        queries()[name](spark, large_dir)
    assert exc_info.value.args[0] > 16
