"""Streaming jobs. Each takes an input stream and a dedicated directory, and returns the table it maintains there.

There are too many flows for a state store that can never evict them, so their state is held in tables partitioned by
month. Each micro-batch appends only its own deltas, and the batch ID makes those writes idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockflow.functions.geoid import pad_geoid
from blockflow.functions.months import Period
from blockflow.operators import flows
from blockflow.operators.flows import FILE_GROUP_KEY, FLOW_KEY, HOME, LINK_KEY
from blockflow.operators.place_counts import COUNTS_SCHEMA, count_places, locate_places
from blockflow.operators.records import RECENCY_COLUMNS, with_category_and_destination
from blockflow.operators.shapes import ShapeIndex
from blockflow.plans.dataset import HOME_MONTHS
from blockflow.plans.mobility.stages import monthly_flows_schema
from blockflow.scratch import staged
from blockflow.sizing import repartition_by_size
from blockflow.sources import filesystem
from blockflow.sources.landing import filter_feed_lines
from blockflow.sources.schemas import PATTERNS, Schema
from blockflow.sources.versioned import (
    MergePolicy,
    VersionedTable,
    collect_distinct_months,
)
from blockflow.streaming.feeds import (
    STATE_PARTITIONS,
    for_each_batch,
    for_each_aggregate_snapshot,
)

# For batches of up to this many rows, broadcast their destinations to avoid shuffling other destinations' stored counts.
_SMALL_BATCH_THRESHOLD = 100_000

_FLOW_KEY = ["month", HOME, "category", "poi_cbg"]
_FLOWS_SCHEMA = {
    "month": "date",
    HOME: "string",
    "category": "string",
    "poi_cbg": "string",
    "visitor_count": "bigint",
}
_METRO_TOTALS_SCHEMA = {
    "month": "date",
    "msa": "string",
    "category": "string",
    "n_flows": "bigint",
    "visitors": "bigint",
}
_LAST_COUNTS_SCHEMA = {
    "source_file": "string",
    "month": "date",
    "category": "string",
    "destination": "bigint",
    "key": "string",
    "origin": "bigint",
    "msa": "string",
    "row_seq": "bigint",
    "visitors": "bigint",
}
_RECORDS_SCHEMA = {
    "place_id": "bigint",
    "month": "date",
    "landed_at": "timestamp_ntz",
    "source_file": "string",
    "row_seq": "bigint",
    "category": "string",
    "destination": "bigint",
    HOME: "string",
}
_DELIVERIES_SCHEMA = {
    "landed_on": "date",
    "month": "date",
    "n_files": "bigint",
    "n_rows": "bigint",
    "n_incomplete": "bigint",
    "late": "boolean",
}


def keep_monthly_flows(
    lines: DataFrame, folder: str, period: Period = HOME_MONTHS
) -> VersionedTable:
    """Incrementally update the monthly home flows by summing visitor counts across micro-batches."""
    table = _open_state_table(
        lines, folder, "flows", monthly_flows_schema(), MergePolicy([*_FLOW_KEY, "id"])
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            flows.published(flows.domestic(flows.explode_map_entries(batch_df))),
            batch_id,
        )

    for_each_batch(filter_feed_lines(lines, PATTERNS, period), folder, append_batch)
    return table


def keep_metro_totals(
    lines: DataFrame, folder: str, lookup: DataFrame, period: Period = HOME_MONTHS
) -> VersionedTable:
    """Maintain flow and visitor totals per metro, month and category, using the last-count-wins rule.

    Each file's last counts are stored with their source line number, so rows may arrive out of order. Only
    intra-metro counts are stored, so ``lookup`` must not change between runs that use the same ``folder``.
    """
    merge_policy = MergePolicy(
        [*FILE_GROUP_KEY, "key", "origin", "msa"], latest_by=["row_seq"]
    )
    group_cols = ["month", "msa", "category"]
    last_counts_table = _open_state_table(
        lines, folder, "last_counts", _LAST_COUNTS_SCHEMA, merge_policy
    )
    totals_table = _open_state_table(
        lines, folder, "totals", _METRO_TOTALS_SCHEMA, MergePolicy(group_cols)
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = F.collect_set("month"), F.count("*"), F.sum(F.octet_length(HOME))
        months, n_rows, map_bytes = batch_df.agg(*agg_exprs).first()
        destinations_df = with_category_and_destination(batch_df).select(
            "month", "category", "destination"
        )
        stored_df = last_counts_table.read(
            months,
            F.broadcast(destinations_df) if n_rows <= _SMALL_BATCH_THRESHOLD else None,
            merged=False,
        )
        with staged(
            _compute_count_deltas(
                stored_df, flows.metro_entries(batch_df, lookup), map_bytes or 0
            )
        ) as deltas_df:
            # Write totals first: on replay, they are either already committed or recomputed from the previous counts.
            totals_table.append(
                deltas_df.selectExpr(
                    *group_cols, "bigint(opens_flow) AS n_flows", "gain AS visitors"
                ),
                batch_id,
            )
            last_counts_table.append(deltas_df, batch_id, merged=True)

    for_each_batch(filter_feed_lines(lines, PATTERNS, period), folder, merge_batch)
    return totals_table


def keep_restated_flows(
    lines: DataFrame, folder: str, period: Period = HOME_MONTHS
) -> VersionedTable:
    """Maintain home flows from the latest record per place and month, retracting the counts of superseded records."""
    merge_policy = MergePolicy(["place_id", "month"], latest_by=RECENCY_COLUMNS)
    records_table = _open_state_table(
        lines, folder, "records", _RECORDS_SCHEMA, merge_policy
    )
    flows_table = _open_state_table(
        lines, folder, "flows", _FLOWS_SCHEMA, MergePolicy(_FLOW_KEY)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = records_table.read(
            collect_distinct_months(batch_df),
            matching=batch_df.select(*merge_policy.key),
        )
        deltas_df = _compute_record_deltas(stored_df, merge_policy(batch_df))
        visits_df = flows.explode_record_origins(
            deltas_df.dropna(subset=["category", "destination"])
        )
        # Write flows first: on replay, they are either already committed or recomputed from the previous records.
        flows_table.append(
            flows.published(
                visits_df.withColumn("visitors", F.col("visitors") * F.col("sign"))
            ),
            batch_id,
        )
        records_table.append(batch_df, batch_id)

    for_each_batch(
        with_category_and_destination(
            filter_feed_lines(lines, PATTERNS, period)
        ).select(*_RECORDS_SCHEMA),
        folder,
        upsert_batch,
    )
    return flows_table


def keep_place_counts(
    lines: DataFrame,
    folder: str,
    index: ShapeIndex,
    state_partitions: int = STATE_PARTITIONS,
) -> VersionedTable:
    """Maintain a running count of place records per block group and category."""
    table = _open_state_table(lines, folder, "counts", COUNTS_SCHEMA)
    for_each_aggregate_snapshot(
        count_places(locate_places(lines, index)),
        folder,
        table.update,
        state_partitions,
    )
    return table


def keep_delivery_report(
    lines: DataFrame, folder: str, state_partitions: int = STATE_PARTITIONS
) -> VersionedTable:
    """Maintain counts of files, rows and incomplete rows per landing date and data month.

    A delivery is ``late`` if it lands two or more calendar months after its data month, which then needs a refresh.
    """
    table = _open_state_table(lines, folder, "report", _DELIVERIES_SCHEMA)
    file_stats_df = (
        filter_feed_lines(lines, PATTERNS)
        .groupBy(F.to_date("landed_at").alias("landed_on"), "month", "source_file")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(flows.is_incomplete()).alias("n_incomplete"),
        )
    )
    agg_exprs = [
        F.count("*").alias("n_files"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_incomplete").alias("n_incomplete"),
        (F.col("landed_on") >= F.add_months("month", 2)).alias("late"),
    ]

    def write_report(snapshot_df: DataFrame) -> None:
        table.update(snapshot_df.groupBy("landed_on", "month").agg(*agg_exprs))

    for_each_aggregate_snapshot(file_stats_df, folder, write_report, state_partitions)
    return table


def _compute_count_deltas(
    stored_df: DataFrame, entries_df: DataFrame, map_bytes: int
) -> DataFrame:
    """Return the last counts affected by ``entries_df``, merging it with all layers of ``stored_df`` in one shuffle.

    ``gain`` is the change from the stored count. ``opens_flow`` is true for exactly one row of each new flow.
    """
    is_stored = F.col("is_stored")
    default_key = pad_geoid(F.col("origin"))
    existing_df = stored_df.withColumns({"at": F.lit(0), "is_stored": F.lit(True)})
    combined_df = existing_df.unionByName(
        entries_df.withColumn("is_stored", F.lit(False)).select(*existing_df.columns)
    )
    # Nearly every key equals the padded origin GEOID, so null those out to reduce the shuffle size.
    combined_df = combined_df.withColumn("key", F.nullif("key", default_key))
    counts_df = (
        repartition_by_size(combined_df, *LINK_KEY, more_bytes=map_bytes)
        .groupBy(*FILE_GROUP_KEY, "key", "origin", "msa")
        .agg(
            flows.last_count().alias("visitors"),
            flows.last_count(among=is_stored).alias("before"),
            F.max("row_seq").alias("row_seq"),
            F.bool_or(is_stored).alias("known"),
            F.bool_or(~is_stored).alias("touched"),
        )
    )
    flow_window = Window.partitionBy(*reversed(FLOW_KEY)).orderBy(F.desc("known"))
    derived_cols = {
        "key": F.coalesce("key", default_key),
        "gain": F.zeroifnull("visitors") - F.zeroifnull("before"),
        "opens_flow": (F.row_number().over(flow_window) == 1) & ~F.col("known"),
    }
    return (
        counts_df.withColumns(derived_cols)
        .filter("touched")
        .select(*_LAST_COUNTS_SCHEMA, "gain", "opens_flow")
    )


def _compute_record_deltas(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return new or more recent incoming records with ``sign`` 1, and the stored records they replace with ``sign`` -1."""

    def prepare_join_side(df: DataFrame, name: str, sign: int) -> DataFrame:
        payload = F.struct("category", "destination", HOME, F.lit(sign).alias("sign"))
        return df.select(
            "place_id",
            "month",
            F.struct(*RECENCY_COLUMNS).alias(f"{name}_rank"),
            payload.alias(name),
        )

    joined_df = prepare_join_side(stored_df, "old", -1).join(
        prepare_join_side(incoming_df, "new", 1), ["place_id", "month"], "right"
    )
    is_latest = F.col("old").isNull() | (F.col("new_rank") > F.col("old_rank"))
    return joined_df.filter(is_latest).select("month", F.inline(F.array("old", "new")))


def _open_state_table(
    lines: DataFrame,
    folder: str,
    name: str,
    schema: Schema,
    merge_policy: MergePolicy | None = None,
) -> VersionedTable:
    """Open a state table, partitioned by month if it has a merge policy. Other tables are small and overwritten in full."""
    return VersionedTable(
        lines.sparkSession,
        filesystem.join(folder, name),
        schema,
        merge_policy is not None,
        merge_policy,
    )
