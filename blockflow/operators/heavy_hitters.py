"""Single-pass heavy hitters per group, using mergeable Misra-Gries summaries (Agarwal et al., 2012)."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockflow.scratch import materialize


def heavy_hitters(
    df: DataFrame,
    group_col: str,
    item_cols: Sequence[str],
    weight_col: str,
    min_share: float,
    error: float,
    buffer_rows: int = 500_000,
) -> DataFrame:
    """Return every item with at least ``min_share`` of its group's weight, and none below ``min_share - error``.

    Weights are underestimated by at most ``error`` times the group's exact ``total``. No task retains or emits more
    than ``1 / error`` counters per group, so the full item table is never built. Items must not be null.
    """
    capacity = math.ceil(1 / error)
    columns = [group_col, *item_cols, weight_col]

    def prune_counters(table: pa.Table) -> pa.Table:
        """Decrement each group's counters until they fit the capacity. A null-item row holds the removed weight."""
        summed = table.group_by([group_col, *item_cols], use_threads=False).aggregate(
            [(weight_col, "sum")]
        )
        summed = summed.rename_columns({f"{weight_col}_sum": weight_col}).select(
            columns
        )
        pruned = []
        for group_key in pc.unique(summed[group_col]).to_pylist():
            group_rows = summed.filter(pc.field(group_col) == group_key)
            counters = group_rows.drop_null()
            weights = counters[weight_col].to_numpy()
            cutoff = (
                int(weights[weights.argpartition(-capacity)[-capacity]])
                if len(weights) > capacity
                else 0
            )
            counters = counters.set_column(
                len(columns) - 1, weight_col, [weights - cutoff]
            ).filter(weights > cutoff)
            residual = (
                pc.sum(group_rows[weight_col]).as_py()
                - pc.sum(counters[weight_col], min_count=0).as_py()
            )
            pruned += [
                counters,
                pa.Table.from_pylist(
                    [{group_col: group_key, weight_col: residual}], counters.schema
                ),
            ]
        return pa.concat_tables(pruned)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for batch in batches:
            buffer.append(pa.Table.from_arrays(batch.columns, columns))
            if sum(len(table) for table in buffer) >= buffer_rows:
                buffer = [prune_counters(pa.concat_tables(buffer))]
        if any(len(table) for table in buffer):
            yield from prune_counters(pa.concat_tables(buffer)).to_batches()

    projected = df.select(*columns)
    summaries = materialize(
        projected.mapInArrow(summarize_partition, projected.schema.toNullable())
    )
    totals = summaries.groupBy(group_col).agg(F.sum(weight_col).alias("total"))
    merged = (
        summaries.dropna()
        .groupBy(group_col, *item_cols)
        .agg(F.sum(weight_col).alias(weight_col))
    )
    return merged.join(totals, group_col).filter(
        F.col(weight_col) >= F.col("total") * (min_share - error)
    )
