"""Contacts between groups of people who visit the same place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockflow.operators.joins import spread_by

GROUPS_PER_BLOCK = 128


def compute_homogeneous_contacts(
    visits: DataFrame,
    gathering_cols: Sequence[str],
    by: Sequence[str],
    groups_per_block: int = GROUPS_PER_BLOCK,
) -> DataFrame:
    """Compute ``contacts`` and ``n_gatherings`` per ``by`` key and co-occurring pair ``group <= other_group``.

    ``visits`` holds ``visitors`` per ``group``, and ``gathering_cols`` identify a gathering. Groups with A and B of a
    gathering's N visitors have A * B / N contacts there. Groups come from a fixed set, such as counties.

    Each gathering is collected into one vector whose pairwise products are aggregated map-side, so only vectors and
    partial sums are shuffled. A long vector's outer product is split into row blocks distributed across tasks.
    """
    keys = [*gathering_cols, *by]
    group_totals = visits.groupBy(*keys, "group").agg(
        F.sum("visitors").cast("double").alias("visitors")
    )
    vectors = group_totals.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("group", "visitors"))).alias("vector"),
        F.sum("visitors").alias("total"),
    )
    vector = F.col("vector")
    last_index = F.size("vector") - 1
    blocks = vectors.withColumn(
        "top", F.explode(F.sequence(F.lit(0), last_index, F.lit(groups_per_block)))
    )
    left = vector[F.col("row")]
    right = vector[F.col("column")]
    contacts = F.sum(left["visitors"] * right["visitors"] / F.col("total"))
    return (
        spread_by(blocks, *gathering_cols, "top")
        .withColumn(
            "row",
            F.explode(
                F.sequence(
                    "top", F.least(F.col("top") + groups_per_block - 1, last_index)
                )
            ),
        )
        .withColumn("column", F.explode(F.sequence("row", last_index)))
        .groupBy(*by, left["group"].alias("group"), right["group"].alias("other_group"))
        .agg(F.count("*").alias("n_gatherings"), contacts.alias("contacts"))
    )
