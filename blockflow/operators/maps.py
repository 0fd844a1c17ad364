"""Convert tokenized visitor maps (the ``pieces`` column) to rows or arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockflow.functions.expressions import array_or_empty
from blockflow.functions.origin_maps import (
    all_positions,
    entries_at,
    entry_at,
    entry_count,
    tokenize_map,
    deduplicated_positions,
)


def with_map_tokens(df: DataFrame, map_column: str) -> DataFrame:
    """Add the map's tokens as ``pieces``, which is null if the map is missing or malformed."""
    return df.withColumn("pieces", tokenize_map(F.col(map_column)))


def explode_entries(maps: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per map entry, including duplicate keys, with its raw ``key``, ``visitors`` and position ``at``.

    With ``keep_empty``, an empty map produces one row in which all three are null.
    """
    positions = all_positions("pieces")
    is_empty = entry_count("pieces") == 0
    return _explode_positions(
        maps,
        (
            F.when(is_empty, F.array(F.lit(None))).otherwise(positions)
            if keep_empty
            else positions
        ),
    )


def explode_distinct_entries(maps: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per distinct map ``key``, keeping its last count. ``nth`` is the zero-based row index per map.

    With ``keep_empty``, an empty map produces one row with a null key and count.
    """
    distinct_positions = F.col("winners")
    positions = (
        F.expr("IF(size(pieces) = 1, array(NULL), winners)")
        if keep_empty
        else array_or_empty(distinct_positions)
    )
    return _explode_positions(
        maps.withColumn("winners", deduplicated_positions("pieces")), positions
    ).drop("winners")


def with_entry_arrays(maps: DataFrame) -> DataFrame:
    """Add parallel ``origins`` and ``counts`` arrays for the distinct keys. Both are null unless the map is valid."""
    distinct_positions = F.when(
        F.col("pieces").isNotNull(), array_or_empty(deduplicated_positions("pieces"))
    )
    return (
        maps.withColumn("winners", distinct_positions)
        .withColumns(entries_at("pieces", "winners"))
        .drop("pieces", "winners")
    )


def _explode_positions(maps: DataFrame, positions: Column) -> DataFrame:
    exploded = maps.select("*", F.posexplode(positions).alias("nth", "at"))
    return exploded.withColumns(entry_at("pieces", "at")).drop("pieces")
