"""Exact radius and nearest-neighbour searches from block-group centres to places.

A centre has a numeric ``geoid``, a ``longitude``, a ``latitude`` and the corresponding ``position``. A place has a
``place_id``, a ``category``, a ``longitude`` and a ``latitude``.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockflow.functions.expressions import sum_columns, sum_where
from blockflow.functions.sphere import (
    chord_to_arc_km,
    chord,
    arc_to_chord_km,
    longest_chord,
    point_box,
    shortest_chord,
)
from blockflow.operators import tiles
from blockflow.operators.joins import broadcast_if_small, join_aggregates, spread_by
from blockflow.scratch import materialize, materialize_with_metrics

_SITES_PER_BATCH = 256
# Tile levels, from country-sized down to building-sized.
_DESCENT_LEVELS = (3, 4, 5, 6, 7, 8, 10)
_SEARCH_COLUMNS = ["search", "geoid", "category", "centre"]
_TILE_BYTES = 160
_CENTRE_CUBES_BYTES = 8 * 80


def count_within_radii(
    centres: DataFrame, places: DataFrame, radii_km: Mapping[str, float]
) -> DataFrame:
    """Count the places within each named radius, for each ``geoid`` and ``category`` with any place nearby.

    Places are batched by small tile. A batch that crosses no radius boundary is counted as a whole, using the distance
    to its sample point.
    """
    level = tiles.level_for_diameter(min(radii_km.values()) / 4)
    sites = materialize(tiles.aggregate_to_sites(places, "category")).withColumn(
        "tile", tiles.tile_id_at(level)
    )
    n_batches = F.ceil(F.count("*") / _SITES_PER_BATCH).alias("n_packs")
    dense_tiles = (
        sites.groupBy("category", "tile").agg(n_batches).filter(F.col("n_packs") > 1)
    )
    batch_keys = ["category", "tile", "pack"]
    salted_sites = join_aggregates(
        sites, dense_tiles, batch_keys[:2], "left"
    ).withColumn("pack", F.expr("pmod(xxhash64(site), n_packs)"))
    members = F.expr("collect_list(struct(position AS spot, n_places)) AS members")
    batches = (
        spread_by(salted_sites, *batch_keys)
        .groupBy(*batch_keys)
        .agg(*tiles.tile_summary_aggregates(), members)
    )

    search_radius_km = max(radii_km.values()) + tiles.tile_diameter_km(level)
    centre_cubes = tiles.explode_nearby_cubes(centres, "position", search_radius_km)
    chord_limits = {name: arc_to_chord_km(radius) for name, radius in radii_km.items()}
    centre_box = point_box("position")
    min_chord = F.col("at_least")
    max_chord = F.col("at_most")
    crosses_boundary = (
        sum_columns(
            ((min_chord <= limit) & (max_chord > limit)).cast("int")
            for limit in chord_limits.values()
        )
        > 0
    )
    batch_summary = F.array(F.struct(F.col("sample").alias("spot"), "n_places"))
    return (
        tiles.with_containing_cube(batches, "sample", search_radius_km)
        .join(
            broadcast_if_small(centre_cubes, centres.count() * _CENTRE_CUBES_BYTES),
            "cube",
        )
        .withColumns(
            {
                "at_least": shortest_chord(centre_box, "box"),
                "at_most": longest_chord(centre_box, "box"),
            }
        )
        .filter(min_chord <= max(chord_limits.values()))
        .select(
            "geoid",
            "category",
            "position",
            F.inline(
                F.when(crosses_boundary, F.col("members")).otherwise(batch_summary)
            ),
        )
        .withColumn("chord", chord("position", "spot"))
        .groupBy("geoid", "category")
        .agg(
            *[
                sum_where(F.col("chord") <= limit, F.col("n_places")).alias(name)
                for name, limit in chord_limits.items()
            ]
        )
    )


def find_nearest_places(centres: DataFrame, places: DataFrame) -> DataFrame:
    """Return the nearest ``place_id`` and its ``distance_km`` per ``geoid`` and ``category``, with no distance limit.

    Runs a branch-and-bound search down the tile pyramid. The nearest sample so far gives an upper bound on the distance,
    and tiles whose bounding box lies beyond it are pruned, so each search visits only a few tiles per level.
    """
    sites, metrics = materialize_with_metrics(
        tiles.aggregate_to_sites(places, "category"),
        categories=F.collect_set("category"),
    )
    pyramid, tile_counts = _build_tile_pyramid(sites)
    searches = _initial_search_bounds(
        centres, sorted(metrics["categories"]), pyramid, tile_counts["rows"]
    )

    within_bound = F.col("at_least") <= F.col("bound")
    chords = {
        "at_least": shortest_chord(point_box("centre"), "box"),
        "to_sample": chord("centre", "sample"),
    }
    updated_bound = F.least(
        "bound", F.min("to_sample").over(Window.partitionBy("search"))
    )
    for level in _DESCENT_LEVELS:
        level_tiles = broadcast_if_small(
            pyramid.filter(F.col("level") == level),
            tile_counts[str(level)] * _TILE_BYTES,
        )
        searches = (
            searches.join(level_tiles, ["category", "parent"])
            .withColumns(chords)
            .filter(within_bound)
            .withColumn("bound", updated_bound)
            .filter(within_bound)
            .select(*_SEARCH_COLUMNS, F.col("tile").alias("parent"), "bound")
        )

    leaves = sites.select(
        "category",
        tiles.tile_id_at(_DESCENT_LEVELS[-1]).alias("parent"),
        "site",
        "position",
    )
    distance_window = Window.partitionBy("search").orderBy("chord", "site")
    return (
        searches.join(
            broadcast_if_small(leaves, metrics["rows"] * _TILE_BYTES),
            ["category", "parent"],
        )
        .withColumn("chord", chord("centre", "position"))
        .filter("chord <= bound")
        .withColumn("rank", F.row_number().over(distance_window))
        .filter("rank = 1")
        .select(
            "geoid",
            "category",
            F.col("site").alias("place_id"),
            chord_to_arc_km(F.col("chord")).alias("distance_km"),
        )
    )


def _build_tile_pyramid(sites: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return each category's non-empty tiles at every search level with their ``parent``, plus per-level counts."""
    tile_structs = [
        F.struct(
            F.lit(level).alias("level"),
            tiles.tile_id_at(parent_level).alias("parent"),
            tiles.tile_id_at(level).alias("tile"),
        )
        for parent_level, level in pairwise((0, *_DESCENT_LEVELS))
    ]
    pyramid = sites.select("*", F.inline(F.array(*tile_structs))).groupBy(
        "category", "level", "parent", "tile"
    )
    counts = {
        str(level): F.count_if(F.col("level") == level) for level in _DESCENT_LEVELS
    }
    return materialize_with_metrics(
        pyramid.agg(*tiles.tile_summary_aggregates()), **counts
    )


def _initial_search_bounds(
    centres: DataFrame, categories: list[str], pyramid: DataFrame, n_tiles: int
) -> DataFrame:
    """Create one ``search`` per centre and category, bounded by the nearest sample of tiles containing the centre."""
    exploded_categories = F.posexplode(F.lit(categories).cast("array<string>")).alias(
        "nth", "category"
    )
    searches = centres.withColumnRenamed("position", "centre").select(
        "*", exploded_categories
    )
    searches = spread_by(
        searches.withColumn("search", F.col("geoid") * len(categories) + F.col("nth")),
        "search",
    )
    containing_tiles = [
        F.struct(F.lit(level).alias("level"), tiles.tile_id_at(level).alias("tile"))
        for level in _DESCENT_LEVELS
    ]
    bound = F.coalesce(F.min(chord("centre", "sample")), F.lit(float("inf")))
    return (
        searches.select(*_SEARCH_COLUMNS, F.inline(F.array(*containing_tiles)))
        .join(
            broadcast_if_small(pyramid, n_tiles * _TILE_BYTES),
            ["category", "level", "tile"],
            "left",
        )
        .groupBy(*_SEARCH_COLUMNS)
        .agg(tiles.tile_id_at(0).alias("parent"), bound.alias("bound"))
    )
