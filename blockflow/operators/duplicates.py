"""Detect duplicate places by spatial proximity and fuzzy name matching."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockflow.functions.sphere import (
    chord,
    arc_to_chord_km,
    longest_chord,
    shortest_chord,
)
from blockflow.operators import tiles
from blockflow.operators.joins import join_aggregates
from blockflow.operators.ordered import (
    with_preceding_counts,
    materialize_with_range_bounds,
)
from blockflow.operators.similar_names import join_similar_names
from blockflow.scratch import materialize, materialize_with_metrics
from blockflow.session import run_concurrently

PLACES_PER_RANGE = 20_000
# At this cube size, each name is looked up in 3.4 cubes on average, compared with 8 at the minimum size.
_RADII_PER_CUBE = 4


def normalize_name(name: Column) -> Column:
    """Lowercase the name and remove ASCII whitespace, preserving accents and punctuation."""
    return F.regexp_replace(F.lower(name), r"[ \t\n\x0b\f\r]+", "")


def find_earlier_matches(
    places: DataFrame,
    radius_km: float,
    max_edits: int,
    places_per_range: int = PLACES_PER_RANGE,
) -> DataFrame:
    """Return each ``place_id`` that matches smaller ids, with the smallest as ``duplicate_of``, and ``n_matches``.

    Two places match if they are within ``radius_km`` and their ``name`` edit distance is at most ``max_edits``. Place
    pairs are never enumerated. Places with the same name in the same small tile form a *unit*; matches are found
    between whole units or their sub-tiles, and counted with running totals ordered by id.
    """
    level = tiles.level_for_diameter(radius_km)
    max_chord = arc_to_chord_km(radius_km)
    places = places.select("place_id", "name", "longitude", "latitude")
    places, id_bounds = materialize_with_range_bounds(
        places, "place_id", places_per_range
    )
    sites = tiles.aggregate_to_sites(places, "name").withColumn(
        "tile", tiles.tile_id_at(level)
    )
    units = materialize(
        sites.groupBy("name", "tile").agg(
            F.min("site").alias("unit"), *tiles.tile_summary_aggregates()
        )
    )
    sites = sites.join(units.select("name", "tile", "unit"), ["name", "tile"]).drop(
        "tile"
    )
    candidates = _find_candidate_pairs(
        units, radius_km + 2 * tiles.tile_diameter_km(level), max_chord, max_edits
    )
    sites, (pairs, n_unresolved) = run_concurrently(
        places.sparkSession,
        lambda: materialize(sites),
        lambda: _flag_full_matches(candidates, max_chord),
    )

    blocks = {level: _fully_matched_blocks(pairs, level)}
    while n_unresolved:
        depth = max(blocks) + 1
        refined = tiles.refine_tile_pairs(
            pairs.filter("NOT whole"),
            sites,
            tiles.tile_id_at(depth - 1),
            depth,
            max_chord,
        )
        pairs, n_unresolved = _flag_full_matches(refined, max_chord)
        blocks[depth] = _fully_matched_blocks(pairs, depth)

    block_keys = F.explode(
        F.array(*[_block("unit", depth, tiles.tile_id_at(depth)) for depth in blocks])
    )
    members = places.join(sites, ["name", "longitude", "latitude"]).select(
        "place_id", block_keys.alias("block")
    )
    multi_place_units = units.filter("n_places > 1").select(
        _block("unit", level, F.col("tile"))
    )
    matches = reduce(DataFrame.union, blocks.values())
    return _count_earlier_matches(members, matches, multi_place_units, level, id_bounds)


def _find_candidate_pairs(
    units: DataFrame, radius_km: float, max_chord: float, max_edits: int
) -> DataFrame:
    """Return the pairs of distinct units with similar names whose bounding boxes are within ``max_chord``."""
    unit_names = units.select("unit", "name", "sample")
    a = tiles.explode_nearby_cubes(
        tiles.add_column_suffix(unit_names, "a"), "sample_a", radius_km, _RADII_PER_CUBE
    )
    b = tiles.with_containing_cube(
        tiles.add_column_suffix(unit_names, "b"), "sample_b", radius_km, _RADII_PER_CUBE
    )
    is_ordered = F.expr("length_a < length_b OR unit_a < unit_b")
    similar = join_similar_names(
        a,
        b,
        "cube",
        (chord("sample_a", "sample_b") <= radius_km) & is_ordered,
        max_edits,
    )
    pairs = similar.select("unit_a", "unit_b")
    for side in "ab":
        pairs = pairs.join(tiles.add_column_suffix(units, side), f"unit_{side}")
    return pairs.filter(shortest_chord("box_a", "box_b") <= max_chord)


def _block(unit_col: str, level: int, tile: Column) -> Column:
    """Build the key of a block, which is the set of places of one unit in one tile."""
    return F.struct(
        F.col(unit_col).alias("unit"), F.lit(level).alias("level"), tile.alias("tile")
    )


def _flag_full_matches(pairs: DataFrame, max_chord: float) -> tuple[DataFrame, int]:
    """Materialize the pairs, flagged ``whole`` if all their places are within ``max_chord``, and count the rest."""
    is_full_match = (longest_chord("box_a", "box_b") <= max_chord).alias("whole")
    a_is_larger = F.expr("n_places_a >= n_places_b AS a_is_larger")
    flagged = pairs.select(
        "unit_a", "tile_a", "unit_b", "tile_b", is_full_match, a_is_larger
    )
    materialized, metrics = materialize_with_metrics(
        flagged, undecided=F.expr("count_if(NOT whole)")
    )
    return materialized, metrics["undecided"]


def _fully_matched_blocks(pairs: DataFrame, level: int) -> DataFrame:
    """Return the block pairs whose places all match, with the larger block as ``host`` and the other as ``guest``."""
    a, b = (_block(f"unit_{side}", level, F.col(f"tile_{side}")) for side in "ab")
    larger, smaller = (
        F.when(F.col("a_is_larger"), first).otherwise(second)
        for first, second in ((a, b), (b, a))
    )
    return pairs.filter("whole").select(larger.alias("host"), smaller.alias("guest"))


def _count_earlier_matches(
    members: DataFrame,
    matches: DataFrame,
    multi_place_units: DataFrame,
    unit_level: int,
    id_bounds: list[int],
) -> DataFrame:
    """Count each place's preceding matches, ordering the places of each ``host`` and its ``guest`` blocks by id.

    Only the smaller side of a pair is replicated. Places within the same unit also match each other.
    """
    host_blocks = matches.select("host").union(multi_place_units).distinct()
    guest_blocks = matches.selectExpr("host", "guest AS block", "false AS resident")
    block_assignments = host_blocks.selectExpr(
        "host", "host AS block", "true AS resident"
    ).union(guest_blocks)
    assigned_places = materialize(
        members.join(block_assignments, "block").drop("block")
    )

    in_host_block = F.col("resident")
    conditions = {
        "of_guests": in_host_block,
        "of_residents": ~in_host_block | (F.col("host.level") == unit_level),
    }
    min_ids = [
        F.min(F.when(cond, F.col("place_id"))).alias(f"first_{name}")
        for name, cond in conditions.items()
    ]
    with_counts = with_preceding_counts(
        assigned_places, ["host"], "place_id", id_bounds, conditions
    )
    return (
        join_aggregates(
            with_counts, assigned_places.groupBy("host").agg(*min_ids), ["host"]
        )
        .withColumn("n_earlier", F.expr("IF(resident, of_residents, of_guests)"))
        .filter("n_earlier > 0")
        .groupBy("place_id")
        .agg(
            F.expr(
                "min(IF(resident, first_of_residents, first_of_guests)) AS duplicate_of"
            ),
            F.sum("n_earlier").alias("n_matches"),
        )
    )
