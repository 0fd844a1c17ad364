"""Exact grid-based density clustering (DBSCAN) of places, following Gan and Tao (2015)."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockflow.functions.sphere import chord, arc_to_chord_km, shortest_chord
from blockflow.operators import tiles
from blockflow.operators.graphs import connected_components
from blockflow.operators.joins import with_group_aggregates
from blockflow.scratch import materialize, materialize_with_metrics
from blockflow.session import run_concurrently


def density_clusters(places: DataFrame, radius_km: float, min_places: int) -> DataFrame:
    """Return each ``place_id`` with its ``role`` (core, border or noise), ``cluster_id`` and ``cluster_size``.

    Space is divided into cubes small enough that all places in a cube are neighbours. A cube with at least
    ``min_places`` is dense: its places are all core points and are processed as a single *unit*. Every other site is
    its own unit, and the number of these near any position is bounded. A unit's id is its smallest ``place_id``.
    """
    max_chord = arc_to_chord_km(radius_km)
    places = materialize(places.select("place_id", "longitude", "latitude"))
    sites = materialize(
        _assign_units(tiles.aggregate_to_sites(places), max_chord, min_places)
    )
    sparse_edges, dense_edges = run_concurrently(
        places.sparkSession,
        lambda: materialize(_find_sparse_edges(sites, max_chord)),
        lambda: _find_dense_edges(sites, max_chord),
    )

    sparse_cores = (
        sparse_edges.groupBy("unit")
        .agg(F.sum("n_places").alias("n"))
        .filter(F.col("n") >= min_places)
    )
    cores = materialize(
        sparse_cores.select("unit").union(
            sites.filter("dense AND site = unit").select("unit")
        )
    )
    edges_to_cores = sparse_edges.join(
        cores.toDF("other"), "other", "left_semi"
    ).select("unit", "other")
    core_edges = (
        edges_to_cores.join(cores, "unit", "left_semi")
        .union(dense_edges)
        .union(cores.select("unit", "unit"))
    )
    core_units = connected_components(core_edges).toDF("unit", "cluster_id")
    border_units = (
        sparse_edges.join(cores, "unit", "left_anti")
        .join(core_units.toDF("other", "cluster_id"), "other")
        .groupBy("unit")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )

    units = core_units.withColumn("role", F.lit("core")).union(
        border_units.withColumn("role", F.lit("border"))
    )
    clustered = materialize(
        sites.join(units, "unit").select(
            "longitude", "latitude", "n_places", "role", "cluster_id"
        )
    )
    with_sizes = with_group_aggregates(
        clustered, ["cluster_id"], cluster_size=F.sum("n_places")
    )
    return places.join(with_sizes, ["longitude", "latitude"], "left").select(
        "place_id",
        F.coalesce("role", F.lit("noise")).alias("role"),
        "cluster_id",
        "cluster_size",
    )


def _assign_units(sites: DataFrame, max_chord: float, min_places: int) -> DataFrame:
    """Add each site's ``unit`` and a ``dense`` flag for its cube. The cube diagonal is just under ``max_chord``."""
    with_cells = sites.withColumn(
        "cell", tiles.cube_id_at("position", 0.999 * max_chord / math.sqrt(3))
    )
    flagged = with_group_aggregates(
        with_cells,
        ["cell"],
        leader=F.min("site"),
        dense=F.sum("n_places") >= min_places,
    )
    return flagged.withColumn("unit", F.expr("IF(dense, leader, site)")).drop(
        "cell", "leader"
    )


def _find_sparse_edges(sites: DataFrame, max_chord: float) -> DataFrame:
    """For each sparse ``unit``, count the places within ``max_chord`` per ``other`` unit, including itself."""
    sparse_sites = sites.filter(~F.col("dense")).select("unit", "position")
    candidates = sites.select(
        F.col("unit").alias("other"), F.col("position").alias("spot"), "n_places"
    )
    return (
        tiles.explode_nearby_cubes(sparse_sites, "position", max_chord)
        .join(tiles.with_containing_cube(candidates, "spot", max_chord), "cube")
        .filter(chord("position", "spot") <= max_chord)
        .groupBy("unit", "other")
        .agg(F.sum("n_places").alias("n_places"))
    )


def _find_dense_edges(sites: DataFrame, max_chord: float) -> DataFrame:
    """Return the pairs of dense units with any two places within ``max_chord``. One match resolves a pair."""
    dense_sites = sites.filter("dense")
    root_tile = tiles.tile_id_at(0)
    units = dense_sites.groupBy("unit", root_tile.alias("tile")).agg(
        *tiles.tile_summary_aggregates()
    )
    pairs = (
        tiles.explode_nearby_cubes(
            tiles.add_column_suffix(units, "a"), "sample_a", 3 * max_chord
        )
        .join(
            tiles.with_containing_cube(
                tiles.add_column_suffix(units, "b"), "sample_b", 3 * max_chord
            ),
            "cube",
        )
        .filter(
            (F.col("unit_a") < F.col("unit_b"))
            & (shortest_chord("box_a", "box_b") <= max_chord)
        )
    )
    edge_key = ["unit_a", "unit_b"]
    # Each window holds the unresolved tile pairs of two cubes, so its size is bounded by geometry, not by place count.
    has_match = F.bool_or(chord("sample_a", "sample_b") <= max_chord).over(
        Window.partitionBy(*edge_key)
    )
    pending_tiles = {
        tile: F.when(~F.col("linked"), F.col(tile)) for tile in ("tile_a", "tile_b")
    }
    parent_tile = root_tile
    level = tiles.level_for_diameter(max_chord / 4)
    edge_dfs = []
    while True:
        flagged = pairs.select(*edge_key, "tile_a", "tile_b", has_match.alias("linked"))
        pairs, metrics = materialize_with_metrics(
            flagged.withColumns(pending_tiles).distinct(), undecided=F.count("tile_a")
        )
        edge_dfs.append(pairs.filter("linked").select(*edge_key))
        if not metrics["undecided"]:
            return reduce(DataFrame.union, edge_dfs)
        pairs = tiles.refine_tile_pairs(
            pairs.filter("NOT linked"), dense_sites, parent_tile, level, max_chord
        )
        parent_tile = tiles.tile_id_at(level)
        level = level + 1
