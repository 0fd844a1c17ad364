"""Building blocks for distance searches: sites, hierarchical tiles and a grid join.

A *site* groups all places with identical coordinates. *Tiles* are longitude/latitude squares; each level subdivides
its parent tiles into a 4x4 grid. Each tile carries the bounding box of its sites, so a search can accept or prune a
whole tile and descend only where the box is inconclusive. This avoids an all-pairs comparison of the places in dense
areas.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockflow.functions.sphere import (
    AXES,
    EARTH_RADIUS_KM,
    bounding_box,
    shortest_chord,
    to_position,
)

# At this level, each site is its own tile. Tiles at the parent level are 4 cm wide.
SITE_LEVEL = 16
_MIN_CUBE_KM = 0.01


def aggregate_to_sites(places: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate to one row per position, with ``site`` (the minimum ``place_id``), ``n_places`` and ``position``."""
    return places.groupBy(*extra_keys, "longitude", "latitude").agg(
        F.min("place_id").alias("site"),
        F.count("*").alias("n_places"),
        to_position().alias("position"),
    )


def tile_id_at(level: int) -> Column:
    """Return the ID of a site's tile at ``level``."""
    if level >= SITE_LEVEL:
        return F.col("site")
    tile_x, tile_y = (
        f"floor(({name} + 180) / {360 / 4**level}D)"
        for name in ("longitude", "latitude")
    )
    return F.expr(f"shiftleft({tile_x}, 31) + {tile_y}" if level else "0L")


def tile_diameter_km(level: int) -> float:
    """Return an upper bound on the distance between two sites in the same tile."""
    return math.sqrt(2) * 2 * math.pi * EARTH_RADIUS_KM / 4**level


def level_for_diameter(diameter_km: float) -> int:
    """Return the coarsest level whose tile diameter is at most ``diameter_km``."""
    return next(
        (
            level
            for level in range(SITE_LEVEL)
            if tile_diameter_km(level) <= diameter_km
        ),
        SITE_LEVEL,
    )


def tile_summary_aggregates() -> list[Column]:
    """Return aggregates over a tile's sites: the bounding ``box``, one ``sample`` position and ``n_places``."""
    sample = F.struct(
        *[F.expr(f"min_by(position.{axis}, site) AS {axis}") for axis in AXES]
    )
    return [
        bounding_box("position").alias("box"),
        sample.alias("sample"),
        F.sum("n_places").alias("n_places"),
    ]


def cube_id_at(position: str, side_km: float) -> Column:
    """Return the ID of the cube containing ``position`` in a global 3D grid."""
    if side_km < _MIN_CUBE_KM:
        raise ValueError(f"Cubes must be at least {_MIN_CUBE_KM} km wide")
    return _encode_cube_id(*[f"floor({position}.{axis} / {side_km}D)" for axis in AXES])


def explode_nearby_cubes(
    df: DataFrame, position: str, radius_km: float, radii_per_cube: int = 2
) -> DataFrame:
    """Explode each row to the ``cube`` IDs (up to eight) that :func:`with_containing_cube` assigns within the radius.

    Larger cubes replicate fewer rows but produce more candidate pairs outside the radius.
    """
    side_km = _search_cube_km(radius_km, radii_per_cube)
    index_cols = [f"cube_{axis}" for axis in AXES]
    for axis, index_col in zip(AXES, index_cols):
        first, last = (
            f"floor(({position}.{axis} {sign} {radius_km}D) / {side_km}D)"
            for sign in "-+"
        )
        df = df.withColumn(index_col, F.expr(f"explode(sequence({first}, {last}))"))
    return df.withColumn("cube", _encode_cube_id(*index_cols)).drop(*index_cols)


def with_containing_cube(
    df: DataFrame, position: str, radius_km: float, radii_per_cube: int = 2
) -> DataFrame:
    """Add the ``cube`` join key. A join to :func:`explode_nearby_cubes` matches each pair in range exactly once."""
    return df.withColumn(
        "cube", cube_id_at(position, _search_cube_km(radius_km, radii_per_cube))
    )


def add_column_suffix(
    df: DataFrame, suffix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Rename columns not in ``exclude`` to ``<name>_<suffix>``, for one side of a join."""
    return df.toDF(
        *[name if name in exclude else f"{name}_{suffix}" for name in df.columns]
    )


def refine_tile_pairs(
    pairs: DataFrame, sites: DataFrame, parent: Column, level: int, max_chord: float
) -> DataFrame:
    """Expand tile pairs into the child tile pairs at ``level`` that may lie within ``max_chord``.

    Sites belong to a ``unit``, and each side of an input pair is keyed by ``unit`` and the ``tile`` ID from ``parent``.
    The result has these keys and the :func:`tile_summary_aggregates` columns, suffixed with ``_a`` and ``_b``.
    """
    child_tiles = sites.groupBy(
        "unit", parent.alias("parent"), tile_id_at(level).alias("tile")
    ).agg(*tile_summary_aggregates())
    return (
        pairs.select(
            "unit_a",
            "unit_b",
            F.col("tile_a").alias("parent_a"),
            F.col("tile_b").alias("parent_b"),
        )
        .join(add_column_suffix(child_tiles, "a"), ["unit_a", "parent_a"])
        .join(add_column_suffix(child_tiles, "b"), ["unit_b", "parent_b"])
        .filter(shortest_chord("box_a", "box_b") <= max_chord)
    )


def _search_cube_km(radius_km: float, radii_per_cube: int) -> float:
    return max(radii_per_cube * radius_km, _MIN_CUBE_KM)


def _encode_cube_id(x: str, y: str, z: str) -> Column:
    return F.expr(f"shiftleft({x}, 42) + shiftleft({y}, 21) + {z}")
