"""Spherical distance calculations.

A position is an Earth-centred Cartesian ``(x, y, z)`` struct in kilometres. Chord length increases monotonically with
great-circle distance, so spatial searches can use axis-aligned boxes and cubes with no special handling for the poles
or the antimeridian. Arguments of type ``str`` are column names.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371
AXES = ("x", "y", "z")


def usable_point(longitude: str = "longitude", latitude: str = "latitude") -> Column:
    """Check whether both coordinates are non-null and in range. Never returns null."""
    return F.expr(f"coalesce(abs({longitude}) <= 180 AND abs({latitude}) <= 90, false)")


def to_position(longitude: str = "longitude", latitude: str = "latitude") -> Column:
    """Convert longitude and latitude in degrees to a Cartesian position."""
    return F.expr(f"""struct(
        {EARTH_RADIUS_KM} * cos(radians({latitude})) * cos(radians({longitude})) AS x,
        {EARTH_RADIUS_KM} * cos(radians({latitude})) * sin(radians({longitude})) AS y,
        {EARTH_RADIUS_KM} * sin(radians({latitude})) AS z
    )""")


def arc_to_chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length in kilometres."""
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(distance_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def chord(a: str, b: str) -> Column:
    """Return the Euclidean distance between two positions in kilometres."""
    return _euclidean_norm([f"{a}.{axis} - {b}.{axis}" for axis in AXES])


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a chord length to a great-circle distance in kilometres."""
    return (
        2
        * EARTH_RADIUS_KM
        * F.nanvl(F.asin(chord_km / (2 * EARTH_RADIUS_KM)), F.lit(math.pi / 2))
    )


def bounding_box(position: str) -> Column:
    """Aggregate function: return the bounding box of a group's positions as a ``(low, high)`` struct of corners."""
    low, high = (
        ", ".join(f"{agg_func}({position}.{axis}) AS {axis}" for axis in AXES)
        for agg_func in ("min", "max")
    )
    return F.expr(f"struct(struct({low}) AS low, struct({high}) AS high)")


def point_box(position: str) -> str:
    """Return SQL for a single-point bounding box, for use with :func:`shortest_chord` and :func:`longest_chord`."""
    return f"struct({position} AS low, {position} AS high)"


def shortest_chord(a: str, b: str) -> Column:
    """Return a lower bound on the chord length between positions in two bounding boxes."""
    return _euclidean_norm(
        [
            f"greatest({a}.low.{i} - {b}.high.{i}, {b}.low.{i} - {a}.high.{i}, 0)"
            for i in AXES
        ]
    )


def longest_chord(a: str, b: str) -> Column:
    """Return an upper bound on the chord length between positions in two bounding boxes."""
    return _euclidean_norm(
        [
            f"greatest({a}.high.{i} - {b}.low.{i}, {b}.high.{i} - {a}.low.{i})"
            for i in AXES
        ]
    )


def _euclidean_norm(components: list[str]) -> Column:
    return F.expr(
        "sqrt({})".format(
            " + ".join(f"pow({component}, 2)" for component in components)
        )
    )
