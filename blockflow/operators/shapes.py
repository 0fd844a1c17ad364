"""Spatial joins on block-group boundaries: point-in-polygon and adjacency."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockflow.functions import polygons
from blockflow.functions.expressions import array_or_empty
from blockflow.functions.sphere import usable_point
from blockflow.operators.joins import broadcast_if_small
from blockflow.scratch import materialize_with_metrics

# Shapes vary widely in size. Each is indexed in the finest of these grids whose cells are at least as large as its
# largest polygon, so each shape overlaps few cells and each cell contains few shapes.
_CELL_DEGREES = (1 / 128, 1 / 32, 1 / 8, 1 / 2, 2.0)
# Shapes with many vertices are split into horizontal bands, so a point is tested only against the edges in its band.
_POSITIONS_PER_BAND = 8
_MAX_BANDS = 64
_BAND_OVERLAP_DEGREES = 1e-9
_CELL_BYTES = 96
_EDGE_BYTES = 48


def decode_boundaries(block_groups: DataFrame) -> DataFrame:
    """Add ``shape``, its polygons' ``extents`` and ``n_positions``. All are null if ``geometry`` is unusable."""
    decoded = block_groups.withColumn("shape", polygons.decode_shape("geometry"))
    n_positions = F.array_size(F.flatten(F.flatten("shape")))
    return decoded.withColumns(
        {"extents": polygons.polygon_extents("shape"), "n_positions": n_positions}
    )


@dataclass(frozen=True)
class ShapeIndex:
    """Reusable spatial index of boundaries for point-in-polygon joins.

    The small ``cells`` table filters candidate shapes by bounding box before the larger ``bands`` table is joined.
    """

    cells: DataFrame
    bands: DataFrame
    n_unusable: int

    @classmethod
    def build(cls, decoded: DataFrame) -> ShapeIndex:
        """Build an index from the output of :func:`decode_boundaries`."""
        prepared = decoded.withColumns(
            {
                "extent": polygons.overall_extent("extents"),
                "n_bands": F.expr(
                    f"least(ceil(n_positions / {_POSITIONS_PER_BAND}), {_MAX_BANDS})"
                ),
                "cell_side": _choose_cell_size(),
                "edges": polygons.shape_edges("shape"),
            }
        ).withColumn(
            "band_height",
            F.expr(
                f"(extent.max_lat - extent.min_lat + {_BAND_OVERLAP_DEGREES}) / n_bands"
            ),
        )
        # An edge is copied into every band it fully spans, plus at most two that it partially overlaps.
        edge_copies = "aggregate(flatten(flatten(edges)), 0D, (n, edge) -> n + 2 + (edge.y2 - edge.y1) / band_height)"
        materialized, metrics = materialize_with_metrics(
            prepared.select(
                "geoid",
                "extent",
                "n_bands",
                "band_height",
                "edges",
                _covering_cells().alias("cells"),
            ),
            unusable=F.expr("count_if(edges IS NULL)"),
            cells=F.expr("coalesce(sum(array_size(cells)), 0)"),
            edges=F.expr(f"coalesce(sum({edge_copies}), 0)"),
        )
        cells = materialized.select(
            F.explode("cells").alias("cell"), "geoid", "extent.*", "band_height"
        )
        return cls(
            broadcast_if_small(cells, metrics["cells"] * _CELL_BYTES),
            broadcast_if_small(
                _split_into_bands(materialized), metrics["edges"] * _EDGE_BYTES
            ),
            metrics["unusable"],
        )

    def locate(self, points: DataFrame) -> DataFrame:
        """Join each row of ``points`` to the shapes that cover its ``longitude`` and ``latitude``, adding ``geoid``.

        The test is planar and includes the boundary, so a point on a shared border matches both block groups. A point
        matches each shape in at most one cell, so no deduplication is needed and duplicate input rows are preserved.
        """
        cell_sizes = [f"{size}D" for size in _CELL_DEGREES]
        point_cells = ", ".join(
            _cell_id_sql(
                size, f"floor(longitude / {size})", f"floor(latitude / {size})"
            )
            for size in cell_sizes
        )
        return (
            points.filter(usable_point())
            .withColumn("cell", F.expr(f"explode(array({point_cells}))"))
            .join(self.cells, "cell")
            .filter(
                "longitude >= min_lon AND longitude <= max_lon AND latitude >= min_lat AND latitude <= max_lat"
            )
            .withColumn("band", F.expr("floor((latitude - min_lat) / band_height)"))
            .join(self.bands, ["geoid", "band"])
            .filter(polygons.covers("edges", "longitude", "latitude"))
            .select(*points.columns, "geoid")
        )


def find_adjacent_pairs(decoded: DataFrame) -> DataFrame:
    """Return ordered (``geoid``, ``neighbour``) pairs that share a vertex. ``shares_edge`` flags a shared segment.

    The join key is the exact vertex coordinates, so the join produces no false candidate pairs.
    """
    vertex, prev_vertex, next_vertex = (
        f"struct(ring[{index}][0] AS x, ring[{index}][1] AS y)"
        for index in ("i", "i - 1", "i % (size(ring) - 1) + 1")
    )
    vertices = (
        decoded.select(
            "geoid", F.explode(array_or_empty(F.flatten("shape"))).alias("ring")
        )
        .withColumn("i", F.expr("explode(sequence(1, size(ring) - 1))"))
        .withColumn("here", F.expr(vertex))
        .selectExpr(
            "geoid",
            "here.*",
            f"array_remove(array({prev_vertex}, {next_vertex}), here) AS ends",
        )
    )
    return (
        vertices.hint("merge")
        .join(vertices.toDF("neighbour", "x", "y", "neighbour_ends"), ["x", "y"])
        .filter("geoid != neighbour")
        .groupBy("geoid", "neighbour")
        .agg(F.bool_or(F.arrays_overlap("ends", "neighbour_ends")).alias("shares_edge"))
    )


def _choose_cell_size() -> Column:
    max_span = "array_max(transform(extents, box -> greatest(box.max_lon - box.min_lon, box.max_lat - box.min_lat)))"
    when_clauses = " ".join(
        f"WHEN {max_span} <= {size}D THEN {size}D" for size in _CELL_DEGREES[:-1]
    )
    return F.expr(f"CASE {when_clauses} ELSE {_CELL_DEGREES[-1]}D END")


def _covering_cells() -> Column:
    """Return the cells covering a shape. Per-polygon extents keep the set small if it crosses the antimeridian."""

    def index_range_sql(axis: str, limit: int) -> str:
        clamped = [
            f"greatest(least(box.{bound}_{axis}, {limit}), -{limit})"
            for bound in ("min", "max")
        ]
        return "sequence(floor({} / cell_side), floor({} / cell_side))".format(*clamped)

    cells = f"transform({index_range_sql('lon', 180)}, i -> transform({index_range_sql('lat', 90)}, j -> {_cell_id_sql('cell_side', 'i', 'j')}))"
    return F.expr(
        f"array_distinct(flatten(flatten(transform(extents, box -> {cells}))))"
    )


def _cell_id_sql(cell_size: str, column: str, row: str) -> str:
    """Return SQL that packs the grid resolution, column and row into a single cell ID."""
    return f"shiftleft(bigint({cell_size} / {_CELL_DEGREES[0]}D), 40) + shiftleft({column}, 20) + {row}"


def _split_into_bands(shapes: DataFrame) -> DataFrame:
    """Return one row per shape and band, with the edges that overlap the band."""
    band_bounds = {
        "south": F.expr(
            f"extent.min_lat + band * band_height - {_BAND_OVERLAP_DEGREES}"
        ),
        "north": F.expr(
            f"extent.min_lat + (band + 1) * band_height + {_BAND_OVERLAP_DEGREES}"
        ),
    }
    return (
        shapes.filter("edges IS NOT NULL")
        .withColumn("band", F.expr("explode(sequence(0, n_bands - 1))"))
        .withColumns(band_bounds)
        .select(
            "geoid",
            "band",
            polygons.edges_between("edges", "south", "north").alias("edges"),
        )
    )
