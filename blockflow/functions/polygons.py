"""Planar geometry for GeoJSON shapes.

A shape is an array of polygons, a polygon is an array of rings (exterior first, then holes), and a ring is a closed
array of ``[longitude, latitude]`` positions. Arguments are column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_POLYGON_TYPE = "array<array<array<double>>>"
SHAPE_TYPE = f"array<{_POLYGON_TYPE}>"
EXTENT_TYPE = (
    "struct<min_lon: double, min_lat: double, max_lon: double, max_lat: double>"
)
KM_PER_DEGREE = 111.195
# Sentinel added to a ring's crossing count when the point lies on the ring. It exceeds any real count.
_ON_RING = 1 << 32


def decode_shape(geojson: str) -> Column:
    """Parse a single GeoJSON Polygon or MultiPolygon, returning null if it is malformed or has an invalid ring."""
    # The JSON parser ignores trailing content, so wrap the input in an array with a sentinel as the second element.
    # Reading the sentinel proves that the whole input was consumed. It is a hash, so the input cannot forge it.
    sentinel = f"string(xxhash64({geojson}))"
    wrapped_json = f"""concat('[', {geojson}, ',{{"type":"', {sentinel}, '"}}]')"""

    def parse_coordinates(
        geometry_type: str, coordinates_type: str, shape_expr: str
    ) -> str:
        schema = f"array<struct<type: string, coordinates: {coordinates_type}>>"
        parsed = (
            f"from_json({wrapped_json}, '{schema}', map('allowSingleQuotes', 'false'))"
        )
        return f"transform(array({parsed}), list -> IF(list.type = array('{geometry_type}', {sentinel}), {shape_expr}, NULL))[0]"

    polygon = parse_coordinates("Polygon", _POLYGON_TYPE, "array(list[0].coordinates)")
    decoded = f"array(coalesce({polygon}, {parse_coordinates('MultiPolygon', SHAPE_TYPE, 'list[0].coordinates')}))"
    is_valid_ring = """
        size(ring) >= 4 AND get(ring, 0) = get(ring, size(ring) - 1)
        AND forall(ring, xy -> abs(get(xy, 0)) + abs(get(xy, 1)) < double('Infinity'))
    """
    is_valid = f"size(polygons) > 0 AND forall(polygons, rings -> size(rings) > 0 AND forall(rings, ring -> {is_valid_ring}))"
    return F.expr(f"get(filter({decoded}, polygons -> {is_valid}), 0)")


def polygon_extents(shape: str) -> Column:
    """Return each polygon's bounding box over all its rings as a ``(min_lon, min_lat, max_lon, max_lat)`` struct."""
    longitudes, latitudes = (
        f"transform(corners, xy -> xy[{index}])" for index in (0, 1)
    )
    extent = _extent_sql(longitudes, latitudes, longitudes, latitudes)
    return F.expr(
        f"transform(transform({shape}, rings -> flatten(rings)), corners -> {extent})"
    )


def overall_extent(extents: str) -> Column:
    """Return the bounding box of an array of extents, without wrapping at the antimeridian."""
    return F.expr(
        _extent_sql(
            *[
                f"{extents}.{field}"
                for field in ("min_lon", "min_lat", "max_lon", "max_lat")
            ]
        )
    )


def planar_area(shape: str) -> Column:
    """Compute the area in square degrees, excluding holes, regardless of winding order."""
    trapezoid = "(ring[i][0] - ring[i - 1][0]) * ((ring[i][1] - ring[0][1]) + (ring[i - 1][1] - ring[0][1])) / 2"
    ring_area = f"abs(aggregate(sequence(1, size(ring) - 1), 0D, (area, i) -> area + {trapezoid}))"
    signed_areas = f"transform({shape}, rings -> transform(rings, (ring, nth) -> IF(nth = 0, 1, -1) * {ring_area}))"
    return F.expr(
        f"aggregate(flatten({signed_areas}), 0D, (total, area) -> total + area)"
    )


def shape_edges(shape: str) -> Column:
    """Convert each ring of a shape to an array of ``(x1, y1, x2, y2)`` edges.

    Edges are oriented south to north so that adjacent polygons get identical results for a shared edge.
    """
    edge_template = "struct({0}[0] AS x1, {0}[1] AS y1, {1}[0] AS x2, {1}[1] AS y2)"
    oriented_edge = f"IF(a[1] <= b[1], {edge_template.format('a', 'b')}, {edge_template.format('b', 'a')})"
    edges = f"zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring)), (a, b) -> {oriented_edge})"
    return F.expr(f"transform({shape}, rings -> transform(rings, ring -> {edges}))")


def edges_between(edges: str, min_lat: str, max_lat: str) -> Column:
    """Filter the output of :func:`shape_edges` to the edges that intersect a latitude range."""
    filtered_edges = (
        f"filter(ring, edge -> edge.y2 >= {min_lat} AND edge.y1 <= {max_lat})"
    )
    return F.expr(
        f"transform({edges}, rings -> transform(rings, ring -> {filtered_edges}))"
    )


def covers(edges: str, x: str, y: str) -> Column:
    """Check whether a point lies inside a shape or on its boundary, using eastward ray casting.

    ``edges`` is the output of :func:`shape_edges`. Edges that do not intersect the point's latitude may be omitted.
    """
    cross_product = (
        f"(edge.x2 - edge.x1) * ({y} - edge.y1) - (edge.y2 - edge.y1) * ({x} - edge.x1)"
    )
    crossings = f"""aggregate(ring, 0L, (n, edge) -> n + CASE
        WHEN {y} < edge.y1 OR {y} > edge.y2 THEN 0
        WHEN {cross_product} > 0 THEN IF({y} < edge.y2, 1, 0)
        WHEN {cross_product} = 0 AND {x} >= least(edge.x1, edge.x2) AND {x} <= greatest(edge.x1, edge.x2) THEN {_ON_RING}
        ELSE 0
    END)"""
    return F.expr(f"""exists(
        transform({edges}, rings -> transform(rings, ring -> {crossings})),
        counts -> array_max(counts) >= {_ON_RING} OR (counts[0] % 2 = 1 AND size(filter(counts, n -> n % 2 = 1)) = 1)
    )""")


def _extent_sql(min_lons: str, min_lats: str, max_lons: str, max_lats: str) -> str:
    return f"""struct(
        array_min({min_lons}) AS min_lon, array_min({min_lats}) AS min_lat,
        array_max({max_lons}) AS max_lon, array_max({max_lats}) AS max_lat
    )"""
