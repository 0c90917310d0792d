"""Column expressions for WKB geometries, evaluated by JTS in the executor JVM.

The functions from ``inspect`` to ``extract_polygons`` accept arbitrary bytes and never fail. All
others expect footprints: the valid, non-null MultiPolygons that ``footprint`` returns. Coordinates
are in degrees and treated as planar.

The functions must be registered in the session first, either by opening a ``Store`` or by calling
``session.start``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    explode,
    inline,
    isnull,
    lit,
    unhex,
    when,
)

from landledger.conventions import MAX_PIECE_POINTS, MIN_OVERLAP_DEG2, SRID

ColumnOrName = Column | str


def fields(struct: Column) -> Column:
    """Expand ``struct`` into one column per field, evaluating it only once.

    Catalyst inlines a plain projection into each downstream filter, which would repeat the
    geometry computation. Generators are not inlined.
    """
    return inline(array(struct))


def evaluate_once(value: Column) -> Column:
    """Like ``fields``, but return ``value`` as a single column."""
    return explode(array(value))


def overlap(area: Column) -> Column:
    """Return ``area``, or 0 if it is null or at most ``MIN_OVERLAP_DEG2``."""
    return when(area > MIN_OVERLAP_DEG2, area).otherwise(0.0)


def inspect(geom: ColumnOrName) -> Column:
    """Return a struct of the raw ``geom_type``, ``dimensions``, ``srid``, ``n_points`` and bbox."""
    return call_function("shape_inspect", geom, lit(SRID))


def violation(geom: ColumnOrName, geom_info: Column) -> Column:
    """Return the reason ``geom`` is not a 2-D MultiPolygon in the library's SRID.

    The result is null if ``geom`` conforms or is null.
    """
    return (
        when(isnull(geom), None)
        .when(geom_info.isNull(), "unreadable")
        .when(
            (geom_info["geom_type"] != "MultiPolygon") | (geom_info["dimensions"] != 2),
            "type",
        )
        .when(geom_info["srid"] != SRID, "srid")
    )


def footprint(geom: ColumnOrName) -> Column:
    """Repair a geometry and return a struct of ``was_valid``, ``geom``, ``area_deg2`` and bbox.

    The repaired geometry is the union of the polygons, each taken as the area enclosed by its
    exterior ring minus its holes. Returns null unless the input is a 2-D MultiPolygon in ``SRID``.
    """
    return call_function("shape_footprint", geom, lit(SRID))


def footprint_area(geom: ColumnOrName) -> Column:
    """Return only the ``area_deg2`` field of ``footprint``."""
    return call_function("shape_footprint_area", geom, lit(SRID))


def is_usable(geom: ColumnOrName) -> Column:
    """Check whether the ``footprint`` has a positive area. Much cheaper than computing it."""
    return call_function("shape_is_usable", geom, lit(SRID))


def extract_polygons(geom: ColumnOrName) -> Column:
    """Extract the polygons from a geometry without repairing them.

    Returns a struct of ``srid``, ``n_polygons``, ``n_dropped`` and ``geom``.
    """
    return call_function("shape_polygons_only", geom, lit(SRID))


def measure(geom: ColumnOrName) -> Column:
    """Return a struct of geometry metrics.

    The fields are ``area_deg2``, ``edge_deg``, ``n_polygons``, ``n_holes``, ``n_points`` and bbox.
    """
    return call_function("shape_measure", geom)


def area(geom: ColumnOrName) -> Column:
    """Return the area in square degrees."""
    return measure(geom)["area_deg2"]


def ellipsoid_area(geom: ColumnOrName) -> Column:
    """Return the area in km2 on the GRS 80 ellipsoid, treating edges as straight in lon/lat."""
    return call_function("shape_ellipsoid_area", geom)


def centroid(geom: ColumnOrName) -> Column:
    """Return the centroid as a struct of ``x`` and ``y``."""
    return call_function("shape_centroid", geom)


def first_vertex(geom: ColumnOrName) -> Column:
    """Return the first vertex as a struct of ``x`` and ``y``.

    Unlike the centroid, it always lies on the geometry.
    """
    return call_function("shape_first_vertex", geom)


def rectangle(*bounds: ColumnOrName) -> Column:
    """Build a rectangle from ``xmin, ymin, xmax, ymax``, or a point or line if it has no area."""
    return call_function("shape_rectangle", *bounds)


def point(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Build a point, usable as the first argument of the spatial predicates and distances below."""
    return rectangle(x, y, x, y)


def belt(geom: ColumnOrName, width: float) -> Column:
    """Return the ``width``-degree buffer minus the geometry, accurate to 0.5% of ``width``."""
    return call_function("shape_belt", geom, lit(float(width)))


def simplify(geom: ColumnOrName, tolerance: Column) -> Column:
    """Simplify a geometry within ``tolerance``, preserving its validity and all of its rings."""
    return call_function("shape_simplify", geom, tolerance.cast("double"))


def canonicalize(geom: ColumnOrName) -> Column:
    """Return canonical bytes that match if and only if two footprints are topologically equal."""
    return call_function("shape_canonical", geom)


def geojson(geom: ColumnOrName) -> Column:
    """Return a GeoJSON geometry struct with counterclockwise exterior rings and clockwise holes."""
    coordinates = call_function("shape_coordinates", geom)
    return F.struct(lit("MultiPolygon").alias("type"), coordinates.alias("coordinates"))


def subdivide(geom: ColumnOrName, max_points: int = MAX_PIECE_POINTS) -> Column:
    """Subdivide into an array of pieces with ``geom``, ``area_deg2``, ``n_points`` and bbox."""
    if max_points < 8:
        raise ValueError(
            "cutting adds corners, so pieces need room for at least 8 points"
        )
    return call_function("shape_subdivide", geom, lit(max_points))


def split_by_grid(geom: ColumnOrName, cell_size: Column) -> Column:
    """Split a geometry into an array with one part per grid cell.

    Each part has ``cell_x``, ``cell_y``, ``geom``, ``area_deg2`` and bbox.
    """
    return call_function("shape_grid_parts", geom, cell_size.cast("double"))


def trim_to_bbox(geom: ColumnOrName, *window: ColumnOrName) -> Column:
    """Trim ``geom`` when worthwhile, leaving it exactly the same inside the bbox ``window``.

    Returns null if the geometry is disjoint from the window. Otherwise returns a struct in which
    either ``fills`` is true, meaning the geometry covers the window, or ``geom`` is set.
    """
    return call_function("shape_trim", geom, *window)


def meets(geom: ColumnOrName, other: ColumnOrName) -> Column:
    """Check whether the geometries intersect.

    Here and below, ``other`` is indexed and cached, so pass the larger or repeated geometry there.
    """
    return call_function("shape_meets", geom, other)


def covered_by_if_intersects(geom: ColumnOrName, other: ColumnOrName) -> Column:
    """Check whether ``geom`` is covered by ``other``. Returns null if they are disjoint."""
    return call_function("shape_covered_if_met", geom, other)


def clip(geom: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the polygonal intersection as a struct of ``covered``, ``geom`` and ``area_deg2``.

    The result is null if the geometries are disjoint.
    """
    return call_function("shape_clip", geom, other)


def contact(geom: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the full intersection, including lines and points, or null if it is empty.

    The result is a struct of ``dimension``, ``geom``, ``area_deg2`` and ``line_deg``, the length
    of the shared lines that do not bound a shared area.
    """
    return call_function("shape_contact", geom, other)


def distance(geom: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the minimum distance in degrees between the geometries, or 0 if they intersect."""
    return call_function("shape_distance", geom, other)


def difference(geom: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the part of ``geom`` outside ``other``."""
    return call_function("shape_difference", geom, other)


def area_outside(geom: ColumnOrName, others: ColumnOrName) -> Column:
    """Return the area of ``geom`` not covered by the array ``others``, without unioning them."""
    return call_function("shape_area_outside", geom, others)


def union_agg(geom: ColumnOrName) -> Column:
    """Aggregate non-null geometries into their union, with partial merging before the shuffle."""
    return call_function("shape_union_agg", geom)


def nearest_agg(uid: ColumnOrName, distance: ColumnOrName, tolerance: float) -> Column:
    """Aggregate to the lowest ``uid`` among rows within ``tolerance`` of the minimum distance."""
    return call_function("shape_nearest_agg", uid, distance, lit(tolerance))


def empty() -> Column:
    """Return an empty MultiPolygon."""
    return unhex(lit("010600000000000000"))
