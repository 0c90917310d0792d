"""Bounding box and grid cell expressions for turning spatial joins into equi-joins.

A bounding box (bbox) is a struct of ``xmin``, ``ymin``, ``xmax`` and ``ymax``. Cell sizes are
powers of two, so dividing a coordinate by a cell size is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    flatten,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
)

# Cell sizes of the anchor grids, in degrees. The largest covers the whole globe.
ANCHOR_SIZES = (1, 8, 64, 512)


def index(coordinate: Column, size: Column | float) -> Column:
    """Return the index of the cell containing ``coordinate``, negative west and south of zero."""
    return floor(coordinate / size)


def cell_range(low: Column, high: Column, size: Column | float) -> Column:
    """Return an array of the cell indices covering ``low`` to ``high``."""
    return sequence(index(low, size), index(high, size))


def cell_key(grid_id: Column, x: Column, y: Column) -> Column:
    """Pack a grid id and cell indices into one bigint key. Each index must fit in 24 bits."""
    return (grid_id.cast("bigint") * (1 << 24) + x) * (1 << 24) + y


def boxes_intersect(a: Column, b: Column) -> Column:
    """Check whether two bounding boxes overlap or touch."""
    return (
        (a.xmin <= b.xmax)
        & (b.xmin <= a.xmax)
        & (a.ymin <= b.ymax)
        & (b.ymin <= a.ymax)
    )


def boxes_overlap(a: Column, b: Column) -> Column:
    """Check whether two bounding boxes overlap, excluding those that only touch."""
    return (a.xmin < b.xmax) & (b.xmin < a.xmax) & (a.ymin < b.ymax) & (b.ymin < a.ymax)


def box_within(inner: Column, outer: Column) -> Column:
    """Check whether ``inner`` is covered by ``outer``."""
    return (
        (inner.xmin >= outer.xmin)
        & (inner.xmax <= outer.xmax)
        & (inner.ymin >= outer.ymin)
        & (inner.ymax <= outer.ymax)
    )


def box_distance(a: Column, b: Column) -> Column:
    """Return the minimum distance between two bboxes, a lower bound for any points in them."""
    gap_x = greatest(a.xmin - b.xmax, b.xmin - a.xmax, lit(0.0))
    gap_y = greatest(a.ymin - b.ymax, b.ymin - a.ymax, lit(0.0))
    return sqrt(gap_x * gap_x + gap_y * gap_y)


def box_max_distance(a: Column, b: Column) -> Column:
    """Return the maximum distance between two bboxes, an upper bound for any points in them."""
    span_x = greatest(a.xmax - b.xmin, b.xmax - a.xmin)
    span_y = greatest(a.ymax - b.ymin, b.ymax - a.ymin)
    return sqrt(span_x * span_x + span_y * span_y)


def make_box(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    return struct(
        xmin.alias("xmin"), ymin.alias("ymin"), xmax.alias("xmax"), ymax.alias("ymax")
    )


def point_box(x: str, y: str) -> dict[str, Column]:
    """Return the four bbox columns of a point, for use with ``withColumns``."""
    return {"xmin": col(x), "ymin": col(y), "xmax": col(x), "ymax": col(y)}


def clamp_coordinate(coordinate: Column) -> Column:
    """Clamp ``coordinate`` to [-180, 180] so that outliers cannot produce unbounded cell ranges."""
    return least(greatest(coordinate, lit(-180.0)), lit(180.0))


def anchor(bbox: Column) -> Column:
    """Return the key of the single cell used to index ``bbox``.

    This is the cell containing the lower-left corner, on the finest grid where the bbox spans at
    most two cells along each axis.
    """
    xmin, ymin, xmax, ymax = _clamp_bounds(bbox)

    def is_wide_enough(size: Column) -> Column:
        spans = [
            index(high, size) - index(low, size)
            for low, high in [(xmin, xmax), (ymin, ymax)]
        ]
        return greatest(*spans) <= 1

    size = F.filter(lit(list(ANCHOR_SIZES)), is_wide_enough)[0]
    return cell_key(size, index(xmin, size), index(ymin, size))


def candidate_anchors(bbox: Column) -> Column:
    """Return an array of all ``anchor`` keys that a box intersecting ``bbox`` could have."""
    xmin, ymin, xmax, ymax = _clamp_bounds(bbox)

    def build_cell_keys(size: Column) -> Column:
        columns = sequence(index(xmin, size) - 1, index(xmax, size))
        rows = sequence(index(ymin, size) - 1, index(ymax, size))
        return flatten(
            transform(
                columns, lambda x: transform(rows, lambda y: cell_key(size, x, y))
            )
        )

    return flatten(transform(lit(list(ANCHOR_SIZES)), build_cell_keys))


def _clamp_bounds(bbox: Column) -> list[Column]:
    return [
        clamp_coordinate(bound)
        for bound in (bbox.xmin, bbox.ymin, bbox.xmax, bbox.ymax)
    ]
