"""Spatial self-join on a hierarchical grid whose levels adapt to the shapes' sizes.

Each shape is indexed at the finest level whose cells are at least twice its size, and probes that
level and all coarser levels in use. A cell thus holds only shapes of about its own size, of which
few fit side by side, so dense regions need no more comparisons per shape than sparse ones.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    lit,
    log2,
    pmod,
    struct,
    when,
)

from landledger.conventions import BBOX_COLUMNS, MIN_OVERLAP_DEG2
from landledger.functions import geometry, grid
from landledger.operators.joins import salted_join

# Cells at grid level n are 2 ** n degrees wide; only every third level is used.
_GRID_STEP = 3
_FINEST_GRID = -27
# Added to the search distance so that rounding errors cannot drop a pair at exactly that distance.
_TOLERANCE_DEG = 1e-12


def nearby_pairs(
    shapes: DataFrame, id_col: str, join_keys: Sequence[str] = (), within: float = 0.0
) -> DataFrame:
    """Return the unique row pairs whose bounding boxes are at most ``within`` apart on both axes.

    Paired rows match on ``join_keys``, within which ``id_col`` must be unique. They are returned as
    the structs ``a`` and ``b``, where ``b`` is at the same or a coarser grid level. ``shapes`` is
    read several times and should be materialized.
    """
    margin = within + _TOLERANCE_DEG if within else 0.0
    xmin, ymin, xmax, ymax = map(col, BBOX_COLUMNS)
    extent = greatest(xmax - xmin, ymax - ymin) + margin
    min_level = greatest(ceil(log2(extent * 2)), lit(_FINEST_GRID)).cast("int")
    assigned_level, levels = _choose_grids(shapes, min_level)
    with_level = shapes.select(
        *join_keys, struct("*").alias("shape"), assigned_level.alias("own_grid")
    )

    exploded = with_level.withColumn("grid", explode(lit(levels).cast("array<int>")))
    probe_side = exploded.where("grid >= own_grid")
    index_side = with_level.withColumnRenamed("own_grid", "grid")
    pairs = salted_join(
        _explode_to_cells(probe_side, margin).withColumnRenamed("shape", "a"),
        _explode_to_cells(index_side, margin).withColumnRenamed("shape", "b"),
        ["cell_x", "cell_y", "grid", *join_keys],
    )
    a = _expand_bbox(col("a"), margin)
    b = _expand_bbox(col("b"), margin)
    is_ordered = (col("grid") > col("own_grid")) | (col("a")[id_col] < col("b")[id_col])
    # Deduplicate by keeping each pair only in the cell containing its overlap's lower-left corner.
    in_reference_cell = (
        grid.index(greatest(a.xmin, b.xmin), _cell_size()) == col("cell_x")
    ) & (grid.index(greatest(a.ymin, b.ymin), _cell_size()) == col("cell_y"))
    return pairs.where(
        is_ordered & grid.boxes_intersect(a, b) & in_reference_cell
    ).select(*join_keys, "a", "b")


def cross_year_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pairs whose ``map_year`` differs, adding ``earlier`` and ``later`` structs."""
    a, b = col("a"), col("b")
    a_is_earlier = a.map_year < b.map_year
    return pairs.where(a.map_year != b.map_year).withColumns(
        {
            "earlier": when(a_is_earlier, a).otherwise(b),
            "later": when(a_is_earlier, b).otherwise(a),
        }
    )


def intersecting_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pairs whose footprints intersect, including those that only touch."""
    return pairs.withColumn(
        "meet", geometry.evaluate_once(geometry.meets("a.geom", "b.geom"))
    ).where("meet")


def overlapping_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pairs that overlap rather than just touch, with the area as ``overlap_deg2``."""
    overlap_area = geometry.evaluate_once(
        geometry.clip("a.geom", "b.geom")["area_deg2"]
    )
    candidates = pairs.where(grid.boxes_overlap(col("a"), col("b")))
    with_overlap = candidates.withColumn("overlap_deg2", overlap_area)
    return with_overlap.where(col("overlap_deg2") > MIN_OVERLAP_DEG2)


def _choose_grids(shapes: DataFrame, min_level: Column) -> tuple[Column, list[int]]:
    """Return each shape's grid level, at least ``min_level``, and the list of all levels in use.

    Every coarser level in use adds one more copy of each shape to the shuffle. Levels are therefore
    spaced several steps apart and aligned so that one falls on the 90th percentile of ``min_level``.
    """
    histogram = sorted(shapes.groupBy(min_level).count().collect())
    cumulative = list(itertools.accumulate(count for _, count in histogram))
    p90_level = next(
        (
            level
            for (level, _), n in zip(histogram, cumulative)
            if n >= 0.9 * cumulative[-1]
        ),
        0,
    )
    used_levels = {level + (p90_level - level) % _GRID_STEP for level, _ in histogram}
    return min_level + pmod(p90_level - min_level, lit(_GRID_STEP)), sorted(used_levels)


def _cell_size() -> Column:
    return F.pow(lit(2.0), "grid")


def _expand_bbox(bbox: Column, margin: float) -> Column:
    return grid.make_box(bbox.xmin, bbox.ymin, bbox.xmax + margin, bbox.ymax + margin)


def _explode_to_cells(df: DataFrame, margin: float) -> DataFrame:
    bbox = _expand_bbox(col("shape"), margin)
    with_cell_x = df.withColumn(
        "cell_x", explode(grid.cell_range(bbox.xmin, bbox.xmax, _cell_size()))
    )
    return with_cell_x.withColumn(
        "cell_y", explode(grid.cell_range(bbox.ymin, bbox.ymax, _cell_size()))
    )
