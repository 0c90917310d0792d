"""Dissolves footprints at scale by splitting them into grid cells and unioning per cell."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from landledger import scratch, settings
from landledger.conventions import BBOX_COLUMNS, FOOTPRINT, MIN_OVERLAP_DEG2
from landledger.functions import geometry, grid
from landledger.operators.joins import Lookup
from landledger.operators.shapes import with_area_and_bbox

CELL_KEY = ["cell_x", "cell_y", "cell_size"]

_BLOCK_CELLS = 128
_INITIAL_CELL_DEG = 1 / 32
_SPLIT_FACTOR = 4


def split_into_cells(shapes: DataFrame, cell_size: Column) -> DataFrame:
    """Return one row per footprint and overlapping cell, with the footprint clipped to the cell.

    Adds ``cell_x`` and ``cell_y``. Footprints are split into blocks of cells first, to avoid
    holding all parts of a very large footprint in memory at once.
    """
    blocks = _explode_grid_parts(shapes, cell_size * _BLOCK_CELLS).drop(
        "cell_x", "cell_y"
    )
    return _explode_grid_parts(blocks, cell_size)


def totals_by_cell(clearings: DataFrame, cells_per_degree: Sequence[int]) -> DataFrame:
    """Aggregate ``n_clearings`` and ``area_deg2`` by cell and year at each grid resolution."""
    resolution = explode(lit(list(cells_per_degree))).alias("cells_per_degree")
    exploded = clearings.select("map_year", *FOOTPRINT, resolution)
    cell_cols = [col(name).cast("int").alias(name) for name in ("cell_x", "cell_y")]
    return (
        split_into_cells(exploded, 1 / col("cells_per_degree"))
        .where(col("area_deg2") > MIN_OVERLAP_DEG2)
        .groupBy("cells_per_degree", *cell_cols, "map_year")
        .agg(count("*").alias("n_clearings"), F.sum("area_deg2").alias("area_deg2"))
    )


def split_into_adaptive_cells(shapes: DataFrame) -> DataFrame:
    """Split footprints into non-overlapping grid cells, using smaller cells in dense areas.

    A cell is subdivided while it exceeds the byte limit, unless its parts are about as large as the
    new cells would be. Such parts overlap, so partial aggregation shrinks them before the shuffle.
    ``is_first`` flags one part of each footprint.
    """
    max_cell_bytes = settings.DISSOLVE_CELL_BYTES.get(shapes.sparkSession)
    extent = greatest(col("xmax") - col("xmin"), col("ymax") - col("ymin"))
    pending = shapes.withColumn("is_first", lit(True))
    cell_size = _INITIAL_CELL_DEG
    completed = []
    while True:
        clipped = split_into_cells(pending, lit(cell_size))
        parts = scratch.materialize(clipped.withColumn("cell_size", lit(cell_size)))
        cell_size /= _SPLIT_FACTOR
        small_parts = parts.where(extent < cell_size)
        cell_bytes = small_parts.groupBy(*CELL_KEY).agg(
            F.sum(length("geom")).alias("bytes")
        )
        oversized_cells = Lookup.measured(
            cell_bytes.where(col("bytes") > max_cell_bytes).select(*CELL_KEY)
        )
        if oversized_cells.is_empty:
            return reduce(DataFrame.unionByName, completed, parts)
        completed.append(oversized_cells.attach(parts, CELL_KEY, "left_anti"))
        pending = oversized_cells.attach(parts, CELL_KEY, "left_semi").drop(*CELL_KEY)


def merge_cells(parts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Union the parts into one footprint per cell and ``group_cols``."""
    return with_area_and_bbox(
        parts.groupBy(*CELL_KEY, *group_cols).agg(
            geometry.union_agg("geom").alias("geom")
        )
    )


def _explode_grid_parts(shapes: DataFrame, cell_size: Column) -> DataFrame:
    xmin, ymin, xmax, ymax = map(col, BBOX_COLUMNS)
    x = grid.index(xmin, cell_size)
    y = grid.index(ymin, cell_size)
    in_one_cell = (xmax <= (x + 1) * cell_size) & (ymax <= (y + 1) * cell_size)
    single_part = array(struct(x.alias("cell_x"), y.alias("cell_y"), *FOOTPRINT))
    parts = when(in_one_cell, single_part).otherwise(
        geometry.split_by_grid("geom", cell_size)
    )
    passthrough_cols = [name for name in shapes.columns if name not in FOOTPRINT]
    exploded = shapes.select(
        *passthrough_cols, posexplode(parts).alias("part_no", "part")
    )
    if "is_first" in passthrough_cols:
        exploded = exploded.withColumn(
            "is_first", col("is_first") & (col("part_no") == 0)
        )
    return exploded.select(*passthrough_cols, "part.*")
