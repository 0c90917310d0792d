"""Spatial join of many small shapes to zones, implemented as a single equi-join on grid cells.

Zones are large and have long boundaries, so each is split into one tile per grid cell. A tile
stores only the part of the boundary near its cell, and no geometry if the cell is inside the zone.
Tiles extend slightly past the top and right edges of their cell. A shape therefore joins only on
the cell of its lower-left corner, which avoids replicating shapes and producing duplicate pairs.

The few shapes too large for a tile are joined to whole zones instead. To support this, each zone is
also indexed once by its anchor cell, and an oversized shape probes all candidate anchors.

Tiles are broadcast if their measured size allows, which avoids shuffling the shapes. Otherwise both
sides are shuffled by cell, and skewed cells are salted.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    explode,
    explode_outer,
    lit,
    struct,
    when,
    zeroifnull,
)

from landledger import settings
from landledger.conventions import BBOX_COLUMNS, FOOTPRINT, MIN_OVERLAP_DEG2
from landledger.functions import geometry, grid
from landledger.operators.joins import Lookup

# Distance a tile extends beyond its cell, as a fraction of the cell size.
_CELL_MARGIN = 1 / 16


class ZoneIndex:
    """Spatial index of zone footprints. Other zone columns pass through to the joined pairs.

    Pairs include ``zone_box`` and ``zone_geom``. The latter equals the zone within the shape's
    bounding box, and is null if that box is inside the zone or if the index is ``boxes_only``.
    """

    def __init__(self, zones: DataFrame, boxes_only: bool = False):
        self._cell_size = settings.ZONE_CELL_DEG.get(zones.sparkSession)
        self._tiles = Lookup.measured(self._cut(zones, boxes_only))

    def candidates(self, shapes: DataFrame, keep_unmatched: bool = False) -> DataFrame:
        """Return footprint-zone pairs whose bounding boxes intersect, pruning some disjoint pairs.

        With ``keep_unmatched``, every shape appears at least once. Unmatched rows have null in all
        zone columns, and one shape can produce several unmatched rows.
        """
        bbox = struct(*BBOX_COLUMNS)
        cells = when(self._fits_tile, array(self._own_cell))
        keyed_shapes = shapes.withColumn(
            "cell", explode(cells.otherwise(grid.candidate_anchors(bbox)))
        )
        bbox_intersects = grid.boxes_intersect(bbox, col("zone_box"))
        if not keep_unmatched:
            pairs = self._tiles.attach(
                keyed_shapes, ["cell"], salt_by=_deterministic_columns(shapes)
            )
            return pairs.where(bbox_intersects).drop("cell", "whole")
        masked_columns = {
            name: when(bbox_intersects, col(name)) for name in self._tiles.rows.columns
        }
        pairs = self._tiles.attach(
            keyed_shapes, ["cell"], "left", _deterministic_columns(shapes)
        )
        return pairs.withColumns(masked_columns).drop("cell", "whole")

    def own_zone(self, shapes: DataFrame, join_key: str) -> DataFrame:
        """Return one row per footprint, left-joined on ``join_key`` to its zone if it is nearby."""
        cell = when(self._fits_tile, self._own_cell).otherwise(0)
        keyed_shapes = shapes.withColumns({"whole": ~self._fits_tile, "cell": cell})
        tiles = self._tiles.narrowed(
            lambda df: df.withColumn(
                "cell", when(col("whole"), 0).otherwise(col("cell"))
            )
        )
        pairs = tiles.attach(
            keyed_shapes,
            [join_key, "whole", "cell"],
            "left",
            _deterministic_columns(shapes),
        )
        return pairs.drop("cell", "whole")

    def _cut(self, zones: DataFrame, boxes_only: bool) -> DataFrame:
        size = self._cell_size
        other_columns = [name for name in zones.columns if name not in FOOTPRINT]
        xmin, ymin, xmax, ymax = (
            grid.clamp_coordinate(col(name)) for name in BBOX_COLUMNS
        )
        # A null x index is a sentinel for the whole zone.
        x_indices = array_append(
            grid.cell_range(xmin - size * _CELL_MARGIN * 2, xmax, size), None
        )
        is_whole_zone = col("x").isNull()
        y_indices = when(
            ~is_whole_zone, grid.cell_range(ymin - size * _CELL_MARGIN * 2, ymax, size)
        )
        cells = zones.withColumn("x", explode(x_indices)).withColumn(
            "y", explode_outer(y_indices)
        )
        x, y = col("x"), col("y")
        if boxes_only:
            tile = struct(lit(None).cast("binary").alias("geom"))
        else:
            trimmed = geometry.trim_to_bbox(
                "geom", x * size, y * size, self._far_edge(x), self._far_edge(y)
            )
            tile = when(
                is_whole_zone, struct(lit(False).alias("fills"), "geom")
            ).otherwise(trimmed)
        zone_box = struct(*BBOX_COLUMNS).alias("zone_box")
        tiles = cells.select(
            *other_columns,
            zone_box,
            "x",
            "y",
            geometry.evaluate_once(tile).alias("tile"),
        )
        tile_cell = grid.cell_key(lit(0), x, y)
        cell = when(is_whole_zone, grid.anchor(col("zone_box"))).otherwise(tile_cell)
        return tiles.where(col("tile").isNotNull()).select(
            cell.alias("cell"),
            is_whole_zone.alias("whole"),
            *other_columns,
            "zone_box",
            col("tile.geom").alias("zone_geom"),
        )

    def _far_edge(self, cell_index: Column) -> Column:
        return (cell_index + (1 + _CELL_MARGIN)) * self._cell_size

    @cached_property
    def _corner_cell(self) -> list[Column]:
        return [
            grid.index(grid.clamp_coordinate(col(name)), self._cell_size)
            for name in BBOX_COLUMNS[:2]
        ]

    @cached_property
    def _own_cell(self) -> Column:
        return grid.cell_key(lit(0), *self._corner_cell)

    @cached_property
    def _fits_tile(self) -> Column:
        x, y = self._corner_cell
        size = self._cell_size
        tile_bbox = grid.make_box(
            x * size, y * size, self._far_edge(x), self._far_edge(y)
        )
        return grid.box_within(struct(*BBOX_COLUMNS), tile_bbox)


def filter_intersecting(pairs: DataFrame) -> DataFrame:
    """Filter to intersecting pairs and add ``covered``, true if the zone covers the shape."""
    covered = when(col("zone_geom").isNull(), True).otherwise(
        geometry.covered_by_if_intersects("geom", "zone_geom")
    )
    flagged_pairs = pairs.withColumn("covered", geometry.evaluate_once(covered))
    return flagged_pairs.where(col("covered").isNotNull())


def with_intersection(pairs: DataFrame) -> DataFrame:
    """Clip each candidate pair, adding ``covered``, ``shared_geom`` and its area ``overlap_deg2``.

    A covered shape is left unclipped, and one that only touches the zone yields an empty
    MultiPolygon. For disjoint pairs, ``covered`` is null and the overlap is 0. ``shared_deg2`` is
    the area before the sliver threshold is applied, for callers that apply it to a sum.
    """
    unclipped = struct(lit(True).alias("covered"), "geom", "area_deg2")
    clip = when(col("zone_geom").isNotNull(), geometry.clip("geom", "zone_geom")).when(
        col("zone_box").isNotNull(), unclipped
    )
    has_overlap = col("clip.covered") | (col("clip.area_deg2") > MIN_OVERLAP_DEG2)
    intersection_columns = {
        "covered": col("clip.covered"),
        "shared_geom": when(has_overlap, col("clip.geom")).otherwise(geometry.empty()),
        "shared_deg2": zeroifnull("clip.area_deg2"),
        "overlap_deg2": geometry.overlap(col("clip.area_deg2")),
    }
    clipped_pairs = pairs.withColumn("clip", geometry.evaluate_once(clip)).withColumns(
        intersection_columns
    )
    return clipped_pairs.drop("clip", "zone_geom", "zone_box")


def clip_intersecting(pairs: DataFrame) -> DataFrame:
    """Apply ``with_intersection`` and keep the pairs that intersect."""
    return with_intersection(pairs).where(col("covered").isNotNull())


def clip_overlapping(pairs: DataFrame) -> DataFrame:
    """Apply ``with_intersection`` and keep the pairs with a positive overlap area."""
    return with_intersection(pairs).where(col("overlap_deg2") > 0)


def _deterministic_columns(shapes: DataFrame) -> list[str]:
    """Return columns stable across task retries; a merged shape's bytes and area may vary."""
    return [name for name in shapes.columns if name not in ("geom", "area_deg2")]
