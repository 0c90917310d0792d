"""Spatially partitioned clearings, so that bounding box queries read only nearby files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    floor,
    greatest,
    isnull,
    lit,
    pmod,
    struct,
    when,
)

from landledger.conventions import BBOX_COLUMNS, SOURCE_KEY
from landledger.functions import geometry, grid
from landledger.operators import zone_join
from landledger.sources.store import FOOTPRINT_COLUMNS
from landledger.sources.table import Layout, Table

LAYOUT = Layout(
    {
        "biome": "string",
        "uid": "bigint",
        "map_year": "int",
        **FOOTPRINT_COLUMNS,
        "block_x": "int",
        "block_y": "int",
    },
    ["block_x", "block_y"],
)
_BLOCK_DEG = 8
_CURVE_BITS = 16


class MapStore:
    """A table partitioned by grid block and Z-ordered within each partition.

    A clearing is assigned to the block containing its lower left corner, or to the null partition
    if it is larger than a block. Partition pruning avoids listing distant files, and Parquet
    statistics on the bounding box columns let queries skip distant row groups.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, LAYOUT)

    def create(self, clearings_df: DataFrame) -> None:
        xmin, ymin, xmax, ymax = map(col, BBOX_COLUMNS)
        fits_in_block = greatest(xmax - xmin, ymax - ymin) < _BLOCK_DEG
        spatial_keys = {
            "block_x": when(fits_in_block, _block_index(xmin)),
            "block_y": when(fits_in_block, _block_index(ymin)),
            "curve": _z_order(xmin, ymin),
        }
        partitioned_df = clearings_df.withColumns(spatial_keys).repartitionByRange(
            *spatial_keys, *SOURCE_KEY
        )
        self.table.create(partitioned_df.sortWithinPartitions(*spatial_keys))

    def window(self, bbox: Sequence[float]) -> DataFrame:
        """Return the clearings that intersect ``bbox``, including its boundary.

        ``geom`` and ``area_deg2`` describe each clearing after clipping to the box.
        """
        xmin, ymin, xmax, ymax = bounds = [lit(float(bound)) for bound in bbox]
        partition_filter = isnull("block_x") | (
            col("block_x").between(_block_index(xmin) - 1, _block_index(xmax))
            & col("block_y").between(_block_index(ymin) - 1, _block_index(ymax))
        )
        query_bbox = grid.make_box(*bounds)
        clearing_bbox = struct(*BBOX_COLUMNS)
        candidates_df = self.table.read().where(
            partition_filter & grid.boxes_intersect(clearing_bbox, query_bbox)
        )
        clip_geom = when(
            ~grid.box_within(clearing_bbox, query_bbox), geometry.rectangle(*bounds)
        )
        clipped_df = zone_join.clip_intersecting(
            candidates_df.withColumns({"zone_box": query_bbox, "zone_geom": clip_geom})
        )
        return clipped_df.selectExpr(
            *SOURCE_KEY, "map_year", "overlap_deg2 AS area_deg2", "shared_geom AS geom"
        )


def _block_index(coordinate: Column) -> Column:
    return grid.index(grid.clamp_coordinate(coordinate), _BLOCK_DEG).cast("int")


def _z_order(x: Column, y: Column) -> Column:
    """Compute the Z-order (Morton) code within a block by interleaving the x and y offset bits.

    Parsing a binary string as base 4 inserts a zero between adjacent bits.
    """

    def spread_bits(coordinate: Column) -> Column:
        offset = floor(
            pmod(coordinate, lit(_BLOCK_DEG)) * (1 << _CURVE_BITS) / _BLOCK_DEG
        )
        return conv(F.bin(offset), 4, 10).cast("bigint")

    return spread_bits(x) * 2 + spread_bits(y)
