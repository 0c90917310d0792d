"""Writes simplified vector tiles as GeoJSON, using the standard XYZ web map tiling scheme."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    atan,
    coalesce,
    col,
    count,
    degrees,
    explode,
    format_string,
    greatest,
    least,
    lit,
    radians,
    sequence,
    sinh,
    struct,
    tan,
    to_json,
    when,
)

from landledger import scratch
from landledger.conventions import BBOX_COLUMNS, FOOTPRINT
from landledger.functions import geometry, grid
from landledger.operators import zone_join
from landledger.sources import json_lists

TILE_KEY = ["map_year", "zoom", "tile_x", "tile_y"]

_PROPERTIES_SCHEMA = "struct<n_clearings bigint, area_deg2 float>"
_FEATURE_COLLECTION_PREFIX = '{"type":"FeatureCollection","features":['
_TILE_PIXELS = 256
# Latitude limit of the Web Mercator projection.
_MAX_LATITUDE = math.degrees(math.atan(math.sinh(math.pi)))


def write_tiles(
    clearings: DataFrame,
    output_dir: str,
    zooms: Sequence[int],
    min_shape_pixels: float = 2,
) -> DataFrame:
    """Write a FeatureCollection ``<year>/<zoom>/<x>/<y>.geojson`` for each tile with a clearing.

    Shapes are clipped to the tile and simplified with a half-pixel tolerance. Those smaller than
    ``min_shape_pixels`` are aggregated into one square per pixel; pass 0 to keep every outline.
    Each feature records its ``n_clearings`` and unsimplified ``area_deg2``. Areas beyond the Web
    Mercator limit of 85.05 degrees north and south are omitted. Returns one row per file.
    """
    features = scratch.checkpoint(
        _features(_clip_to_tiles(clearings, zooms), min_shape_pixels)
    )
    with_path = features.withColumn(
        "path", format_string("%d/%d/%d/%d.geojson", *TILE_KEY)
    )
    writer_columns = {
        "opening": lit(_FEATURE_COLLECTION_PREFIX),
        "order": col("feature"),
        "item": col("feature"),
    }
    files = json_lists.write_lists(with_path.withColumns(writer_columns), output_dir)
    totals = with_path.groupBy(*TILE_KEY, "path").agg(
        F.sum("n_clearings").alias("n_clearings"), F.sum("area_deg2").alias("area_deg2")
    )
    return totals.join(files, "path").selectExpr(
        *TILE_KEY,
        "path",
        "n_items AS n_features",
        "n_clearings",
        "area_deg2",
        "n_bytes",
    )


def _clip_to_tiles(clearings: DataFrame, zooms: Sequence[int]) -> DataFrame:
    xmin, ymin, xmax, ymax = map(col, BBOX_COLUMNS)
    n_tiles = F.pow(lit(2.0), "zoom")
    tiled = (
        clearings.select(
            "map_year", *FOOTPRINT, explode(lit(list(zooms))).alias("zoom")
        )
        .withColumn(
            "tile_x", explode(sequence(_tile_x(xmin, n_tiles), _tile_x(xmax, n_tiles)))
        )
        .withColumn(
            "tile_y", explode(sequence(_tile_y(ymax, n_tiles), _tile_y(ymin, n_tiles)))
        )
        .withColumn(
            "zone_box",
            geometry.evaluate_once(_tile_bounds(col("tile_x"), col("tile_y"), n_tiles)),
        )
    )
    crosses_edge = ~grid.box_within(struct(*BBOX_COLUMNS), col("zone_box"))
    clip_polygon = when(crosses_edge, _bbox_to_polygon(col("zone_box")))
    return zone_join.clip_overlapping(tiled.withColumn("zone_geom", clip_polygon))


def _features(clipped: DataFrame, min_shape_pixels: float) -> DataFrame:
    xmin, ymin, xmax, ymax = map(col, BBOX_COLUMNS)
    n_pixels = F.pow(lit(2.0), "zoom") * _TILE_PIXELS
    pixel_deg = 360 / n_pixels

    def clamp_to_tile(pixel: Column, tile_col: str) -> Column:
        return greatest(pixel, col(tile_col) * _TILE_PIXELS)

    is_small = greatest(xmax - xmin, ymax - ymin) < min_shape_pixels * pixel_deg
    aggregated = clipped.groupBy(
        *TILE_KEY,
        when(is_small, clamp_to_tile(_tile_x(xmin, n_pixels), "tile_x")).alias(
            "pixel_x"
        ),
        when(is_small, clamp_to_tile(_tile_y(ymax, n_pixels), "tile_y")).alias(
            "pixel_y"
        ),
        when(~is_small, geometry.simplify("shared_geom", pixel_deg / 2)).alias(
            "outline"
        ),
    ).agg(count("*").alias("n_clearings"), F.sum("overlap_deg2").alias("area_deg2"))
    pixel_polygon = _bbox_to_polygon(
        _tile_bounds(col("pixel_x"), col("pixel_y"), n_pixels)
    )
    feature = struct(
        lit("Feature").alias("type"),
        struct("n_clearings", "area_deg2").cast(_PROPERTIES_SCHEMA).alias("properties"),
        geometry.geojson(coalesce("outline", pixel_polygon)).alias("geometry"),
    )
    return aggregated.select(
        *TILE_KEY, "n_clearings", "area_deg2", to_json(feature).alias("feature")
    )


def _tile_x(longitude: Column, grid_size: Column) -> Column:
    return _clamped_tile_index((longitude + 180) / 360, grid_size)


def _tile_y(latitude: Column, grid_size: Column) -> Column:
    clamped = least(greatest(latitude, lit(-_MAX_LATITUDE)), lit(_MAX_LATITUDE))
    return _clamped_tile_index(
        (1 - asinh(tan(radians(clamped))) / math.pi) / 2, grid_size
    )


def _clamped_tile_index(fraction: Column, grid_size: Column) -> Column:
    return least(greatest(fraction * grid_size, lit(0.0)), grid_size - 1).cast("int")


def _tile_bounds(x: Column, y: Column, grid_size: Column) -> Column:
    west, east = (edge / grid_size * 360 - 180 for edge in (x, x + 1))
    south, north = (
        degrees(atan(sinh(math.pi * (1 - 2 * edge / grid_size)))) for edge in (y + 1, y)
    )
    return grid.make_box(west, south, east, north)


def _bbox_to_polygon(bbox: Column) -> Column:
    return geometry.rectangle(*[bbox[name] for name in BBOX_COLUMNS])
