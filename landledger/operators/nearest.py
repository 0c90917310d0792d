"""Exact nearest-zone search with no distance limit and no brute-force comparison.

Similarly sized shapes in one grid cell form a neighbourhood and share one search. The distance from
its centre to a sampled zone vertex bounds the search radius. Within that radius, only zones almost
as close to the centre as the closest one can be nearest to any of its shapes. Exact distances are
then computed from each shape to these candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    hypot,
    lit,
    log2,
    sequence,
    struct,
    when,
)

from landledger import scratch
from landledger.conventions import BBOX_COLUMNS
from landledger.functions import geometry, grid
from landledger.operators.joins import Lookup
from landledger.operators.zone_join import ZoneIndex

# Distances within this many degrees of each other are treated as equal.
TIE_TOLERANCE_DEG = 1e-12
# The minimum neighbourhood cell size is 2 ** _NEIGHBOURHOOD_GRID degrees.
_NEIGHBOURHOOD_GRID = -3
# Cell sizes used to find a zone vertex near each centre; two of the largest cells span the globe.
_LANDMARK_SIZES = [2.0**power for power in range(-2, 9)]


def nearest_zones(
    shapes: DataFrame, keys: Sequence[str], zones: DataFrame
) -> DataFrame:
    """Return each footprint's ``keys`` with the nearest zone's ``gid`` and ``distance_deg``.

    Ties are broken by the smallest gid. Both columns are null only if there are no zones.
    """
    zone_lookup = Lookup.measured(zones.select("gid", "geom", *BBOX_COLUMNS))
    shapes = scratch.materialize(
        shapes.select(
            *keys, "geom", *BBOX_COLUMNS, _neighbourhood_key().alias("neighbourhood")
        )
    )
    candidates = Lookup.measured(
        _find_candidate_zones(
            _with_search_radius(_bounding_circles(shapes), zone_lookup.rows),
            zone_lookup,
        )
    )
    pairs = candidates.attach(shapes.drop(*BBOX_COLUMNS), ["neighbourhood"], "left")
    pairs = zone_lookup.select("gid", col("geom").alias("zone_geom")).attach(
        pairs, ["gid"], "left"
    )
    distance = when(col("gid").isNotNull(), geometry.distance("geom", "zone_geom"))
    pair_distances = pairs.select(*keys, "gid", distance.alias("distance"))
    min_distance = F.min("distance").over(Window.partitionBy(*keys))
    nearest_gid = when(col("distance") <= col("least") + TIE_TOLERANCE_DEG, col("gid"))
    grouped = pair_distances.withColumn("least", min_distance).groupBy(*keys)
    return grouped.agg(
        F.min(nearest_gid).alias("gid"), F.min("distance").alias("distance_deg")
    )


def _neighbourhood_key() -> Column:
    xmin, ymin, xmax, ymax = (grid.clamp_coordinate(col(name)) for name in BBOX_COLUMNS)
    extent = greatest(xmax - xmin, ymax - ymin)
    grid_level = greatest(ceil(log2(extent)), lit(_NEIGHBOURHOOD_GRID))
    cell_size = F.pow(lit(2.0), grid_level)
    return grid.cell_key(
        grid_level, grid.index(xmin, cell_size), grid.index(ymin, cell_size)
    )


def _bounding_circles(shapes: DataFrame) -> DataFrame:
    """Return the centre ``x``, ``y`` and ``radius`` of each neighbourhood's bounding circle."""
    xmin = F.min("xmin")
    ymin = F.min("ymin")
    xmax = F.max("xmax")
    ymax = F.max("ymax")
    return shapes.groupBy("neighbourhood").agg(
        ((xmin + xmax) / 2).alias("x"),
        ((ymin + ymax) / 2).alias("y"),
        (hypot(xmax - xmin, ymax - ymin) / 2 + TIE_TOLERANCE_DEG).alias("radius"),
    )


def _with_search_radius(circles: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``reach``, an upper bound on the distance from the centre to any shape's nearest zone."""
    cell_key = ["size", "cell_x", "cell_y"]

    def explode_to_grids(points: DataFrame) -> DataFrame:
        exploded = points.withColumn("size", explode(lit(_LANDMARK_SIZES)))
        return exploded.withColumns(
            {
                f"cell_{axis}": grid.index(
                    grid.clamp_coordinate(col(axis)), col("size")
                )
                for axis in "xy"
            }
        )

    vertices = explode_to_grids(
        zones.select(geometry.fields(geometry.first_vertex("geom")))
    )
    landmarks = vertices.groupBy(*cell_key).agg(
        F.min(struct("x", "y")).alias("landmark")
    )
    for axis in cell_key[1:]:
        landmarks = landmarks.withColumn(
            axis, explode(sequence(col(axis) - 1, col(axis) + 1))
        )
    distance = hypot(col("landmark.x") - col("x"), col("landmark.y") - col("y"))
    joined = Lookup.measured(landmarks).attach(explode_to_grids(circles), cell_key)
    return joined.groupBy(*circles.columns).agg(
        F.min(distance + 2 * col("radius")).alias("reach")
    )


def _find_candidate_zones(circles: DataFrame, zone_lookup: Lookup) -> DataFrame:
    x = col("x")
    y = col("y")
    search_radius = col("reach")
    search_boxes = circles.withColumns(
        dict(
            zip(
                BBOX_COLUMNS,
                [
                    x - search_radius,
                    y - search_radius,
                    x + search_radius,
                    y + search_radius,
                ],
            )
        )
    )
    candidates = ZoneIndex(zone_lookup.rows, boxes_only=True).candidates(search_boxes)
    candidates = candidates.where(
        grid.box_distance(grid.make_box(x, y, x, y), col("zone_box")) <= search_radius
    )
    centre_distance = geometry.distance(geometry.point(x, y), "geom")
    joined = zone_lookup.select("gid", "geom").attach(candidates, ["gid"])
    return (
        joined.select(
            "neighbourhood", "gid", "radius", centre_distance.alias("distance")
        )
        .withColumn(
            "least", F.min("distance").over(Window.partitionBy("neighbourhood"))
        )
        .where(col("distance") <= col("least") + 2 * col("radius"))
        .select("neighbourhood", "gid")
    )
