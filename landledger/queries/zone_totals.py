"""Cleared area per zone, computed directly from the source polygons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    create_map,
    explode,
    isnotnull,
    least,
    lit,
    when,
)

from landledger import scratch
from landledger.conventions import (
    BBOX_COLUMNS,
    DISTRICTS,
    RESERVES,
    TERRITORIES,
    UNIT_KEY,
)
from landledger.functions import geometry, grid
from landledger.operators import dissolve, shapes, zone_join
from landledger.operators.dimensions import Dimensions
from landledger.operators.zone_join import ZoneIndex
from landledger.queries.inputs import read_clearings, read_dimensions


def cleared_area_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clearing count and total overlap area per zone, biome and year."""
    clearings = read_clearings(spark, data_dir)
    dims = read_dimensions(spark, data_dir)
    totals = _totals_by_zone(
        clearings,
        dims,
        count("*").alias("n_clearings"),
        F.sum("overlap_deg2").alias("area_deg2"),
    )
    with_names = totals.join(dims.zone_names, "gid")
    return with_names.select(
        *UNIT_KEY, "id_loi", "gid", "zone_name", "n_clearings", "area_deg2"
    )


def cleared_km2_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ellipsoidal cleared area in square kilometres per zone, biome and year."""
    clearings = read_clearings(spark, data_dir)
    dims = read_dimensions(spark, data_dir)
    area = F.sum(geometry.ellipsoid_area("shared_geom")).alias("area_km2")
    return _totals_by_zone(clearings, dims, area).select(
        *UNIT_KEY, "id_loi", "gid", "area_km2"
    )


def reserve_clearing_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's yearly cleared area and the share inside any reserve or territory."""
    clearings = read_clearings(spark, data_dir)
    dims = read_dimensions(spark, data_dir)
    clipped = zone_join.clip_overlapping(
        ZoneIndex(dims.zones([DISTRICTS])).candidates(clearings)
    )
    # Reuse the clearing's bounding box: it is not tight, but still contains the clipped part.
    parts = clipped.selectExpr(
        *UNIT_KEY,
        "uid",
        "gid AS district",
        "shared_geom AS geom",
        "overlap_deg2 AS area_deg2",
        *BBOX_COLUMNS,
    )
    protected_index = ZoneIndex(dims.zones([RESERVES, TERRITORIES]))
    pairs = zone_join.with_intersection(
        protected_index.candidates(parts, keep_unmatched=True)
    )
    # Protected zones overlap each other, so union the intersections to avoid double counting.
    per_part = pairs.groupBy(*UNIT_KEY, "uid", "district", "area_deg2").agg(
        bool_or("covered").alias("covered"),
        geometry.union_agg(when(~col("covered"), col("shared_geom"))).alias("ground"),
    )
    protected_area = when(col("covered"), col("area_deg2")).when(
        isnotnull("ground"), geometry.area("ground")
    )
    totals = per_part.groupBy(*UNIT_KEY, col("district").alias("gid")).agg(
        F.sum("area_deg2").alias("area_deg2"),
        F.sum(geometry.overlap(protected_area)).alias("protected_deg2"),
    )
    return totals.withColumn(
        "protected_share", _capped_ratio("protected_deg2", "area_deg2")
    )


def reserve_edge_pressure(
    spark: SparkSession, data_dir: str, buffer_deg: float = 0.1
) -> DataFrame:
    """Return the cleared area inside each reserve and in the buffer ring around it."""
    clearings = read_clearings(spark, data_dir)
    dims = read_dimensions(spark, data_dir)
    reserves = dims.zones([RESERVES])
    side_geoms = create_map(
        lit("inside"), "geom", lit("belt"), geometry.belt("geom", buffer_deg)
    )
    zones = shapes.with_area_and_bbox(
        reserves.select("gid", explode(side_geoms).alias("side", "geom"))
    )
    pairs = zone_join.clip_overlapping(ZoneIndex(zones).candidates(clearings))
    agg_exprs = [
        F.sum(when(col("side") == side, col("overlap_deg2"))).alias(f"{side}_deg2")
        for side in ("inside", "belt")
    ]
    return (
        reserves.select("gid")
        .join(pairs.groupBy("gid").agg(*agg_exprs), "gid", "left")
        .fillna(0)
    )


def remaining_land_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's all-time cleared area and remaining area, counting overlaps only once."""
    clearings = read_clearings(spark, data_dir)
    dims = read_dimensions(spark, data_dir)
    zones = scratch.checkpoint(dims.zones())
    mask = dissolve.merge_cells(
        dissolve.split_into_adaptive_cells(clearings.drop(*UNIT_KEY, "uid"))
    )
    pairs = zone_join.clip_intersecting(ZoneIndex(zones).candidates(mask))
    cleared = pairs.groupBy("gid").agg(
        geometry.overlap(F.sum("shared_deg2")).alias("cleared_deg2")
    )
    zone_areas = zones.select("gid", col("area_deg2").alias("zone_deg2"))
    zones = zone_areas.join(cleared, "gid", "left").fillna(0)
    return dims.layer_links.attach(zones, ["gid"], salt_by=["gid"]).select(
        "id_loi",
        "gid",
        "zone_deg2",
        "cleared_deg2",
        _capped_ratio("cleared_deg2", "zone_deg2").alias("cleared_share"),
        geometry.overlap(col("zone_deg2") - col("cleared_deg2")).alias(
            "remaining_deg2"
        ),
    )


def quick_zone_estimate(
    spark: SparkSession, data_dir: str, cell_deg: float = 1 / 64
) -> DataFrame:
    """Estimate each zone's cleared area without clipping geometries.

    Each clearing's area is assigned to the grid cell of its first vertex, and each cell to the
    zones containing its centre. Only clearings within 0.71 cells of a border can be misassigned.
    """
    clearings = read_clearings(spark, data_dir)
    dims = read_dimensions(spark, data_dir)
    zones = scratch.checkpoint(dims.zones())
    vertices = clearings.select(
        "area_deg2", geometry.fields(geometry.first_vertex("geom"))
    )
    centre = [
        ((grid.index(col(axis), cell_deg) + 0.5) * cell_deg).alias(axis)
        for axis in "xy"
    ]
    cells = vertices.groupBy(*centre).agg(F.sum("area_deg2").alias("area_deg2"))
    points = cells.withColumns(
        {**grid.point_box("x", "y"), "geom": geometry.point("x", "y")}
    )
    pairs = zone_join.filter_intersecting(ZoneIndex(zones).candidates(points))
    totals = pairs.groupBy("gid").agg(F.sum("area_deg2").alias("area_deg2"))
    estimates = zones.select("gid").join(totals, "gid", "left").fillna(0)
    with_layers = dims.layer_links.attach(estimates, ["gid"], salt_by=["gid"])
    return with_layers.select("id_loi", "gid", "area_deg2")


def _totals_by_zone(
    clearings: DataFrame, dims: Dimensions, *agg_exprs: Column
) -> DataFrame:
    pairs = zone_join.clip_overlapping(ZoneIndex(dims.zones()).candidates(clearings))
    return dims.layer_links.attach(
        pairs.groupBy(*UNIT_KEY, "gid").agg(*agg_exprs), ["gid"], salt_by=UNIT_KEY
    )


def _capped_ratio(numerator_col: str, denominator_col: str) -> Column:
    return least(col(numerator_col) / col(denominator_col), lit(1.0))
