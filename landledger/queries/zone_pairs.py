"""Spatial joins between clearings and zones: bounding box, intersection and nearest neighbour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    nullifzero,
    struct,
    when,
)

from landledger.conventions import BBOX_COLUMNS, DISTRICTS, RESERVES, SOURCE_KEY, STATES
from landledger.functions import geometry, grid
from landledger.operators import zone_join
from landledger.operators.dimensions import Dimensions
from landledger.operators.joins import Lookup
from landledger.operators.nearest import nearest_zones
from landledger.operators.zone_join import ZoneIndex
from landledger.queries.inputs import read_clearings, read_dimensions


def bbox_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overlay candidates: clearing-zone pairs whose bounding boxes overlap or touch."""
    clearings = read_clearings(spark, data_dir)
    dims = read_dimensions(spark, data_dir)
    pairs = ZoneIndex(dims.zones(), boxes_only=True).candidates(clearings)
    is_inside = grid.box_within(struct(*BBOX_COLUMNS), col("zone_box"))
    return pairs.select(*SOURCE_KEY, "gid", is_inside.alias("box_inside"))


def intersects_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clearings to the zones they intersect in each layer, flagging those fully covered."""
    clearings = read_clearings(spark, data_dir)
    dims = read_dimensions(spark, data_dir)
    pairs = zone_join.filter_intersecting(ZoneIndex(dims.zones()).candidates(clearings))
    with_layers = dims.layer_links.attach(
        pairs.select(*SOURCE_KEY, "gid", "map_year", "covered"), ["gid"]
    )
    return with_layers.select(*SOURCE_KEY, "id_loi", "gid", "map_year", "covered")


def intersection_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersect each clearing on a zone's border with that zone, keeping areas, lines and points."""
    clearings = read_clearings(spark, data_dir)
    dims = read_dimensions(spark, data_dir)
    pairs = zone_join.filter_intersecting(ZoneIndex(dims.zones()).candidates(clearings))
    intersections = pairs.where(~col("covered")).select(
        *SOURCE_KEY, "gid", geometry.fields(geometry.contact("geom", "zone_geom"))
    )
    return intersections.select(
        *SOURCE_KEY,
        "gid",
        "dimension",
        geometry.overlap(col("area_deg2")).alias("area_deg2"),
        when(col("dimension") == 1, col("line_deg"))
        .otherwise(0.0)
        .alias("touch_length"),
        "geom",
    )


def clip_to_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each clearing to every intersecting zone registered for its dataset."""
    clearings = read_clearings(spark, data_dir)
    dims = read_dimensions(spark, data_dir)
    with_dataset = _biome_datasets(dims).attach(clearings, ["biome"])
    pairs = dims.registrations.attach(
        ZoneIndex(dims.zones()).candidates(with_dataset), ["id_data", "gid"]
    )
    return zone_join.clip_intersecting(pairs).selectExpr(
        *SOURCE_KEY,
        "id_data_loi_loinames",
        "id_loi",
        "covered",
        "overlap_deg2 AS area_deg2",
        "overlap_deg2 / area_deg2 AS share",
        "shared_geom AS geom",
    )


def main_zone_per_clearing(
    spark: SparkSession, data_dir: str, layer: int = DISTRICTS
) -> DataFrame:
    """Return the zone in ``layer`` with the largest overlap for each clearing.

    Near ties are broken by the lowest ``gid``.
    """
    clearings = read_clearings(spark, data_dir)
    dims = read_dimensions(spark, data_dir)
    pairs = ZoneIndex(dims.zones([layer])).candidates(clearings, keep_unmatched=True)
    shares = zone_join.with_intersection(pairs).select(
        *SOURCE_KEY,
        "gid",
        nullifzero(col("overlap_deg2") / col("area_deg2")).alias("share"),
    )
    max_share = F.max("share").over(Window.partitionBy(*SOURCE_KEY))
    top_candidate = when(col("share") >= max_share * (1 - 1e-6), struct("gid", "share"))
    return (
        shares.withColumn("tied", top_candidate)
        .groupBy(*SOURCE_KEY)
        .agg(
            count("share").cast("int").alias("n_districts"), F.min("tied").alias("main")
        )
        .select(*SOURCE_KEY, "n_districts", "main.*")
    )


def nearest_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clearing's nearest reserve and the distance to it, with no distance limit."""
    clearings = read_clearings(spark, data_dir)
    dims = read_dimensions(spark, data_dir)
    return nearest_zones(clearings, [*SOURCE_KEY, "map_year"], dims.zones([RESERVES]))


def overlay_coverage_audit(
    spark: SparkSession, data_dir: str, tolerance: float = 1e-4
) -> DataFrame:
    """Find clearings whose area a state or district overlay would undercount or double-count.

    Both layers should cover the land exactly once, so a clearing's overlaps should sum to its area.
    Gaps, overlapping zones and missing or duplicate registrations cause a mismatch.
    """
    clearings = read_clearings(spark, data_dir)
    dims = read_dimensions(spark, data_dir)
    layers = [STATES, DISTRICTS]
    with_dataset = _biome_datasets(dims).attach(clearings, ["biome"], "left")
    pairs = ZoneIndex(dims.zones(layers)).candidates(with_dataset, keep_unmatched=True)
    pairs = zone_join.with_intersection(pairs).drop("geom", "shared_geom")
    pairs = dims.registrations.attach(pairs, ["id_data", "gid"], "left")

    def aggregate_layer(layer: int) -> Column:
        overlap_area = when(col("id_loi") == layer, col("overlap_deg2")).otherwise(0.0)
        return struct(
            lit(layer).alias("id_loi"),
            count_if(overlap_area > 0).cast("int").alias("n_zones"),
            F.sum(overlap_area).alias("assigned_deg2"),
        )

    totals = pairs.groupBy(*SOURCE_KEY, "area_deg2").agg(
        array(*map(aggregate_layer, layers)).alias("layers")
    )
    area_diff = col("assigned_deg2") - col("area_deg2")
    problem = (
        when(col("n_zones") == 0, "outside")
        .when(area_diff < 0, "short")
        .otherwise("excess")
    )
    return (
        totals.select(*SOURCE_KEY, "area_deg2", inline("layers"))
        .where(F.abs(area_diff) > tolerance * col("area_deg2"))
        .select(
            *SOURCE_KEY,
            "id_loi",
            problem.alias("problem"),
            "n_zones",
            "area_deg2",
            "assigned_deg2",
        )
    )


def _biome_datasets(dims: Dimensions) -> Lookup:
    return Lookup.measured(dims.biome_datasets(dims.store.read("source_polygons")))
