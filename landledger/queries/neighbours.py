"""Spatial relationships between clearings: duplicates, overlaps, distances and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    when,
    zeroifnull,
)

from landledger import scratch
from landledger.conventions import BBOX_COLUMNS, MIN_OVERLAP_DEG2, SOURCE_KEY
from landledger.functions import geometry, grid
from landledger.operators import copies, graph
from landledger.operators.copies import SHAPE_KEY, DistinctShapes
from landledger.operators.density import cluster_by_density
from landledger.operators.joins import salted_join
from landledger.operators.nearest import TIE_TOLERANCE_DEG
from landledger.operators.patches import find_connected_shapes
from landledger.operators.self_join import (
    cross_year_pairs,
    intersecting_pairs,
    overlapping_pairs,
)
from landledger.queries.inputs import read_clearings


def duplicate_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate geometries within a year, regardless of encoding, and the record to keep."""
    hashed = copies.with_digest(read_clearings(spark, data_dir))
    digests = scratch.materialize(hashed.select(*SOURCE_KEY, "map_year", "digest"))
    duplicates = copies.find_duplicate_groups(digests, ["map_year"]).attach(
        digests, ["digest", "map_year"]
    )
    return duplicates.selectExpr(
        *SOURCE_KEY,
        "map_year",
        "n_copies",
        "first.biome AS keep_biome",
        "first.uid AS keep_uid",
    )


def clearing_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overlapping pairs of clearings in each biome, with their intersection over union."""
    distinct = DistinctShapes(read_clearings(spark, data_dir), per_year=False)
    distinct_pairs = overlapping_pairs(distinct.pairs())
    duplicates = distinct.shapes.where(
        (col("n_copies") > 1) & (col("area_deg2") > MIN_OVERLAP_DEG2)
    )
    duplicate_pairs = duplicates.selectExpr(
        "biome", "struct(*)", "struct(*)", "area_deg2"
    )
    with_iou = distinct_pairs.union(duplicate_pairs).selectExpr(
        "*",
        "least(overlap_deg2 / (a.area_deg2 + b.area_deg2 - overlap_deg2), 1) AS iou",
    )
    return distinct.to_clearing_pairs(with_iou).selectExpr(
        "biome",
        "a.uid AS uid_a",
        "b.uid AS uid_b",
        "a.map_year AS year_a",
        "b.map_year AS year_b",
        "overlap_deg2 AS area_deg2",
        "iou",
    )


def net_new_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the part of each clearing not covered by earlier years' clearings in its biome."""
    distinct = DistinctShapes(read_clearings(spark, data_dir), per_year=True)
    later = col("later")
    clipped_earlier = geometry.trim_to_bbox(
        "earlier.geom", *[later[name] for name in BBOX_COLUMNS]
    )
    overlaps = overlapping_pairs(cross_year_pairs(distinct.pairs())).select(
        "biome",
        later.uid.alias("uid"),
        "earlier.n_copies",
        geometry.fields(clipped_earlier),
    )
    masks = overlaps.groupBy(*SOURCE_KEY).agg(
        F.sum("n_copies").alias("n_earlier"),
        bool_or("fills").alias("buried"),
        geometry.union_agg("geom").alias("mask"),
    )
    uncovered_geom = (
        when(isnull("n_earlier"), col("geom"))
        .when(col("buried"), geometry.empty())
        .otherwise(geometry.difference("geom", "mask"))
    )
    per_shape = (
        distinct.shapes.join(masks, ["uid", "biome"], "left")
        .withColumn("rest", geometry.evaluate_once(uncovered_geom))
        .withColumn(
            "new_deg2", geometry.evaluate_once(geometry.overlap(geometry.area("rest")))
        )
        .select(
            "biome",
            col("uid").alias("shape_uid"),
            zeroifnull("n_earlier").alias("n_earlier"),
            "area_deg2",
            "new_deg2",
            when(col("new_deg2") > 0, col("rest"))
            .otherwise(geometry.empty())
            .alias("geom"),
        )
    )
    return distinct.to_clearings(per_shape).drop("shape_uid")


def distance_to_earlier_clearing(
    spark: SparkSession, data_dir: str, within_deg: float = 0.01
) -> DataFrame:
    """Return the distance from each clearing to the nearest earlier clearing in its biome.

    A clearing with no earlier neighbour within ``within_deg`` marks a new deforestation front.
    """
    distinct = DistinctShapes(read_clearings(spark, data_dir), per_year=True)
    a, b = col("a"), col("b")
    pairs = cross_year_pairs(distinct.pairs(within_deg))
    distances = pairs.where(
        grid.box_distance(a, b) <= within_deg + TIE_TOLERANCE_DEG
    ).select(
        "biome",
        col("later.uid").alias("shape_uid"),
        "earlier.uid",
        "earlier.n_copies",
        geometry.evaluate_once(geometry.distance(a.geom, b.geom)).alias("distance"),
    )
    neighbours = distances.where(col("distance") <= within_deg)
    per_shape = neighbours.groupBy(*SHAPE_KEY).agg(
        F.sum("n_copies").alias("n_neighbours"),
        F.min("distance").alias("distance_deg"),
        geometry.nearest_agg("uid", "distance", TIE_TOLERANCE_DEG).alias("nearest_uid"),
    )
    n_neighbours = zeroifnull("n_neighbours").alias("n_neighbours")
    return distinct.to_clearings(per_shape).select(
        *SOURCE_KEY, "map_year", n_neighbours, "nearest_uid", "distance_deg"
    )


def clearing_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clearing's patch (connected component), with the patch size and year range."""
    distinct = DistinctShapes(read_clearings(spark, data_dir), per_year=False)
    components = find_connected_shapes(distinct.shapes).withColumnRenamed(
        "node", "shape_uid"
    )
    members = scratch.materialize(
        distinct.to_clearings(components).select(
            *SOURCE_KEY,
            "map_year",
            coalesce("component", "shape_uid").alias("component"),
        )
    )
    patches = members.groupBy("biome", "component").agg(
        F.min("uid").alias("patch_uid"),
        count("*").alias("patch_size"),
        F.min("map_year").alias("first_year"),
        F.max("map_year").alias("last_year"),
    )
    return salted_join(members, patches, ["component", "biome"]).drop(
        "component", "map_year"
    )


def frontier_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each clearing to its nearest origin through intersecting clearings of earlier years."""
    distinct = DistinctShapes(read_clearings(spark, data_dir), per_year=True)
    edges = intersecting_pairs(cross_year_pairs(distinct.pairs()))
    edges = scratch.materialize(
        edges.selectExpr("biome", "earlier.uid AS parent", "later.uid AS child")
    )
    roots = distinct.shapes.join(
        edges.selectExpr("biome", "child AS uid"), ["uid", "biome"], "left_anti"
    )
    origins = roots.selectExpr(
        "biome", "uid AS node", "struct(uid, map_year) AS origin"
    )
    shape_origins = graph.nearest_origins(edges, origins).withColumnRenamed(
        "node", "shape_uid"
    )
    return distinct.to_clearings(shape_origins).selectExpr(
        *SOURCE_KEY,
        "map_year",
        "n_steps",
        "if(n_steps = 0, uid, origin.uid) AS origin_uid",
        "origin.map_year AS origin_year",
    )


def clearing_clusters(
    spark: SparkSession,
    data_dir: str,
    radius_deg: float = 0.002,
    min_clearings: int = 5,
) -> DataFrame:
    """Cluster clearing centroids by density and label isolated clearings as noise."""
    centroid = geometry.fields(geometry.centroid("geom"))
    points = read_clearings(spark, data_dir).select(*SOURCE_KEY, centroid)
    return cluster_by_density(points, radius_deg, min_clearings)
