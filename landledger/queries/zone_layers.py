"""Zone layer queries: crosswalks, topology checks and geometry simplification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull, least, lit, struct, when

from landledger import scratch
from landledger.functions import geometry
from landledger.operators import shapes
from landledger.operators.self_join import nearby_pairs, overlapping_pairs
from landledger.queries.inputs import read_dimensions
from landledger.sources.store import Store


def zone_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlaps between zones of different layers, such as a district and its state."""
    pairs = nearby_pairs(_read_layer_zones(spark, data_dir), "key").where(
        "a.id_loi != b.id_loi"
    )
    ordered_pairs = overlapping_pairs(pairs).selectExpr(
        "if(a.id_loi < b.id_loi, a, b) AS a",
        "if(a.id_loi < b.id_loi, b, a) AS b",
        "overlap_deg2",
    )
    return ordered_pairs.selectExpr(
        "a.id_loi AS id_loi_a",
        "a.gid AS gid_a",
        "b.id_loi AS id_loi_b",
        "b.gid AS gid_b",
        "overlap_deg2 AS area_deg2",
        "least(overlap_deg2 / a.area_deg2, 1) AS share_of_a",
        "least(overlap_deg2 / b.area_deg2, 1) AS share_of_b",
    )


def layer_topology_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each intersection between zones of a layer as an overlap, a border or a point."""
    a, b = col("a"), col("b")
    contacts = nearby_pairs(
        _read_layer_zones(spark, data_dir), "gid", ["id_loi"]
    ).select(
        "id_loi",
        least(a.gid, b.gid).alias("gid_a"),
        greatest(a.gid, b.gid).alias("gid_b"),
        geometry.fields(geometry.contact(a.geom, b.geom)),
    )
    overlap_area = geometry.overlap(col("area_deg2"))
    border_length = when(overlap_area == 0, col("line_deg")).otherwise(0.0)
    contact_type = (
        when(overlap_area > 0, "overlap")
        .when(border_length > 0, "border")
        .otherwise("point")
    )
    return contacts.where(isnotnull("dimension")).select(
        "id_loi",
        "gid_a",
        "gid_b",
        contact_type.alias("contact"),
        overlap_area.alias("area_deg2"),
        border_length.alias("border_deg"),
    )


def simplify_zones(
    spark: SparkSession, data_dir: str, tolerance_deg: float = 0.01
) -> DataFrame:
    """Simplify zone boundaries for display, preserving validity and all polygons and holes."""
    raw_zones = Store(spark, data_dir).scan("loinames")
    zones = shapes.footprints(
        raw_zones.withColumn("points_before", geometry.inspect("geom")["n_points"])
    )
    simplified = geometry.evaluate_once(
        geometry.simplify("geom", lit(tolerance_deg))
    ).alias("geom")
    return zones.select("gid", "points_before", simplified).select(
        "gid",
        "points_before",
        geometry.measure("geom")["n_points"].alias("points_after"),
        "geom",
    )


def _read_layer_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    dims = read_dimensions(spark, data_dir)
    zones = dims.layer_links.attach(dims.zones(), ["gid"])
    return scratch.materialize(zones.withColumn("key", struct("id_loi", "gid")))
