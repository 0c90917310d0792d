"""Queries for the individual ingest steps, from raw source rows to subdivided polygons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    isnull,
    sort_array,
    when,
)

from landledger import scratch
from landledger.conventions import BBOX_COLUMNS, MAX_PIECE_POINTS, SOURCE_KEY, UNIT_KEY
from landledger.functions import geometry, labels
from landledger.operators import shapes
from landledger.operators.requests import ingest_units
from landledger.plans import ingest
from landledger.queries.planning import INGEST_UNITS_SQL
from landledger.sources import views
from landledger.sources.store import Store


def yearly_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a view for each requested biome and year, and count its rows and near misses.

    A near miss is a row whose label matches the year only after normalization.
    """
    store = Store(spark, data_dir)
    source = store.read("source_polygons")
    units = scratch.checkpoint(
        ingest_units(store.read("run_requests")).select(*UNIT_KEY)
    )
    views.create_yearly_views(source, units)
    label = col("class_name")
    label_cols = {
        "exact": labels.is_year_label(label),
        "class_name": labels.normalize_label(label),
    }
    is_exact = col("exact")
    view_stats = (
        shapes.labelled(source.withColumns(label_cols))
        .groupBy(*UNIT_KEY)
        .agg(
            count_if(is_exact).alias("n_rows"),
            count_if(is_exact & isnull("geom")).alias("n_null_shapes"),
            F.min(when(is_exact, col("uid"))).alias("min_uid"),
            F.max(when(is_exact, col("uid"))).alias("max_uid"),
            count_if(~is_exact).alias("n_near_misses"),
        )
    )
    count_cols = ["n_rows", "n_null_shapes", "n_near_misses"]
    return units.join(view_stats, UNIT_KEY, "left").fillna(0, count_cols)


def geometry_contract(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Profile every source geometry and quarantine those that violate the staging contract.

    If ``strict`` is set, any violation raises an error.
    """
    store = Store(spark, data_dir).branch()
    validated = ingest.validate_source(store.scan("source_polygons"), store, strict)
    profile_cols = [
        f"shape.{name}" for name in ["geom_type", "srid", "n_points", *BBOX_COLUMNS]
    ]
    return validated.select(*SOURCE_KEY, *profile_cols, "violation")


def staging_load(spark: SparkSession, data_dir: str, n_loads: int = 2) -> DataFrame:
    """Load every biome and year into staging and return the table; each reload overwrites it."""
    store = Store(spark, data_dir).branch()
    labelled = shapes.labelled(store.scan("source_polygons"))
    validated = scratch.materialize(
        shapes.with_violation(labelled).select(*UNIT_KEY, "uid", "geom", "violation")
    )
    units = scratch.checkpoint(validated.select(*UNIT_KEY).distinct())
    ingest.quarantine(store, validated, units)
    for _ in range(n_loads):
        ingest.stage(store, validated.where(isnull("violation")), units)
    return store.read("staging").select(*SOURCE_KEY, "map_year", "gid", "geom")


def subdivide_polygons(
    spark: SparkSession, data_dir: str, max_points: int = MAX_PIECE_POINTS
) -> DataFrame:
    """Subdivide every clearing, write the pieces, and return them grouped by clearing."""
    store = Store(spark, data_dir).branch()
    table = store.table("pieces")
    clearings = scratch.materialize(shapes.clearings(store.scan("source_polygons")))
    table.replace(
        table.clustered(shapes.cut_into_pieces(shapes.with_gid(clearings), max_points))
    )
    by_clearing = table.read().groupBy(*SOURCE_KEY, "map_year", "gid")
    return by_clearing.agg(
        sort_array(collect_list("geom")).alias("pieces"),
        count("*").cast("int").alias("n_pieces"),
        F.max("n_points").alias("max_points"),
        (F.max("n_points") <= max_points).alias("within_limit"),
        F.sum("area_deg2").alias("area_deg2"),
    )


def repair_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every source geometry that meets the contract to a valid MultiPolygon.

    Geometries that are already valid keep their coordinates.
    """
    source = Store(spark, data_dir).scan("source_polygons")
    repaired = source.select(*SOURCE_KEY, geometry.fields(geometry.footprint("geom")))
    with_metrics = repaired.where(isnotnull("geom")).select(
        *SOURCE_KEY, "was_valid", "geom", geometry.fields(geometry.measure("geom"))
    )
    return with_metrics.select(
        *SOURCE_KEY, "was_valid", "n_polygons", "n_holes", "area_deg2", "geom"
    )


def normalize_to_multipolygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract polygons from every parseable source geometry and count dropped lines and points."""
    source = Store(spark, data_dir).scan("source_polygons")
    return source.select(
        *SOURCE_KEY, geometry.fields(geometry.extract_polygons("geom"))
    )


# DuckDB reference query for ``yearly_view``, used by the tests to verify its result.
VIEW_CONTENTS_SQL = rf"""
WITH matched AS (
  SELECT unit.biome, map_year, uid, geom, class_name = 'd' || map_year AS exact
  FROM ({INGEST_UNITS_SQL}) AS unit
  LEFT JOIN source_polygons AS source ON source.biome = unit.biome
    AND regexp_extract(class_name, '^[\s\v]*[dD]([0-9]+)[\s\v]*$', 1) = map_year::VARCHAR
)
SELECT biome, map_year, count(*) FILTER (exact) AS n_rows,
  count(*) FILTER (exact AND geom IS NULL) AS n_null_shapes,
  min(uid) FILTER (exact) AS min_uid, max(uid) FILTER (exact) AS max_uid,
  count(*) FILTER (NOT exact) AS n_near_misses
FROM matched
GROUP BY biome, map_year
"""
