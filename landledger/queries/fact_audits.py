"""Detect and clean up data quality issues left in the fact table by historical loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnotnull,
    size,
    sort_array,
    when,
    zeroifnull,
)

from landledger import scratch
from landledger.functions import geometry
from landledger.operators import facts, shapes, zone_join
from landledger.operators.dimensions import Dimensions
from landledger.sources.store import FACT_COLUMNS, Store
from landledger.sources.table import Layout

DEDUPLICATED_FACTS_LAYOUT = Layout({**FACT_COLUMNS, "n_copies": "bigint"})


def fact_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load's facts by key or geometry integrity finding, and quarantine invalid rows."""
    store = Store(spark, data_dir)
    is_invalid = ~col("finding").isin("ok", "empty")
    findings = facts.with_integrity_finding(store.scan("features"), Dimensions(store))
    findings = scratch.materialize(
        findings.withColumn("geom", when(is_invalid, col("geom")))
    )
    store.branch().table("fact_quarantine").append(findings.where(is_invalid))
    return findings.groupBy("created_at", "finding").agg(
        count("*").alias("n_rows"), count_distinct("gid_polygon").alias("n_pieces")
    )


def facts_outside_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registrations whose facts extend beyond the current zone boundary, and by how much."""
    store = Store(spark, data_dir)
    dims = Dimensions(store)
    stored = store.scan("features").select(
        "id_data_loi_loinames", "gid_polygon", "geom"
    )
    registered = shapes.footprints(
        dims.registrations.attach(stored, ["id_data_loi_loinames"])
    )
    pairs = zone_join.with_intersection(
        zone_join.ZoneIndex(dims.zones()).own_zone(registered, "gid")
    )
    outside_area = geometry.overlap(col("area_deg2") - col("shared_deg2"))
    totals = pairs.groupBy("id_data_loi_loinames", "id_loi", "gid").agg(
        count("*").alias("n_facts"),
        count_if(outside_area > 0).alias("n_outside"),
        F.sum(outside_area).alias("outside_deg2"),
    )
    return totals.where(col("n_outside") > 0)


def fact_duplicate_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new fact table without duplicates from retries or pieces rebuilt under new ids."""
    store = Store(spark, data_dir)
    deduplicated = store.branch().table("cleaned_features", DEDUPLICATED_FACTS_LAYOUT)
    deduplicated.append(facts.without_copies(store.read("features")))
    return deduplicated.read()


def cross_period_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pieces assigned to more than one period, which inflate the yearly totals."""
    with_period = Store(spark, data_dir).scan("features").where(isnotnull("id_period"))
    pieces = with_period.groupBy("gid_polygon").agg(
        sort_array(collect_set("id_period")).alias("period_ids"),
        count("*").alias("n_rows"),
        F.min("created_at").alias("first_created"),
        zeroifnull(F.max(geometry.footprint_area("geom"))).alias("max_area_deg2"),
    )
    return pieces.where(size("period_ids") > 1)


# Equivalent DuckDB SQL for ``fact_duplicate_cleanup``, used as the reference in tests.
DEDUPLICATED_FACTS_SQL = """
SELECT id_period, id_data_loi_loinames, id_data_class, created_at, gid_polygon, geom,
  count(*) OVER copies AS n_copies
FROM features
WINDOW copies AS (
  PARTITION BY id_period, id_data_loi_loinames, id_data_class, split_part(gid_polygon, '_', 1), geom
)
QUALIFY row_number() OVER (copies ORDER BY created_at, gid_polygon) = 1
"""
