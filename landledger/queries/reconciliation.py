"""Pre- and post-load reconciliation checks for what a load would write, change or silently skip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from landledger import scratch
from landledger.conventions import DISTRICTS, FACT_KEY, STATES, UNIT_KEY
from landledger.functions import geometry
from landledger.operators import facts, shapes, zone_join
from landledger.operators.dimensions import Dimensions
from landledger.operators.requests import ingest_units, overlay_units
from landledger.plans import runs
from landledger.queries.inputs import read_clearings, read_loss_facts
from landledger.sources.store import Store


def overlay_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlay facts for the requested years and layers without storing them."""
    store = Store(spark, data_dir)
    dims = Dimensions(store)
    units = dims.keyed(scratch.checkpoint(overlay_units(store.read("run_requests"))))
    source_facts = facts.build_source_facts(
        store.read("source_polygons"), units, dims, runs.now()
    )
    return source_facts.select(
        *FACT_KEY, geometry.area("geom").alias("area_deg2"), "geom"
    )


def edition_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored cleared area with the current source map, per period and zone.

    Use this to preview how the dashboard figures would change before overwriting the stored years.
    """
    store = Store(spark, data_dir)
    dims = Dimensions(store)
    units = dims.keyed(
        shapes.labelled(store.read("source_polygons")).select(*UNIT_KEY).distinct()
    )
    clearings = units.attach(read_clearings(spark, data_dir), UNIT_KEY)
    pairs = zone_join.ZoneIndex(dims.zones()).candidates(clearings)
    recomputed = zone_join.clip_overlapping(
        dims.registrations.attach(pairs, ["id_data", "gid"])
    )
    stored = units.attach(read_loss_facts(spark, data_dir), ["id_period"], "left_semi")
    group_cols = ["id_period", "id_data_loi_loinames", "id_loi", "map_year"]
    combined = stored.selectExpr(
        *group_cols, "area_deg2 AS stored", "0D AS mapped"
    ).union(recomputed.selectExpr(*group_cols, "0D", "overlap_deg2"))
    return combined.groupBy(*group_cols).agg(
        F.sum("stored").alias("stored_deg2"),
        F.sum("mapped").alias("mapped_deg2"),
        (F.sum("mapped") - F.sum("stored")).alias("change_deg2"),
    )


def unreported_clearings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the biomes and years whose clearings currently cannot be loaded into the dashboard.

    ``reason`` is the first failed check: a missing ingest request, a geometry that fails ingest
    validation, a missing overlay request, or a failed dataset, period or class link lookup.
    """
    store = Store(spark, data_dir)
    requests = store.read("run_requests")
    polygons = shapes.with_area(shapes.labelled(store.scan("source_polygons")))
    units = polygons.groupBy(*UNIT_KEY).agg(
        count_if(col("area_deg2") > 0).alias("n_clearings"),
        F.sum("area_deg2").alias("area_deg2"),
        bool_or(isnull("area_deg2") & isnotnull("geom")).alias("offends"),
    )
    reason = (
        when(isnull("requested"), "no_ingest_request")
        .when(col("offends"), "offending_shapes")
        .when(isnull("layers"), "no_overlay_request")
        .when(col("status") != "ok", col("status"))
    )
    return (
        Dimensions(store)
        .with_fact_keys(scratch.checkpoint(units.where(col("n_clearings") > 0)))
        .join(
            ingest_units(requests).select(*UNIT_KEY, lit(True).alias("requested")),
            UNIT_KEY,
            "left",
        )
        .join(overlay_units(requests), UNIT_KEY, "left")
        .select(*UNIT_KEY, reason.alias("reason"), "n_clearings", "area_deg2")
        .where(isnotnull("reason"))
    )


def fact_layer_balance(
    spark: SparkSession, data_dir: str, tolerance: float = 1e-4
) -> DataFrame:
    """Reconcile each stored polygon's area between the state and district layers, per period.

    Both layers cover the land without gaps or overlaps, so a mismatch suggests that a load stopped
    between layers or ran twice for one of them.
    """

    def sum_layer_area(layer: int) -> Column:
        return F.sum(when(col("id_loi") == layer, col("area_deg2")).otherwise(0.0))

    period_cols = ["id_period", "id_data", "map_year"]
    polygon_areas = (
        read_loss_facts(spark, data_dir, [STATES, DISTRICTS])
        .groupBy(*period_cols, "polygon_number")
        .agg(
            sum_layer_area(STATES).alias("states"),
            sum_layer_area(DISTRICTS).alias("districts"),
        )
    )
    state_area = col("states")
    district_area = col("districts")
    is_unbalanced = F.abs(state_area - district_area) > tolerance * greatest(
        state_area, district_area
    )
    return polygon_areas.groupBy(*period_cols).agg(
        count("*").alias("n_polygons"),
        count_if(is_unbalanced).alias("n_unbalanced"),
        F.sum(state_area).alias("states_deg2"),
        F.sum(district_area).alias("districts_deg2"),
    )
