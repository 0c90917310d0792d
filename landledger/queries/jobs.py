"""Batch jobs. Each runs on a branch of the store, so ``data_dir`` is not modified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when, zeroifnull

from landledger.conventions import MIN_OVERLAP_DEG2, TOTAL_KEY, UNIT_KEY
from landledger.operators import facts, shapes
from landledger.operators.dimensions import Dimensions
from landledger.operators.requests import overlay_units
from landledger.plans import chain, editions, ingest, overlay, publish, runs
from landledger.sources.site import Site
from landledger.sources.store import Store


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every requested biome and year, and report its status and stored data statistics."""
    store = Store(spark, data_dir).branch(copy=["periods"])
    report = ingest.run_ingest(
        store.read("run_requests"), store.read("source_polygons"), store
    )
    return ingest.with_stored_stats(store, report).drop("max_gid")


def overlay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subdivide and overlay the requested clearings, then aggregate facts per period and zone."""
    store = Store(spark, data_dir).branch(link=["periods"])
    requests = store.read("run_requests")
    units = (
        Dimensions(store)
        .keyed(overlay_units(requests).select(*UNIT_KEY))
        .rows.select(*UNIT_KEY)
    )
    ingest.load_clearings(store, store.read("source_polygons"), units, runs.now())
    overlay.run_overlay(requests, store)
    return facts.polygon_totals(store.read("features"))


def publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the datasets that have new facts, and return record counts per document kind."""
    store = Store(spark, data_dir).branch(
        copy=["run_control"], link=["periods", "features"]
    )
    return publish.run_publish(store, Site(spark, f"{store.root}/site"))


def source_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three stages from scratch, and read each zone's yearly area from the data files."""
    store = Store(spark, data_dir).branch(copy=["periods"])
    site = Site(spark, f"{store.root}/site")
    chain.run_pipeline(
        store.read("run_requests"), store.read("source_polygons"), store, site
    )
    cleared = site.read("data").where(col("area_deg2") > MIN_OVERLAP_DEG2)
    with_period = Dimensions(store).periods.attach(cleared, ["id_period", "id_data"])
    year = F.year("end_date").alias("map_year")
    return with_period.select(
        "id_data_loi_loinames", year, "id_data", "id_loi", "start_date", "area_deg2"
    )


def replace_stored_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current map into the stored facts; report removed, kept and new totals per period."""
    store = Store(spark, data_dir)
    merged = store.branch().table("features")
    requests = store.read("run_requests")
    source = store.read("source_polygons")
    replaced = editions.merge_map_edition(requests, source, store, merged)
    replaced_keys = replaced.select(*TOTAL_KEY, lit(True).alias("redone"))
    is_new = isnotnull("redone")
    area = col("area_deg2")
    before = replaced_keys.attach(store.read("features"), TOTAL_KEY, "left").groupBy(
        "id_period"
    )
    after = replaced_keys.attach(
        shapes.with_area(merged.read()), TOTAL_KEY, "left"
    ).groupBy("id_period")
    after_metrics = after.agg(
        count_if(~is_new).alias("n_kept"),
        F.sum(when(~is_new, area)).alias("kept_area_deg2"),
        F.sum(when(is_new, area)).alias("new_area_deg2"),
    )
    metrics = (
        before.agg(count("redone").alias("n_removed"))
        .unionByName(after_metrics, allowMissingColumns=True)
        .unionByName(replaced.rows.select("id_period"), allowMissingColumns=True)
    )
    totals = [zeroifnull(F.sum(name)).alias(name) for name in metrics.columns[1:]]
    return metrics.groupBy("id_period").agg(*totals)
