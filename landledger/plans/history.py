"""Jobs that operate on existing facts: extending the history and rolling back a load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, year

from landledger import scratch
from landledger.conventions import UNIT_KEY
from landledger.operators import control, facts
from landledger.operators.dimensions import Dimensions
from landledger.operators.joins import Lookup
from landledger.operators.requests import ingest_units, overlay_units
from landledger.plans import ingest, overlay, publish, runs
from landledger.plans.chain import PipelineReports
from landledger.sources import rewrites
from landledger.sources.site import Site
from landledger.sources.store import HISTORY_TABLES, Store


def continue_history(
    existing_store: Store, requests: DataFrame, source: DataFrame, root: str, site: Site
) -> PipelineReports:
    """Copy history from ``existing_store`` to ``root``, load missing years and publish everything.

    A requested year is 'skipped' if it was already overlaid, or if another loader wrote facts for
    its period. Those facts come from another map edition, and their area must not be counted twice.
    Reruns, including after an interruption, do not repeat the copy and load only what is missing.
    """
    store = existing_store.branch(copy=HISTORY_TABLES, root=root)
    units = runs.requested(requests, "ingest", ingest_units(requests)).rows
    skipped = scratch.checkpoint(
        units.join(_already_loaded_units(store, units), UNIT_KEY, "left_semi")
    )
    skipped = skipped.withColumn("status", lit(control.SKIPPED))
    runs.warn_skipped("ingest", skipped.select(*UNIT_KEY, "status"))

    run_ts = runs.now()
    ingest_report = ingest.run_ingest_for_units(
        units.join(skipped, UNIT_KEY, "left_anti"), source, store, run_ts
    )
    records = skipped.select(*UNIT_KEY, "status", lit(0).alias("n_rows"))
    control.log_run(store.table("run_control"), "ingest", records, run_ts)
    loaded = overlay_units(requests).join(
        ingest_report.where("status = 'loaded'"), UNIT_KEY, "left_semi"
    )
    return PipelineReports(
        ingest_report.unionByName(
            skipped.select(*UNIT_KEY, "id_data", "status"), allowMissingColumns=True
        ),
        overlay.Overlay(store).run(scratch.checkpoint(loaded), runs.now()),
        publish.run_publish(store, site, force=True),
    )


def roll_back(store: Store, site: Site, created_at: datetime) -> DataFrame:
    """Delete the facts from one load and update the control table and the site to match.

    Returns the ``biome``, ``map_year`` and ``id_period`` values that need a new overlay. Their
    control records are written first because they are derived from the facts being deleted. The
    rollback is idempotent: rerunning completes an interrupted one and is otherwise a no-op.
    """
    dims = Dimensions(store)
    run_log = store.table("run_control")
    run_ts = runs.now()
    facts_to_delete = (
        rewrites.fact_table(store).read().where(col("created_at") == created_at)
    )
    periods = facts.resolved_facts(facts_to_delete, dims).select(
        "id_data", year("end_date").alias("map_year"), "id_period"
    )
    overlaid = control.latest_successful_runs(run_log.read(), "overlay").select(
        *UNIT_KEY
    )
    reopened = scratch.checkpoint(
        overlaid.join(dims.biome_datasets(overlaid), "biome")
        .join(periods.distinct(), ["id_data", "map_year"])
        .select(*UNIT_KEY, "id_period")
    )
    delete_keys = Lookup.measured(facts_to_delete.select("created_at").distinct())
    if not delete_keys.is_empty:
        datasets = dims.registrations.attach(
            facts_to_delete, ["id_data_loi_loinames"]
        ).select("id_data")
        for stage, keys in [
            ("overlay", reopened.select(*UNIT_KEY)),
            ("publish", datasets),
        ]:
            status_columns = {"n_rows": lit(0), "status": lit(control.REOPENED)}
            control.log_run(
                run_log, stage, keys.distinct().withColumns(status_columns), run_ts
            )
        facts.rewrite(store, delete_keys)
    backlog = publish.get_backlog(store)
    if not backlog.rows.where("due").isEmpty():
        publish.publish_due_datasets(store, site, backlog, runs.now())
    return reopened


def _already_loaded_units(store: Store, units: DataFrame) -> DataFrame:
    dims = Dimensions(store)
    external_facts = facts.with_biome(rewrites.fact_table(store).read()).where(
        col("biome") == ""
    )
    loaded_periods = dims.periods.attach(
        external_facts.select("id_period").distinct(), ["id_period"]
    )
    external_units = loaded_periods.join(dims.biome_datasets(units), "id_data").select(
        "biome", year("end_date")
    )
    return (
        control.overlaid_units(store.read("run_control"))
        .select(*UNIT_KEY)
        .union(external_units)
    )
