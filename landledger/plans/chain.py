"""Run stages in order. Each reads the previous stage's stored output; an error aborts the run."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from landledger import scratch
from landledger.conventions import UNIT_KEY
from landledger.operators import control, shapes
from landledger.plans import ingest, overlay, publish, runs
from landledger.sources.site import Site
from landledger.sources.store import Store


class PipelineReports(NamedTuple):
    ingest: DataFrame
    overlay: DataFrame
    publish: DataFrame


def run_pipeline(
    requests: DataFrame, source: DataFrame, store: Store, site: Site
) -> PipelineReports:
    """Run the ingest, overlay and publish stages for ``requests``."""
    ingest_report = ingest.run_ingest(requests, source, store)
    overlay_report = overlay.run_overlay(requests, store)
    return PipelineReports(
        ingest_report, overlay_report, publish.run_publish(store, site)
    )


def refresh(
    source: DataFrame, store: Store, run_ts: datetime | None = None
) -> DataFrame:
    """Incrementally rebuild staging, pieces and facts for the biomes and years that changed.

    ``source`` must be a full snapshot: a loaded year with no remaining rows is emptied. Returns
    each biome and year with its ``action``: 'kept', 'added', 'rebuilt' or 'failed'.
    """
    run_ts = run_ts or runs.now()
    run_log = store.table("run_control")
    ingested = control.latest_successful_runs(run_log.read(), "ingest").select(
        *UNIT_KEY, lit(True).alias("known")
    )
    units = (
        shapes.labelled(source)
        .select(*UNIT_KEY)
        .distinct()
        .join(ingested, UNIT_KEY, "full")
    )
    outcomes = ingest.load_units(store, source, units, run_ts)

    progress = scratch.checkpoint(control.overlay_progress(run_log.read()))
    needs_overlay = isnotnull("reason") | col("recut")
    overlay.Overlay(store).run(progress.where(needs_overlay).select(*UNIT_KEY), run_ts)
    skipped_columns = {"n_rows": lit(0), "status": lit(control.SKIPPED)}
    up_to_date = progress.where(~needs_overlay).select(*UNIT_KEY)
    control.log_run(run_log, "overlay", up_to_date.withColumns(skipped_columns), run_ts)

    action = when(col("outcome") != "loaded", col("outcome")).when(
        col("known"), "rebuilt"
    )
    return outcomes.select(*UNIT_KEY, action.otherwise("added").alias("action"))
