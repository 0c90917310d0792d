"""Streaming ingest, overlay and publishing of source polygons into the batch jobs' tables.

Polygons are deduplicated by biome and uid: those loaded by a batch job or an earlier micro-batch
are skipped, so replays are idempotent. Event time is not used: a late row is assigned the year of
its label. Updates and deletes require a batch ingest. Run only one of these streams per store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from landledger.conventions import UNIT_KEY
from landledger.operators import shapes
from landledger.operators.joins import Lookup
from landledger.plans import ingest, overlay, publish, runs
from landledger.sources.site import Site
from landledger.sources.store import Store
from landledger.sources.table import Layout, Table
from landledger.streaming import batches

_LABELLED_ROWS_LAYOUT = Layout(
    {"biome": "string", "map_year": "int", "uid": "bigint", "geom": "binary"}
)


def unmatched_clearings_table(store: Store) -> Table:
    """Return the table of clearings with no period or class, whose pieces need a later overlay."""
    return store.table(
        "streamed_unkeyed", batches.with_batch_partition(_LABELLED_ROWS_LAYOUT)
    )


def start_ingest(
    source: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that stages and subdivides labelled rows and quarantines invalid geometries."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ingest.append_new_polygons(store, batch_df, runs.now())

    return batches.start("ingest", shapes.labelled(source), store, process_batch, every)


def start_overlay(
    source: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Ingest the stream and append its clearings' facts for all layers to the fact table."""
    return batches.start(
        "overlay", shapes.labelled(source), store, _make_ingest_handler(store), every
    )


def start_publishing(
    source: DataFrame, store: Store, site: Site, every: str | None = None
) -> StreamingQuery:
    """Ingest and overlay the stream, publishing the changed datasets after each micro-batch."""
    ingest_and_overlay = _make_ingest_handler(store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_and_overlay(batch_df, batch_id)
        publish.run_publish(store, site)

    return batches.start(
        "publish", shapes.labelled(source), store, process_batch, every
    )


def get_ingest_stats(store: Store) -> DataFrame:
    """Return staged, quarantined and subdivided counts and total piece area per biome and year."""
    aggregates = {
        "staging": [count("*").alias("n_staged")],
        "quarantine": [count("*").alias("n_quarantined")],
        "pieces": [
            count_distinct("uid").alias("n_cut"),
            F.sum("area_deg2").alias("area_deg2"),
        ],
    }
    staged_df, quarantined_df, subdivided_df = (
        store.read(name).groupBy(*UNIT_KEY).agg(*columns)
        for name, columns in aggregates.items()
    )
    return (
        staged_df.join(quarantined_df, UNIT_KEY, "full")
        .join(subdivided_df, UNIT_KEY, "left")
        .fillna(0)
    )


def _make_ingest_handler(store: Store) -> batches.BatchHandler:
    overlay_job = overlay.Overlay(store, only_added=True)

    def ingest_and_overlay(batch_df: DataFrame, batch_id: int) -> None:
        report_df = overlay_job.run(
            ingest.append_new_polygons(store, batch_df, runs.now()), runs.now()
        )
        matched_units = Lookup.measured(
            report_df.where(col("status") == "ok").select(*UNIT_KEY)
        )
        unmatched_df = shapes.usable(
            matched_units.attach(batch_df, UNIT_KEY, "left_anti")
        )
        batches.write_batch(unmatched_clearings_table(store), unmatched_df, batch_id)

    return ingest_and_overlay
