"""Ingest stage: create periods, stage numbered source polygons and subdivide them into pieces.

Every write either replaces whole biomes and years or appends only missing rows, and the control
record is written last. An interrupted run can therefore be completed by rerunning it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from landledger import scratch
from landledger.conventions import SOURCE_KEY, UNIT_KEY
from landledger.functions import labels
from landledger.operators import control, periods, shapes
from landledger.operators.joins import Lookup
from landledger.operators.requests import ingest_units
from landledger.plans import runs
from landledger.sources.store import INPUT_LAYOUTS, Store
from landledger.sources.table import Layout

SOURCE_QUARANTINE = Layout(
    {**INPUT_LAYOUTS["source_polygons"].columns, "violation": "string"}
)
_EMPTY_CONTENT_STATS = {"n_rows": 0, "data_version": "0"}
_ROW_KEY = ["uid", *UNIT_KEY]


def run_ingest(
    requests: DataFrame,
    source: DataFrame,
    store: Store,
    run_ts: datetime | None = None,
    force: bool = False,
) -> DataFrame:
    """Ingest the requested biomes and years from ``source``.

    Returns them with ``id_data``, ``period_action`` and ``status``: 'rejected' if no period can be
    created, 'failed' if a geometry fails validation, otherwise 'loaded'. See ``load_units`` for
    ``force``.

    ``source`` is read several times, so first snapshot a live database with
    ``scratch.materialize``.
    """
    units = runs.requested(requests, "ingest", ingest_units(requests)).rows
    return run_ingest_for_units(units, source, store, run_ts or runs.now(), force)


def run_ingest_for_units(
    units: DataFrame,
    source: DataFrame,
    store: Store,
    run_ts: datetime,
    force: bool = False,
) -> DataFrame:
    """Ingest the given biomes and years, which must include ``id_data``. See ``run_ingest``."""
    planned = units.join(append_missing_periods(store, units), ["id_data", "map_year"])
    is_rejected = col("action") == "reject"
    _log_failures(store, planned.where(is_rejected), run_ts)
    accepted = planned.where(~is_rejected).select(*UNIT_KEY)
    outcomes = load_units(store, source, accepted, run_ts, force)
    status = when(is_rejected, "rejected").when(col("outcome") == "failed", "failed")
    report = planned.join(outcomes, UNIT_KEY, "left").withColumn(
        "status", status.otherwise("loaded")
    )
    runs.warn_skipped(
        "ingest", report.where(col("status") != "loaded").select(*UNIT_KEY, "status")
    )
    return report.selectExpr(*UNIT_KEY, "id_data", "action AS period_action", "status")


def append_missing_periods(store: Store, requested: DataFrame) -> DataFrame:
    """Append missing periods for the requested datasets and years, and return the period plan."""
    plan = scratch.checkpoint(periods.plan_periods(requested, store.read("periods")))
    store.table("periods").append(periods.created_periods(plan))
    return plan


def load_units(
    store: Store,
    source: DataFrame,
    units: DataFrame,
    run_ts: datetime,
    force: bool = False,
) -> DataFrame:
    """Sync the staging and pieces tables with ``source`` for each of ``units``.

    Returns ``units`` with an ``outcome``: 'failed' if a geometry fails validation, which
    quarantines the invalid rows and preserves the stored data; 'kept' if the same rows were already
    loaded; otherwise 'loaded'. ``force`` also reloads unchanged units, which repairs a store after
    a killed run whose source has since been rolled back.

    One pass determines the outcomes; later passes read only the relevant units from the source.
    """
    outcomes = scratch.checkpoint(
        _determine_outcomes(store, source, scratch.checkpoint(units), force)
    )
    outcome = col("outcome")
    failed, to_load = (outcomes.where(outcome == name) for name in ("failed", "loaded"))
    quarantine(
        store,
        shapes.with_violation(shapes.filter_labelled_by_units(source, failed)),
        outcomes,
    )
    try:
        stage(store, shapes.filter_labelled_by_units(source, to_load), to_load)
        cut(store, to_load)
    except Exception:
        _log_failures(store, to_load, run_ts)
        raise
    status = (
        when(outcome == "loaded", control.SUCCESS)
        .when(outcome == "kept", control.SKIPPED)
        .otherwise(control.FAILED)
    )
    n_rows = when(outcome == "loaded", col("n_rows")).otherwise(0)
    records = outcomes.select(
        *UNIT_KEY, "data_version", n_rows.alias("n_rows"), status.alias("status")
    )
    control.log_run(store.table("run_control"), "ingest", records, run_ts)
    return outcomes.select(*units.columns, "outcome")


def load_clearings(
    store: Store, source: DataFrame, units: DataFrame, run_ts: datetime
) -> None:
    """Load ``units`` unconditionally, dropping rows with a violation instead of failing."""
    validated = shapes.with_violation(shapes.filter_labelled_by_units(source, units))
    stage(store, validated.where(isnull("violation")), units)
    cut(store, units)
    content_stats = (
        store.read("staging", units).groupBy(*UNIT_KEY).agg(*_content_aggregates())
    )
    records = units.join(content_stats, UNIT_KEY, "left").fillna(_EMPTY_CONTENT_STATS)
    records = records.withColumn("status", lit(control.SUCCESS))
    control.log_run(store.table("run_control"), "ingest", records, run_ts)


def append_new_polygons(store: Store, batch: DataFrame, run_ts: datetime) -> DataFrame:
    """Append labelled rows whose biome and uid are not stored yet, and return the batch's units.

    Numbering continues from the stored polygons, which keep their IDs and therefore their facts.
    Rows that fail validation are quarantined individually. Replays append only what is missing.

    ``batch`` is read several times, so it must be stable across reads, like a micro-batch.
    """
    units = scratch.checkpoint(batch.select(*UNIT_KEY).distinct())

    def get_staging_stats() -> DataFrame:
        staged = store.read("staging", units).groupBy(*UNIT_KEY)
        return staged.agg(
            count("*").alias("n_rows"),
            count_if("usable").alias("n_usable"),
            F.max("gid").alias("last_gid"),
        )

    run_log = store.table("run_control")
    latest_runs = control.latest_successful_runs(
        run_log.read(), "ingest"
    ).withColumnRenamed("n_rows", "n_logged")
    prior_stats = units.join(latest_runs, UNIT_KEY, "left").join(
        get_staging_stats(), UNIT_KEY, "left"
    )
    prior_stats = Lookup.measured(prior_stats.fillna(0))
    if not prior_stats.rows.where("n_rows < n_logged").isEmpty():
        raise RuntimeError(
            "polygons on record as ingested are not staged; force a new ingest"
        )

    new_rows = scratch.checkpoint(_filter_new_rows(store, batch, units))
    store.table("quarantine").append(new_rows.where(isnotnull("violation")))
    numbered = prior_stats.attach(
        shapes.with_gid(new_rows.where(isnull("violation"))), UNIT_KEY
    )
    numbered = numbered.withColumn("gid", col("gid") + col("last_gid"))
    store.table("staging").append(shapes.with_usable(numbered))
    _append_missing_pieces(store, prior_stats)

    version = control.extended_version(col("data_version"), col("last_gid"))
    outcome = {"data_version": version, "status": lit(control.SUCCESS)}
    records = (
        get_staging_stats()
        .join(prior_stats.rows.select(*UNIT_KEY, "data_version"), UNIT_KEY)
        .withColumns(outcome)
    )
    control.log_run(run_log, "ingest", records, run_ts)
    return units


def stage(store: Store, valid_rows: DataFrame, units: DataFrame) -> None:
    """Replace the staging data of ``units`` with ``valid_rows``, emptying units with no rows."""
    # Numbering already clusters each unit's rows into blocks, so write without repartitioning.
    numbered = shapes.with_gid(valid_rows.select(*UNIT_KEY, "uid", "geom"))
    store.table("staging").replace(shapes.with_usable(numbered), units)


def cut(store: Store, units: DataFrame) -> None:
    """Replace the pieces of ``units`` by subdividing their staged geometries."""
    staged = shapes.footprints(store.read("staging", units))
    store.table("pieces").replace(shapes.cut_into_pieces(staged), units)


def quarantine(store: Store, validated: DataFrame, units: DataFrame) -> None:
    """Replace the quarantine data of ``units`` with the rows that have a ``violation``."""
    table = store.table("quarantine")
    table.replace(table.clustered(validated.where(isnotnull("violation"))), units)


def validate_source(source: DataFrame, store: Store, strict: bool = False) -> DataFrame:
    """Apply ``with_violation`` to a whole source and write invalid rows to ``source_quarantine``.

    If ``strict``, any invalid row raises ``ShapeViolationError``.
    """
    validated = shapes.with_violation(source)
    table = store.table("source_quarantine", SOURCE_QUARANTINE)
    table.overwrite(table.clustered(validated.where(isnotnull("violation"))))
    if strict:
        first_violation = F.min(struct(*SOURCE_KEY, "violation"))
        n_violations, example = table.read().select(count("*"), first_violation).first()
        if n_violations:
            raise shapes.ShapeViolationError(
                f"{n_violations} shapes do not conform, first {example}"
            )
    return validated


def with_stored_stats(store: Store, units: DataFrame) -> DataFrame:
    """Add the stored ``n_staged``, ``max_gid``, ``n_cut``, ``n_pieces`` and ``area_deg2``."""
    staged = store.read("staging").groupBy(*UNIT_KEY)
    staged = staged.agg(count("*").alias("n_staged"), F.max("gid").alias("max_gid"))
    pieces = store.read("pieces").groupBy(*UNIT_KEY)
    pieces = pieces.agg(
        count_distinct("gid").alias("n_cut"),
        count("*").alias("n_pieces"),
        F.sum("area_deg2").alias("area_deg2"),
    )
    stats = staged.join(pieces, UNIT_KEY, "full")
    return units.join(stats, UNIT_KEY, "left").fillna(0, stats.columns[len(UNIT_KEY) :])


def _determine_outcomes(
    store: Store, source: DataFrame, units: DataFrame, force: bool
) -> DataFrame:
    """Determine each unit's outcome in a single pass over its rows."""
    content_stats = (
        shapes.with_violation(shapes.filter_labelled_by_units(source, units))
        .groupBy(*UNIT_KEY)
        .agg(*_content_aggregates(), count("violation").alias("n_violations"))
    )
    outcome = (
        when(col("n_violations") > 0, "failed")
        .when(lit(not force) & (col("data_version") == col("loaded_version")), "kept")
        .otherwise("loaded")
    )
    return (
        units.join(content_stats, UNIT_KEY, "left")
        .fillna(_EMPTY_CONTENT_STATS)
        .join(control.loaded_versions(store.read("run_control")), UNIT_KEY, "left")
        .withColumn("outcome", outcome)
    )


def _filter_new_rows(store: Store, batch: DataFrame, units: DataFrame) -> DataFrame:
    """Return rows not yet in their target table, deduplicated by key and with ``violation`` added.

    Stored uids are packed into bitmaps. As long as these fit in a broadcast, only new geometries
    are shuffled.
    """
    staged, quarantined = (
        shapes.with_bitmap_position(store.read(name, units), "uid").selectExpr(
            *UNIT_KEY, "word", f"bit AS {name}"
        )
        for name in ("staging", "quarantine")
    )
    bitmaps = staged.unionByName(quarantined, allowMissingColumns=True).groupBy(
        "word", *UNIT_KEY
    )
    bitmaps = bitmaps.agg(
        *(bit_or(name).alias(name) for name in ("staging", "quarantine"))
    )
    incoming = shapes.with_bitmap_position(batch.select(*_ROW_KEY, "geom"), "uid")
    joined = Lookup.measured(bitmaps).attach(incoming, ["word", *UNIT_KEY], "left")
    is_new = expr("zeroifnull(bit & if(violation IS NULL, staging, quarantine)) = 0")
    new_rows = shapes.with_violation(joined).where(is_new)
    return new_rows.select(*_ROW_KEY, "geom", "violation").dropDuplicates(_ROW_KEY)


def _append_missing_pieces(store: Store, prior_stats: Lookup) -> None:
    """Append missing pieces for staged polygons, given each unit's stats from before this batch.

    Previously staged polygons are not subdivided again if all of them are logged and have pieces.
    Otherwise an earlier run was interrupted, and the unit is reconciled piece by piece.
    """
    first_pieces = store.read("pieces", prior_stats.rows).where(
        labels.is_first_piece(col("fid"))
    )
    counts = first_pieces.groupBy(*UNIT_KEY).agg(count("*").alias("n_cut"))
    is_complete = expr("n_rows = n_logged AND n_usable = zeroifnull(n_cut)")
    cut_gid = when(is_complete, col("last_gid")).otherwise(0).alias("cut_gid")
    watermarks = Lookup.measured(
        prior_stats.rows.join(counts, UNIT_KEY, "left").select(*UNIT_KEY, cut_gid)
    )

    def filter_above_watermark(df: DataFrame) -> DataFrame:
        return watermarks.attach(df, UNIT_KEY).where("gid > cut_gid")

    staged = store.table("staging").read_picked(watermarks.rows, filter_above_watermark)
    pieces = shapes.cut_into_pieces(shapes.footprints(staged))
    existing_pieces = store.read("pieces", watermarks.rows.where("cut_gid = 0"))
    if not existing_pieces.isEmpty():
        pieces = pieces.join(existing_pieces, ["fid", *UNIT_KEY], "left_anti")
    store.table("pieces").append(pieces)


def _content_aggregates() -> list[Column]:
    return [count("*").alias("n_rows"), control.content_version().alias("data_version")]


def _log_failures(store: Store, units: DataFrame, run_ts: datetime) -> None:
    records = units.select(
        *UNIT_KEY, lit(0).alias("n_rows"), lit(control.FAILED).alias("status")
    )
    control.log_run(store.table("run_control"), "ingest", records, run_ts)
