"""Overlay stage: clip stored pieces to their dataset's zones and append them to the fact table.

Piece ids are deterministic, so an interrupted run can safely be rerun: existing facts are
matched by key and keep their original load timestamp.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    expr,
    isnotnull,
    isnull,
    when,
)

from landledger.conventions import FACT_KEY, UNIT_KEY
from landledger.functions import labels
from landledger.operators import control, facts, shapes
from landledger.operators.dimensions import Dimensions
from landledger.operators.joins import Lookup
from landledger.operators.requests import overlay_units
from landledger.operators.zone_join import ZoneIndex
from landledger.plans import runs
from landledger.sources import rewrites
from landledger.sources.store import Store

# Columns that identify the facts of a single biome and year in the fact table.
_FACT_SCOPE_KEY = ["id_period", "id_data_class", "biome"]


class IncompletePiecesError(RuntimeError):
    """An ingested polygon is not staged or has no pieces, so an overlay would silently drop it."""


def run_overlay(
    requests: DataFrame, store: Store, run_ts: datetime | None = None
) -> DataFrame:
    """Overlay the requested biomes, years and layers; see ``Overlay.run``."""
    units = runs.requested(requests, "overlay", overlay_units(requests)).rows
    return Overlay(store).run(units, run_ts or runs.now())


class Overlay:
    """Runs the overlay job against a store.

    With ``only_added``, the job is incremental: it clips only the polygons added to a unit since
    its last overlay on all layers, and reuses one zone index across runs.
    """

    def __init__(self, store: Store, only_added: bool = False):
        self._store = store
        self._dims = Dimensions(store)
        self._only_added = only_added

    def run(self, units: DataFrame, run_ts: datetime) -> DataFrame:
        """Overlay ``units`` on their ``layers`` (all if the column is absent) and log the run.

        Returns the units with their keys and a ``status``: 'ok', the lookup that failed, or
        'not_loaded' if never ingested. Facts are written only for units with status 'ok'.
        """
        planned = self.store_facts(units, run_ts)
        is_ok = col("status") == "ok"
        records = planned.select(
            *(name for name in [*UNIT_KEY, "layers"] if name in units.columns),
            when(is_ok, col("pieces_version")).alias("data_version"),
            when(is_ok, col("n_pieces")).otherwise(0).alias("n_rows"),
            when(is_ok, control.SUCCESS).otherwise(control.SKIPPED).alias("status"),
        )
        control.log_run(self._store.table("run_control"), "overlay", records, run_ts)
        return planned.select(
            *UNIT_KEY, "status", "id_data", "id_period", "id_data_class"
        )

    def store_facts(self, units: DataFrame, run_ts: datetime) -> DataFrame:
        """Write the facts as ``run`` does, without logging to the control table.

        If a unit's pieces were rebuilt, their ids may now refer to different geometries. Its facts
        are then overwritten rather than appended to, in every layer where it already has facts.
        """
        planned = Lookup.measured(self._plan(units))
        skipped = planned.rows.where(col("status") != "ok").select(*UNIT_KEY, "status")
        if any(
            unit.status == "missing_pieces"
            for unit in runs.warn_skipped("overlay", skipped)
        ):
            raise IncompletePiecesError(
                "some ingested polygons have no pieces; force a new ingest"
            )
        table = rewrites.fact_table(self._store)
        ready = planned.where(col("status") == "ok")
        to_rewrite = ready.where(col("recut"))
        to_append = ready.where(~col("recut"))
        if not to_rewrite.rows.isEmpty():
            rebuilt_facts = self._facts_of(self._with_stored_layers(to_rewrite), run_ts)
            facts.rewrite(
                self._store, to_rewrite.select(*_FACT_SCOPE_KEY), rebuilt_facts
            )
        if not to_append.rows.isEmpty():
            facts.append_unstored(
                table, self._facts_of(to_append, run_ts), self._rivals(to_append)
            )
        return planned.rows

    @cached_property
    def _all_zones(self) -> ZoneIndex:
        return ZoneIndex(self._dims.zones())

    def _plan(self, units: DataFrame) -> DataFrame:
        run_log = self._store.read("run_control")
        staging, pieces = (
            self._store.read(name, units) for name in ("staging", "pieces")
        )
        is_complete = expr("n_missing = 0 AND n_polygons <=> n_ingested")
        status = (
            when(col("status") != "ok", col("status"))
            .when(isnull("recut"), "not_loaded")
            .when(~is_complete, "missing_pieces")
            .otherwise("ok")
        )
        planned = (
            self._dims.with_fact_keys(units)
            .join(control.overlay_progress(run_log), UNIT_KEY, "left")
            .join(shapes.audit_pieces(units, staging, pieces), UNIT_KEY)
            .withColumn("status", status)
        )
        if not self._only_added:
            return planned
        # Reset the high-water mark after a partial overlay: the other layers still need every polygon.
        partial_overlays = control.overlaid_layers(run_log).where(
            isnotnull("overlaid_layers")
        )
        watermark = when(isnull("overlaid_layers"), col("overlaid_gid")).otherwise(0)
        return planned.join(partial_overlays, UNIT_KEY, "left").withColumn(
            "overlaid_gid", watermark
        )

    def _facts_of(self, units: Lookup, run_ts: datetime) -> DataFrame:
        def filter_new_pieces(pieces: DataFrame) -> DataFrame:
            with_watermark = units.select(*UNIT_KEY, "overlaid_gid").attach(
                pieces, UNIT_KEY
            )
            return with_watermark.where("gid > overlaid_gid")

        table = self._store.table("pieces")
        if self._only_added:
            pieces, zones = (
                table.read_picked(units.rows, filter_new_pieces),
                self._all_zones,
            )
        else:
            pieces, zones = table.read(units.rows), ZoneIndex(
                self._dims.reported_zones(units)
            )
        return facts.build_piece_facts(
            pieces, units, zones, self._dims.registrations, run_ts
        )

    def _rivals(self, units: Lookup) -> DataFrame:
        """Return the stored facts whose keys may collide with those of new facts.

        New polygons have stored facts only after an interrupted run, so most incremental runs skip
        the join.
        """
        stored = self._store.read("features", units.rows)
        if not self._only_added:
            return stored
        watermarks = units.narrowed(
            lambda df: df.groupBy("id_period").agg(
                F.min("overlaid_gid").alias("overlaid_gid")
            )
        )
        polygon_number = labels.polygon_number(col("gid_polygon")).try_cast("bigint")
        with_watermark = watermarks.attach(stored.select(*FACT_KEY), ["id_period"])
        candidates = Lookup.measured(
            with_watermark.where(polygon_number > col("overlaid_gid"))
        )
        return stored.limit(0) if candidates.is_empty else candidates.rows

    def _with_stored_layers(self, units: Lookup) -> Lookup:
        if "layers" not in units.rows.columns:
            return units
        stored = facts.with_biome(self._store.read("features", units.rows))
        with_layer = self._dims.registrations.attach(stored, ["id_data_loi_loinames"])
        stored_layers = with_layer.groupBy(*_FACT_SCOPE_KEY).agg(
            collect_set("id_loi").alias("held")
        )
        layers = array_union("layers", coalesce("held", "layers"))
        return Lookup.measured(
            units.rows.join(stored_layers, _FACT_SCOPE_KEY, "left").withColumn(
                "layers", layers
            )
        )
