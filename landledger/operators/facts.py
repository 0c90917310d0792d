"""Builds, stores and aggregates facts, each the intersection of a piece and a registered zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    year,
)

from landledger import scratch
from landledger.conventions import (
    FACT_KEY,
    FOOTPRINT,
    MIN_OVERLAP_DEG2,
    TOTAL_KEY,
    UNIT_KEY,
)
from landledger.functions import geometry, labels
from landledger.operators import shapes, zone_join
from landledger.operators.dimensions import Dimensions
from landledger.operators.joins import Lookup
from landledger.operators.zone_join import ZoneIndex
from landledger.sources import rewrites
from landledger.sources.store import FACT_COLUMNS, Store
from landledger.sources.table import Table


def build_piece_facts(
    pieces: DataFrame,
    units: Lookup,
    zones: ZoneIndex,
    registrations: Lookup,
    created_at: datetime,
) -> DataFrame:
    """Build one fact per piece and intersecting zone registration in the piece's dataset.

    ``units`` maps each biome and year to its ``id_data``, ``id_period`` and ``id_data_class``. If
    it lists ``layers``, only those are overlaid.
    """
    keyed_pieces = units.attach(pieces.select(*UNIT_KEY, "fid", *FOOTPRINT), UNIT_KEY)
    pairs = registrations.attach(zones.candidates(keyed_pieces), ["id_data", "gid"])
    if "layers" in pairs.columns:
        pairs = pairs.where(isnull("layers") | array_contains("layers", col("id_loi")))
    return zone_join.clip_intersecting(pairs).select(
        *TOTAL_KEY,
        lit(created_at).alias("created_at"),
        col("fid").alias("gid_polygon"),
        col("shared_geom").alias("geom"),
    )


def build_source_facts(
    source: DataFrame, units: Lookup, dims: Dimensions, created_at: datetime
) -> DataFrame:
    """Build facts directly from the source, without writing the staging or pieces tables."""
    source_with_gid = shapes.with_gid(
        shapes.filter_labelled_by_units(source, units.rows)
    )
    pieces = shapes.cut_into_pieces(shapes.footprints(source_with_gid))
    zones = ZoneIndex(dims.reported_zones(units))
    return build_piece_facts(pieces, units, zones, dims.registrations, created_at)


def has_complete_key() -> Column:
    return least(*map(isnotnull, FACT_KEY))


def get_null_key_facts(facts: DataFrame) -> DataFrame:
    """Return the facts with a null key column, labelled for quarantine."""
    return facts.where(~has_complete_key()).withColumn("finding", lit("null_key"))


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Keep the earliest fact per complete key, breaking ties by the byte order of ``geom``."""
    grouped = facts.where(has_complete_key()).groupBy(*FACT_KEY)
    earliest = grouped.agg(F.min(struct("created_at", "geom")).alias("first"))
    return earliest.select(*FACT_KEY, "first.*")


def append_unstored(table: Table, facts: DataFrame, existing: DataFrame) -> None:
    """Append the facts whose key is not in ``existing``. Keys in ``facts`` must be unique.

    ``existing`` is the subset of ``table`` they could conflict with. Its rows are never updated.
    """
    new_facts = facts.join(existing.select(*FACT_KEY).distinct(), FACT_KEY, "left_anti")
    table.append(table.clustered(new_facts))


def append_batch(table: Table, batch: DataFrame) -> None:
    """Deduplicate ``batch`` and append the facts whose key is complete and not yet in ``table``.

    Only the batch's periods are read. A small batch is broadcast to avoid shuffling their keys.
    """
    batch_keys = Lookup.measured(batch.select(*FACT_KEY).distinct())
    existing = table.read(batch_keys.rows)
    if batch_keys.fits_broadcast:
        existing = batch_keys.attach(existing, FACT_KEY, "left_semi")
    append_unstored(table, deduplicate_facts(batch), existing)


def insert_facts(store: Store, batch: DataFrame) -> None:
    """Idempotently insert a batch from any loader, keeping one row per key.

    On conflict the existing row is kept. Rows with a null key column go to ``fact_quarantine``.
    """
    quarantine = store.table("fact_quarantine")
    quarantine.append(
        get_null_key_facts(batch.select(*FACT_COLUMNS)).exceptAll(quarantine.read())
    )
    append_batch(rewrites.fact_table(store), batch)


def with_biome(facts: DataFrame) -> DataFrame:
    """Add the ``biome`` of each fact's source piece; it is empty for facts from other loaders."""
    return facts.withColumn("biome", labels.piece_biome(col("gid_polygon")))


def rewrite(store: Store, outdated: Lookup, new_facts: DataFrame | None = None) -> None:
    """Delete the stored facts that match ``outdated`` on all its columns, and insert ``new_facts``.

    Only the affected periods are rewritten, and an interrupted run loses none of their facts.
    """
    table = rewrites.fact_table(store)
    keys = outdated.rows.columns
    existing = table.read(outdated.rows if "id_period" in keys else None)
    new_facts = (
        existing.limit(0) if new_facts is None else scratch.checkpoint(new_facts)
    )
    deleted = outdated.attach(with_biome(existing), keys, "left_semi")
    periods = Lookup.measured(
        deleted.select("id_period").union(new_facts.select("id_period")).distinct()
    )
    if not periods.is_empty:
        retained = outdated.attach(
            with_biome(table.read(periods.rows)), keys, "left_anti"
        )
        rewrites.replace_periods(
            store, retained.drop("biome").unionByName(new_facts), periods.rows
        )


def without_copies(facts: DataFrame) -> DataFrame:
    """Deduplicate facts that differ only in load time and piece suffix, keeping the earliest."""
    polygon_number = labels.polygon_number(col("gid_polygon"))
    groups = facts.groupBy(*TOTAL_KEY, polygon_number, "geom").agg(
        F.min(struct("created_at", "gid_polygon")).alias("kept"),
        count("*").alias("n_copies"),
    )
    return groups.select(*TOTAL_KEY, "kept.*", "geom", "n_copies")


def resolved_facts(facts: DataFrame, dims: Dimensions) -> DataFrame:
    """Return the facts with a usable geometry whose zone, period and class link share a dataset.

    Adds ``id_data``, ``id_loi``, ``gid``, the period's dates and ``area_deg2``.
    """
    return _resolve_facts(facts, dims.registrations, dims.periods, dims.class_links)


def loss_facts(
    facts: DataFrame, dims: Dimensions, layers: Sequence[int] | None = None
) -> DataFrame:
    """Return the resolved clearing facts, with ``polygon_number`` and the period's ``map_year``."""
    registrations = dims.registrations
    if layers is not None:
        registrations = registrations.where(col("id_loi").isin(*layers))
    dated_periods = dims.periods.where(col("end_date").isNotNull())
    return _resolve_facts(
        facts, registrations, dated_periods, dims.loss_links
    ).withColumns(
        {
            "map_year": year("end_date"),
            "polygon_number": labels.polygon_number(col("gid_polygon")),
        }
    )


def with_integrity_finding(facts: DataFrame, dims: Dimensions) -> DataFrame:
    """Add ``finding``: the first integrity check that a fact fails, or 'ok'."""
    joined = facts
    for name, key, lookup in [
        ("zone", "id_data_loi_loinames", dims.registrations),
        ("period", "id_period", dims.periods),
        ("class", "id_data_class", dims.class_links),
    ]:
        joined = lookup.select(key, struct("id_data").alias(name)).attach(
            joined, [key], "left"
        )
    dataset_id = col("zone.id_data")
    same_dataset = dataset_id.eqNullSafe(col("period.id_data")) & dataset_id.eqNullSafe(
        col("class.id_data")
    )
    finding = (
        when(isnull("zone"), "no_zone")
        .when(isnull("period"), "no_period")
        .when(isnull("class"), "no_class")
        .when(~same_dataset, "mixed_datasets")
        .when(isnull("area_deg2"), "bad_shape")
        .when(col("area_deg2") == 0, "empty")
        .otherwise("ok")
    )
    return shapes.with_area(joined).select(*FACT_COLUMNS, finding.alias("finding"))


def zone_totals(resolved: DataFrame) -> DataFrame:
    """Aggregate count, area and latest load time per period, zone and class for the dashboard."""
    return resolved.groupBy(*TOTAL_KEY, "id_data", "id_loi", "gid").agg(
        count("*").alias("n_features"),
        F.sum("area_deg2").alias("area_deg2"),
        F.max("created_at").alias("latest_created"),
    )


def merge_zone_totals(totals: DataFrame) -> DataFrame:
    """Merge partial ``zone_totals`` into one row per period, zone and class."""
    return totals.groupBy(*TOTAL_KEY, "id_data", "id_loi", "gid").agg(
        F.sum("n_features").alias("n_features"),
        F.sum("area_deg2").alias("area_deg2"),
        F.max("latest_created").alias("latest_created"),
    )


def polygon_totals(facts: DataFrame) -> DataFrame:
    """Aggregate ``build_piece_facts`` output into polygon count and overlap area per zone."""
    piece_id = col("gid_polygon")
    polygons = facts.groupBy(
        *TOTAL_KEY, labels.polygon_number(piece_id), labels.piece_biome(piece_id)
    )
    return (
        polygons.agg(F.sum(geometry.area("geom")).alias("area_deg2"))
        .where(col("area_deg2") > MIN_OVERLAP_DEG2)
        .groupBy(*TOTAL_KEY)
        .agg(count("*").alias("n_polygons"), F.sum("area_deg2").alias("area_deg2"))
    )


def _resolve_facts(
    facts: DataFrame, registrations: Lookup, periods: Lookup, class_links: Lookup
) -> DataFrame:
    joined = registrations.attach(facts, ["id_data_loi_loinames"])
    joined = periods.attach(joined, ["id_period", "id_data"])
    joined = class_links.attach(joined, ["id_data_class", "id_data"], "left_semi")
    return shapes.with_area(joined).where(col("area_deg2") > 0)
