"""Backfill each dataset's full history for the zones it does not report on yet.

Source data for past years is no longer available, but the state-layer facts cover the same area
exactly once. Pieces are reconstructed from those facts and clipped to the other layers' zones in
the same way as the pieces of a new map.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from landledger import scratch
from landledger.conventions import STATES
from landledger.functions import geometry
from landledger.operators import facts, shapes, zone_join
from landledger.operators.dimensions import Dimensions
from landledger.operators.joins import Lookup
from landledger.operators.running_sum import with_row_numbers
from landledger.plans import runs
from landledger.sources import rewrites
from landledger.sources.store import Store
from landledger.sources.table import Layout

_ZONE_KEY = ["gid", "id_loi", "id_data"]
_REGISTRATION_ID = "id_data_loi_loinames"
_PLAN_LAYOUT = Layout(
    {
        **dict.fromkeys([*_ZONE_KEY, _REGISTRATION_ID, "id_loi_loinames"], "bigint"),
        "id_loi": "int",
    }
)


def backfill_zones(store: Store, run_ts: datetime | None = None) -> DataFrame:
    """Register each zone that overlaps a dataset's stored geometries, and append its facts.

    Returns all backfilled registrations. They are written to the ``backfills`` table first, so a
    rerun knows that their facts may still be missing. Existing rows are never modified, but
    ``data_loi_loinames`` is appended to, so it must be a directory of files.
    """
    dims = Dimensions(store)
    fact_table = rewrites.fact_table(store)
    plan_table = store.table("backfills", _PLAN_LAYOUT)
    registration_table = store.table("data_loi_loinames")
    preexisting = dims.registrations.narrowed(
        lambda df: df.join(plan_table.read(), _REGISTRATION_ID, "left_anti")
    )
    clipped = scratch.checkpoint(
        _clip_pieces_to_zones(fact_table.read(), dims, preexisting)
    )
    missing_zones = (
        clipped.where("overlap_deg2 > 0")
        .select(*_ZONE_KEY)
        .subtract(plan_table.read().select(*_ZONE_KEY))
    )
    plan_table.append(_assign_registration_ids(missing_zones, store, plan_table.read()))

    planned = Lookup.measured(plan_table.read())
    registrations = planned.rows.withColumnRenamed(_REGISTRATION_ID, "id")
    registration_table.append(
        registrations.join(registration_table.read(), "id", "left_anti")
    )
    new_facts = planned.attach(clipped, _ZONE_KEY).withColumn(
        "created_at", lit(run_ts or runs.now())
    )
    facts.append_unstored(
        fact_table,
        new_facts,
        planned.attach(fact_table.read(), [_REGISTRATION_ID], "left_semi"),
    )
    return planned.rows


def _clip_pieces_to_zones(
    stored_facts: DataFrame, dims: Dimensions, preexisting: Lookup
) -> DataFrame:
    """Clip each piece to the zones it intersects, excluding ``preexisting`` registrations."""
    piece_key = ["id_data", "id_period", "id_data_class", "gid_polygon"]
    state_facts = facts.resolved_facts(stored_facts, dims).where(
        col("id_loi") == STATES
    )
    merged_geom = geometry.union_agg(geometry.footprint("geom")["geom"]).alias("geom")
    pieces = scratch.checkpoint(
        shapes.with_area_and_bbox(state_facts.groupBy(*piece_key).agg(merged_geom))
    )
    links = dims.layer_links.where(col("id_loi") != STATES)
    zone_index = zone_join.ZoneIndex(links.attach(dims.zones(), ["gid"], "left_semi"))
    pairs = preexisting.attach(
        links.attach(zone_index.candidates(pieces), ["gid"]), _ZONE_KEY, "left_anti"
    )
    return zone_join.clip_intersecting(pairs).selectExpr(
        *piece_key, "id_loi", "gid", "shared_geom AS geom", "overlap_deg2"
    )


def _assign_registration_ids(
    missing_zones: DataFrame, store: Store, planned: DataFrame
) -> DataFrame:
    """Add each zone's minimum link ID and assign unused IDs, ordered by dataset, layer and zone."""
    links = store.read("loi_loinames").groupBy(
        col("gid_loinames").alias("gid"), "id_loi"
    )
    linked = scratch.checkpoint(
        missing_zones.join(
            links.agg(F.min("id").alias("id_loi_loinames")), ["gid", "id_loi"]
        )
    )
    layer_key = ["id_data", "id_loi"]
    offset = F.sum("count").over(Window.partitionBy(lit(0)).orderBy(*layer_key)) - col(
        "count"
    )
    offsets = Lookup.measured(
        linked.groupBy(*layer_key).count().select(*layer_key, offset.alias("before"))
    )
    used_ids = (
        store.read("data_loi_loinames")
        .select("id")
        .union(planned.select(_REGISTRATION_ID))
    )
    max_id = used_ids.agg(zeroifnull(F.max("id"))).first()[0]
    numbered = offsets.attach(
        with_row_numbers(linked, layer_key, "gid", "number"), layer_key
    )
    return numbered.withColumn(_REGISTRATION_ID, max_id + col("before") + col("number"))
