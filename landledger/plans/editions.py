"""Update the fact table for a new edition of the map or the zones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, sha2

from landledger import scratch
from landledger.conventions import TOTAL_KEY, UNIT_KEY
from landledger.operators import facts
from landledger.operators.control import overlaid_layers
from landledger.operators.dimensions import Dimensions
from landledger.operators.joins import Lookup
from landledger.operators.requests import overlay_units
from landledger.operators.zone_join import ZoneIndex
from landledger.plans import runs
from landledger.sources import rewrites
from landledger.sources.store import Store
from landledger.sources.table import Table


def merge_map_edition(
    requests: DataFrame,
    source: DataFrame,
    store: Store,
    target: Table,
    run_ts: datetime | None = None,
) -> Lookup:
    """Write the store's facts to a new ``target``, recomputing the requested years and layers.

    All facts for a requested (period, class link, registration) key are replaced by the clearings
    in ``source``, regardless of which loader wrote them. The store's own table is only read, so an
    interrupted merge loses no data. Returns the replaced keys, with a null registration for
    layers that have none.
    """
    if target.path == store.table("features").path:
        raise ValueError("the merged facts need a table of their own")
    dims = Dimensions(store)
    units = dims.keyed(scratch.checkpoint(overlay_units(requests)))
    new_facts = facts.build_source_facts(source, units, dims, run_ts or runs.now())
    layers = units.rows.withColumn("id_loi", explode("layers"))
    replaced_keys = layers.join(dims.registrations.rows, ["id_data", "id_loi"], "left")
    replaced_keys = Lookup.measured(replaced_keys.select(*TOTAL_KEY).distinct())
    unchanged_facts = replaced_keys.attach(
        rewrites.fact_table(store).read(), TOTAL_KEY, "left_anti"
    )
    target.create(target.clustered(unchanged_facts.unionByName(new_facts)))
    return replaced_keys


def find_changed_zones(
    previous_zones: DataFrame, current_zones: DataFrame
) -> DataFrame:
    """Return the ``gid`` of each zone that was added or removed, or whose geometry changed."""
    digests = [
        zones.select("gid", sha2("geom", 256).alias(name))
        for name, zones in [("before", previous_zones), ("after", current_zones)]
    ]
    return (
        digests[0]
        .join(digests[1], "gid", "full")
        .where("NOT before <=> after")
        .select("gid")
    )


def reclip_zones(
    store: Store, previous_zones: DataFrame, run_ts: datetime | None = None
) -> None:
    """Recompute the facts of zones whose stored geometry differs from ``previous_zones``.

    Covers every biome and year, in the layers it was overlaid on. Facts from other zones and other
    loaders stay byte-identical and keep their load timestamp. Unaffected periods are not rewritten.
    """
    dims = Dimensions(store)
    changed_zones = Lookup.measured(
        find_changed_zones(previous_zones, store.read("loinames"))
    )
    if changed_zones.is_empty:
        return
    units = dims.keyed(
        overlaid_layers(store.read("run_control")).toDF(*UNIT_KEY, "layers")
    )
    zone_index = ZoneIndex(changed_zones.attach(dims.zones(), ["gid"], "left_semi"))
    pieces = store.read("pieces", units.rows)
    new_facts = facts.build_piece_facts(
        pieces, units, zone_index, dims.registrations, run_ts or runs.now()
    )
    facts.rewrite(store, _fact_keys_for_zones(store, units, changed_zones), new_facts)


def _fact_keys_for_zones(store: Store, units: Lookup, zones: Lookup) -> Lookup:
    """Return the fact keys (IDs and biome) for ``units`` in ``zones``, including deleted zones."""
    links = store.read("loi_loinames").selectExpr(
        "id AS id_loi_loinames", "gid_loinames AS gid"
    )
    registrations = store.read("data_loi_loinames").withColumnRenamed(
        "id", "id_data_loi_loinames"
    )
    registrations = registrations.join(
        zones.attach(links, ["gid"], "left_semi"), "id_loi_loinames"
    )
    return Lookup.measured(
        units.attach(registrations, ["id_data"]).select(*TOTAL_KEY, "biome")
    )
