"""The library's terms, worked out from a folder of tables by plain loops."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date
from functools import cached_property, reduce
from itertools import combinations
from operator import or_
from pathlib import Path
from types import SimpleNamespace

import duckdb

from landledger.queries import exports, planning
from tests.support.regions import Region, box_distance

MIN_OVERLAP = 1e-12


def group(rows, *names):
    """The rows by the values of the named attributes."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(getattr(row, name) for name in names)].append(row)
    return groups


def total(rows, name="area"):
    return float(sum(getattr(row, name) for row in rows))


def with_fields(row, **more):
    return SimpleNamespace(**{**vars(row), **more})


def threshold_overlap(area):
    return area if area > MIN_OVERLAP else 0.0


def run_sql(data_dir, query):
    """The rows of a DuckDB query over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(query).to_arrow_table().to_pylist()


class World:
    """``footprints`` maps the bytes of each conforming shape to its ground."""

    def __init__(self, data_dir, footprints):
        self.dir = str(data_dir)
        self.footprints = footprints

    def sql(self, query):
        return [SimpleNamespace(**row) for row in run_sql(self.dir, query)]

    def rectangle(self, *box):
        return Region(box)

    def union(self, grounds):
        return reduce(or_, grounds, Region())

    def with_ground(self, table):
        """The rows with ``ground``, which is None unless the shape conforms, and its ``area``."""
        rows = [
            with_fields(r, ground=self.footprints.get(r.geom))
            for r in self.sql(f"FROM {table}")
        ]
        return [
            with_fields(row, area=row.ground.area if row.ground else 0.0)
            for row in rows
        ]

    @cached_property
    def labelled(self):
        return [
            with_fields(
                row,
                map_year=int(row.class_name[1:]),
                offends=row.geom is not None and not row.ground,
            )
            for row in self.with_ground("source_polygons")
            if re.fullmatch("d[0-9]{4}", row.class_name or "")
        ]

    @cached_property
    def clearings(self):
        return [row for row in self.labelled if row.area]

    @cached_property
    def zones(self):
        return {zone.gid: zone for zone in self.with_ground("loinames") if zone.area}

    @cached_property
    def layer_zones(self):
        links = self.sql(
            "SELECT DISTINCT id_loi, gid_loinames AS gid FROM loi_loinames"
        )
        return [
            with_fields(self.zones[link.gid], id_loi=link.id_loi)
            for link in links
            if link.id_loi is not None and link.gid in self.zones
        ]

    def layer(self, *layers):
        return {zone.gid: zone for zone in self.layer_zones if zone.id_loi in layers}

    @cached_property
    def registrations(self):
        return {
            row.id_data_loi_loinames: row for row in self.sql(exports.REGISTRATIONS_SQL)
        }

    @cached_property
    def periods(self):
        return self.sql("FROM periods")

    @cached_property
    def class_links(self):
        return self.sql(
            "SELECT link.*, coalesce(name = 'deforestation', false) AS is_loss"
            " FROM data_class link LEFT JOIN classes ON classes.id = id_class"
        )

    @cached_property
    def ingest_units(self):
        return self.sql(planning.INGEST_UNITS_SQL)

    @cached_property
    def periods_after_ingest(self):
        created = [
            p for p in self.sql(planning.PERIOD_PLAN_SQL) if p.action == "create"
        ]
        return self.periods + [
            with_fields(period, id=period.id_period) for period in created
        ]

    @cached_property
    def overlay_items(self):
        return set(
            group(self.sql(planning.WORK_LIST_SQL), "biome", "map_year", "id_loi")
        )

    @cached_property
    def datasets(self):
        """The dataset of each biome that has one."""
        matches = self.sql(
            f"SELECT biome, min(id) AS id FROM (SELECT biome FROM source_polygons"
            f" UNION SELECT biome FROM ({planning.WORK_LIST_SQL}))"
            f" JOIN datasets ON name ILIKE 'CANOPY ' || biome GROUP BY biome HAVING count(*) = 1"
        )
        return {match.biome: match.id for match in matches}

    def keys(self, biome, year, periods=None):
        """The period and class link of a biome and year, or None."""
        data = self.datasets.get(biome, -1)
        end = date(year, 7, 31)
        found = [
            p.id
            for p in periods or self.periods
            if (p.id_data, p.end_date) == (data, end)
        ]
        links = [
            link.id
            for link in self.class_links
            if link.id_data == data and link.is_loss
        ]
        return (found[0], links[0]) if len(found) == len(links) == 1 else None

    def meetings(self, zones):
        """Each clearing with each of ``zones`` that it meets, and their ``overlap``."""
        near = [
            (clearing, zone)
            for zone in zones
            for clearing in self.clearings
            if box_distance(clearing.ground.box, zone.ground.box) == 0
        ]
        shared = [
            (c, zone, c.ground & zone.ground)
            for c, zone in near
            if c.ground.meets(zone.ground)
        ]
        return [
            with_fields(
                c,
                gid=zone.gid,
                zone=zone,
                shared=common,
                overlap=threshold_overlap(common.area),
            )
            for c, zone, common in shared
        ]

    @cached_property
    def zone_pairs(self):
        return self.meetings(self.zones.values())

    @cached_property
    def layer_pairs(self):
        layers = group(self.layer_zones, "gid")
        return [
            with_fields(p, id_loi=zone.id_loi)
            for p in self.zone_pairs
            for zone in layers[p.gid,]
        ]

    def registered(self, pairs):
        """The pairs once per registration of their zone with the biome's dataset."""
        entries = group(self.registrations.values(), "id_data", "gid")
        return [
            with_fields(pair, **vars(entry))
            for pair in pairs
            for entry in entries[self.datasets.get(pair.biome), pair.gid]
        ]

    def overlaid(self, pairs=None, periods=None):
        """The registered pairs of keyed clearings that overlap."""
        return [
            with_fields(pair, id_period=keys[0], id_data_class=keys[1])
            for pair in self.registered(self.zone_pairs if pairs is None else pairs)
            if pair.overlap and (keys := self.keys(pair.biome, pair.map_year, periods))
        ]

    def neighbours(self, within=0.0):
        """The pairs of a biome's clearings whose boxes are that near, the lesser uid first."""
        return [
            (a, b)
            for members in group(self.clearings, "biome").values()
            for a, b in combinations(sorted(members, key=lambda row: row.uid), 2)
            if box_distance(a.ground.box, b.ground.box) <= within
        ]

    @cached_property
    def facts(self):
        """All stored facts with their ``finding`` and whatever their ids lead to."""
        periods = {period.id: period for period in self.periods}
        links = {link.id: link for link in self.class_links}
        facts = []
        for fact in self.with_ground("features"):
            zone = self.registrations.get(fact.id_data_loi_loinames)
            period, link = periods.get(fact.id_period), links.get(fact.id_data_class)
            checks = [("no_zone", zone), ("no_period", period), ("no_class", link)]
            if zone and period and link:
                checks.append(
                    ("mixed_datasets", zone.id_data == period.id_data == link.id_data)
                )
            checks += [("bad_shape", fact.ground), ("empty", fact.area), ("ok", False)]
            finding = next(name for name, passed in checks if not passed)
            number = fact.gid_polygon.split("_")[0]
            fact = with_fields(
                fact, finding=finding, period=period, link=link, number=number
            )
            facts.append(with_fields(fact, **vars(zone)) if zone else fact)
        return facts

    @cached_property
    def resolved_facts(self):
        return [fact for fact in self.facts if fact.finding == "ok"]

    @cached_property
    def loss_facts(self):
        return [
            with_fields(fact, map_year=fact.period.end_date.year)
            for fact in self.resolved_facts
            if fact.link.is_loss and fact.period.end_date
        ]
