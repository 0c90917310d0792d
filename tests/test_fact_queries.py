"""Test fact table reports, audits and exports against plain Python reference implementations."""

import json
import math
import statistics
from collections import defaultdict

import pytest

from landledger.queries import exports, fact_audits, fact_reports
from tests.support import wkb
from tests.support.compare import assert_rows, close_to, collect_rows
from tests.support.regions import box_distance
from tests.support.world import threshold_overlap, group, total

ZONE_ID_COLUMN = "id_data_loi_loinames"


def n_polygons(facts):
    return len(group(facts, "id_period", "number"))


def test_zone_time_series(spark, world):
    facts_by_dataset = group(world.loss_facts, "id_data")
    expected = []
    for (dataset_id, zone_id), facts in group(
        world.loss_facts, "id_data", ZONE_ID_COLUMN
    ).items():
        prev_area, cumulative_area = None, 0.0
        for year in sorted({fact.map_year for fact in facts_by_dataset[dataset_id,]}):
            area = total(fact for fact in facts if fact.map_year == year)
            cumulative_area += area
            expected.append(
                (
                    zone_id,
                    year,
                    area,
                    prev_area,
                    area / prev_area if prev_area else None,
                    cumulative_area,
                )
            )
            prev_area = area
    assert_rows(fact_reports.zone_time_series(spark, world.dir), expected)


def test_top_zones(spark, world):
    expected = []
    for partition_key, facts in group(
        world.loss_facts, "id_data", "id_loi", "map_year"
    ).items():
        zones = [
            (*key, total(zone_facts))
            for key, zone_facts in group(facts, ZONE_ID_COLUMN, "zone_name").items()
        ]
        zones.sort(key=lambda zone: (-round(zone[2], 12), zone[0]))
        expected += [
            (*partition_key, rank, *zone, zone[2] / total(facts))
            for rank, zone in enumerate(zones[:3], 1)
        ]
    assert_rows(fact_reports.top_zones(spark, world.dir, n_places=3), expected)


def test_area_rollup(spark, world):
    groups = defaultdict(list)
    for f in world.loss_facts:
        groups["layer", f.id_loi, None, None, None].append(f)
        groups["year", f.id_loi, None, f.map_year, None].append(f)
        groups["dataset", f.id_loi, f.id_data, None, None].append(f)
        groups["dataset_year", f.id_loi, f.id_data, f.map_year, None].append(f)
        groups["dataset_zone", f.id_loi, f.id_data, None, f.gid].append(f)
    expected = [
        (*key, len(facts), n_polygons(facts), total(facts))
        for key, facts in groups.items()
    ]
    assert_rows(fact_reports.area_rollup(spark, world.dir), expected)


def test_annual_rates(spark, world):
    prorated_areas = defaultdict(list)
    for fact in world.loss_facts:
        start = fact.period.start_date
        years = (start and range(start.year + 1, fact.map_year + 1)) or [fact.map_year]
        for year in years:
            prorated_areas[fact.id_data_loi_loinames, year].append(
                (fact.area / len(years), len(years))
            )
    expected = [
        (*key, sum(area for area, _ in parts), any(n_years > 1 for _, n_years in parts))
        for key, parts in prorated_areas.items()
    ]
    assert_rows(fact_reports.annual_rates(spark, world.dir), expected)


def test_district_hot_spots(spark, world):
    districts = {gid: zone.ground for gid, zone in world.layer(2).items()}
    adjacency = {
        gid: [
            other
            for other, b in districts.items()
            if box_distance(a.box, b.box) == 0 and a.meets(b)
        ]
        for gid, a in districts.items()
    }
    n, expected = len(districts), []
    for (year,), facts in group(
        [f for f in world.loss_facts if f.id_loi == 2], "map_year"
    ).items():
        facts_by_zone = group(facts, "gid")
        density = {
            gid: total(facts_by_zone[gid,]) / footprint.area
            for gid, footprint in districts.items()
        }
        mean = statistics.fmean(density.values())
        stddev = statistics.pstdev(density.values())
        for gid, neighbours in adjacency.items():
            k, z_score = len(neighbours), None
            if stddev and k < n:
                deviation = sum(density[other] for other in neighbours) - k * mean
                z_score = deviation / (stddev * math.sqrt((n * k - k * k) / (n - 1)))
            expected.append((gid, year, density[gid], k, z_score))
    assert_rows(fact_reports.district_hot_spots(spark, world.dir), expected)


def test_distinct_polygon_counts(spark, world):
    groups = group(world.loss_facts, "id_data", "id_loi", ZONE_ID_COLUMN)
    groups |= {
        (*key, None): facts
        for key, facts in group(world.loss_facts, "id_data", "id_loi").items()
    }
    actual = {
        row[:3]: row[3:]
        for row in fact_reports.distinct_polygon_counts(spark, world.dir).collect()
    }
    assert actual == {
        key: (len(facts), pytest.approx(n_polygons(facts), rel=0.03))
        for key, facts in groups.items()
    }


def test_fact_integrity_audit(spark, world):
    expected = [
        (*key, len(facts), len(group(facts, "gid_polygon")))
        for key, facts in group(world.facts, "created_at", "finding").items()
    ]
    assert len({row[1] for row in expected}) == 7
    assert_rows(fact_audits.fact_integrity_audit(spark, world.dir), expected)


def test_facts_outside_zone(spark, world):
    eligible_facts = [f for f in world.facts if f.area and f.finding != "no_zone"]
    expected = []
    for key, facts in group(eligible_facts, ZONE_ID_COLUMN, "id_loi", "gid").items():
        zone = world.zones.get(key[2])
        outside_areas = [
            threshold_overlap((f.ground - zone.ground).area if zone else f.area)
            for f in facts
        ]
        if any(outside_areas):
            expected.append(
                (*key, len(facts), sum(map(bool, outside_areas)), sum(outside_areas))
            )
    assert_rows(fact_audits.facts_outside_zone(spark, world.dir), expected)


def test_cross_period_pieces(spark, world):
    facts_with_period = [fact for fact in world.facts if fact.id_period is not None]
    expected = [
        (piece_id, period_ids, len(facts))
        + (
            min(fact.created_at for fact in facts),
            float(max(fact.area for fact in facts)),
        )
        for (piece_id,), facts in group(facts_with_period, "gid_polygon").items()
        if len(period_ids := sorted({fact.id_period for fact in facts})) > 1
    ]
    assert_rows(fact_audits.cross_period_pieces(spark, world.dir), expected)


def test_export_zone_totals(spark, world):
    group_columns = [
        "id_period",
        ZONE_ID_COLUMN,
        "id_data_class",
        "id_data",
        "id_loi",
        "gid",
    ]
    expected = [
        (*key, len(facts), total(facts))
        for key, facts in group(world.resolved_facts, *group_columns).items()
    ]
    assert_rows(exports.export_zone_totals(spark, world.dir), expected)


def test_export_filtered_totals(spark, world):
    facts_by_polygon = group(world.loss_facts, "id_loi", "id_period", "number")
    expected = []
    for size_filter in world.sql("FROM data_filter"):
        filtered_facts = [
            fact
            for fact in world.loss_facts
            if fact.id_data == size_filter.id_data
            and total(facts_by_polygon[1, fact.id_period, fact.number])
            >= (size_filter.min_area or 0)
        ]
        groups = group(filtered_facts, "id_period", ZONE_ID_COLUMN)
        expected += [
            (size_filter.id, *key, n_polygons(facts), total(facts))
            for key, facts in groups.items()
        ]
    assert_rows(exports.export_filtered_totals(spark, world.dir), expected)


def test_export_fact_geojson(spark, world):
    state_facts = [fact for fact in world.loss_facts if fact.id_loi == 1]
    expected = [
        (
            *key,
            len(group(facts, "gid_polygon")),
            world.union(fact.ground for fact in facts).area,
        )
        for key, facts in group(
            state_facts, "id_period", "number", "id_data", "map_year"
        ).items()
    ]
    result_df = exports.export_fact_geojson(spark, world.dir)
    assert_rows(result_df.drop("geojson"), expected)
    for row in collect_rows(result_df):
        geojson = json.loads(row.geojson)
        rings = [ring for polygon in geojson["coordinates"] for ring in polygon]
        assert geojson["type"] == "MultiPolygon"
        assert sum(map(wkb.signed_area, rings)) == close_to(row.area_deg2)
