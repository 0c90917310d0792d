"""Test spatial overlays of clearings and zones against brute-force pairwise results."""

import math
from itertools import combinations

import pytest

from landledger.queries import zone_layers, zone_pairs, zone_totals
from tests.support import wkb
from tests.support.compare import assert_rows, close_to, collect_rows
from tests.support.regions import box_distance
from tests.support.world import threshold_overlap, group, total


def test_bbox_join(spark, world):
    def is_bbox_within(a, b):
        return a[0] >= b[0] and a[1] >= b[1] and a[2] <= b[2] and a[3] <= b[3]

    expected = [
        (c.biome, c.uid, zone.gid, is_bbox_within(c.ground.box, zone.ground.box))
        for c in world.clearings
        for zone in world.zones.values()
        if box_distance(c.ground.box, zone.ground.box) == 0
    ]
    assert_rows(zone_pairs.bbox_join(spark, world.dir), expected)


def test_intersects_join(spark, world):
    expected = [
        (p.biome, p.uid, p.id_loi, p.gid, p.map_year, p.ground.lies_in(p.zone.ground))
        for p in world.layer_pairs
    ]
    assert_rows(zone_pairs.intersects_join(spark, world.dir), expected)


def test_intersection_shapes(spark, world):
    expected = []
    for p in world.zone_pairs:
        if not p.ground.lies_in(p.zone.ground):
            length = (
                0.0 if p.shared.area else float(p.ground.shared_border(p.zone.ground))
            )
            dimension = 2 if p.shared.area else int(length > 0)
            expected.append((p.biome, p.uid, p.gid, dimension, p.overlap, length))
    assert {row[3] for row in expected} == {0, 1, 2}
    assert_rows(zone_pairs.intersection_shapes(spark, world.dir).drop("geom"), expected)


def test_clip_to_zones(spark, world):
    expected = [
        (p.biome, p.uid, p.id_data_loi_loinames, p.id_loi)
        + (p.ground.lies_in(p.zone.ground), p.overlap, p.overlap / p.area)
        for p in world.registered(world.zone_pairs)
    ]
    result = zone_pairs.clip_to_zones(spark, world.dir)
    assert_rows(result.drop("geom"), expected)
    assert all(
        wkb.area(row.geom) == close_to(row.area_deg2) for row in collect_rows(result)
    )


def test_main_zone_per_clearing(spark, world):
    overlaps = group(
        [p for p in world.layer_pairs if p.id_loi == 2 and p.overlap], "biome", "uid"
    )
    expected = []
    for c in world.clearings:
        pairs = overlaps[c.biome, c.uid]
        max_overlap = max((p.overlap for p in pairs), default=0)
        tied = [
            (p.gid, p.overlap / c.area)
            for p in pairs
            if p.overlap >= max_overlap * (1 - 1e-6)
        ]
        expected.append((c.biome, c.uid, len(pairs), *min(tied, default=(None, None))))
    assert_rows(zone_pairs.main_zone_per_clearing(spark, world.dir), expected)


def test_nearest_reserve(spark, world):
    reserves, expected = world.layer(3).values(), []
    for c in world.clearings:
        distances, min_distance = {}, math.inf
        for zone in sorted(
            reserves, key=lambda zone: box_distance(c.ground.box, zone.ground.box)
        ):
            if box_distance(c.ground.box, zone.ground.box) <= min_distance + 1e-9:
                distances[zone.gid] = float(c.ground.distance(zone.ground))
                min_distance = min(min_distance, distances[zone.gid])
        gid = min(
            gid
            for gid, distance in distances.items()
            if distance <= min_distance + 1e-12
        )
        expected.append((c.biome, c.uid, c.map_year, gid, min_distance))
    assert_rows(zone_pairs.nearest_reserve(spark, world.dir), expected)


def test_overlay_coverage_audit(spark, world):
    overlapping = [p for p in world.registered(world.zone_pairs) if p.overlap]
    pairs_by_clearing_layer = group(overlapping, "biome", "uid", "id_loi")
    expected = []
    for c in world.clearings:
        for layer in (1, 2):
            pairs = pairs_by_clearing_layer[c.biome, c.uid, layer]
            area = total(pairs, "overlap")
            if abs(area - c.area) > 1e-4 * c.area:
                problem = (
                    "outside" if not pairs else "short" if area < c.area else "excess"
                )
                expected.append(
                    (c.biome, c.uid, layer, problem, len(pairs), c.area, area)
                )
    assert {row[3] for row in expected} == {"outside", "short", "excess"}
    assert_rows(zone_pairs.overlay_coverage_audit(spark, world.dir), expected)


def group_overlaps_by_zone(world):
    return group(
        [p for p in world.layer_pairs if p.overlap],
        "biome",
        "map_year",
        "id_loi",
        "gid",
    )


def test_cleared_area_by_zone(spark, world):
    expected = [
        (*key, pairs[0].zone.name, len(pairs), total(pairs, "overlap"))
        for key, pairs in group_overlaps_by_zone(world).items()
    ]
    assert_rows(zone_totals.cleared_area_by_zone(spark, world.dir), expected)


def test_cleared_km2_by_zone(spark, world):
    def km2_per_deg2(latitude):
        e2 = 0.00669438002290
        lat_rad = math.radians(latitude)
        scale_factor = (
            (1 - e2) * math.cos(lat_rad) / (1 - e2 * math.sin(lat_rad) ** 2) ** 2
        )
        return math.radians(6378.137) ** 2 * scale_factor

    expected = {
        key: sum(p.overlap * km2_per_deg2(p.shared.centroid[1]) for p in pairs)
        for key, pairs in group_overlaps_by_zone(world).items()
    }
    result = zone_totals.cleared_km2_by_zone(spark, world.dir).collect()
    assert {row[:4]: row.area_km2 for row in result} == pytest.approx(
        expected, rel=1e-5
    )


def test_reserve_clearing_by_district(spark, world):
    protected_pairs = group(
        [p for p in world.layer_pairs if p.id_loi in (3, 4)], "biome", "uid"
    )

    def get_protected_area(pair):
        protected_geom = world.union(
            p.shared for p in protected_pairs[pair.biome, pair.uid]
        )
        return threshold_overlap((pair.shared & protected_geom).area)

    expected = []
    for (biome, year, layer, gid), pairs in group_overlaps_by_zone(world).items():
        if layer == 2:
            area = total(pairs, "overlap")
            protected_area = sum(map(get_protected_area, pairs))
            expected.append(
                (biome, year, gid, area, protected_area, protected_area / area)
            )
    assert_rows(zone_totals.reserve_clearing_by_district(spark, world.dir), expected)


def test_reserve_edge_pressure(spark, world):
    pairs_by_zone = group(world.zone_pairs, "gid")
    reserves = world.layer(3)
    result = collect_rows(zone_totals.reserve_edge_pressure(spark, world.dir))
    assert sorted(row.gid for row in result) == sorted(reserves)
    for row in result:
        assert row.inside_deg2 == close_to(total(pairs_by_zone[row.gid,], "overlap"))
        reserve = reserves[row.gid].ground
        lower_bound = 0.0
        upper_bound = 0.0
        for c in world.clearings:
            if box_distance(c.ground.box, reserve.box) <= 0.101:
                distance = c.ground.distance(reserve)
                outside_area = (c.ground - reserve).area
                lower_bound += outside_area * (
                    distance + math.dist(c.ground.box[:2], c.ground.box[2:]) <= 0.099
                )
                upper_bound += outside_area * (distance <= 0.101)
        assert lower_bound * (1 - 1e-6) <= row.belt_deg2 <= upper_bound * (1 + 1e-6)


def test_remaining_land_by_zone(spark, world):
    pairs_by_zone = group(world.zone_pairs, "gid")
    expected = []
    for zone in world.layer_zones:
        cleared = threshold_overlap(
            world.union(p.shared for p in pairs_by_zone[zone.gid,]).area
        )
        remaining = threshold_overlap(zone.area - cleared)
        expected.append(
            (
                zone.id_loi,
                zone.gid,
                float(zone.area),
                cleared,
                cleared / zone.area,
                float(remaining),
            )
        )
    assert_rows(zone_totals.remaining_land_by_zone(spark, world.dir), expected)


def test_quick_zone_estimate_error_is_limited_to_border_clearings(spark, world):
    result = collect_rows(zone_totals.quick_zone_estimate(spark, world.dir))
    assert sorted(group(result, "id_loi", "gid")) == sorted(
        group(world.layer_zones, "id_loi", "gid")
    )
    for row in result:
        zone = world.zones[row.gid].ground
        lower_bound = 0.0
        upper_bound = 0.0
        for c in world.clearings:
            if box_distance(c.ground.box, zone.box) <= 0.02:
                xmin, ymin, xmax, ymax = c.ground.box
                buffered_bbox = world.rectangle(
                    xmin - 0.01, ymin - 0.01, xmax + 0.01, ymax + 0.01
                )
                lower_bound += c.area * buffered_bbox.lies_in(zone)
                upper_bound += c.area * (c.ground.distance(zone) <= 0.02)
        assert lower_bound * (1 - 1e-6) <= row.area_deg2 <= upper_bound * (1 + 1e-6)


def test_simplify_zones_preserves_usable_zones_and_their_area(spark, world):
    result = collect_rows(zone_layers.simplify_zones(spark, world.dir))
    assert sorted(row.gid for row in result) == sorted(world.zones)
    for row in result:
        zone_geom = world.zones[row.gid].ground
        assert wkb.area(row.geom) == pytest.approx(
            zone_geom.area, abs=0.01 * zone_geom.perimeter
        )
        assert row.points_after == sum(
            len(r) for p in wkb.read_polygons(row.geom) for r in p
        )


def find_intersecting_zone_pairs(world):
    sorted_zones = sorted(world.layer_zones, key=lambda zone: (zone.id_loi, zone.gid))
    return [
        (a, b, float(threshold_overlap((a.ground & b.ground).area)))
        for a, b in combinations(sorted_zones, 2)
        if box_distance(a.ground.box, b.ground.box) == 0 and a.ground.meets(b.ground)
    ]


def test_zone_crosswalk(spark, world):
    expected = [
        (a.id_loi, a.gid, b.id_loi, b.gid, area, area / a.area, area / b.area)
        for a, b, area in find_intersecting_zone_pairs(world)
        if a.id_loi < b.id_loi and area
    ]
    assert_rows(zone_layers.zone_crosswalk(spark, world.dir), expected)


def test_layer_topology_audit(spark, world):
    expected = []
    for a, b, area in find_intersecting_zone_pairs(world):
        if a.id_loi == b.id_loi:
            border_length = 0.0 if area else float(a.ground.shared_border(b.ground))
            contact_type = "overlap" if area else "border" if border_length else "point"
            expected.append((a.id_loi, a.gid, b.gid, contact_type, area, border_length))
    assert {row[3] for row in expected} == {"overlap", "border", "point"}
    assert_rows(zone_layers.layer_topology_audit(spark, world.dir), expected)
