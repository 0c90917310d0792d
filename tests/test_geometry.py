"""Test the geometry functions on hand-built geometries; the corrupt inputs are synthetic."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, inline, lit, struct

from landledger.functions import geometry, jvm
from tests.support import wkb
from tests.support.wkb import box, close_ring, multipolygon, ring

SQUARE = box(0, 0, 10, 10)
SQUARE_WITH_HOLE = multipolygon([ring(0, 0, 10, 10), ring(3, 3, 7, 7)])
TRIANGLE = multipolygon([close_ring((0, 0), (10, 0), (0, 10))])


def shape(*points):
    return multipolygon([close_ring(*points)])


def evaluate_column(spark, column, cases):
    """Evaluate ``column`` for each case, with its one or two geometries in ``a`` and ``b``."""
    rows = [(name, *geoms, None)[:3] for name, geoms in cases.items()]
    df = spark.createDataFrame(rows, "name string, a binary, b binary")
    return dict(df.select("name", column).collect())


def value(spark, column, *geoms):
    return evaluate_column(spark, column, {"only": geoms})["only"]


def make_star_ring(n_points, inner=0.6):
    angles = [math.tau * step / n_points for step in range(n_points)]
    radii = [1, inner] * (n_points // 2)
    return close_ring(
        *[(r * math.cos(a), r * math.sin(a)) for r, a in zip(radii, angles)]
    )


def test_validity_of_long_and_nested_rings(spark):
    star = make_star_ring(600)
    small = ring(-0.2, -0.2, 0.2, 0.2)
    tiny = ring(-0.1, -0.1, 0.1, 0.1)
    cases = {
        "long": ([[star]], True),
        "crossing far along the ring": ([[[*star[:10], star[310], *star[11:]]]], False),
        "spike at the start": ([[[star[0], (2, 0), *star]]], False),
        "hole": ([[star, small]], True),
        "hole across the border": ([[star, ring(0, 0, 2, 2)]], False),
        "hole outside": ([[star, ring(2, 2, 3, 3)]], False),
        "hole around its shell": ([[small, star]], False),
        "hole in a hole": ([[star, small, tiny]], False),
        "parts apart": ([[star], [ring(2, 2, 3, 3)]], True),
        "part in an earlier part": ([[star], [small]], False),
        "part in a later part": ([[small], [star]], False),
        "island in a hole": ([[star, small], [tiny]], True),
    }
    geoms = {name: [multipolygon(*parts)] for name, (parts, _) in cases.items()}
    actual = evaluate_column(spark, geometry.footprint("a")["was_valid"], geoms)
    assert actual == {name: is_valid for name, (_, is_valid) in cases.items()}


def test_violation_classifies_nonconforming_geometries(spark):
    ring_3d = [(x, y, 5) for x, y in ring(0, 0, 1, 1)]
    cases = {
        "null": (None, None),
        "plain": (SQUARE, None),
        "big-endian with SRID": (box(0, 0, 1, 1, srid=4674, order=">"), None),
        "empty": (multipolygon(), None),
        "empty member": (multipolygon([]), None),
        "bow tie": (shape((0, 0), (2, 2), (2, 0), (0, 2)), None),
        "no bytes": (b"", "unreadable"),
        "cut off": (SQUARE[:-1], "unreadable"),
        "absurd count": (SQUARE[:5] + b"\xff\xff\xff\x7f", "unreadable"),
        "open ring": (multipolygon([ring(0, 0, 1, 1)[:4]], srid=4674), "unreadable"),
        "short ring": (shape((0, 0), (1, 1)), "unreadable"),
        "not a number": (shape((0, 0), (math.nan, 1), (1, 0)), "unreadable"),
        "infinite": (shape((0, 0), (math.inf, 1), (1, 0)), "unreadable"),
        "polygon": (wkb.polygon(ring(0, 0, 1, 1)), "type"),
        "three dimensions": (multipolygon([ring_3d], flags=wkb.Z_FLAG), "type"),
        "type before SRID": (wkb.geometry_collection(SQUARE, srid=4326), "type"),
        "other SRID": (box(0, 0, 1, 1, srid=4326), "srid"),
    }
    column = geometry.violation("a", geometry.inspect("a"))
    actual = evaluate_column(
        spark, column, {name: case[:1] for name, case in cases.items()}
    )
    assert actual == {name: case[1] for name, case in cases.items()}


def test_footprint_repairs_invalid_geometries(spark):
    self_touching_ring = [
        (0, 0),
        (6, 0),
        (6, 6),
        (3, 6),
        (4, 4),
        (2, 4),
        (3, 6),
        (0, 6),
    ]
    cases = {
        "valid": (SQUARE_WITH_HOLE, (True, 1, 1, 84)),
        "repeated points": (
            shape((0, 0), (2, 0), (2, 0), (2, 2), (0, 2)),
            (True, 1, 0, 4),
        ),
        "empty": (multipolygon(), (True, 0, 0, 0)),
        "bow tie": (shape((0, 0), (2, 2), (2, 0), (0, 2)), (False, 2, 0, 2)),
        "spike": (
            shape((1, 1), (3, 1), (3, 3), (5, 5), (3, 3), (1, 3)),
            (False, 1, 0, 4),
        ),
        "folded edge": (shape((0, 0), (4, 0), (2, 0), (0, 2)), (False, 1, 0, 2)),
        "overlap": (
            multipolygon([ring(0, 0, 2, 2)], [ring(1, 1, 3, 3)]),
            (False, 1, 0, 7),
        ),
        "shared edge": (
            multipolygon([ring(0, 0, 1, 1)], [ring(1, 0, 2, 1)]),
            (False, 1, 0, 2),
        ),
        "loop around a gap": (shape(*self_touching_ring), (False, 1, 1, 34)),
        "wound twice": (shape(*ring(0, 0, 2, 2)[:4] * 2), (False, 1, 0, 4)),
        "hole outside": (
            multipolygon([ring(0, 0, 2, 2), ring(5, 5, 6, 6)]),
            (False, 1, 0, 4),
        ),
        "hole fills all": (multipolygon([ring(0, 0, 2, 2)] * 2), (False, 0, 0, 0)),
        "collapsed": (shape((0, 0), (1, 1), (2, 2)), (False, 0, 0, 0)),
        "one point": (shape((1, 1), (1, 1), (1, 1)), (False, 0, 0, 0)),
    }
    repaired = geometry.footprint("a")
    measures = geometry.measure(repaired.geom)
    column = struct(
        struct(
            repaired.was_valid,
            measures.n_polygons,
            measures.n_holes,
            repaired.area_deg2,
        ),
        geometry.footprint(repaired.geom).was_valid,
        geometry.is_usable("a"),
    )
    actual = evaluate_column(
        spark, column, {name: case[:1] for name, case in cases.items()}
    )
    assert actual == {
        name: (expected, True, expected[3] > 0) for name, (_, expected) in cases.items()
    }


def test_clip_returns_polygonal_intersection(spark):
    u_shape = shape((8, 1), (12, 1), (12, 6), (8, 6), (8, 5), (11, 5), (11, 2), (8, 2))
    area_and_line = multipolygon([ring(8, 1, 12, 2)], [ring(10, 5, 12, 6)])
    cases = {
        "inside": (box(1, 1, 3, 3), SQUARE, (True, 1, 4)),
        "equal": (SQUARE, SQUARE, (True, 1, 100)),
        "across the border": (box(8, 2, 12, 4), SQUARE, (False, 1, 4)),
        "barely across": (box(8, 2, 10 + 2**-30, 4), SQUARE, (False, 1, 4)),
        "shared edge": (box(10, 2, 12, 4), SQUARE, (False, 0, 0)),
        "shared corner": (box(10, 10, 12, 12), SQUARE, (False, 0, 0)),
        "only boxes overlap": (box(8, 8, 9, 9), TRIANGLE, None),
        "slanted cut": (box(4, 4, 8, 8), TRIANGLE, (False, 1, 2)),
        "in the hole": (box(4, 4, 6, 6), SQUARE_WITH_HOLE, None),
        "around the hole": (box(2, 2, 8, 8), SQUARE_WITH_HOLE, (False, 1, 20)),
        "around the zone": (box(-1, -1, 11, 11), SQUARE, (False, 1, 100)),
        "cut in two": (u_shape, SQUARE, (False, 2, 4)),
        "area and line": (area_and_line, SQUARE, (False, 1, 2)),
    }
    actual = evaluate_column(
        spark, geometry.clip("a", "b"), {name: case[:2] for name, case in cases.items()}
    )
    summaries = {
        name: clip and (clip.covered, len(wkb.read_polygons(clip.geom)), clip.area_deg2)
        for name, clip in actual.items()
    }
    assert summaries == {name: case[2] for name, case in cases.items()}


def test_distance_between_geometries(spark):
    cases = {
        "inside": (box(1, 1, 2, 2), SQUARE_WITH_HOLE),
        "in the hole": (box(4, 4.5, 5, 5), SQUARE_WITH_HOLE),
        "corner to slanted edge": (box(8, 8, 9, 9), TRIANGLE),
        "slanted edge to corner": (TRIANGLE, box(8, 8, 9, 9)),
        "long border": (box(3, -1, 4, 1), multipolygon([make_star_ring(4000)])),
    }
    actual = evaluate_column(spark, geometry.distance("a", "b"), cases)
    assert [actual[name] for name in cases] == pytest.approx(
        [0, 1, 18**0.5, 18**0.5, 2]
    )


@pytest.mark.parametrize("max_points", [8, 256])
def test_subdivide_tiles_geometry_within_vertex_limit(spark, max_points):
    geom = multipolygon(
        [make_star_ring(1000), ring(-0.2, -0.1, 0.3, 0.1)], [ring(2, 2, 3, 3)]
    )
    pieces_df = spark.range(1).select(inline(geometry.subdivide(lit(geom), max_points)))
    union = geometry.union_agg("geom")
    actual_max_points, all_valid, *areas = pieces_df.select(
        F.max(geometry.measure("geom").n_points),
        bool_and(geometry.footprint("geom").was_valid),
        F.sum("area_deg2"),
        geometry.clip(union, lit(geom)).area_deg2,
    ).first()
    assert actual_max_points <= max_points and all_valid
    assert areas == pytest.approx([wkb.area(geom)] * 2, rel=1e-9)


def test_extract_polygons_preserves_order_and_vertices(spark):
    first = close_ring((0, 0), (2, 2), (2, 0), (0, 2))
    second = ring(5, 5, 6, 6)[::-1]
    nested = wkb.geometry_collection(
        wkb.linestring((0, 0), (1, 1)),
        multipolygon([], [second], order=">"),
        wkb.linestring(),
    )
    collection = wkb.geometry_collection(
        wkb.point(1, 2), wkb.polygon(first), nested, srid=31983
    )
    actual = value(spark, geometry.extract_polygons("a"), collection)
    assert actual == (31983, 2, 2, multipolygon([first], [second]))


def test_canonical_bytes_depend_only_on_footprint(spark):
    is_equal = geometry.canonicalize("a") == geometry.canonicalize("b")
    parts = [ring(0, 0, 1, 1)], [ring(2, 2, 3, 3)]
    cases = {
        "redrawn": (TRIANGLE, shape((5, 5), (10, 0), (10, 0), (-0.0, 0), (0, 10))),
        "reordered": (multipolygon(*parts), multipolygon(*parts[::-1])),
        "mirrored": (TRIANGLE, shape((0, 0), (10, 0), (10, 10))),
    }
    assert evaluate_column(spark, is_equal, cases) == {
        "redrawn": True,
        "reordered": True,
        "mirrored": False,
    }


def test_ellipsoid_area_of_the_whole_earth(spark):
    area = value(spark, geometry.ellipsoid_area("a"), box(-180, -90, 180, 90))
    assert area == pytest.approx(510_065_621.7, rel=1e-9)


def test_belt_buffers_outward_and_into_holes(spark):
    area = wkb.area(value(spark, geometry.belt("a", 1), SQUARE_WITH_HOLE))
    assert area == pytest.approx(40 + math.pi + 12, rel=1e-3)


def test_simplified_geometry_is_valid_and_within_tolerance(spark):
    exterior = make_star_ring(600, inner=0.995)
    tolerance = 0.01
    original = multipolygon(
        [exterior, ring(0.985, -0.001, 0.99, 0.001)], [ring(2, 2, 2.001, 2.001)]
    )
    simplified = value(
        spark, geometry.footprint(geometry.simplify("a", lit(tolerance))), original
    )
    polygons = wkb.read_polygons(simplified.geom)
    assert simplified.was_valid and [len(polygon) for polygon in polygons] == [2, 1]
    assert len(polygons[0][0]) < 80
    boundary = wkb.linestring(*polygons[0][0])
    vertex_cases = {str(point): (wkb.point(*point), boundary) for point in exterior}
    within_tolerance = geometry.meets("a", geometry.belt("b", tolerance * 1.01))
    assert all(evaluate_column(spark, within_tolerance, vertex_cases).values())


def test_unsimplifiable_ring_does_not_affect_other_rings(spark):
    """Simplifying the ring would remove its bulge and the hole inside it."""
    bulging_ring = close_ring(
        (2, 0), (3, 0), (3, 0.4), (3.008, 0.5), (3, 0.6), (3, 1), (2, 1)
    )
    circle = [make_star_ring(600, inner=0.995)]
    combined = multipolygon(circle, [bulging_ring, ring(3.002, 0.499, 3.004, 0.501)])
    simplified = geometry.footprint(geometry.simplify("a", lit(0.01)))
    actual = evaluate_column(
        spark, simplified, {"both": [combined], "alone": [multipolygon(circle)]}
    )
    polygons = wkb.read_polygons(actual["both"].geom)
    assert actual["both"].was_valid and (3.008, 0.5) in polygons[1][0]
    assert polygons[0] == wkb.read_polygons(actual["alone"].geom)[0]


def test_trailing_bytes_do_not_mask_unclosed_or_short_rings(spark):
    rings = {
        "open": ring(0, 0, 1, 1)[:-1],
        "short": close_ring((0, 0), (1, 1)),
        "ok": ring(0, 0, 1, 1),
    }
    cases = {
        name: [multipolygon([points]) + bytes(48)] for name, points in rings.items()
    }
    actual = evaluate_column(
        spark, geometry.violation("a", geometry.inspect("a")), cases
    )
    assert actual == {"open": "unreadable", "short": "unreadable", "ok": None}


def test_packaged_jar_is_up_to_date():
    assert jvm.is_current(jvm.PACKAGED_JAR), "run: python -m landledger.functions.jvm"


def test_subdivide_is_deterministic(spark):
    bow_tie = shape((0, 0), (2, 2), (2, 0), (0, 2))
    df = spark.createDataFrame([(bow_tie,)] * 40, "geom binary")
    pieces = geometry.subdivide(geometry.footprint("geom").geom)
    assert df.select(pieces).distinct().count() == 1
