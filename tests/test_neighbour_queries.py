"""Tests comparing spatial self-join queries on clearings with brute-force pairwise results."""

import math
import random
from collections import defaultdict
from itertools import combinations, product

from pyspark.sql import Row

from landledger.operators.density import cluster_by_density
from landledger.queries import neighbours
from tests.support import wkb
from tests.support.compare import assert_rows, close_to, collect_rows
from tests.support.world import threshold_overlap, group


def key(clearing):
    return clearing.biome, clearing.uid


def find_neighbours(pairs, predicate):
    """Build an adjacency list from pairs satisfying ``predicate``, checking each direction."""
    adjacency = defaultdict(list)
    for pair in pairs:
        for clearing, neighbour in (pair, pair[::-1]):
            if predicate(clearing, neighbour):
                adjacency[key(clearing)].append(neighbour)
    return adjacency


def find_connected_components(clearings, adjacency):
    """Map each clearing's key to all members of its connected component."""
    components = {}
    for start in clearings:
        if key(start) not in components:
            component = components[key(start)] = [start]
            for member in component:
                for neighbour in adjacency[key(member)]:
                    if key(neighbour) not in components:
                        components[key(neighbour)] = component
                        component.append(neighbour)
    return components


def test_duplicate_shapes(spark, world):
    expected = []
    for (year,), clearings in group(world.clearings, "map_year").items():
        matches_by_key = defaultdict(list)
        for a, b in product(clearings, clearings):
            geom_a, geom_b = a.ground, b.ground
            if (
                geom_a.box == geom_b.box
                and geom_a.lies_in(geom_b)
                and geom_b.lies_in(geom_a)
            ):
                matches_by_key[key(a)].append(key(b))
        expected += [
            (*clearing_key, year, len(matches), *min(matches))
            for clearing_key, matches in matches_by_key.items()
            if matches[1:]
        ]
    assert_rows(neighbours.duplicate_shapes(spark, world.dir), expected)


def test_clearing_overlaps(spark, world):
    expected = [
        (
            a.biome,
            a.uid,
            b.uid,
            a.map_year,
            b.map_year,
            area,
            area / (a.area + b.area - area),
        )
        for a, b in world.neighbours()
        if (area := threshold_overlap((a.ground & b.ground).area))
    ]
    assert_rows(neighbours.clearing_overlaps(spark, world.dir), expected)


def test_net_new_area(spark, world):
    earlier = find_neighbours(
        world.neighbours(),
        lambda a, b: b.map_year < a.map_year
        and threshold_overlap((a.ground & b.ground).area),
    )
    expected = []
    for c in world.clearings:
        new_geom = c.ground - world.union(other.ground for other in earlier[key(c)])
        expected.append(
            (
                *key(c),
                c.map_year,
                len(earlier[key(c)]),
                c.area,
                threshold_overlap(new_geom.area),
            )
        )
    result_df = neighbours.net_new_area(spark, world.dir)
    assert_rows(result_df.drop("geom"), expected)
    assert all(
        wkb.area(row.geom) == close_to(row.new_deg2) for row in collect_rows(result_df)
    )


def test_distance_to_earlier_clearing(spark, world):
    earlier = find_neighbours(
        world.neighbours(0.01), lambda a, b: b.map_year < a.map_year
    )
    expected = []
    for c in world.clearings:
        distances = {
            other.uid: float(c.ground.distance(other.ground))
            for other in earlier[key(c)]
        }
        in_range = {
            uid: distance for uid, distance in distances.items() if distance <= 0.01
        }
        min_distance = min(in_range.values(), default=None)
        nearest_uid = min(
            (uid for uid in in_range if in_range[uid] <= min_distance + 1e-12),
            default=None,
        )
        expected.append((*key(c), c.map_year, len(in_range), nearest_uid, min_distance))
    assert_rows(neighbours.distance_to_earlier_clearing(spark, world.dir), expected)


def test_clearing_patches(spark, world):
    adjacency = find_neighbours(
        world.neighbours(), lambda a, b: a.ground.meets(b.ground)
    )
    expected = []
    for clearing_key, patch in find_connected_components(
        world.clearings, adjacency
    ).items():
        years = [member.map_year for member in patch]
        expected.append(
            (
                *clearing_key,
                min(member.uid for member in patch),
                len(patch),
                min(years),
                max(years),
            )
        )
    assert_rows(neighbours.clearing_patches(spark, world.dir), expected)


def test_frontier_steps(spark, world):
    parents = find_neighbours(
        world.neighbours(),
        lambda a, b: b.map_year < a.map_year and a.ground.meets(b.ground),
    )
    shortest_paths = {}
    for c in sorted(world.clearings, key=lambda clearing: clearing.map_year):
        parent_paths = [shortest_paths[key(parent)] for parent in parents[key(c)]]
        steps, *origin = min(parent_paths, default=(-1, c.uid, c.map_year))
        shortest_paths[key(c)] = (steps + 1, *origin)
    assert max(shortest_paths.values())[0] >= 2
    expected = [(*key(c), c.map_year, *shortest_paths[key(c)]) for c in world.clearings]
    assert_rows(neighbours.frontier_steps(spark, world.dir), expected)


def get_expected_clusters(points, pairs, get_coords):
    adjacency = find_neighbours(
        pairs, lambda a, b: math.dist(get_coords(a), get_coords(b)) <= 0.002
    )
    core_points = {
        key(point): point for point in points if len(adjacency[key(point)]) + 1 >= 5
    }
    core_adjacency = {
        key(point): [n for n in adjacency[key(point)] if key(n) in core_points]
        for point in points
    }
    cluster_ids = {
        point_key: min(member.uid for member in cluster)
        for point_key, cluster in find_connected_components(
            core_points.values(), core_adjacency
        ).items()
    }
    expected = []
    for point_key, core_neighbours in core_adjacency.items():
        kind = (
            "core"
            if point_key in core_points
            else "border" if core_neighbours else "noise"
        )
        cluster_id = cluster_ids.get(
            point_key,
            min((cluster_ids[key(core)] for core in core_neighbours), default=None),
        )
        expected.append((*point_key, len(adjacency[point_key]) + 1, kind, cluster_id))
    assert {row[3] for row in expected} == {"core", "border", "noise"}
    return expected


def test_clearing_clusters(spark, world):
    expected = get_expected_clusters(
        world.clearings, world.neighbours(0.002), lambda c: c.ground.centroid
    )
    assert_rows(neighbours.clearing_clusters(spark, world.dir), expected)


def test_clusters_in_dense_regions_match_brute_force(spark):
    rng = random.Random(5)
    blob_params = [
        (0, 1e-6),
        (0.0019, 2e-4),
        (0.01, 5e-4),
        (0.0135, 1e-4),
        (0.005, 0.012),
    ]
    points = [
        Row(biome="a", uid=uid, x=rng.gauss(centre, stddev), y=rng.gauss(0, stddev))
        for uid, (centre, stddev) in enumerate(rng.choices(blob_params, k=500))
    ]
    expected = get_expected_clusters(
        points, combinations(points, 2), lambda point: (point.x, point.y)
    )
    assert_rows(
        cluster_by_density(spark.createDataFrame(points), 0.002, 5, crowd_sites=5),
        expected,
    )


def test_dense_region_is_clustered_without_enumerating_all_pairs(spark):
    dense_points_df = spark.range(100_000).selectExpr(
        "'a' AS biome",
        "id AS uid",
        "(id % 400 - 200) * 1e-6 AS x",
        "(id div 400) * 1e-6 AS y",
    )
    result_df = (
        cluster_by_density(dense_points_df, 0.002, 5)
        .groupBy("n_neighbours", "kind", "cluster_uid")
        .count()
    )
    assert_rows(result_df, [(100_000, "core", 0, 100_000)])
