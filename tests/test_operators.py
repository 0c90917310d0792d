"""Tests comparing distributed operators with naive equivalents on random and edge-case input."""

import math
import random
from collections import Counter
from itertools import accumulate, combinations
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    lit,
    repeat,
    spark_partition_id,
    struct,
)

from landledger import scratch
from landledger.functions import geometry
from landledger.operators import dissolve, graph, patches, shapes, zone_join
from landledger.operators.joins import Lookup, salted_join
from landledger.operators.nearest import nearest_zones
from landledger.operators.running_sum import with_running_sum
from landledger.operators.self_join import nearby_pairs
from landledger.settings import ZONE_CELL_DEG
from tests.support import wkb
from tests.support.compare import assert_rows, close_to, temporary_conf, explain_plan

few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)


def make_random_footprints(spark, id_col, n_shapes, radii, n_points):
    """Generate irregular footprints with slanted edges on both sides of the prime meridian."""
    rng, rows = random.Random(id_col), []
    for shape_id in range(n_shapes):
        x, y, radius = rng.uniform(-4, 4), rng.uniform(-4, 4), rng.choice(radii)
        polar_coords = [
            (radius * rng.uniform(0.8, 1), math.tau * i / n_points)
            for i in range(n_points)
        ]
        points = [
            (x + r * math.cos(angle), y + r * math.sin(angle))
            for r, angle in polar_coords
        ]
        rows.append((shape_id, wkb.multipolygon([wkb.close_ring(*points)])))
    return scratch.checkpoint(
        shapes.footprints(spark.createDataFrame(rows, f"{id_col} long, geom binary"))
    )


def cross_join_zones(polygons_df, zones_df):
    return polygons_df.crossJoin(zones_df.selectExpr("gid", "geom AS zone_geom"))


@pytest.mark.parametrize("cell_size", [0.125, 1, 16])
def test_tiled_zone_clipping_matches_untiled_clipping(spark, cell_size):
    zones_df = make_random_footprints(spark, "gid", 8, [0.1, 1.5, 6], n_points=400)
    polygons_df = make_random_footprints(
        spark, "uid", 400, [0.002, 0.02, 0.02, 0.3, 500], n_points=5
    )
    untiled_df = cross_join_zones(polygons_df, zones_df).select(
        "uid", "gid", geometry.fields(geometry.clip("geom", "zone_geom"))
    )
    with temporary_conf(spark, {ZONE_CELL_DEG.key: cell_size}):
        tiled_df = zone_join.clip_intersecting(
            zone_join.ZoneIndex(zones_df).candidates(polygons_df)
        )
    expected = untiled_df.drop("geom").dropna().collect()
    assert_rows(tiled_df.select("uid", "gid", "covered", "overlap_deg2"), expected)


def test_nearest_zones_match_brute_force(spark):
    zones_df = make_random_footprints(spark, "gid", 40, [0.01, 0.05, 0.4], n_points=30)
    polygons_df = make_random_footprints(
        spark, "uid", 600, [0.002, 0.05, 1], n_points=5
    )
    sort_key = struct(geometry.distance("geom", "zone_geom").alias("distance"), "gid")
    expected_df = (
        cross_join_zones(polygons_df, zones_df)
        .groupBy("uid")
        .agg(F.min(sort_key).gid, F.min(sort_key).distance)
    )
    assert_rows(nearest_zones(polygons_df, ["uid"], zones_df), expected_df.collect())


def test_nearest_zones_handles_distant_or_missing_zones(spark):
    def make_squares(id_col, *corners):
        rows = [(n, wkb.box(x, y, x + 1, y + 1)) for n, (x, y) in enumerate(corners)]
        return shapes.footprints(
            spark.createDataFrame(rows, f"{id_col} long, geom binary")
        )

    polygons_df = make_squares("uid", (-179, 0), (5000, 0))
    zones_df = make_squares("gid", (170, 0), (178, 0))
    assert_rows(
        nearest_zones(polygons_df, ["uid"], zones_df), [(0, 0, 348.0), (1, 1, 4821.0)]
    )
    empty_df = zones_df.where("gid < 0")
    assert_rows(
        nearest_zones(polygons_df, ["uid"], empty_df),
        [(0, None, None), (1, None, None)],
    )


@few_examples
@given(seed=st.integers(), within=st.sampled_from([0, 0.25, 3]))
def test_nearby_pairs_returns_all_bbox_pairs_within_distance(spark, seed, within):
    rng, boxes = random.Random(seed), []
    for uid in range(150):
        x = rng.randrange(-64, 64) / 8
        y = rng.randrange(-64, 64) / 8
        width, height = (
            rng.choice([0, 2**-12, 0.125, 0.125, 0.5, 4, 300]) for _ in range(2)
        )
        boxes.append((uid, x, y, x + width, y + height))
    expected = [
        (a[0], b[0])
        for a, b in combinations(boxes, 2)
        if max(a[1] - b[3], b[1] - a[3], a[2] - b[4], b[2] - a[4]) <= within
    ]
    df = spark.createDataFrame(
        boxes, "uid long, xmin double, ymin double, xmax double, ymax double"
    )
    pairs_df = nearby_pairs(df, "uid", within=within)
    assert_rows(
        pairs_df.selectExpr("least(a.uid, b.uid)", "greatest(a.uid, b.uid)"), expected
    )


@few_examples
@given(
    st.sets(
        st.integers(-(2**63), 2**63 - 1) | st.integers(-70_000, 70_000), min_size=30
    )
)
def test_running_sum_handles_full_int64_position_range(spark, positions):
    sorted_positions = sorted(positions | {-(2**63), 2**63 - 1})
    rows = [
        (key, position, position % 7) for key in "ab" for position in sorted_positions
    ]
    totals = dict(
        zip(sorted_positions, accumulate(position % 7 for position in sorted_positions))
    )
    df = spark.createDataFrame(rows, "key string, position long, value long")
    result_df = with_running_sum(df, ["key"], "position", "value", "so_far")
    assert_rows(result_df, [(*row, totals[row[1]]) for row in rows])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    skewed_df = spark.range(300).selectExpr(
        "id", "if(id < 200, 0, nullif(id div 3, 99)) AS key"
    )
    right_df = spark.range(160).selectExpr("id AS other", "id div 2 AS key")
    assert_rows(
        salted_join(skewed_df, right_df, ["key"], how),
        skewed_df.join(right_df, "key", how).collect(),
    )


@pytest.mark.parametrize("varying", ["id", "double(id)", "binary(string(id))"])
def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_huge, varying):
    skewed_df = spark.range(2000).selectExpr(f"{varying} AS value", "0L AS key")
    right_df = spark.range(1).toDF("key")
    joined_df = salted_join(scratch.checkpoint(skewed_df), right_df, ["key"])
    assert (
        max(Counter(joined_df.select(spark_partition_id()).collect()).values()) < 1200
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, capsys):
    conf = {
        "spark.landledger.broadcastBytes": 10_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with temporary_conf(spark, conf):
        for n_bytes, is_broadcast in [(10, True), (2000, False)]:
            lookup_df = spark.range(10).withColumn(
                "payload", array(repeat(lit("x"), n_bytes))
            )
            plan = explain_plan(
                Lookup.measured(lookup_df).attach(spark.range(100), ["id"]), capsys
            )
            assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_connected_components_handles_chains_exceeding_in_memory_limit(
    spark, as_if_huge
):
    chain_edges = [("a", node, node + 1) for node in range(1500) if node != 700]
    star_edges = [("b", 5, node) for node in range(6, 400)]
    edges_df = spark.createDataFrame(
        chain_edges + star_edges, "biome string, a long, b long"
    ).repartition(4)
    nodes_by_component = {}
    for row in graph.connected_components(edges_df, edges_in_memory=100).collect():
        nodes_by_component.setdefault((row.biome, row.component), []).append(row.node)
    expected = [list(range(701)), list(range(5, 400)), list(range(701, 1501))]
    assert sorted(map(sorted, nodes_by_component.values())) == expected


def test_nearest_origins_uses_shortest_path_and_breaks_ties_by_lowest_origin(spark):
    edges = [
        (1, 10),
        (2, 10),
        (1, 11),
        (11, 12),
        (2, 12),
        *[(n, n + 1) for n in range(12, 30)],
    ]
    edges_df = spark.createDataFrame(
        [("a", *edge) for edge in edges], "biome string, parent long, child long"
    )
    origins_df = spark.range(1, 3).selectExpr(
        "'a' AS biome", "id AS node", "id AS origin"
    )
    result_df = graph.nearest_origins(scratch.checkpoint(edges_df), origins_df).drop(
        "biome"
    )
    expected = [(1, 1, 0), (2, 2, 0), (10, 1, 1), (11, 1, 1)]
    assert_rows(result_df, expected + [(node, 2, node - 11) for node in range(12, 31)])


def test_dense_cells_are_split_without_losing_area(spark, as_if_huge):
    side = 2**-11
    corners_df = spark.range(3 * 400).selectExpr(
        f"(id % 20) * 3 * {side}D AS x", f"(id div 20 % 20) * 3 * {side}D AS y"
    )
    x, y = col("x"), col("y")
    polygons_df = shapes.footprints(
        corners_df.select(
            geometry.rectangle(x, y, x + 2 * side, y + side).alias("geom")
        )
    )
    parts_df = dissolve.split_into_adaptive_cells(polygons_df)
    assert parts_df.select(
        F.min("cell_size") < 2**-7, count_if("is_first")
    ).first() == (True, 1200)
    merged_df = dissolve.merge_cells(parts_df)
    assert merged_df.select(F.sum("area_deg2")).first()[0] == close_to(800 * side**2)


def test_union_agg_handles_group_larger_than_buffer(spark):
    x = (col("id") % 50).cast("double")
    rectangles_df = spark.range(30_000).select(
        geometry.rectangle(x, lit(0.0), x + 2, lit(1.0)).alias("geom")
    )
    assert (
        rectangles_df.select(geometry.area(geometry.union_agg("geom"))).first()[0] == 51
    )


def test_non_local_master_requires_checkpoint_dir():
    mock_spark = Mock(conf={"spark.checkpoint.dir": "hdfs://shared/work/"})
    mock_spark.sparkContext.configure_mock(
        **{"master": "yarn", "getCheckpointDir.return_value": None}
    )
    assert scratch.new_folder(mock_spark, "rows").startswith(
        "hdfs://shared/work/results/rows-"
    )
    mock_spark.conf.clear()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(mock_spark, "rows")


def make_square_footprints(spark, corners):
    rows = [
        ("x", uid, wkb.box(x, y, x + 1, y + 1)) for uid, (x, y) in enumerate(corners)
    ]
    df = spark.createDataFrame(rows, "biome string, uid bigint, geom binary")
    return scratch.checkpoint(shapes.footprints(df))


def collect_multi_node_components(components_df):
    members_df = components_df.groupBy("component").agg(
        collect_list("node").alias("nodes")
    )
    return {frozenset(row.nodes) for row in members_df.collect() if len(row.nodes) > 1}


def test_connected_shapes_in_dense_regions_match_pairwise_result(spark):
    rng = random.Random(8)
    hotspots = [(rng.uniform(0, 16), rng.uniform(0, 16)) for _ in range(70)]
    corners = [
        (x + rng.random() / 2, y + rng.random() / 2)
        for x, y in rng.choices(hotspots, k=600)
    ]
    df = make_square_footprints(spark, corners)
    expected = collect_multi_node_components(
        patches.find_connected_shapes(df, pile_shapes=1000)
    )
    assert 10 < len(expected) < 60
    assert (
        collect_multi_node_components(patches.find_connected_shapes(df, pile_shapes=3))
        == expected
    )


def test_dense_region_of_distinct_shapes_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(9)
    pair_counts = []
    original_tested = patches._tested

    def record_pair_count(pairs_df):
        pair_counts.append(pairs_df.count())
        return original_tested(pairs_df)

    monkeypatch.setattr(patches, "_tested", record_pair_count)
    dense_df = make_square_footprints(
        spark, [(rng.random() * 2, rng.random()) for _ in range(30_000)]
    )
    assert collect_multi_node_components(patches.find_connected_shapes(dense_df)) == {
        frozenset(range(30_000))
    }
    assert sum(pair_counts) < 30_000


def test_nearest_agg_returns_lowest_id_within_tolerance_of_min_distance(spark):
    rng = random.Random(10)
    rows = [
        (uid % 40, uid, float(rng.randrange(30)))
        for uid in rng.sample(range(9000), 900)
    ]
    df = spark.createDataFrame(rows, "key int, uid bigint, distance double")
    min_distances = {
        key: min(distance for row_key, _, distance in rows if row_key == key)
        for key in range(40)
    }
    expected = [
        (
            key,
            min(
                uid
                for row_key, uid, distance in rows
                if row_key == key and distance <= min_distances[key] + 3
            ),
        )
        for key in min_distances
    ]
    assert_rows(
        df.groupBy("key").agg(geometry.nearest_agg("uid", "distance", 3.0)), expected
    )
