"""Tests for query plans and code paths used only for large tables."""

import pytest

from landledger.queries import (
    fact_reports,
    neighbours,
    planning,
    zone_pairs,
    zone_totals,
)
from tests import test_fact_queries, test_neighbour_queries, test_zone_queries
from tests.support.compare import explain_plan


@pytest.mark.parametrize(
    "check",
    [
        test_zone_queries.test_overlay_coverage_audit,
        test_zone_queries.test_nearest_reserve,
        test_fact_queries.test_facts_outside_zone,
        test_neighbour_queries.test_clearing_overlaps,
        test_neighbour_queries.test_clearing_patches,
    ],
)
def test_same_result_without_broadcasts(spark, world, as_if_huge, check):
    check(spark, world)


def test_overlay_uses_broadcast_hash_join_and_evaluates_geometry_once(
    spark, world, capsys
):
    plan = explain_plan(zone_totals.cleared_area_by_zone(spark, world.dir), capsys)
    assert plan.count("shape_footprint(") == plan.count("shape_clip(") == 1
    assert "BroadcastHashJoin [cell" in plan
    assert "StringStartsWith(class_name,d)" in plan and "published_at" not in plan


@pytest.mark.parametrize(
    "query",
    [
        planning.fact_key_lookup,
        zone_pairs.bbox_join,
        neighbours.net_new_area,
        fact_reports.district_hot_spots,
    ],
)
def test_queries_use_equi_joins_and_no_python_udfs(spark, world, capsys, query):
    plan = explain_plan(query(spark, world.dir), capsys)
    assert (
        "NestedLoop" not in plan
        and "Cartesian" not in plan
        and "EvalPython" not in plan
    )
