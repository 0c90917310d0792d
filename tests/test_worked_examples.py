"""Test queries against hand-computed results on a small dataset with diagonal polygon edges."""

import json
from datetime import date

import pytest

from landledger.operators import control
from landledger.queries import (
    backlog,
    exports,
    fact_audits,
    loading,
    neighbours,
    planning,
    zone_totals,
)
from landledger.sources.store import Store
from tests.support import made_up, wkb
from tests.support.compare import assert_rows, collect_rows
from tests.support.made_up import utc


def shape(*points):
    return wkb.multipolygon([wkb.close_ring(*points)])


def request(request_id, year):
    ingest_conf = {"year": year, "id_data": 1}
    overlay_conf = {"years": [year], "lois": [1]}
    configs = json.dumps({"oak": ingest_conf}), json.dumps(
        {"oak": overlay_conf, "elm": overlay_conf}
    )
    return request_id, utc(2025, 1, 1), "oak,elm", *configs


DIAMOND = shape((4, 3), (5, 4), (4, 5), (3, 4))
TABLES = {
    # The border between the two states is the diagonal of an 8 by 8 square.
    "loinames": [
        (7, "Lower", shape((0, 0), (8, 0), (8, 8))),
        (8, "Upper", shape((0, 0), (8, 8), (0, 8))),
    ],
    "loi_loinames": [(70, 1, 7), (80, 1, 8), (81, 3, 8), (90, 2, 9)],
    "data_loi_loinames": [(700, 1, 70), (800, 1, 80), (900, 1, 90), (810, 2, 81)],
    "datasets": [(1, "Canopy Oak"), (2, "Other")],
    "classes": [(5, "deforestation"), (6, "fire")],
    "data_class": [(51, 1, 6), (50, 1, 5), (52, 1, 4)],
    "data_filter": [(31, 1, "large", 0.5), (30, 1, "all", None), (32, 9, "lost", None)],
    "periods": [
        (21, 1, date(2019, 7, 31), date(2020, 7, 31)),
        (22, 1, None, date(2019, 7, 31)),
    ],
    "source_polygons": [
        (1, "oak", "d2020", DIAMOND, utc(2020, 9, 1)),
        (2, "oak", "d2021", shape((0, 1), (3, 1), (0, 4)), utc(2021, 9, 1)),
        (3, "oak", "d2021", shape((4, 3), (7, 3), (4, 6)), utc(2022, 9, 1)),
        (4, "oak", "water", wkb.polygon(wkb.ring(0, 0, 2, 3)), None),
        (5, "oak", "water", wkb.geometry_collection(wkb.point(1, 1), DIAMOND), None),
        (6, "oak", "water", wkb.linestring((0, 0), (1, 1)), None),
    ],
    "features": [
        (21, 700, 50, utc(2020, 1, 1), "1_b", DIAMOND),
        (21, 700, 50, utc(2022, 1, 1), "1_a", DIAMOND),
        (22, 800, 50, utc(2021, 1, 1), "1_a", DIAMOND),
    ],
    "run_requests": [request(1, 2020), request(2, 2021), request(3, 2021)],
    "run_control": [
        ("ingest", "oak", 2019, "v0", 4, "success", utc(2020, 1, 1)),
        ("ingest", "oak", 2020, "v1", 1, "success", utc(2021, 1, 1)),
        ("ingest", "oak", 2021, "v3", 1, "success", utc(2022, 1, 1)),
        ("overlay", "oak", 2020, "v1", 1, "success", utc(2021, 1, 2)),
        ("overlay", "oak", 2021, "v2", 1, "success", utc(2021, 12, 1)),
        ("publish", "oak", None, None, 2, "success", utc(2021, 1, 1)),
    ],
}
EXPECTED_RUN_LOG = [(*row[:3], *row[4:]) for row in TABLES["run_control"]] + [
    ("ingest", "oak", 2020, 0, "skipped", utc(2025, 7, 1)),
    ("ingest", "oak", 2021, 2, "success", utc(2025, 7, 1)),
]
EXPECTED = {
    backlog.run_log: EXPECTED_RUN_LOG,
    backlog.new_source_data: [
        ("oak", 2019, 0, utc(2020, 1, 1), 0, "emptied"),
        ("oak", 2020, 1, utc(2021, 1, 1), 0, "current"),
        ("oak", 2021, 2, utc(2022, 1, 1), 1, "changed"),
    ],
    backlog.new_pieces: [
        ("oak", 2019, "never", "v0", None, 0),
        ("oak", 2021, "stale", "v3", "v2", 2),
    ],
    backlog.new_features: [
        (1, utc(2021, 1, 1), 3, utc(2022, 1, 1), 1, [21], True),
        (2, None, 0, None, 0, [], False),
    ],
    planning.fact_key_lookup: [
        ("oak", 2020, "ok", 1, 21, date(2019, 7, 31), date(2020, 7, 31), 50),
        ("oak", 2021, "no_period", 1, None, None, None, None),
        ("elm", 2020, "no_dataset", None, None, None, None, None),
        ("elm", 2021, "no_dataset", None, None, None, None, None),
    ],
    fact_audits.fact_duplicate_cleanup: [
        (21, 700, 50, utc(2020, 1, 1), "1_b", DIAMOND, 2),
        (22, 800, 50, utc(2021, 1, 1), "1_a", DIAMOND, 1),
    ],
    exports.export_classes: [(50, 1, 1, 5, "deforestation"), (51, 1, 2, 6, "fire")],
    exports.export_filters: [(30, 1, 1, "all", None), (31, 1, 2, "large", 0.5)],
    exports.export_zones: [
        (700, 1, 1, 7, "Lower"),
        (800, 1, 1, 8, "Upper"),
        (810, 2, 3, 8, "Upper"),
    ],
    exports.export_layers: [(1, [1]), (2, [3])],
    exports.export_periods: [
        (22, 1, 1, None, date(2019, 7, 31)),
        (21, 1, 2, date(2019, 7, 31), date(2020, 7, 31)),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        made_up.write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, folder, query):
    assert_rows(query(spark, folder), EXPECTED[query])


def test_clearings_are_split_at_diagonal_zone_boundary(spark, folder):
    result_df = zone_totals.cleared_area_by_zone(spark, folder).where("id_loi = 1")
    assert_rows(
        result_df.select("map_year", "gid", "area_deg2"),
        [(2020, 7, 1.0), (2020, 8, 1.0), (2021, 7, 1 + 3.5), (2021, 8, 3.5 + 1)],
    )


def test_net_new_area_counts_diagonal_overlap_once(spark, folder):
    result_df = neighbours.net_new_area(spark, folder).select("uid", "new_deg2")
    assert_rows(result_df, [(1, 2.0), (2, 4.5), (3, 3.5)])


def test_run_log_is_idempotent(spark, folder, tmp_path):
    rerun_store = Store(spark, folder).branch(
        ["run_requests", "source_polygons"], root=str(tmp_path)
    )
    backlog.run_log(spark, folder).write.parquet(rerun_store.table("run_control").path)
    assert_rows(backlog.run_log(spark, rerun_store.root), EXPECTED_RUN_LOG)


def test_normalize_to_multipolygon(spark, folder):
    rows = collect_rows(
        loading.normalize_to_multipolygon(spark, folder).where("uid > 2").sort("uid")
    )
    assert [(row.n_polygons, row.n_dropped, wkb.area(row.geom)) for row in rows] == [
        (1, 0, 4.5),
        (1, 0, 6),
        (1, 1, 2),
        (0, 1, 0),
    ]


def test_snapshots_are_compared_by_content(spark):
    schema = "biome string, map_year int, uid bigint, geom binary"
    old_rows = [
        ("oak", 1, 1, b"a"),
        ("oak", 1, 2, None),
        ("oak", 2, 1, b"a"),
        ("oak", 2, 2, b"b"),
    ]
    new_rows = [
        *old_rows[1::-1],
        ("oak", 2, 1, b"b"),
        ("oak", 2, 2, b"a"),
        ("oak", 3, 1, b"a"),
    ]
    snapshots = (spark.createDataFrame(rows, schema) for rows in (old_rows, new_rows))
    assert_rows(
        control.compare_snapshots(*snapshots).select(
            "map_year", "n_before", "n_now", "status"
        ),
        [(1, 2, 2, "same"), (2, 2, 2, "changed"), (3, 0, 1, "new")],
    )
