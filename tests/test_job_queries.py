"""End-to-end job tests, with expected outputs derived from the input data."""

from landledger.queries import backlog, exports, jobs, loading, planning
from tests.support import wkb
from tests.support.compare import assert_rows, close_to, collect_rows
from tests.support.world import group, total

ZONE_ID_COLUMN = "id_data_loi_loinames"


def get_expected_ingest_outcomes(world):
    """Yield each ingest unit with its period action, expected status and source rows."""
    plan = {
        (p.id_data, p.map_year): p.action for p in world.sql(planning.PERIOD_PLAN_SQL)
    }
    rows_by_unit = group(world.labelled, "biome", "map_year")
    for unit in world.ingest_units:
        action, rows = (
            plan[unit.id_data, unit.map_year],
            rows_by_unit[unit.biome, unit.map_year],
        )
        failed = any(row.offends for row in rows)
        status = "rejected" if action == "reject" else "failed" if failed else "loaded"
        yield unit, action, status, rows


def requested(world, pairs):
    return [p for p in pairs if (p.biome, p.map_year, p.id_loi) in world.overlay_items]


def enumerate_rows_per_unit(rows):
    for unit_rows in group(rows, "biome", "map_year").values():
        yield from enumerate(sorted(unit_rows, key=lambda row: row.uid), 1)


def test_ingest_job(spark, world):
    expected = []
    for unit, action, status, rows in get_expected_ingest_outcomes(world):
        staged = rows if status == "loaded" else []
        metrics = len(staged), sum(row.area > 0 for row in staged), total(staged)
        expected.append(
            (unit.biome, unit.map_year, unit.id_data, action, status, *metrics)
        )
    assert {row[4] for row in expected} == {"rejected", "failed", "loaded"}
    assert_rows(jobs.ingest_job(spark, world.dir).drop("n_pieces"), expected)


def test_overlay_job(spark, world):
    pairs_by_key = group(
        requested(world, world.overlaid()), "id_period", ZONE_ID_COLUMN, "id_data_class"
    )
    expected = [
        (*key, len(pairs), total(pairs, "overlap"))
        for key, pairs in pairs_by_key.items()
    ]
    assert_rows(jobs.overlay_job(spark, world.dir), expected)


def test_publish_job(spark, world):
    config = {
        "classes": world.sql(exports.CLASSES_SQL),
        "filters": world.sql(exports.FILTERS_SQL),
        "zones": world.sql(exports.REGISTRATIONS_SQL),
        "layers": world.sql(
            f"SELECT id_data, unnest(lois) FROM ({exports.LAYERS_SQL})"
        ),
        "periods": world.sql(exports.PERIODS_SQL),
    }
    expected = []
    for dataset_id in [
        row.id_data for row in world.sql(backlog.UNPUBLISHED_FACTS_SQL) if row.due
    ]:
        for step, (kind, items) in enumerate(config.items(), 1):
            expected.append(
                (
                    dataset_id,
                    kind,
                    step,
                    len(group(items, "id_data")[dataset_id,]),
                    None,
                    None,
                )
            )
        facts = group(world.resolved_facts, "id_data")[dataset_id,]
        n_records = len(group(facts, "id_period", ZONE_ID_COLUMN, "id_data_class"))
        expected.append((dataset_id, "data", 6, n_records, len(facts), total(facts)))
    assert_rows(jobs.publish_job(spark, world.dir), expected)


def test_source_to_dashboard(spark, world):
    periods = world.periods_after_ingest
    start_dates = {period.id: period.start_date for period in periods}
    loaded_units = {
        (u.biome, u.map_year)
        for u, _, status, _ in get_expected_ingest_outcomes(world)
        if status == "loaded"
    }
    loaded_pairs = [
        p
        for p in world.overlaid(periods=periods)
        if (p.biome, p.map_year) in loaded_units
    ]
    pairs_by_key = group(
        requested(world, loaded_pairs), ZONE_ID_COLUMN, "map_year", "id_data", "id_loi"
    )
    expected = [
        (*key, start_dates[pairs[0].id_period], total(pairs, "overlap"))
        for key, pairs in pairs_by_key.items()
    ]
    assert_rows(jobs.source_to_dashboard(spark, world.dir), expected)


def test_replace_stored_years(spark, world):
    replaced_keys = {
        (*keys, world.datasets[biome], layer)
        for biome, year, layer in world.overlay_items
        if (keys := world.keys(biome, year))
    }
    existing_facts = group(world.facts, "id_period")
    new_pairs = group(requested(world, world.overlaid()), "id_period")
    expected = []
    for period in set(existing_facts) | {key[:1] for key in replaced_keys}:
        retained = [
            f
            for f in existing_facts[period]
            if f.finding == "no_zone"
            or (f.id_period, f.id_data_class, f.id_data, f.id_loi) not in replaced_keys
        ]
        n_removed = len(existing_facts[period]) - len(retained)
        expected.append(
            (
                *period,
                n_removed,
                len(retained),
                total(retained),
                total(new_pairs[period], "overlap"),
            )
        )
    assert_rows(jobs.replace_stored_years(spark, world.dir), expected)


def test_staging_load(spark, world):
    staged = enumerate_rows_per_unit(row for row in world.labelled if not row.offends)
    expected = [
        (row.biome, row.uid, row.map_year, gid, row.geom) for gid, row in staged
    ]
    assert_rows(loading.staging_load(spark, world.dir), expected)


def test_subdivide_polygons(spark, world):
    expected = [
        (c.biome, c.uid, c.map_year, gid, True, c.area)
        for gid, c in enumerate_rows_per_unit(world.clearings)
    ]
    result_df = loading.subdivide_polygons(spark, world.dir)
    assert_rows(result_df.drop("pieces", "n_pieces", "max_points"), expected)
    rows = collect_rows(result_df)
    assert any(row.n_pieces > 1 for row in rows)
    for row in rows:
        point_counts = [
            sum(len(r) for p in wkb.read_polygons(piece) for r in p)
            for piece in row.pieces
        ]
        assert (len(point_counts), max(point_counts)) == (row.n_pieces, row.max_points)
        assert sum(map(wkb.area, row.pieces)) == close_to(row.area_deg2)


def test_repair_shapes(spark, world):
    conforming = [row for row in world.with_ground("source_polygons") if row.ground]
    result_df = loading.repair_shapes(spark, world.dir)
    expected = [(row.biome, row.uid, float(row.area)) for row in conforming]
    assert_rows(result_df.select("biome", "uid", "area_deg2"), expected)
    for row in collect_rows(result_df):
        polygons = wkb.read_polygons(row.geom)
        assert (row.n_polygons, row.n_holes) == (
            len(polygons),
            sum(len(p) - 1 for p in polygons),
        )


def test_yearly_view_contains_exactly_the_rows_with_its_label(spark, world):
    loading.yearly_view(spark, world.dir)
    rows_by_unit = group(world.labelled, "biome", "map_year")
    unit = max(
        world.ingest_units,
        key=lambda unit: len(rows_by_unit[unit.biome, unit.map_year]),
    )
    expected = [(row.uid, row.geom) for row in rows_by_unit[unit.biome, unit.map_year]]
    assert_rows(spark.table(f"{unit.biome}_{unit.map_year}_view"), expected)
