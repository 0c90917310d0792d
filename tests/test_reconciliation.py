"""Test reconciliation queries against results computed in Python from source, requests and facts."""

from landledger.conventions import FACT_KEY, TOTAL_KEY, UNIT_KEY
from landledger.operators.facts import polygon_totals
from landledger.queries import planning, reconciliation
from tests.support.compare import assert_rows, collect_rows
from tests.support.world import group, total


def test_overlay_preview(spark, world):
    preview_df = reconciliation.overlay_preview(spark, world.dir)
    pairs = [
        p
        for p in world.overlaid()
        if (p.biome, p.map_year, p.id_loi) in world.overlay_items
    ]
    pairs_by_zone = group(pairs, *TOTAL_KEY)
    expected = [
        (*key, len(rows), total(rows, "overlap")) for key, rows in pairs_by_zone.items()
    ]
    assert_rows(polygon_totals(preview_df), expected)
    preview_rows = collect_rows(preview_df)
    assert len(group(preview_rows, *FACT_KEY)) == len(preview_rows)
    assert any(row.area_deg2 == 0 for row in preview_rows)


def test_edition_comparison(spark, world):
    fact_keys = [world.keys(*unit) for unit in group(world.labelled, *UNIT_KEY)]
    period_ids = {keys[0] for keys in fact_keys if keys}
    group_cols = ["id_period", "id_data_loi_loinames", "id_loi", "map_year"]
    stored = group(
        [fact for fact in world.loss_facts if fact.id_period in period_ids], *group_cols
    )
    recomputed = group(world.overlaid(), *group_cols)
    areas = {
        key: (total(stored[key]), total(recomputed[key], "overlap"))
        for key in {*stored, *recomputed}
    }
    expected = [(*key, old, new, new - old) for key, (old, new) in areas.items()]
    assert_rows(reconciliation.edition_comparison(spark, world.dir), expected)


def test_unreported_clearings(spark, world):
    requested_units = group(world.ingest_units, *UNIT_KEY)
    statuses = {
        (row.biome, row.map_year): row.status
        for row in world.sql(planning.FACT_KEYS_SQL)
    }
    invalid_by_unit = group([row for row in world.labelled if row.offends], *UNIT_KEY)
    expected = []
    for unit, clearings in group(world.clearings, *UNIT_KEY).items():
        reason = statuses.get(unit, "no_overlay_request")
        reason = "offending_shapes" if unit in invalid_by_unit else reason
        reason = reason if unit in requested_units else "no_ingest_request"
        if reason != "ok":
            expected.append((*unit, reason, len(clearings), total(clearings)))
    assert_rows(reconciliation.unreported_clearings(spark, world.dir), expected)


def test_fact_layer_balance(spark, world):
    tiling_facts = [fact for fact in world.loss_facts if fact.id_loi in (1, 2)]
    expected = []
    for period_key, facts in group(
        tiling_facts, "id_period", "id_data", "map_year"
    ).items():
        areas = [
            [
                total(fact for fact in polygon_facts if fact.id_loi == layer)
                for layer in (1, 2)
            ]
            for polygon_facts in group(facts, "number").values()
        ]
        n_unbalanced = sum(max(pair) - min(pair) > 1e-4 * max(pair) for pair in areas)
        expected.append((*period_key, len(areas), n_unbalanced, *map(sum, zip(*areas))))
    assert_rows(reconciliation.fact_layer_balance(spark, world.dir), expected)
