"""Tests for incremental loads, rollbacks and zone backfills of stored facts."""

from itertools import accumulate
from pathlib import Path

import pytest

from landledger import cli
from landledger.conventions import TOTAL_KEY
from landledger.operators import control
from landledger.operators.facts import polygon_totals
from landledger.plans import backfill, history, publish
from landledger.queries import history as queries
from landledger.sources.site import Site
from landledger.sources.store import FACT_COLUMNS, HISTORY_TABLES, Store
from landledger.sources.table import Table
from tests.support import made_up
from tests.support.compare import assert_rows, assert_site_is_current
from tests.support.made_up import utc
from tests.support.world import World, group, total

ZONE_ID_COLUMN = "id_data_loi_loinames"
LOAD_TIMESTAMP = utc(2018, 12, 1, 0, 0, 0, 123456)


@pytest.fixture(scope="module")
def sparse_world(tmp_path_factory):
    """Build the synthetic country, dropping every third registration of non-state zones."""
    country = made_up.SyntheticCountry()
    data_dir = tmp_path_factory.mktemp("sparse")
    registrations = country.tables["data_loi_loinames"]
    registrations[:] = [
        row for row in registrations if row[0] % 3 or row[2] in range(500, 504)
    ]
    for name, rows in country.tables.items():
        made_up.write_table(data_dir / f"{name}.parquet", name, rows)
    return World(data_dir, country.footprints)


def list_part_files(*directories):
    return {
        path for directory in directories for path in Path(directory).rglob("part-*")
    }


def get_pairs_to_backfill(world):
    """Return the overlay pairs for the requested years that have clearings but no facts."""
    pairs = world.overlaid(periods=world.periods_after_ingest)
    failed_units = {(row.biome, row.map_year) for row in world.labelled if row.offends}
    return [
        pair
        for pair in pairs
        if pair.map_year > 2022
        and (pair.biome, pair.map_year) not in failed_units
        and (pair.biome, pair.map_year, pair.id_loi) in world.overlay_items
    ]


def test_continue_stored_history(spark, world):
    keys = (ZONE_ID_COLUMN, "map_year", "id_data", "id_loi")
    existing_rows = [
        (*key, False, total(facts))
        for key, facts in group(world.loss_facts, *keys).items()
    ]
    new_rows = [
        (*key, True, total(pairs, "overlap"))
        for key, pairs in group(get_pairs_to_backfill(world), *keys).items()
    ]
    assert new_rows
    assert_rows(
        queries.continue_stored_history(spark, world.dir), existing_rows + new_rows
    )


def test_continue_command_publishes_existing_and_new_years_idempotently(
    spark, world, tmp_path
):
    root = str(tmp_path / "store")
    site = Site(spark, tmp_path / "site")
    for _ in range(2):
        cli.main(
            ["continue", "--inputs", world.dir, "--store", root, "--site", site.root],
            spark,
        )
    input_store = Store(spark, world.dir)
    store = Store(spark, world.dir).branch(root=root)
    for name in HISTORY_TABLES:
        assert input_store.read(name).exceptAll(store.read(name)).isEmpty()
    added_totals_df = polygon_totals(
        store.read("features").exceptAll(input_store.read("features"))
    )
    pairs_by_key = group(get_pairs_to_backfill(world), *TOTAL_KEY)
    assert_rows(
        added_totals_df,
        [
            (*key, len(pairs), total(pairs, "overlap"))
            for key, pairs in pairs_by_key.items()
        ],
    )
    assert_site_is_current(site, store)


def test_rollback_load(spark, world):
    largest_load_ts = max(
        (len(facts), ts) for (ts,), facts in group(world.facts, "created_at").items()
    )[1]
    expected = []
    for (period_id,), facts in group(world.facts, "id_period").items():
        retained = [fact for fact in facts if fact.created_at != largest_load_ts]
        published = [fact for fact in retained if fact.finding == "ok"]
        metrics = (
            len(facts) - len(retained),
            len(retained),
            len(published),
            float(total(published)),
        )
        expected.append(
            (period_id, *metrics, ["north"] if period_id in (12, 13) else [])
        )
    assert_rows(queries.rollback_load(spark, world.dir), expected)


def test_rollback_interrupted_during_commit_preserves_retained_facts(
    spark, world, tmp_path, monkeypatch
):
    store = Store(spark, world.dir).branch(copy=HISTORY_TABLES)
    site = Site(spark, tmp_path)
    publish.run_publish(store, site, force=True)
    original_replace = Table.replace

    def fail_after_delete(table, df, partitions):
        original_replace(table, df.limit(0), partitions)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", fail_after_delete)
        history.roll_back(store, site, LOAD_TIMESTAMP)
    assert store.read("features").count() < 10

    command = [
        "rollback",
        "--inputs",
        world.dir,
        "--store",
        store.root,
        "--site",
        site.root,
    ]
    cli.main([*command, "--created-at", "2018-12-01 00:00:00.123456"], spark)
    retained = [fact for fact in world.facts if fact.created_at != LOAD_TIMESTAMP]
    assert_rows(
        store.read("features"),
        [[vars(f)[name] for name in FACT_COLUMNS] for f in retained],
    )
    assert_site_is_current(site, store)
    overlaid_df = control.overlaid_units(store.read("run_control"))
    assert_rows(overlaid_df.select("biome", "map_year"), [("north", 2001)])

    files_before_rerun = list_part_files(store.root, site.root)
    assert history.roll_back(store, site, LOAD_TIMESTAMP).isEmpty()
    assert list_part_files(store.root, site.root) == files_before_rerun


def get_expected_backfill_rows(world):
    state_facts = [fact for fact in world.resolved_facts if fact.id_loi == 1]
    facts_by_polygon = group(
        state_facts, "id_data", "id_period", "id_data_class", "gid_polygon"
    )
    registered_zones = group(world.registrations.values(), "id_data", "id_loi", "gid")
    overlaps = {}
    for (dataset_id, *_), facts in facts_by_polygon.items():
        geom = world.union([fact.ground for fact in facts])
        for zone in world.layer_zones:
            key, area = (dataset_id, zone.id_loi, zone.gid), (geom & zone.ground).area
            if zone.id_loi != 1 and area and key not in registered_zones:
                overlaps.setdefault(key, []).append(area)
    links = group(world.sql("FROM loi_loinames"), "id_loi", "gid_loinames")
    first_id = max(row.id for row in world.sql("FROM data_loi_loinames")) + 1
    return [
        (
            *key,
            registration_id,
            min(link.id for link in links[key[1:]]),
            len(areas),
            sum(areas),
        )
        for registration_id, (key, areas) in enumerate(
            sorted(overlaps.items()), first_id
        )
    ]


def test_backfill_unregistered_zones(spark, sparse_world):
    result_df = queries.backfill_unregistered_zones(spark, sparse_world.dir)
    assert_rows(result_df, get_expected_backfill_rows(sparse_world))


def test_backfill_resumes_after_failure_before_fact_write(
    spark, sparse_world, monkeypatch
):
    input_store = Store(spark, sparse_world.dir)
    tables = ["features", "data_loi_loinames"]
    store = input_store.branch(copy=tables, link=["periods"])

    def count_added_rows():
        return [
            store.read(name).count() - input_store.read(name).count() for name in tables
        ]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(backfill.facts, "append_unstored", lambda *_: 1 / 0)
        backfill.backfill_zones(store)
    expected = get_expected_backfill_rows(sparse_world)
    assert count_added_rows() == [0, len(expected)]
    backfill.backfill_zones(store)
    final_counts = count_added_rows()
    assert final_counts[0] >= sum(row[5] for row in expected) and final_counts[
        1
    ] == len(expected)
    backfill.backfill_zones(store)
    assert count_added_rows() == final_counts


def test_published_revisions(spark, world):
    published_at = {1: utc(2022, 1, 1), 2: utc(2024, 1, 1)}
    expected = []
    for key, facts in group(world.loss_facts, "id_data", "id_loi", "map_year").items():
        published = [fact for fact in facts if fact.created_at <= published_at[key[0]]]
        pending = [fact for fact in facts if fact.created_at > published_at[key[0]]]
        revisions = [
            rev
            for rev in [(published_at[key[0]], published), (None, pending)]
            if rev[1]
        ]
        running_totals = accumulate(total(added) for _, added in revisions)
        for revision_no, ((ts, added), running_total) in enumerate(
            zip(revisions, running_totals), 1
        ):
            expected.append(
                (*key, revision_no, ts, len(added), total(added), running_total)
            )
    assert_rows(queries.published_revisions(spark, world.dir), expected)
