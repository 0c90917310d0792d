"""Test streaming jobs with out-of-order data, restarts and micro-batch replay."""

from datetime import timedelta
from functools import partial
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from landledger.conventions import FACT_KEY, TOTAL_KEY, UNIT_KEY
from landledger.operators import shapes
from landledger.operators.facts import polygon_totals
from landledger.plans import ingest, overlay, publish, runs
from landledger.sources.site import Site
from landledger.sources.store import LAYOUTS, Store
from landledger.sources.table import Layout, Table
from landledger.streaming import alerts, deliveries, facts, polygons
from tests.support import wkb
from tests.support.compare import assert_rows, assert_site_is_current, collect_rows
from tests.support.world import group, total


@pytest.fixture
def deliver(spark, store, world):
    def run_with_replay(table_name, start_stream):
        inbox = store.table("inbox", Layout(LAYOUTS[table_name].columns))
        source_df = Store(spark, world.dir).read(table_name)
        in_first_batch = F.hash(*source_df.columns) < 0
        for batch_filter in (in_first_batch, ~in_first_batch):
            inbox.append(source_df.where(batch_filter))
            start_stream(inbox.stream(files_per_batch=1), store).awaitTermination()
        # Delete the last batch's commit file to simulate a crash between the write and the commit.
        commit_files = [
            path
            for path in Path(store.root).glob("checkpoints/*/commits/*")
            if "1" in path.name
        ]
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        start_stream(inbox.stream(files_per_batch=1), store).awaitTermination()

    return run_with_replay


def make_square_rows(store, n_rows):
    df = store.spark.range(n_rows).selectExpr(
        "id AS uid", "'north' AS biome", "2020 AS map_year"
    )
    return df.withColumn("geom", lit(wkb.box(-57.9, 0.1, -57.89, 0.11)))


def test_ingest(deliver, store, world):
    deliver("source_polygons", polygons.start_ingest)
    expected = []
    for unit, rows in group(world.labelled, *UNIT_KEY).items():
        n_invalid = sum(row.offends for row in rows)
        n_subdivided = sum(row.area > 0 for row in rows)
        expected.append(
            (*unit, len(rows) - n_invalid, n_invalid, n_subdivided, total(rows))
        )
    assert_rows(polygons.get_ingest_stats(store), expected)
    piece_keys = store.read("pieces").select(*UNIT_KEY, "fid").collect()
    assert len(piece_keys) == len(set(piece_keys))


def test_overlay(deliver, store, world):
    deliver("source_polygons", polygons.start_overlay)
    pairs_by_zone = group(world.overlaid(), *TOTAL_KEY)
    expected = [
        (*key, len(pairs), total(pairs, "overlap"))
        for key, pairs in pairs_by_zone.items()
    ]
    assert_rows(polygon_totals(store.read("features")), expected)
    unmatched = [
        (c.biome, c.uid) for c in world.clearings if not world.keys(c.biome, c.map_year)
    ]
    assert_rows(
        polygons.unmatched_clearings_table(store).read().select("biome", "uid"),
        unmatched,
    )


def test_stream_resumes_from_batch_job_output(spark, deliver, store, world, tmp_path):
    site = Site(spark, tmp_path)
    source_df = store.read("source_polygons")
    units = spark.createDataFrame(
        [("north", 2020), ("north", 2021)], "biome string, map_year int"
    )
    ingest.load_clearings(store, source_df.where("uid % 2 = 0"), units, runs.now())
    overlay.Overlay(store).run(units.where("map_year = 2020"), runs.now())
    state_layer_units = units.where("map_year = 2021").withColumn("layers", lit([1]))
    overlay.Overlay(store).run(state_layer_units, runs.now())
    publish.run_publish(store, site)

    deliver("source_polygons", partial(polygons.start_publishing, site=site))

    pairs_by_zone = group(world.overlaid(), *TOTAL_KEY)
    expected = [
        (*key, len(pairs), total(pairs, "overlap"))
        for key, pairs in pairs_by_zone.items()
    ]
    assert_rows(polygon_totals(store.read("features")), expected)
    assert_site_is_current(site, store)
    overlay.Overlay(store).run(units, runs.now())
    assert publish.get_backlog(store).rows.where("due").isEmpty()


def test_deduplicates_uids_across_bigint_range_without_broadcasts(store, as_if_huge):
    uids = [-(2**63), -64, -1, 0, 31, 32, 63, 64, 2**32, 2**63 - 1]
    for batch_uids in (uids[::2], uids, uids):
        batch_df = make_square_rows(store, 1).withColumn(
            "uid", explode(lit(batch_uids))
        )
        ingest.append_new_polygons(store, batch_df, runs.now())
    assert_rows(
        store.read("staging").select("gid", "uid"), enumerate(uids[::2] + uids[1::2], 1)
    )


def test_redelivered_polygons_are_not_subdivided_again(store, monkeypatch):
    ingest.append_new_polygons(store, make_square_rows(store, 5), runs.now())
    original_cut_into_pieces = shapes.cut_into_pieces
    subdivided_uids = []

    def spy_cut_into_pieces(staged_df):
        subdivided_uids.extend(row.uid for row in staged_df.collect())
        return original_cut_into_pieces(staged_df)

    monkeypatch.setattr(shapes, "cut_into_pieces", spy_cut_into_pieces)
    ingest.append_new_polygons(
        store, make_square_rows(store, 7).union(make_square_rows(store, 6)), runs.now()
    )
    assert sorted(subdivided_uids) == [5, 6]
    assert_rows(
        store.read("pieces").select("uid", "gid"), [(n, n + 1) for n in range(7)]
    )


@pytest.mark.parametrize("stopped_at", ["pieces", "run_control"])
def test_retry_after_partial_append_writes_each_piece_once(
    store, monkeypatch, stopped_at
):
    ingest.append_new_polygons(store, make_square_rows(store, 5), runs.now())
    original_append = Table.append

    def append_or_fail(table, df):
        if Path(table.path).stem == stopped_at:
            raise InterruptedError
        original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", append_or_fail)
        ingest.append_new_polygons(store, make_square_rows(store, 7), runs.now())
    ingest.append_new_polygons(store, make_square_rows(store, 7), runs.now())
    assert_rows(
        store.read("pieces").select("uid", "gid"), [(n, n + 1) for n in range(7)]
    )


def test_incremental_overlay_does_not_duplicate_facts_after_unlogged_write(store):
    job = overlay.Overlay(store, only_added=True)
    job.run(
        ingest.append_new_polygons(store, make_square_rows(store, 5), runs.now()),
        runs.now(),
    )
    units = ingest.append_new_polygons(store, make_square_rows(store, 7), runs.now())
    job.store_facts(units, runs.now())
    job.run(units, runs.now())
    counts = store.read("features").groupBy(*TOTAL_KEY).count()
    assert_rows(counts.select("count").distinct(), [(7,)])


def test_append(deliver, store, world):
    deliver("features", facts.start_append)
    input_by_key = group(world.facts, *FACT_KEY)
    stored_by_key = group(collect_rows(store.read("features")), *FACT_KEY)
    assert set(stored_by_key) == {key for key in input_by_key if None not in key}
    for key, (row,) in stored_by_key.items():
        assert (row.created_at, row.geom) in group(
            input_by_key[key], "created_at", "geom"
        )
    n_null_key_rows = sum(
        len(rows) for key, rows in input_by_key.items() if None in key
    )
    assert facts.quarantine(store).read().count() == n_null_key_rows


def test_totals(spark, deliver, store, world, tmp_path):
    site = Site(spark, tmp_path)
    deliver("features", partial(facts.start_totals, site=site))
    expected = [
        (*key, len(rows), total(rows), max(fact.created_at for fact in rows))
        for key, rows in group(world.resolved_facts, *TOTAL_KEY).items()
    ]
    assert_rows(
        site.read("data").select(
            *TOTAL_KEY, "n_features", "area_deg2", "latest_created"
        ),
        expected,
    )
    assert_rows(
        store.read("run_control").select("data_version"), [("batch-0",), ("batch-1",)]
    )


def test_stream_increments_previously_published_totals(
    spark, deliver, store, world, tmp_path
):
    site = Site(spark, tmp_path)
    publish.run_publish(
        Store(spark, world.dir).branch(link=["periods", "features"]), site
    )
    deliver("features", partial(facts.start_totals, site=site))
    facts_by_zone = group(world.resolved_facts, *TOTAL_KEY)
    expected = [
        (*key, 2 * len(rows), 2 * total(rows)) for key, rows in facts_by_zone.items()
    ]
    assert_rows(
        site.read("data").select(*TOTAL_KEY, "n_features", "area_deg2"), expected
    )


def test_deliveries(deliver, store, world):
    deliver("source_polygons", deliveries.start_monitor)
    expected = []
    for (biome, year), rows in group(world.labelled, *UNIT_KEY).items():
        sessions = []
        for event_time in sorted(row.published_at for row in rows if row.published_at):
            if not sessions or event_time - sessions[-1][-1] >= timedelta(hours=12):
                sessions.append([])
            sessions[-1].append(event_time)
        expected += [
            (biome, year, s[0], s[-1], len(s), sum(ts.year > year for ts in s))
            for s in sessions
        ]
    assert_rows(deliveries.deliveries(store).read(), expected)


def test_alerts(deliver, store, world):
    deliver("source_polygons", partial(alerts.start_alerts, threshold_deg2=5e-6))
    overlaps = [
        p for p in world.layer_pairs if p.id_loi == 3 and p.overlap and p.published_at
    ]
    overlaps.sort(key=lambda pair: pair.published_at)
    expected = []
    for key, pairs in group(overlaps, "gid", *UNIT_KEY).items():
        running_totals = accumulate(pair.overlap for pair in pairs)
        breach_times = [
            pair.published_at
            for pair, area in zip(pairs, running_totals)
            if area >= 5e-6
        ]
        if breach_times:
            expected.append(
                (*key, breach_times[0], len(pairs), total(pairs, "overlap"))
            )
    assert_rows(alerts.alerts(store).read(), expected)
