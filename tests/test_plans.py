"""Tests for job behaviour on reruns, after failures, and when input data changes."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from landledger import cli, scratch
from landledger.conventions import FACT_KEY, UNIT_KEY
from landledger.operators import facts, shapes
from landledger.plans import chain, editions, front_end, ingest, overlay, publish, runs
from landledger.sources.site import Site
from landledger.sources.store import LAYOUTS, Store
from landledger.sources.table import Table
from tests.support import wkb
from tests.support.compare import (
    assert_rows,
    assert_site_is_current,
    close_to,
    explain_plan,
    collect_rows,
)
from tests.support.world import group, total

NORTH_2020_FILTER = "biome = 'north' AND map_year = 2020"


def get_input_files(store, *table_names):
    return {file for name in table_names for file in store.read(name).inputFiles()}


def labelled(store, condition):
    return shapes.with_map_year(store.read("source_polygons")).where(condition)


def load(store, source_df):
    units = scratch.checkpoint(source_df.select(*UNIT_KEY).distinct())
    ingest.load_units(store, source_df, units, runs.now())
    return units


def assert_facts(store, pairs):
    pairs_by_zone = group(pairs, "id_period", "id_data_loi_loinames", "id_data_class")
    expected = [
        (*key, len(rows), total(rows, "overlap")) for key, rows in pairs_by_zone.items()
    ]
    assert_rows(facts.polygon_totals(store.read("features")), expected)


def get_logged_statuses(store, stage):
    log_df = (
        store.read("run_control")
        .where(col("stage") == stage)
        .orderBy("run_ts", "status")
    )
    return [row.status for row in log_df.collect()]


def test_full_pipeline_rerun_is_idempotent(spark, world, tmp_path, caplog):
    command = [
        "run",
        "--inputs",
        world.dir,
        "--request",
        "2",
        "--request",
        "3",
        "--request",
        "5",
    ]
    command += ["--store", str(tmp_path / "store"), "--site", str(tmp_path / "site")]
    store = Store(spark, tmp_path / "store")

    def snapshot_outputs():
        table_files = get_input_files(store, "staging", "pieces", "features")
        return (
            table_files,
            set(tmp_path.glob("site/**/*.json")),
            store.read("periods").count(),
        )

    cli.main(command, spark)
    first_snapshot = snapshot_outputs()
    cli.main(command, spark)
    assert all(first_snapshot) and snapshot_outputs() == first_snapshot
    assert sorted(row.violation for row in store.read("quarantine").collect()) == [
        "srid",
        "type",
        "unreadable",
    ]
    for reason in ("unconfigured", "failed", "rejected", "many_datasets", "not_loaded"):
        assert reason in caplog.text


def test_jobs_fail_when_no_biome_is_configured(store):
    unconfigured_requests = store.read("run_requests").where("request_id > 6")
    with pytest.raises(runs.NothingRequestedError):
        ingest.run_ingest(unconfigured_requests, store.read("source_polygons"), store)
    with pytest.raises(runs.NothingRequestedError):
        overlay.run_overlay(unconfigured_requests, store)
    assert not store.table("run_control").exists()


def test_ingest_retry_recovers_from_failure_before_subdivision(store, monkeypatch):
    source_df = labelled(store, NORTH_2020_FILTER)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ingest, "cut", lambda *_: 1 / 0)
        load(store, source_df)
    units = load(store, source_df)
    audit = shapes.audit_pieces(
        units, store.read("staging"), store.read("pieces")
    ).first()
    assert (audit.n_polygons, audit.ok) == (source_df.count(), True)
    assert get_logged_statuses(store, "ingest") == ["failed", "success"]


def test_strict_validation_quarantines_invalid_rows_and_raises(store):
    with pytest.raises(shapes.ShapeViolationError, match="4 shapes"):
        ingest.validate_source(store.read("source_polygons"), store, strict=True)
    assert (
        store.table("source_quarantine", ingest.SOURCE_QUARANTINE).read().count() == 4
    )


def test_overlay_rejects_polygons_without_pieces(store):
    units = load(store, labelled(store, NORTH_2020_FILTER))
    store.table("pieces").replace(store.read("pieces").where("gid > 3"))
    with pytest.raises(overlay.IncompletePiecesError):
        overlay.Overlay(store).run(units, runs.now())
    assert not store.table("features").exists()


@pytest.mark.parametrize("left", ["gid > 3", "false"])
def test_overlay_rejects_year_with_rows_missing_from_staging_and_pieces(store, left):
    units = load(store, labelled(store, NORTH_2020_FILTER))
    for name in ("staging", "pieces"):
        store.table(name).replace(store.read(name).where(left), units)
    with pytest.raises(overlay.IncompletePiecesError):
        overlay.Overlay(store).run(units, runs.now())
    assert (
        not store.table("features").exists()
        and get_logged_statuses(store, "overlay") == []
    )


def test_audit_counts_distinct_polygons_and_ignores_orphan_pieces(spark):
    df = spark.range(1, 201).selectExpr(
        "'north' AS biome", "2020 AS map_year", "id AS gid"
    )
    staging = df.where("gid <= 130").withColumn("usable", col("gid") != 64)
    pieces = df.where("gid NOT IN (63, 64, 128)").union(df.where("gid IN (127, 131)"))
    audit = shapes.audit_pieces(df.select(*UNIT_KEY).distinct(), staging, pieces)
    assert_rows(audit, [("north", 2020, 130, 127, 2, 128, False)])


def test_overlay_accepts_year_ingested_with_no_rows(store):
    units = labelled(store, NORTH_2020_FILTER).select(*UNIT_KEY).distinct()
    ingest.load_units(store, labelled(store, "false"), units, runs.now())
    assert overlay.Overlay(store).run(units, runs.now()).first().status == "ok"
    assert get_logged_statuses(store, "overlay") == ["success"]


def test_large_year_is_subdivided_and_clipped_in_multiple_tasks(
    spark, store, monkeypatch
):
    source_df = spark.range(200_000).selectExpr(
        "id AS uid", "'north' biome", "'d2020' class_name"
    )
    source_df = source_df.withColumn("geom", lit(wkb.box(-57.9, 0.1, -57.89, 0.11)))
    units = load(store, shapes.with_map_year(source_df))
    clipped_dfs = []
    subdivide_tasks = {
        Path(file).name.split("-")[1] for file in get_input_files(store, "pieces")
    }
    monkeypatch.setattr(
        facts, "append_unstored", lambda _, df, __: clipped_dfs.append(df)
    )
    overlay.Overlay(store).store_facts(units, runs.now())
    clip_tasks = clipped_dfs[0].select(spark_partition_id()).distinct().collect()
    assert len(subdivide_tasks) > 2 and len(clip_tasks) > 2


def test_staging_reads_only_changed_years_and_shuffles_geometries_once(
    store, monkeypatch, capsys
):
    load(store, labelled(store, NORTH_2020_FILTER))
    plans = {}

    def capture_plan(table, df, _):
        plans[Path(table.path).stem] = explain_plan(df, capsys, "formatted")

    monkeypatch.setattr(Table, "replace", capture_plan)
    units = (
        labelled(store, "biome = 'north' AND map_year IN (2020, 2021)")
        .select(*UNIT_KEY)
        .distinct()
    )
    ingest.load_units(store, store.read("source_polygons"), units, runs.now())
    plan_nodes = plans["staging"].split("\n\n")[1:]
    assert (
        "EqualTo(class_name,d2021)" in plans["staging"]
        and "d2020" not in plans["staging"]
    )
    assert sum(") Exchange" in node and "geom" in node for node in plan_nodes) == 1


def test_overlay_appends_new_layers_and_replaces_facts_when_pieces_change(store, world):
    pairs = [
        p
        for p in world.overlaid()
        if (p.biome, p.map_year) == ("north", 2020) and p.id_loi < 3
    ]
    units = load(store, labelled(store, NORTH_2020_FILTER))
    job = overlay.Overlay(store)
    job.run(units.withColumn("layers", lit([1])), runs.now())
    initial_files = get_input_files(store, "features")
    job.run(units.withColumn("layers", lit([1, 2])), runs.now())
    assert initial_files < get_input_files(store, "features")
    assert_facts(store, pairs)

    deleted_uid = min(pair.uid for pair in pairs)
    load(store, labelled(store, f"{NORTH_2020_FILTER} AND uid != {deleted_uid}"))
    job.run(units.withColumn("layers", lit([1])), runs.now())
    assert_facts(store, [pair for pair in pairs if pair.uid != deleted_uid])


def test_refresh_clears_deleted_year_and_preserves_other_partitions(
    spark, store, world, tmp_path
):
    chain.refresh(
        labelled(store, "biome = 'north' AND map_year IN (2020, 2021)"), store
    )
    unchanged_files = {
        file
        for file in get_input_files(store, "staging", "pieces", "features")
        if "map_year=2020" in file or "id_period=12" in file
    }
    actions = chain.refresh(
        labelled(store, "biome = 'north' AND map_year IN (2020, 2022)"), store
    )
    assert_rows(
        actions.drop("biome"), [(2020, "kept"), (2021, "rebuilt"), (2022, "added")]
    )
    assert unchanged_files < get_input_files(store, "staging", "pieces", "features")
    for name in ("staging", "pieces"):
        assert store.read(name).where("map_year = 2021").isEmpty()
    assert_facts(store, [p for p in world.overlaid() if p.id_period in (12, 14)])

    site = Site(spark, tmp_path)
    publish.run_publish(store, site)
    chain.refresh(labelled(store, NORTH_2020_FILTER), store)
    publish.run_publish(store, site)
    assert_rows(site.read("data").select("id_period").distinct(), [(12,)])
    assert_site_is_current(site, store)
    assert publish.get_backlog(store).rows.where("due").isEmpty()


def test_reclip_removes_facts_for_empty_or_deleted_zones(spark, store, world, tmp_path):
    chain.refresh(labelled(store, NORTH_2020_FILTER), store)
    site = Site(spark, tmp_path)
    publish.run_publish(store, site)
    loaded_at = store.read("features").select("created_at").distinct().collect()
    zones = store.read("loinames")
    shared_paths = {
        name: store.table(name).path for name in LAYOUTS if name != "loinames"
    }
    updated_store = Store(spark, store.root, shared_paths)
    new_geom = when(col("gid") == 101, wkb.multipolygon()).otherwise(col("geom"))
    updated_store.table("loinames").append(
        zones.withColumn("geom", new_geom).where("gid != 102")
    )
    editions.reclip_zones(updated_store, zones)
    assert_facts(
        store,
        [p for p in world.overlaid() if p.id_period == 12 and p.gid not in (101, 102)],
    )
    assert store.read("features").select("created_at").distinct().collect() == loaded_at
    publish.run_publish(updated_store, site)
    assert_site_is_current(site, updated_store)


def test_reclip_command_only_processes_overlaid_layers(spark, store, world, tmp_path):
    units = load(store, labelled(store, NORTH_2020_FILTER))
    old_zones_path = str(tmp_path / "zones")
    overlay.Overlay(store).run(units.withColumn("layers", lit([1])), runs.now())
    store.read("loinames").withColumn("geom", lit(wkb.multipolygon())).write.parquet(
        old_zones_path
    )
    store_args = ["--inputs", world.dir, "--store", store.root]
    cli.main(["reclip", *store_args, "--earlier-zones", old_zones_path], spark)
    assert_facts(
        store, [p for p in world.overlaid() if p.id_period == 12 and p.id_loi == 1]
    )


def test_merge_command_preserves_unrequested_years(spark, world, tmp_path):
    command = [
        "merge",
        "--inputs",
        world.dir,
        "--store",
        str(tmp_path),
        "--request",
        "1",
    ]
    cli.main([*command, "--into", str(tmp_path / "merged")], spark)
    merged_df = facts.with_biome(spark.read.parquet(str(tmp_path / "merged")))
    assert_rows(merged_df.where("biome != ''").select("id_period").distinct(), [(11,)])
    n_unrequested = sum(fact.id_period != 11 for fact in world.facts)
    assert merged_df.where("NOT id_period <=> 11").count() == n_unrequested


def test_replayed_batch_is_inserted_and_quarantined_once(spark, store, world):
    batch_df = Store(spark, world.dir).read("features")
    for _ in range(2):
        facts.insert_facts(store, batch_df)
    facts_by_key = group(world.facts, *FACT_KEY)
    valid_keys = [key for key in facts_by_key if None not in key]
    expected = [
        (*key, *min(group(facts_by_key[key], "created_at", "geom")))
        for key in valid_keys
    ]
    assert_rows(
        store.read("features").select(*FACT_KEY, "created_at", "geom"), expected
    )
    assert store.read("fact_quarantine").count() == sum(
        len(facts_by_key[key]) for key in facts_by_key if None in key
    )


def test_failed_publish_aborts_and_is_retried_on_next_run(
    spark, world, tmp_path, monkeypatch
):
    store = Store(spark, world.dir).branch(
        copy=["run_control"], link=["periods", "features"]
    )
    site = Site(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setitem(publish.DOCUMENT_BUILDERS, "zones", lambda _: 1 / 0)
        publish.run_publish(store, site)
    assert {folder.name for folder in tmp_path.iterdir()} == {"classes", "filters"}
    manifest = collect_rows(publish.run_publish(store, site))
    assert {(row.id_data, row.n_records) for row in manifest if row.step <= 2} == {
        (1, 2)
    }
    assert [
        status
        for status in get_logged_statuses(store, "publish")
        if status != "skipped"
    ][-2:] == [
        "failed",
        "success",
    ]


def test_front_end_files_use_configured_names_and_fields(spark, world, tmp_path):
    custom_spec = front_end.FileSpec(
        "layers", "lois of {id_data}.json", "all", {"code": "id_loi"}
    )
    specs = [*front_end.DEFAULT_FILES, custom_spec]
    manifest = collect_rows(
        front_end.write_release(Store(spark, world.dir), str(tmp_path), specs)
    )
    documents = {
        row.path: json.loads(Path(tmp_path, row.path).read_text()) for row in manifest
    }
    assert documents["lois of 1.json"] == {
        "all": [{"code": layer} for layer in (1, 2, 3, 4)]
    }
    assert documents["config/1/periods.json"]["periods"][-1] == {
        "id": 15,
        "startDate": "2021-07-31",
        "endDate": None,
    }
    areas = [
        item["area"]
        for document in documents.values()
        for item in document.get("data", [])
    ]
    assert sum(areas) == close_to(total(world.resolved_facts))


def test_query_command_writes_result(spark, world, tmp_path):
    out_path = str(tmp_path / "result")
    cli.main(
        ["query", "loading.geometry_contract", "--store", world.dir, "--out", out_path],
        spark,
    )
    invalid_df = spark.read.parquet(out_path).where("violation IS NOT NULL")
    assert_rows(
        invalid_df.select("geom_type", "srid", "n_points", "violation"),
        [
            ("MultiPolygon", 4326, 5, "srid"),
            ("Polygon", 4674, 5, "type"),
            ("GeometryCollection", 4674, 8, "type"),
            (None, None, None, "unreadable"),
        ],
    )
