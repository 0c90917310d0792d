"""Read/write round-trip tests for tables, dashboard files, dumps and databases."""

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from landledger import cli
from landledger.conventions import TOTAL_KEY
from landledger.operators.facts import polygon_totals
from landledger.plans.ingest import run_ingest
from landledger.sources import dumps, views
from landledger.sources.dashboard_database import DashboardDatabase
from landledger.sources.site import Site
from landledger.sources.store import INPUT_LAYOUTS, Store
from landledger.sources.table import Layout, Table
from tests.support.compare import assert_rows, temporary_conf
from tests.support.world import group, total

LAYOUT = Layout(
    {"value": "int", "biome": "string", "map_year": "int"}, ["biome", "map_year"]
)
EDGE_CASE_BIOMES = ["", "007", "a/b=c%20", "it's \\ ${x}", "São"]


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_replace_clears_target_partitions_and_preserves_others(
    spark, tmp_path, session_mode
):
    table = Table(spark, str(tmp_path / "table"), LAYOUT)
    assert table.read().isEmpty()
    old_rows = [(1, biome, year) for biome in EDGE_CASE_BIOMES for year in (2020, 2021)]
    table.replace(spark.createDataFrame(old_rows, LAYOUT.schema))
    partitions = spark.createDataFrame(old_rows, LAYOUT.schema).where("map_year = 2020")
    with temporary_conf(
        spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}
    ):
        table.replace(
            spark.createDataFrame([(2, "São", 2020)], LAYOUT.schema), partitions
        )
    assert_rows(
        table.read(), [(2, "São", 2020), *[row for row in old_rows if row[2] == 2021]]
    )
    assert_rows(table.read(partitions), [(2, "São", 2020)])


def test_missing_input_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="loinames"):
        Store(spark, tmp_path).read("loinames")


def test_site_overwrites_all_years_of_target_datasets(spark, tmp_path):
    def write_polygons(records, dataset_ids):
        df = spark.createDataFrame(records, "id_data long, map_year int, type string")
        null_cols = dict.fromkeys(["properties", "geometry"], lit(None))
        datasets = spark.createDataFrame(
            [(id_data,) for id_data in dataset_ids], "id_data long"
        )
        site.write("polygons", df.withColumns(null_cols), datasets)

    site = Site(spark, tmp_path)
    write_polygons(
        [(1, 2020, "old"), (1, 2021, "old"), (2, 2020, "old"), (3, 2019, "other")],
        [1, 2, 3],
    )
    write_polygons([(1, 2020, "new")], [1, 2])
    assert_rows(
        site.read("polygons").select("map_year", "type"),
        [(2020, "new"), (2019, "other")],
    )


def test_dump_round_trip_preserves_labels_and_geometry_bytes(spark, tmp_path):
    labels = [None, "", " d2020 ", "d2020\r\n", '"a", \\"b"', "\\N", "não\r", "#"]
    geometries = [None, b"", b"\x00\xff" * 300_000]
    rows = [
        (EDGE_CASE_BIOMES[n % 5], n, labels[n % 8], geometries[n % 3])
        for n in range(24)
    ]
    source_df = spark.createDataFrame(
        rows, dumps.CONSOLIDATED_LAYOUT.schema
    ).withColumn("geom", F.hex("geom"))
    source_df.write.options(**dumps.CSV_OPTIONS).partitionBy("biome").csv(
        str(tmp_path / "dumps")
    )
    assert_rows(
        dumps.consolidate_dumps(
            spark, str(tmp_path / "dumps"), str(tmp_path / "table")
        ),
        rows,
    )


# Synthetic records, each malformed in a different way.
@pytest.mark.parametrize(
    "record", ["x,d2020,00", "1,d2020", "1,d2020,00,00", "1,d2020,0", ",d2020,00"]
)
def test_malformed_dump_raises(spark, tmp_path, record):
    (tmp_path / "biome=a").mkdir()
    (tmp_path / "biome=a" / "dump.csv").write_text(f"uid,class_name,geom\n{record}\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        dumps.read_dumps(spark, str(tmp_path)).collect()


@pytest.fixture
def derby(spark):
    """Return the JDBC URL prefix for an in-memory Derby database."""
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", os.devnull)
    return "jdbc:derby:memory:"


def test_dashboard_database_load_is_atomic_and_idempotent(
    spark, derby, world, tmp_path
):
    # Dummy credentials. Each Derby user has a separate schema, so table lookups fail without them.
    credentials = {"user": "loader", "password": "made=up"}
    input_store = Store(spark, world.dir)
    (tmp_path / "login").write_text(
        "".join(f"{key}={value}\n" for key, value in credentials.items())
    )
    dashboard = DashboardDatabase(
        spark, f"{derby}site;create=true", {"features": "facts"}, credentials
    )
    for name in {*INPUT_LAYOUTS, "periods"} - {"source_polygons", "run_requests"}:
        dashboard.create(name, input_store.read(name))
    dashboard.create("facts", input_store.read("features"))
    command = ["load-database", "--store", world.dir, "--request", "2"]
    command += ["--dashboard-url", dashboard.url, "--dashboard-table", "features=facts"]
    command += ["--dashboard-properties", str(tmp_path / "login")]

    fail_one_zone_sql = "CASE WHEN 1 / (id_data_loi_loinames - 1003) < 9 THEN {} END"
    with pytest.raises(Exception, match="divide by zero"):
        cli.main([*command, "--shape-sql", fail_one_zone_sql], spark)
    assert dashboard.read("features").count() == len(world.facts)
    for _ in range(2):
        cli.main(command, spark)
    inserted_totals = polygon_totals(
        dashboard.read("features").exceptAll(input_store.read("features"))
    )
    pairs_by_zone = group(
        [pair for pair in world.overlaid() if pair.map_year == 2020], *TOTAL_KEY
    )
    assert_rows(
        inserted_totals,
        [
            (*key, len(rows), total(rows, "overlap"))
            for key, rows in pairs_by_zone.items()
        ],
    )


def test_view_names_are_unique_per_biome_ignoring_case():
    names = {
        views.view_name(biome, 2020).lower() for biome in ["north", "North", "no rth"]
    }
    assert len(names) == 3 and all(name.isidentifier() for name in names)
