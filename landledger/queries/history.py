"""Incremental loads, backfills, rollbacks and published revisions of the stored history.

The jobs run on a branch of the store, so ``data_dir`` is not modified.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    unix_micros,
    year,
    zeroifnull,
)

from landledger import scratch
from landledger.conventions import MIN_OVERLAP_DEG2
from landledger.functions import geometry
from landledger.operators import control, facts
from landledger.operators.dimensions import Dimensions
from landledger.operators.joins import Lookup
from landledger.plans import backfill, history, publish
from landledger.queries.inputs import read_loss_facts
from landledger.sources.site import Site
from landledger.sources.store import Store

_REGISTRATION_ID = "id_data_loi_loinames"


def continue_stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load requested years missing from the history; return published clearing by zone and year."""
    base_store = Store(spark, data_dir)
    root = scratch.new_folder(spark, "store")
    site = Site(spark, f"{root}/site")
    history.continue_history(
        base_store,
        base_store.read("run_requests"),
        base_store.read("source_polygons"),
        root,
        site,
    )
    dims = Dimensions(base_store.branch(root=root))
    join_key = [_REGISTRATION_ID, "map_year"]
    cleared = dims.loss_links.attach(site.read("data"), ["id_data_class"], "left_semi")
    with_period = dims.periods.attach(cleared, ["id_period", "id_data"]).where(
        isnotnull("end_date")
    )
    yearly = with_period.withColumn("map_year", year("end_date")).groupBy(
        *join_key, "id_data", "id_loi"
    )
    existing_keys = (
        read_loss_facts(spark, data_dir)
        .select(*join_key, lit(False).alias("is_new"))
        .distinct()
    )
    return (
        yearly.agg(F.sum("area_deg2").alias("area_deg2"))
        .join(existing_keys, join_key, "left")
        .fillna(True)
        .where(~col("is_new") | (col("area_deg2") > MIN_OVERLAP_DEG2))
        .select(*join_key, "id_data", "id_loi", "is_new", "area_deg2")
    )


def rollback_load(
    spark: SparkSession, data_dir: str, created_at: datetime | None = None
) -> DataFrame:
    """Publish, roll back a load (default: largest), and count removed and kept facts per period."""
    base_store = Store(spark, data_dir)
    store = base_store.branch(copy=["features", "run_control"], link=["periods"])
    site = Site(spark, f"{store.root}/site")
    publish.run_publish(store, site, force=True)
    created_at = created_at or _largest_load_timestamp(base_store.read("features"))
    reopened = history.roll_back(store, site, created_at)

    n_removed = count_if(col("created_at") == created_at).alias("n_removed")
    metric_dfs = [
        base_store.read("features").groupBy("id_period").agg(n_removed),
        store.read("features").groupBy("id_period").agg(count("*").alias("n_kept")),
        site.read("data").selectExpr(
            "id_period", "n_features AS n_published", "area_deg2"
        ),
        reopened.select("id_period", "biome"),
    ]
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    sums = [zeroifnull(F.sum(name)).alias(name) for name in metrics.columns[1:-1]]
    biomes = sort_array(collect_set("biome")).alias("reopened")
    return metrics.groupBy("id_period").agg(*sums, biomes)


def backfill_unregistered_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the unregistered zones that each dataset overlaps and return their new totals."""
    store = Store(spark, data_dir).branch(
        copy=["features", "data_loi_loinames"], link=["periods"]
    )
    new_registrations = Lookup.measured(backfill.backfill_zones(store))
    new_facts = new_registrations.attach(store.read("features"), [_REGISTRATION_ID])
    return (
        new_facts.withColumn("area_deg2", geometry.evaluate_once(geometry.area("geom")))
        .where(col("area_deg2") > MIN_OVERLAP_DEG2)
        .groupBy("id_data", "id_loi", "gid", _REGISTRATION_ID, "id_loi_loinames")
        .agg(count("*").alias("n_pieces"), F.sum("area_deg2").alias("area_deg2"))
    )


def published_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each yearly total's revisions by publication; unpublished facts form the last one."""
    store = Store(spark, data_dir)
    group_key = ["id_data", "id_loi", "map_year"]
    dims = Dimensions(store)
    loads = facts.loss_facts(store.scan("features"), dims).groupBy(
        *group_key, "created_at"
    )
    loads = loads.agg(
        count("*").alias("n_added"), F.sum("area_deg2").alias("added_deg2")
    )
    publications = control.publications(store.read("run_control"), dims).distinct()
    # In descending time order, the running minimum is the first publication to include a load.
    desc_window = Window.partitionBy("id_data").orderBy(
        coalesce("created_at", "run_ts").desc()
    )
    revisions = (
        loads.unionByName(publications, allowMissingColumns=True)
        .withColumn("publication_ts", F.min("run_ts").over(desc_window))
        .where(isnull("run_ts"))
        .groupBy(*group_key, "publication_ts")
        .agg(F.sum("n_added").alias("n_added"), F.sum("added_deg2").alias("added_deg2"))
    )
    revision_window = Window.partitionBy(*group_key).orderBy(
        asc_nulls_last("publication_ts")
    )
    return revisions.select(
        *group_key,
        row_number().over(revision_window).alias("version_no"),
        "publication_ts",
        "n_added",
        "added_deg2",
        F.sum("added_deg2").over(revision_window).alias("total_deg2"),
    )


def _largest_load_timestamp(stored: DataFrame) -> datetime:
    """Return the timestamp of the load with the most rows, taking the latest on a tie."""
    row_counts = stored.groupBy(unix_micros("created_at").alias("micros")).count()
    micros = row_counts.agg(F.max(struct("count", "micros"))["micros"]).first()[0]
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros or 0)
