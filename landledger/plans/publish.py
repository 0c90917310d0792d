"""Publish stage: rewrite the dashboard's config and data files for datasets whose facts changed.

A dataset remains due until a successful run is logged, so a failed publication can be completed
by rerunning it.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode, when, zeroifnull

from landledger.operators import control, documents
from landledger.operators.dimensions import Dimensions
from landledger.operators.joins import Lookup
from landledger.plans import runs
from landledger.sources import rewrites
from landledger.sources.site import Site
from landledger.sources.store import Store

# Listed in write order. Data is written last so that everything it references already exists.
DOCUMENT_BUILDERS = {
    "classes": documents.classes,
    "filters": documents.filters,
    "zones": documents.zones,
    "layers": documents.layers,
    "periods": documents.periods,
    "data": documents.data,
}


def run_publish(
    store: Store, site: Site, run_ts: datetime | None = None, force: bool = False
) -> DataFrame:
    """Publish datasets with added or removed facts (all if ``force``) and return a manifest."""
    return publish_due_datasets(
        store, site, get_backlog(store, force), run_ts or runs.now()
    )


def get_backlog(store: Store, force: bool = False) -> Lookup:
    """Return each dataset's fact ``data_version``, new fact count (``n_rows``) and ``due`` flag."""
    stored = rewrites.fact_table(store).read()
    state = control.unpublished_facts(
        stored, store.read("run_control"), Dimensions(store)
    )
    is_due = (col("due") | col("changed") | force).alias("due")
    n_rows = col("n_new").alias("n_rows")
    return Lookup.measured(state.select("id_data", "data_version", n_rows, is_due))


def publish_due_datasets(
    store: Store, site: Site, datasets: Lookup, run_ts: datetime
) -> DataFrame:
    """Write files for the due datasets from ``get_backlog``, then log every dataset's status."""
    due_datasets = datasets.where(col("due")).select("id_data")

    def log_status(status: str) -> None:
        dataset_status = when(col("due"), status).otherwise(control.SKIPPED)
        # Partial output from a failed run does not match any data version.
        version = when(dataset_status != control.FAILED, col("data_version"))
        records = datasets.rows.withColumns(
            {"status": dataset_status, "data_version": version}
        )
        control.log_run(store.table("run_control"), "publish", records, run_ts)

    dims = Dimensions(store, only=due_datasets)
    try:
        for kind, build in DOCUMENT_BUILDERS.items():
            site.write(kind, build(dims), due_datasets.rows)
    except Exception:
        log_status(control.FAILED)
        raise
    log_status(control.SUCCESS)
    return build_manifest(site, due_datasets.rows)


def build_manifest(site: Site, datasets: DataFrame) -> DataFrame:
    """Return published record counts per dataset and kind, with control totals for data files."""
    steps = datasets.select(
        "id_data", posexplode(lit(list(DOCUMENT_BUILDERS))).alias("position", "kind")
    )
    totals = read_published_records(site).groupBy("id_data", "kind")
    totals = totals.agg(
        count("*").alias("n_records"),
        F.sum("n_features").alias("n_features"),
        F.sum("area_deg2").alias("area_deg2"),
    )
    control_totals = [
        when(col("kind") == "data", zeroifnull(name)).alias(name)
        for name in ("n_features", "area_deg2")
    ]
    return steps.join(totals, ["id_data", "kind"], "left").select(
        "id_data",
        "kind",
        (col("position") + 1).alias("step"),
        zeroifnull("n_records").alias("n_records"),
        *control_totals,
    )


def read_published_records(site: Site) -> DataFrame:
    """Union the published records of all document kinds by name, adding a ``kind`` column."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [site.read(kind).withColumn("kind", lit(kind)) for kind in DOCUMENT_BUILDERS],
    )
