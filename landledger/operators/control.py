"""The control table: an append-only run log used to determine pending work."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    col,
    collect_set,
    concat,
    count,
    count_if,
    every,
    expr,
    flatten,
    format_string,
    isnotnull,
    isnull,
    lit,
    nvl,
    sort_array,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from landledger.conventions import UNIT_KEY
from landledger.operators.dimensions import Dimensions
from landledger.operators.joins import Lookup
from landledger.sources.table import Table

SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"
# Invalidates earlier successful runs of a unit or dataset, so the stage must run again.
REOPENED = "reopened"


def log_run(control: Table, stage: str, records: DataFrame, run_ts: datetime) -> None:
    """Append ``records``, which must have a ``status``; missing control columns are set to null.

    The write is idempotent: a record is dropped if its unit or dataset already has one with the
    same stage, timestamp and status. Success and skipped count as the same status, because a retry
    skips work that the first attempt completed.
    """
    existing = control.read()
    new_records = records.withColumns({"stage": lit(stage), "run_ts": lit(run_ts)})
    new_records = existing.where(lit(False)).unionByName(
        new_records, allowMissingColumns=True
    )
    status_key = when(~col("status").isin(SUCCESS, SKIPPED), col("status")).alias(
        "state"
    )
    dedup_key = struct(*UNIT_KEY, "id_data", status_key).alias("subject")
    logged_keys = existing.where(
        (col("stage") == stage) & (col("run_ts") == run_ts)
    ).select(dedup_key)
    control.append(
        new_records.select("*", dedup_key).join(logged_keys, "subject", "left_anti")
    )


def successful_runs(control: DataFrame, stage: str) -> DataFrame:
    return control.where((col("stage") == stage) & (col("status") == SUCCESS))


def latest_successful_runs(control: DataFrame, stage: str) -> DataFrame:
    """Return the latest successful run of ``stage`` for each biome and year.

    Includes that run's ``run_ts``, ``data_version`` and ``n_rows``, plus the total ``n_successes``.
    """
    return (
        successful_runs(control, stage)
        .dropna(subset=UNIT_KEY)
        .groupBy(*UNIT_KEY)
        .agg(
            F.max(struct("run_ts", "data_version", "n_rows")).alias("last"),
            count("*").alias("n_successes"),
        )
        .select(*UNIT_KEY, "last.*", "n_successes")
    )


def loaded_versions(control: DataFrame) -> DataFrame:
    """Return ``loaded_version`` for each biome and year whose latest ingest attempt succeeded."""
    attempts = control.where((col("stage") == "ingest") & (col("status") != SKIPPED))
    latest_attempts = attempts.groupBy(*UNIT_KEY).agg(
        F.max(struct("run_ts", "status", "data_version")).alias("last")
    )
    loaded = latest_attempts.where(col("last.status") == SUCCESS)
    return loaded.select(*UNIT_KEY, col("last.data_version").alias("loaded_version"))


def content_version() -> Column:
    """Aggregate (``uid``, ``geom``) rows into a checksum independent of order and partitioning."""
    hashes = [
        bit_xor(xxhash64(lit(seed), "uid", isnull("geom"), "geom")) for seed in range(2)
    ]
    return format_string("%d-%016x%016x", count("*"), *hashes)


def extended_version(version: Column, last_gid: Column) -> Column:
    """Return a unit's version after appending polygons numbered up to ``last_gid``."""
    return concat(nvl(_base_version(version), lit("")), lit("+"), last_gid)


def compare_snapshots(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Classify each biome and year in ``current`` as 'new', 'same' or 'changed' by checksum."""

    def compute_versions(snapshot: DataFrame, suffix: str) -> DataFrame:
        return snapshot.groupBy(*UNIT_KEY).agg(
            count("*").alias(f"n_{suffix}"),
            content_version().alias(f"version_{suffix}"),
        )

    status = (
        when(col("version_before").isNull(), "new")
        .when(col("version_before") == col("version_now"), "same")
        .otherwise("changed")
    )
    joined = (
        compute_versions(current, "now")
        .join(compute_versions(previous, "before"), UNIT_KEY, "left")
        .fillna(0)
    )
    return joined.select(
        *UNIT_KEY,
        "n_before",
        "n_now",
        "version_before",
        "version_now",
        status.alias("status"),
    )


def detect_source_changes(source: DataFrame, control: DataFrame) -> DataFrame:
    """Classify each biome and year as new, emptied, changed or current since its last ingest.

    Changes are detected from ``published_at`` alone, so no geometry is read.
    """
    latest_ingests = latest_successful_runs(control, "ingest").select(
        *UNIT_KEY, col("run_ts").alias("last_run")
    )
    ingest_lookup = Lookup.measured(latest_ingests)
    is_newer = col("last_run").isNull() | (col("published_at") > col("last_run"))
    counts = (
        ingest_lookup.attach(source.select(*UNIT_KEY, "published_at"), UNIT_KEY, "left")
        .groupBy(*UNIT_KEY)
        .agg(count("*").alias("n_rows"), count_if(is_newer).alias("n_newer"))
    )
    status = (
        when(col("last_run").isNull(), "new")
        .when(col("n_rows") == 0, "emptied")
        .when(col("n_newer") > 0, "changed")
        .otherwise("current")
    )
    joined = counts.join(ingest_lookup.rows, UNIT_KEY, "full").fillna(0)
    return joined.select(
        *UNIT_KEY, "n_rows", "last_run", "n_newer", status.alias("status")
    )


def overlaid_units(control: DataFrame) -> DataFrame:
    """Return the overlay's ``latest_successful_runs``, excluding units reopened since that run."""
    reopened = control.where((col("stage") == "overlay") & (col("status") == REOPENED))
    latest_reopened = reopened.groupBy(*UNIT_KEY).agg(
        F.max("run_ts").alias("reopened_at")
    )
    completed = latest_successful_runs(control, "overlay").join(
        latest_reopened, UNIT_KEY, "left"
    )
    return completed.where("reopened_at IS NULL OR reopened_at < run_ts").drop(
        "reopened_at"
    )


def overlaid_layers(control: DataFrame) -> DataFrame:
    """Return ``overlaid_layers`` per biome and year; null if any overlay covered all layers."""
    distinct_layers = array_distinct(flatten(collect_set("layers")))
    layers = when(every(isnotnull("layers")), distinct_layers).alias("overlaid_layers")
    return (
        successful_runs(control, "overlay")
        .dropna(subset=UNIT_KEY)
        .groupBy(*UNIT_KEY)
        .agg(layers)
    )


def overlay_progress(control: DataFrame) -> DataFrame:
    """Return the staged and overlaid versions of the pieces for each ingested biome and year.

    ``reason`` is 'never' or 'stale' if an overlay is pending. ``recut`` is true if the pieces
    replaced earlier ones and no overlay has completed since, so stored facts may be stale.
    ``n_ingested`` is the expected number of staged polygons; those up to ``overlaid_gid`` already
    have facts.
    """
    ingest = latest_successful_runs(control, "ingest").alias("ingest")
    overlay = overlaid_units(control).alias("overlay")
    pieces_version = col("ingest.data_version")
    overlaid_version = col("overlay.data_version")
    reason = when(col("overlay.run_ts").isNull(), "never")
    reason = reason.when(~pieces_version.eqNullSafe(overlaid_version), "stale")

    full_loads = successful_runs(control, "ingest").where(
        ~col("data_version").contains("+")
    )
    full_loads = full_loads.groupBy(*UNIT_KEY).agg(F.max("run_ts").alias("loaded_at"))
    overlaid_since_load = nvl(col("overlay.run_ts") >= col("loaded_at"), lit(True))
    load_is_overlaid = (
        _base_version(pieces_version).eqNullSafe(_base_version(overlaid_version))
        & overlaid_since_load
    )
    is_reloaded = (col("ingest.n_successes") > 1) & isnotnull("loaded_at")
    return (
        ingest.join(overlay, UNIT_KEY, "left")
        .join(full_loads, UNIT_KEY, "left")
        .select(
            *UNIT_KEY,
            reason.alias("reason"),
            pieces_version.alias("pieces_version"),
            overlaid_version.alias("overlaid_version"),
            (is_reloaded & ~load_is_overlaid).alias("recut"),
            col("ingest.n_rows").alias("n_ingested"),
            zeroifnull(when(load_is_overlaid, _last_gid(overlaid_version))).alias(
                "overlaid_gid"
            ),
        )
    )


def publications(control: DataFrame, dims: Dimensions) -> DataFrame:
    """Return ``id_data`` and ``run_ts`` of each publication, whether logged by dataset or biome."""
    published = successful_runs(control, "publish")
    by_biome = published.where(col("id_data").isNull()).select("biome", "run_ts")
    return (
        by_biome.join(dims.biome_datasets(by_biome), "biome")
        .select("id_data", "run_ts")
        .unionByName(published.select("id_data", "run_ts").dropna())
    )


def unpublished_facts(
    facts: DataFrame, control: DataFrame, dims: Dimensions
) -> DataFrame:
    """Summarise facts created since each dataset's last publication; it is ``due`` if any exist.

    ``data_version`` is a checksum of the fact counts per load and period. A dataset is ``changed``
    if the latest publish record with its id has a different version, such as after a deletion.
    """
    load_counts = (
        dims.registrations.attach(facts.drop("geom"), ["id_data_loi_loinames"])
        .groupBy("id_data", "id_period", "created_at")
        .agg(count("*").alias("n_rows"))
    )
    published = publications(control, dims).groupBy("id_data")
    published = published.agg(F.max("run_ts").alias("last_published"))
    logged_versions = control.where(col("stage") == "publish").groupBy("id_data")
    logged_versions = logged_versions.agg(
        F.max(struct("run_ts", "data_version")).alias("recorded")
    )
    is_new = col("last_published").isNull() | (
        col("created_at") > col("last_published")
    )
    has_changed = expr(
        "recorded IS NOT NULL AND NOT recorded.data_version <=> data_version"
    )
    return (
        dims.datasets.join(published, "id_data", "left")
        .join(logged_versions, "id_data", "left")
        .join(load_counts, "id_data", "left")
        .groupBy("id_data", "last_published", "recorded")
        .agg(
            zeroifnull(F.sum("n_rows")).alias("n_facts"),
            F.max("created_at").alias("latest_created"),
            zeroifnull(F.sum(when(is_new, col("n_rows")))).alias("n_new"),
            sort_array(collect_set(when(is_new, col("id_period")))).alias(
                "new_periods"
            ),
            F.hex(bit_xor(xxhash64("id_period", "created_at", "n_rows"))).alias(
                "data_version"
            ),
        )
        .withColumns({"due": col("n_new") > 0, "changed": has_changed})
        .drop("recorded")
    )


def _base_version(version: Column) -> Column:
    """Return a unit's version as of its last full load."""
    return substring_index(version, "+", 1)


def _last_gid(version: Column) -> Column:
    last_appended_gid = substring_index(version, "+", -1)
    full_load_count = substring_index(version, "-", 1)
    return (
        when(version.contains("+"), last_appended_gid)
        .otherwise(full_load_count)
        .try_cast("bigint")
    )
