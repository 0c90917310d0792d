"""Pending work for each stage, based on the control table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, when, zeroifnull

from landledger.conventions import UNIT_KEY
from landledger.operators import control, shapes
from landledger.operators.dimensions import Dimensions
from landledger.operators.requests import ingest_units
from landledger.queries.exports import REGISTRATIONS_SQL
from landledger.queries.planning import INGEST_UNITS_SQL
from landledger.sources.store import Store


def new_source_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new, changed or deleted source data per biome and year since its last ingest."""
    store = Store(spark, data_dir)
    source = shapes.labelled(store.read("source_polygons"))
    return control.detect_source_changes(source, store.read("run_control"))


def new_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the biomes and years whose latest pieces need an overlay, with source row counts."""
    store = Store(spark, data_dir)
    pending = control.overlay_progress(store.read("run_control")).where(
        isnotnull("reason")
    )
    source = shapes.labelled(store.read("source_polygons"))
    row_counts = source.groupBy(*UNIT_KEY).agg(count("*").alias("n_source_rows"))
    versions = pending.select(*UNIT_KEY, "reason", "pieces_version", "overlaid_version")
    return versions.join(row_counts, UNIT_KEY, "left").fillna(0)


def new_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dataset's facts loaded since its last publication and list the affected periods."""
    store = Store(spark, data_dir)
    state = control.unpublished_facts(
        store.read("features"), store.read("run_control"), Dimensions(store)
    )
    return state.drop("data_version", "changed")


def run_log(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = datetime(2025, 7, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Return a copy of the control table with the records an ingest at ``run_ts`` would append.

    A requested biome and year with nothing published since its last ingest is logged as skipped.
    """
    store = Store(spark, data_dir).branch(copy=["run_control"])
    changes = new_source_data(spark, data_dir)
    units = ingest_units(store.read("run_requests")).join(changes, UNIT_KEY, "left")
    is_skipped = col("status").isin("current", "emptied")
    records = units.select(
        *UNIT_KEY,
        when(is_skipped, 0).otherwise(zeroifnull("n_rows")).alias("n_rows"),
        when(is_skipped, control.SKIPPED).otherwise(control.SUCCESS).alias("status"),
    )
    control.log_run(store.table("run_control"), "ingest", records, run_ts)
    return store.read("run_control").drop("data_version", "id_data", "layers")


# Equivalent DuckDB SQL, used as the reference in tests.

_STATE_SQL = """
WITH labelled AS (
  SELECT biome, CAST(class_name[2:] AS INTEGER) AS map_year, uid, published_at
  FROM source_polygons
  WHERE regexp_full_match(class_name, 'd[0-9]{4}')
), last_success AS (
  SELECT stage, biome, map_year, run_ts, data_version
  FROM run_control
  WHERE status = 'success' AND biome IS NOT NULL AND map_year IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY stage, biome, map_year ORDER BY run_ts DESC, data_version DESC NULLS LAST) = 1
)
"""

SOURCE_CHANGES_SQL = f"""{_STATE_SQL}
SELECT biome, map_year, count(uid) AS n_rows, run_ts AS last_run,
  count(uid) FILTER (run_ts IS NULL OR published_at > run_ts) AS n_newer,
  CASE WHEN run_ts IS NULL THEN 'new' WHEN n_rows = 0 THEN 'emptied'
    WHEN n_newer > 0 THEN 'changed' ELSE 'current' END AS status
FROM labelled FULL JOIN (FROM last_success WHERE stage = 'ingest') USING (biome, map_year)
GROUP BY biome, map_year, run_ts
"""

PENDING_PIECES_SQL = f"""{_STATE_SQL}
SELECT i.biome, i.map_year, if(o.run_ts IS NULL, 'never', 'stale') AS reason,
  i.data_version AS pieces_version, o.data_version AS overlaid_version,
  (SELECT count(*) FROM labelled WHERE biome = i.biome AND map_year = i.map_year) AS n_source_rows
FROM (FROM last_success WHERE stage = 'ingest') AS i
LEFT JOIN (FROM last_success WHERE stage = 'overlay') AS o USING (biome, map_year)
WHERE o.run_ts IS NULL OR i.data_version IS DISTINCT FROM o.data_version
"""

UNPUBLISHED_FACTS_SQL = f"""
WITH biomes AS (
  SELECT biome, max(run_ts) AS run_ts
  FROM run_control WHERE stage = 'publish' AND status = 'success' GROUP BY biome
), matched AS (
  SELECT min(id) AS id_data, run_ts
  FROM biomes JOIN datasets ON name ILIKE 'CANOPY ' || biome
  GROUP BY biome, run_ts HAVING count(*) = 1
), marked AS (
  SELECT *, created_at > coalesce(last_published, '-infinity') AS is_new
  FROM (
    SELECT id AS id_data, (SELECT max(run_ts) FROM matched WHERE id_data = id) AS last_published
    FROM datasets
  )
  LEFT JOIN (FROM features JOIN ({REGISTRATIONS_SQL}) USING (id_data_loi_loinames)) USING (id_data)
)
SELECT id_data, last_published, count(created_at) AS n_facts, max(created_at) AS latest_created,
  count(*) FILTER (is_new) AS n_new,
  list_sort(list_distinct(list(if(is_new, id_period, NULL)))) AS new_periods,
  n_new > 0 AS due
FROM marked
GROUP BY id_data, last_published
"""

RUN_LOG_SQL = f"""
SELECT stage, biome, map_year, n_rows, status, run_ts FROM run_control
UNION ALL
SELECT 'ingest', biome, map_year, if(idle, 0, coalesce(n_rows, 0)), if(idle, 'skipped', 'success'),
  TIMESTAMPTZ '2025-07-01 00:00:00+00'
FROM (
  SELECT *, last_run IS NOT NULL AND n_newer = 0 AS idle
  FROM ({INGEST_UNITS_SQL}) LEFT JOIN ({SOURCE_CHANGES_SQL}) USING (biome, map_year)
)
"""
