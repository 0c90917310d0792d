"""Queries that resolve run requests into work lists, periods and fact keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landledger import scratch
from landledger.conventions import UNIT_KEY
from landledger.operators import requests
from landledger.operators.dimensions import Dimensions
from landledger.plans import ingest
from landledger.sources.store import Store


def work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the biomes, years and layers to overlay for each request."""
    return requests.overlay_work(Store(spark, data_dir).read("run_requests"))


def work_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the config of each request, stage and listed biome, and flag runnable stages."""
    run_requests = Store(spark, data_dir).read("run_requests")
    return requests.check_stage(run_requests, "ingest").union(
        requests.check_stage(run_requests, "overlay")
    )


def period_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append missing periods for the requested years to a copy of the periods table."""
    store = Store(spark, data_dir).branch(copy=["periods"])
    return ingest.append_missing_periods(
        store, requests.ingest_units(store.read("run_requests"))
    )


def fact_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the dataset, period and class link for each requested biome and year.

    ``status`` gives the reason when a lookup fails.
    """
    store = Store(spark, data_dir)
    units = requests.overlay_units(store.read("run_requests")).select(*UNIT_KEY)
    return Dimensions(store).with_fact_keys(scratch.checkpoint(units))


# DuckDB reference queries, used by the tests to verify the functions above.

_ENTRIES_SQL = r"""
SELECT request_id, stage, biome, (
  SELECT arg_max(value, id) FROM json_each(if(json_valid(config), config, '{}')) WHERE key = biome
) AS entry
FROM (
  SELECT DISTINCT request_id, stage, if(stage = 'ingest', ingest_config, overlay_config) AS config,
    regexp_replace(name, '^\s+|\s+$', '', 'g') AS biome
  FROM run_requests,
    unnest(string_split(trim(biome_list, ''''), ',')) AS names(name),
    unnest(['ingest', 'overlay']) AS stages(stage)
)
WHERE biome != ''
"""

_FIELDS_SQL = f"""
SELECT *,
  TRY_CAST(regexp_extract(entry ->> 'year', '^[1-9][0-9]{{3}}$') AS INTEGER) AS year,
  TRY_CAST(regexp_extract(entry ->> 'id_data', '^[0-9]+$') AS BIGINT) AS id_data,
  [y::INTEGER FOR y IN (entry ->> '$.years[*]') IF y SIMILAR TO '[1-9][0-9]{{3}}'] AS years,
  [n::INTEGER FOR n IN (entry ->> '$.lois[*]')
    IF n SIMILAR TO '[0-9]+' AND TRY_CAST(n AS INTEGER) IS NOT NULL] AS lois
FROM ({_ENTRIES_SQL})
"""

INGEST_UNITS_SQL = f"""
SELECT biome, year AS map_year, arg_max(id_data, request_id) AS id_data
FROM ({_FIELDS_SQL}) AS fields
WHERE stage = 'ingest' AND year IS NOT NULL AND fields.id_data IS NOT NULL
GROUP BY biome, year
"""

WORK_LIST_SQL = f"""
SELECT DISTINCT request_id, biome, map_year, id_loi
FROM ({_FIELDS_SQL}), unnest(years) AS listed_years(map_year), unnest(lois) AS layers(id_loi)
WHERE stage = 'overlay'
"""

WORK_LIST_CHECK_SQL = f"""
WITH lacking AS (
  SELECT request_id, stage, biome, coalesce(json_type(entry) = 'OBJECT', false) AS configured,
    if(
      stage = 'ingest',
      [if(year IS NULL, 'year', NULL), if(id_data IS NULL, 'id_data', NULL)] || [
        name FOR name IN ['view_name', 'consolidated_data', 'db_name', 'table_name']
        IF json_type(entry, name) IS DISTINCT FROM 'VARCHAR' OR (entry ->> name) = ''
      ],
      [if(len(years) > 0, NULL, 'years'), if(len(lois) > 0, NULL, 'lois')]
    ) AS names
  FROM ({_FIELDS_SQL})
), decided AS (
  SELECT request_id, stage, biome,
    list_sort([name FOR name IN names IF configured AND name IS NOT NULL]) AS missing,
    CASE WHEN NOT configured THEN 'unconfigured' WHEN len(missing) > 0 THEN 'incomplete'
      ELSE 'ok' END AS status
  FROM lacking
)
SELECT request_id, stage, biome, status, missing,
  bool_or(status = 'ok') OVER (PARTITION BY request_id, stage) AS runnable
FROM decided
"""

PERIOD_PLAN_SQL = f"""
WITH decided AS (
  SELECT *,
    (SELECT min(id) FROM periods p WHERE p.id_data = w.id_data AND year(end_date) = map_year) AS id,
    (SELECT max(end_date) FROM periods p WHERE p.id_data = w.id_data) AS latest
  FROM (SELECT DISTINCT id_data, map_year FROM ({INGEST_UNITS_SQL})) AS w
)
SELECT decided.id_data, map_year, if(decided.id IS NULL, 'reject', 'exists') AS action,
  decided.id AS id_period, start_date, end_date
FROM decided LEFT JOIN periods ON periods.id = decided.id
WHERE (map_year > year(latest)) IS NOT TRUE
UNION ALL
SELECT id_data, map_year, 'create',
  (SELECT max(id) FROM periods) + row_number() OVER (ORDER BY id_data, map_year),
  coalesce(make_date(lag(map_year) OVER (PARTITION BY id_data ORDER BY map_year), 7, 31), latest),
  make_date(map_year, 7, 31)
FROM decided
WHERE map_year > year(latest)
"""

FACT_KEYS_SQL = f"""
WITH with_dataset AS (
  SELECT biome, map_year, count(id) AS n_datasets, if(count(id) = 1, min(id), NULL) AS id_data
  FROM (SELECT DISTINCT biome, map_year FROM ({WORK_LIST_SQL}))
  LEFT JOIN datasets ON name ILIKE 'CANOPY ' || biome
  GROUP BY biome, map_year
), with_lists AS (
  SELECT *,
    (SELECT list(p) FROM periods p
      WHERE p.id_data = u.id_data AND end_date = make_date(map_year, 7, 31)) AS found,
    (SELECT list(link.id) FROM data_class link JOIN classes ON classes.id = id_class
      WHERE link.id_data = u.id_data AND name = 'deforestation') AS links
  FROM with_dataset AS u
)
SELECT biome, map_year,
  CASE WHEN n_datasets = 0 THEN 'no_dataset' WHEN n_datasets > 1 THEN 'many_datasets'
    WHEN found IS NULL THEN 'no_period' WHEN len(found) > 1 THEN 'many_periods'
    WHEN links IS NULL THEN 'no_class' WHEN len(links) > 1 THEN 'many_classes'
    ELSE 'ok' END AS status,
  id_data,
  if(len(found) = 1, found[1].id, NULL) AS id_period,
  if(len(found) = 1, found[1].start_date, NULL) AS start_date,
  if(len(found) = 1, found[1].end_date, NULL) AS end_date,
  if(status = 'ok', links[1], NULL) AS id_data_class
FROM with_lists
"""
