"""Queries that each write one kind of dashboard file for all datasets and read the result back.

``out`` is the dashboard's output directory. It defaults to a new folder under the shared folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, sort_array, to_json

from landledger import scratch
from landledger.conventions import TOTAL_KEY
from landledger.operators import documents
from landledger.operators.dimensions import Dimensions
from landledger.plans import front_end
from landledger.queries.inputs import read_dimensions
from landledger.sources.site import Site
from landledger.sources.store import Store


def export_classes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export each dataset's land change classes."""
    records = _export(spark, data_dir, out, "classes", documents.classes)
    return records.select(
        "id_data_class", "id_data", "item_no", "id_class", "class_name"
    )


def export_filters(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export each dataset's size filters."""
    records = _export(spark, data_dir, out, "filters", documents.filters)
    return records.select("id_filter", "id_data", "item_no", "filter_name", "min_area")


def export_zones(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the zones that each dataset reports on, with their layers and names."""
    records = _export(spark, data_dir, out, "zones", documents.zones)
    return records.select(
        "id_data_loi_loinames", "id_data", "id_loi", "gid", "zone_name"
    )


def export_layers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export each dataset's zone layers."""
    records = _export(spark, data_dir, out, "layers", documents.layers)
    return records.groupBy("id_data").agg(
        sort_array(collect_list("id_loi")).alias("lois")
    )


def export_periods(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export each dataset's reporting periods in chronological order."""
    records = _export(spark, data_dir, out, "periods", documents.periods)
    return records.select("id_period", "id_data", "item_no", "start_date", "end_date")


def export_zone_totals(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the fact count and area per dataset, class, period and zone."""
    records = _export(spark, data_dir, out, "data", documents.data)
    return records.select(
        *TOTAL_KEY, "id_data", "id_loi", "gid", "n_features", "area_deg2"
    )


def export_filtered_totals(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the polygon count and area per size filter, period and zone."""
    return _export(spark, data_dir, out, "filtered_data", documents.filtered_data).drop(
        "id_data"
    )


def export_fact_geojson(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export polygons reassembled from stored pieces as GeoJSON downloads per dataset and year."""
    features = _export(spark, data_dir, out, "polygons", documents.polygons)
    names = [
        "id_period",
        "polygon_number",
        "id_data",
        "map_year",
        "n_pieces",
        "area_deg2",
    ]
    properties = [f"properties.{name}" for name in names]
    return features.select(*properties, to_json("geometry").alias("geojson"))


def export_front_end_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export all config and data as single named files in the default ``plans.front_end`` layout."""
    return front_end.write_release(
        Store(spark, data_dir), out or scratch.new_folder(spark, "release")
    )


def _export(
    spark: SparkSession,
    data_dir: str,
    out: str | None,
    kind: str,
    build: Callable[[Dimensions], DataFrame],
) -> DataFrame:
    dims = read_dimensions(spark, data_dir)
    site = Site(spark, out or scratch.new_folder(spark, "site"))
    site.write(kind, build(dims), dims.datasets)
    return site.read(kind)


# Equivalent DuckDB SQL for the config file contents, used as the reference in tests.

CLASSES_SQL = """
SELECT link.id AS id_data_class, id_data,
  CAST(row_number() OVER (PARTITION BY id_data ORDER BY link.id) AS INTEGER) AS item_no,
  id_class, name AS class_name
FROM data_class AS link JOIN classes ON classes.id = id_class
WHERE id_data IN (SELECT id FROM datasets)
"""

FILTERS_SQL = """
SELECT id AS id_filter, id_data,
  CAST(row_number() OVER (PARTITION BY id_data ORDER BY id) AS INTEGER) AS item_no,
  name AS filter_name, min_area
FROM data_filter
WHERE id_data IN (SELECT id FROM datasets)
"""

REGISTRATIONS_SQL = """
SELECT entry.id AS id_data_loi_loinames, id_data, id_loi, gid, name AS zone_name
FROM data_loi_loinames AS entry
JOIN loi_loinames AS link ON link.id = id_loi_loinames
JOIN loinames ON gid = gid_loinames
WHERE id_loi IS NOT NULL AND id_data IN (SELECT id FROM datasets)
"""

LAYERS_SQL = f"""
SELECT id_data, list_sort(list(DISTINCT id_loi)) AS lois FROM ({REGISTRATIONS_SQL}) GROUP BY id_data
"""

PERIODS_SQL = """
SELECT id AS id_period, id_data,
  CAST(row_number() OVER (PARTITION BY id_data ORDER BY end_date NULLS LAST, id) AS INTEGER)
    AS item_no,
  start_date, end_date
FROM periods
WHERE id_data IN (SELECT id FROM datasets)
"""
