"""Builds the dashboard's JSON records, with one function per file type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from landledger.conventions import STATES
from landledger.functions import geometry
from landledger.operators import facts
from landledger.operators.dimensions import Dimensions


def classes(dims: Dimensions) -> DataFrame:
    """Return each dataset's links to existing classes, sorted by link id."""
    class_names = dims.store.read("classes").toDF("id_class", "class_name")
    links = dims.class_links.rows.join(class_names, "id_class")
    return _collect_by_dataset(
        dims, links, "classes", struct("id_data_class", "id_class", "class_name")
    )


def filters(dims: Dimensions) -> DataFrame:
    """Return each dataset's size filters, sorted by id."""
    return _collect_by_dataset(
        dims,
        dims.filters.rows,
        "filters",
        struct("id_filter", "filter_name", "min_area"),
    )


def zones(dims: Dimensions) -> DataFrame:
    """Return one record per registration, with the zone name."""
    return dims.registrations.rows.join(dims.zone_names, "gid")


def layers(dims: Dimensions) -> DataFrame:
    """Return the distinct layers in which each dataset has a registration."""
    dataset_layers = dims.registrations.rows.select("id_data", "id_loi").distinct()
    return _collect_by_dataset(dims, dataset_layers, "layers", struct("id_loi"))


def periods(dims: Dimensions) -> DataFrame:
    """Return each dataset's periods, sorted by end date (nulls last) and then by id."""
    item = struct("id_period", "start_date", "end_date")
    return _collect_by_dataset(
        dims, dims.periods.rows, "periods", item, isnull("end_date"), col("end_date")
    )


def data(dims: Dimensions) -> DataFrame:
    """Aggregate the resolved facts by period, registration and class link."""
    return facts.zone_totals(facts.resolved_facts(dims.store.scan("features"), dims))


def filtered_data(dims: Dimensions) -> DataFrame:
    """Aggregate clearings by size filter, period and registration.

    Filters apply to the whole polygon, not its pieces. A polygon's size is its area in the states
    layer, the only layer with full coverage and no overlaps.
    """
    polygon_key = ["id_data", "id_period", "polygon_number"]
    zone_areas = (
        facts.loss_facts(dims.store.scan("features"), dims)
        .groupBy(*polygon_key, "id_data_loi_loinames", "id_loi")
        .agg(F.sum("area_deg2").alias("area_deg2"))
    )
    area_in_states = when(col("id_loi") == STATES, col("area_deg2")).otherwise(0.0)
    with_size = zone_areas.withColumn(
        "size", F.sum(area_in_states).over(Window.partitionBy(*polygon_key))
    )
    return (
        dims.filters.attach(with_size, ["id_data"], salt_by=polygon_key)
        .where(col("min_area").isNull() | (col("size") >= col("min_area")))
        .groupBy("id_data", "id_filter", "id_period", "id_data_loi_loinames")
        .agg(count("*").alias("n_polygons"), F.sum("area_deg2").alias("area_deg2"))
    )


def polygons(dims: Dimensions) -> DataFrame:
    """Build one GeoJSON Feature per cleared polygon from its facts in the states layer."""
    polygon_key = ["id_data", "map_year", "id_period", "polygon_number"]
    pieces = (
        facts.loss_facts(dims.store.scan("features"), dims, [STATES])
        .groupBy(*polygon_key, "gid_polygon")
        .agg(geometry.union_agg(geometry.footprint("geom")["geom"]).alias("geom"))
    )
    merged_polygons = pieces.groupBy(*polygon_key).agg(
        count("*").alias("n_pieces"), geometry.union_agg("geom").alias("geom")
    )
    properties = struct(
        *polygon_key, "n_pieces", geometry.area("geom").alias("area_deg2")
    )
    return merged_polygons.select(
        "id_data",
        "map_year",
        lit("Feature").alias("type"),
        properties.alias("properties"),
        geometry.geojson("geom").alias("geometry"),
    )


def _collect_by_dataset(
    dims: Dimensions, df: DataFrame, output_col: str, item: Column, *order: Column
) -> DataFrame:
    """Collect items into an array per known dataset, sorted by ``order`` and then by item fields."""
    sorted_items = sort_array(collect_list(struct(*order, item.alias("item"))))
    matched = df.join(dims.datasets, "id_data", "left_semi")
    return matched.groupBy("id_data").agg(sorted_items["item"].alias(output_col))
