"""Dashboard metrics computed from the stored clearing facts.

Layers overlap spatially, so reports never sum areas across layers, which would double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    isnull,
    lag,
    least,
    lit,
    map_from_entries,
    row_number,
    sequence,
    size,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    when,
    year,
    zeroifnull,
)

from landledger import scratch
from landledger.conventions import DISTRICTS
from landledger.operators import sketches
from landledger.operators.joins import Lookup
from landledger.operators.self_join import intersecting_pairs, nearby_pairs
from landledger.queries.inputs import read_dimensions, read_loss_facts
from landledger.sources.table import Table

_REGISTRATION_ID = "id_data_loi_loinames"

# Grouping keys for each rollup grain. Every grain is also grouped by layer.
_GRAINS = {
    "layer": [],
    "year": ["map_year"],
    "dataset": ["id_data"],
    "dataset_year": ["id_data", "map_year"],
    "dataset_zone": ["id_data", "gid"],
}


def zone_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's area, year-over-year ratio and running total for every dataset year."""
    yearly = scratch.checkpoint(
        _sum_area_by(read_loss_facts(spark, data_dir), "id_data", "map_year")
    )
    years = yearly.groupBy("id_data").agg(collect_set("map_year").alias("years"))
    series = yearly.groupBy("id_data", _REGISTRATION_ID).agg(
        map_from_entries(collect_list(struct("map_year", "area_deg2"))).alias("areas")
    )
    dense_series = series.join(years, "id_data").withColumn(
        "map_year", explode("years")
    )
    area = zeroifnull(try_element_at("areas", "map_year"))
    year_window = Window.partitionBy("id_data", _REGISTRATION_ID).orderBy("map_year")
    return dense_series.select(
        _REGISTRATION_ID,
        "map_year",
        area.alias("area_deg2"),
        lag(area).over(year_window).alias("previous_deg2"),
        try_divide(area, lag(area).over(year_window)).alias("ratio"),
        F.sum(area).over(year_window).alias("cumulative_deg2"),
    )


def top_zones(spark: SparkSession, data_dir: str, n_places: int = 10) -> DataFrame:
    """Return the top zones by cleared area per dataset, layer and year, with their share of it."""
    partition_cols = ["id_data", "id_loi", "map_year"]
    yearly = _sum_area_by(read_loss_facts(spark, data_dir), *partition_cols, "gid")
    group_window = Window.partitionBy(*partition_cols)
    # Round so that floating-point summation error does not break ties between equal areas.
    rank_window = group_window.orderBy(
        F.round("area_deg2", 12).desc(), _REGISTRATION_ID
    )
    ranking_cols = {
        "place": row_number().over(rank_window),
        "share": col("area_deg2") / F.sum("area_deg2").over(group_window),
    }
    top_ranked = yearly.withColumns(ranking_cols).where(col("place") <= n_places)
    with_names = top_ranked.join(read_dimensions(spark, data_dir).zone_names, "gid")
    return with_names.select(
        *partition_cols, "place", _REGISTRATION_ID, "zone_name", "area_deg2", "share"
    )


def area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate facts, distinct polygons and area per layer, with dataset, year and zone subtotals.

    A polygon belongs to one dataset and year, so its count is additive across everything but zones.
    It is therefore counted at two levels, per zone and overall, and each grain sums one of them.
    """
    polygon_key = ["id_loi", "id_data", "map_year", "id_period", "polygon_number"]
    polygons = (
        read_loss_facts(spark, data_dir)
        .groupingSets([polygon_key, [*polygon_key, "gid"]], *polygon_key, "gid")
        .agg(count("*").alias("n_facts"), F.sum("area_deg2").alias("area_deg2"))
    )
    zone_grains = _grains_using("gid")
    other_grains = [name for name in _GRAINS if name not in zone_grains]
    grains = when(isnull("gid"), lit(other_grains)).otherwise(lit(zone_grains))
    grouping_cols = [
        when(col("grain").isin(_grains_using(key)), col(key)).alias(key)
        for key in ("id_data", "map_year", "gid")
    ]
    groups = polygons.withColumn("grain", explode(grains)).groupBy(
        "grain", "id_loi", *grouping_cols
    )
    return groups.agg(
        F.sum("n_facts").alias("n_facts"),
        count("*").alias("n_polygons"),
        F.sum("area_deg2").alias("area_deg2"),
    )


def annual_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's cleared area per year, prorating multi-year periods evenly."""
    end_year = col("map_year")
    years = sequence(least(year("start_date") + 1, end_year), end_year)
    periods = _sum_area_by(read_loss_facts(spark, data_dir), "start_date", "map_year")
    period_years = periods.select(
        _REGISTRATION_ID,
        "area_deg2",
        size(years).alias("n_years"),
        explode(years).alias("map_year"),
    )
    return period_years.groupBy(_REGISTRATION_ID, "map_year").agg(
        F.sum(col("area_deg2") / col("n_years")).alias("annual_deg2"),
        (F.max("n_years") > 1).alias("spread"),
    )


def district_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly Getis-Ord Gi* score of clearing density in and around each district."""
    districts = scratch.materialize(read_dimensions(spark, data_dir).zones([DISTRICTS]))
    yearly = read_loss_facts(spark, data_dir, [DISTRICTS]).groupBy("gid", "map_year")
    yearly = scratch.checkpoint(yearly.agg(F.sum("area_deg2").alias("cleared")))
    densities = scratch.checkpoint(
        districts.select(
            "gid",
            "area_deg2",
            yearly.select(collect_set("map_year")).scalar().alias("years"),
        )
        .withColumn("map_year", explode("years"))
        .join(yearly, ["gid", "map_year"], "left")
        .select(
            "gid",
            "map_year",
            (zeroifnull("cleared") / col("area_deg2")).alias("density"),
        )
    )
    local_stats = (
        _find_zone_neighbours(districts)
        .join(densities.withColumnRenamed("gid", "near"), "near")
        .groupBy("gid", "map_year")
        .agg(
            F.max(when(col("near") == col("gid"), col("density"))).alias("density"),
            count("*").alias("k"),
            F.sum("density").alias("total"),
        )
    )
    global_stats = densities.groupBy("map_year").agg(
        count("*").alias("n"),
        avg("density").alias("mean"),
        when(F.max("density") > F.min("density"), stddev_pop("density")).alias(
            "spread"
        ),
    )
    return (
        Lookup.measured(global_stats)
        .attach(local_stats, ["map_year"], salt_by=["gid"])
        .selectExpr(
            "gid",
            "map_year",
            "density",
            "CAST(k AS int) AS n_near",
            "if(k < n, (total - k * mean) / (spread * sqrt((n * k - k * k) / (n - 1))), NULL) AS score",
        )
    )


def distinct_polygon_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a polygon sketch for each zone and estimate distinct counts per zone and per layer."""
    table = Table(spark, out or scratch.new_folder(spark, "sketches"), sketches.LAYOUT)
    table.replace(sketches.build_polygon_sketches(read_loss_facts(spark, data_dir)))
    layer_key = ["id_data", "id_loi"]
    by_zone = sketches.estimate_distinct_polygons(
        table.read(), [*layer_key, _REGISTRATION_ID]
    )
    return by_zone.unionByName(
        sketches.estimate_distinct_polygons(table.read(), layer_key),
        allowMissingColumns=True,
    )


def _grains_using(key: str) -> list[str]:
    return [name for name, keys in _GRAINS.items() if key in keys]


def _sum_area_by(loss_facts: DataFrame, *keys: str) -> DataFrame:
    return loss_facts.groupBy(_REGISTRATION_ID, *keys).agg(
        F.sum("area_deg2").alias("area_deg2")
    )


def _find_zone_neighbours(zones: DataFrame) -> DataFrame:
    """Return ``(gid, near)`` rows pairing each zone with itself and every zone it intersects."""
    pairs = intersecting_pairs(nearby_pairs(zones, "gid"))
    symmetric_pairs = pairs.selectExpr(
        "stack(2, a.gid, b.gid, b.gid, a.gid) AS (gid, near)"
    )
    return symmetric_pairs.union(zones.selectExpr("gid", "gid AS near"))
