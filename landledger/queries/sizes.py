"""Clearing size distributions by biome and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, when

from landledger.conventions import UNIT_KEY
from landledger.functions import geometry
from landledger.queries.inputs import read_clearings


def size_class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clearing count, area, area share and edge length by biome, year and size class."""
    area = col("area_deg2")
    size_class = (
        when(area < 1e-6, "small")
        .when(area < 1e-5, "medium")
        .when(area < 1e-4, "large")
        .otherwise("vast")
    )
    by_class = read_clearings(spark, data_dir).groupBy(
        *UNIT_KEY, size_class.alias("size_class")
    )
    return by_class.agg(
        count("*").alias("n_clearings"),
        F.sum(area).alias("area_deg2"),
        (F.sum(area) / F.sum(F.sum(area)).over(Window.partitionBy(*UNIT_KEY))).alias(
            "share"
        ),
        F.sum(geometry.measure("geom")["edge_deg"]).alias("edge_deg"),
    )


def size_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50, p90 and p99 clearing area with relative rank error at most 1/``accuracy``."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "area_deg2", [pct / 100 for pct in percentiles], accuracy
    )
    by_unit = read_clearings(spark, data_dir).groupBy(*UNIT_KEY)
    return by_unit.agg(
        count("*").alias("n_clearings"),
        *[quantiles[i].alias(f"p{pct}_deg2") for i, pct in enumerate(percentiles)],
        F.max("area_deg2").alias("max_deg2"),
    )
