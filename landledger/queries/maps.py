"""Location-based clearing queries: masks, grids, map windows and tiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count_if, least

from landledger import scratch
from landledger.conventions import FOOTPRINT
from landledger.functions import geometry
from landledger.operators import dissolve, map_tiles
from landledger.queries.inputs import read_clearings
from landledger.sources.map_store import MapStore
from landledger.sources.store import FOOTPRINT_COLUMNS
from landledger.sources.table import Layout, Table

MASKS_LAYOUT = Layout(
    {"cell_size": "double", "cell_x": "bigint", "cell_y": "bigint"}
    | {**FOOTPRINT_COLUMNS, "map_year": "int"},
    ["map_year"],
)


def dissolve_years(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write one dissolved mask per year across all biomes, and return gross and net cleared area.

    ``cumulative_deg2`` is the area cleared up to and including that year. Like the net area, it
    counts overlaps only once.
    """
    clearings = read_clearings(spark, data_dir).select("map_year", *FOOTPRINT)
    parts = dissolve.split_into_adaptive_cells(clearings)
    masks = Table(spark, out or scratch.new_folder(spark, "masks"), MASKS_LAYOUT)
    masks.replace(masks.clustered(dissolve.merge_cells(parts, ["map_year"])))

    cell_window = Window.partitionBy(*dissolve.CELL_KEY).orderBy("map_year")
    prior_geoms = collect_list("geom").over(
        cell_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    increments = masks.read().withColumn(
        "gain", geometry.area_outside("geom", prior_geoms)
    )
    net_totals = increments.groupBy("map_year").agg(
        F.sum("area_deg2").alias("net"), F.sum("gain").alias("gain")
    )
    gross_totals = parts.groupBy("map_year").agg(
        count_if("is_first").alias("n_clearings"),
        F.sum("area_deg2").alias("gross_deg2"),
    )
    # An unpartitioned window is safe here because there is only one row per year.
    cumulative_area = F.sum("gain").over(Window.orderBy("map_year"))
    return gross_totals.join(net_totals, "map_year").select(
        *gross_totals.columns,
        least("net", "gross_deg2").alias("net_deg2"),
        cumulative_area.alias("cumulative_deg2"),
    )


def grid_density_pyramid(
    spark: SparkSession, data_dir: str, cells_per_degree: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Aggregate cleared area by year and grid cell at several resolutions, for heat maps."""
    return dissolve.totals_by_cell(read_clearings(spark, data_dir), cells_per_degree)


def map_window_query(
    spark: SparkSession, data_dir: str, window: Sequence[float] = (-63, -7, -57, 1)
) -> DataFrame:
    """Store the clearings by location and clip them to ``window`` (west, south, east, north)."""
    store = MapStore(spark, scratch.new_folder(spark, "map"))
    store.create(scratch.materialize(read_clearings(spark, data_dir)))
    return store.window(window)


def export_map_tiles(
    spark: SparkSession,
    data_dir: str,
    zooms: Sequence[int] = (4, 8, 12),
    min_shape_pixels: float = 2,
    out: str | None = None,
) -> DataFrame:
    """Export each year's clearings as web map tiles; see ``write_tiles``."""
    out_dir = out or scratch.new_folder(spark, "tiles")
    return map_tiles.write_tiles(
        read_clearings(spark, data_dir), out_dir, zooms, min_shape_pixels
    )
