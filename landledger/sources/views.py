"""Temporary SQL views of the polygons for each biome and year."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from landledger.conventions import UNIT_KEY
from landledger.functions import labels


def view_name(biome: str, year: int) -> str:
    """Return ``<biome>_<year>_view``, hex-escaping biome characters outside ``[a-z0-9_]``."""
    escaped_biome = re.sub("[^a-z0-9_]", lambda match: f"_x{ord(match[0]):x}_", biome)
    return f"{escaped_biome}_{year}_view"


def create_yearly_views(source_df: DataFrame, units_df: DataFrame) -> None:
    """Create or replace a temporary view of ``uid`` and ``geom`` for each unit in ``units_df``.

    No data is copied, and the biome and year filters are pushed down to the source scan.
    """
    for biome, year in units_df.select(*UNIT_KEY).distinct().collect():
        unit_filter = (col("biome") == biome) & (
            col("class_name") == labels.format_year_label(year)
        )
        source_df.where(unit_filter).select("uid", "geom").createOrReplaceTempView(
            view_name(biome, year)
        )
