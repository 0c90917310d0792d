"""Dashboard output files, stored as JSON Lines in ``<root>/<kind>/dataset=<id>/``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from landledger.conventions import TOTAL_KEY
from landledger.sources.table import Layout, Table

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "mode": "FAILFAST",
}
GEOJSON_GEOMETRY = "struct<type string, coordinates array<array<array<array<double>>>>>"


def _json_layout(columns: Mapping[str, str], *subpartition_columns: str) -> Layout:
    return Layout(
        {**columns, "dataset": "bigint"},
        ["dataset", *subpartition_columns],
        "json",
        JSON_OPTIONS,
    )


def _id_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(["id_data", *names], "bigint")


# Kinds stored as one document per dataset, with the items in an array field named after the kind.
_LIST_ITEM_SCHEMAS = {
    "classes": "id_data_class bigint, id_class bigint, class_name string",
    "filters": "id_filter bigint, filter_name string, min_area double",
    "layers": "id_loi int",
    "periods": "id_period bigint, start_date date, end_date date",
}

LAYOUTS = {
    **{
        kind: _json_layout({**_id_columns(), kind: f"array<struct<{schema}>>"})
        for kind, schema in _LIST_ITEM_SCHEMAS.items()
    },
    "zones": _json_layout(
        {
            **_id_columns("id_data_loi_loinames", "gid"),
            "id_loi": "int",
            "zone_name": "string",
        }
    ),
    "data": _json_layout(
        {
            **_id_columns(*TOTAL_KEY, "gid"),
            "id_loi": "int",
            "n_features": "bigint",
            "area_deg2": "double",
            "latest_created": "timestamp",
        }
    ),
    "filtered_data": _json_layout(
        {
            **_id_columns("id_filter", "id_period", "id_data_loi_loinames"),
            "n_polygons": "bigint",
            "area_deg2": "double",
        }
    ),
    "polygons": _json_layout(
        {
            "type": "string",
            "properties": "struct<id_data bigint, map_year int, id_period bigint,"
            " polygon_number string, n_pieces bigint, area_deg2 double>",
            "geometry": GEOJSON_GEOMETRY,
            "map_year": "int",
        },
        "map_year",
    ),
}


class Site:
    """The directory from which the dashboard loads its files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def write(self, kind: str, records_df: DataFrame, datasets_df: DataFrame) -> None:
        """Overwrite the ``kind`` partitions of the given datasets, leaving others unchanged."""
        table = self._table(kind)
        clustered_df = table.clustered(records_df.withColumn("dataset", col("id_data")))
        table.replace(clustered_df, datasets_df.select(col("id_data").alias("dataset")))

    def read(self, kind: str) -> DataFrame:
        """Read the files for ``kind``, exploding list documents with ``items``."""
        return items(kind, self._table(kind).read().drop("dataset"))

    def _table(self, kind: str) -> Table:
        return Table(self.spark, f"{self.root}/{kind}", LAYOUTS[kind])


def items(kind: str, records_df: DataFrame) -> DataFrame:
    """Explode list documents into rows with a 1-based ``item_no``; return other kinds unchanged."""
    if kind not in _LIST_ITEM_SCHEMAS:
        return records_df
    exploded_df = records_df.select(
        "id_data", posexplode(kind).alias("position", "item")
    )
    return exploded_df.select(
        "id_data", (col("position") + 1).alias("item_no"), "item.*"
    )
