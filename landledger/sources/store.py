"""The dashboard's backing tables, stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from landledger import scratch
from landledger.conventions import BBOX_COLUMNS, UNIT_KEY
from landledger.functions import jvm
from landledger.sources.table import Layout, Table

_UNIT_COLUMNS = {"biome": "string", "map_year": "int"}
# Geometries are mostly unique, so Parquet would build a dictionary only to discard it.
_NO_GEOM_DICTIONARY_OPTIONS = {"parquet.enable.dictionary#geom": "false"}
# Subdivision and clipping run one task per file split, so each biome and year needs many splits.
_SMALL_FILE_OPTIONS = {
    "maxRecordsPerFile": "50000",
    "parquet.block.size": str(4 << 20),
    **_NO_GEOM_DICTIONARY_OPTIONS,
}
FOOTPRINT_COLUMNS = {
    "geom": "binary",
    "area_deg2": "double",
    **dict.fromkeys(BBOX_COLUMNS, "double"),
}
FACT_COLUMNS = {
    "id_period": "bigint",
    "id_data_loi_loinames": "bigint",
    "id_data_class": "bigint",
    "created_at": "timestamp",
    "gid_polygon": "string",
    "geom": "binary",
}

# Externally maintained tables. Read-only for jobs, except that a backfill adds registrations.
INPUT_LAYOUTS = {
    "source_polygons": Layout(
        {
            "uid": "bigint",
            "biome": "string",
            "class_name": "string",
            "geom": "binary",
            "published_at": "timestamp",
        }
    ),
    "run_requests": Layout(
        {
            "request_id": "bigint",
            "requested_at": "timestamp",
            "biome_list": "string",
            "ingest_config": "string",
            "overlay_config": "string",
        }
    ),
    "datasets": Layout({"id": "bigint", "name": "string"}),
    "classes": Layout({"id": "bigint", "name": "string"}),
    "data_class": Layout({"id": "bigint", "id_data": "bigint", "id_class": "bigint"}),
    "data_filter": Layout(
        {"id": "bigint", "id_data": "bigint", "name": "string", "min_area": "double"}
    ),
    "loinames": Layout({"gid": "bigint", "name": "string", "geom": "binary"}),
    "loi_loinames": Layout({"id": "bigint", "id_loi": "int", "gid_loinames": "bigint"}),
    "data_loi_loinames": Layout(
        {"id": "bigint", "id_data": "bigint", "id_loi_loinames": "bigint"}
    ),
}

# Tables written by the jobs.
OUTPUT_LAYOUTS = {
    "periods": Layout(
        {"id": "bigint", "id_data": "bigint", "start_date": "date", "end_date": "date"}
    ),
    "staging": Layout(
        {
            "gid": "bigint",
            "uid": "bigint",
            "geom": "binary",
            "usable": "boolean",
            **_UNIT_COLUMNS,
        },
        UNIT_KEY,
        options=_SMALL_FILE_OPTIONS,
    ),
    "pieces": Layout(
        {
            "fid": "string",
            "gid": "bigint",
            "uid": "bigint",
            "n_points": "int",
            **FOOTPRINT_COLUMNS,
            **_UNIT_COLUMNS,
        },
        UNIT_KEY,
        options=_SMALL_FILE_OPTIONS,
    ),
    "quarantine": Layout(
        {"uid": "bigint", "geom": "binary", "violation": "string", **_UNIT_COLUMNS},
        UNIT_KEY,
    ),
    "features": Layout(FACT_COLUMNS, ["id_period"]),
    "fact_quarantine": Layout({**FACT_COLUMNS, "finding": "string"}),
    "run_control": Layout(
        {
            "stage": "string",
            **_UNIT_COLUMNS,
            "data_version": "string",
            "n_rows": "bigint",
            "status": "string",
            "run_ts": "timestamp",
            "id_data": "bigint",
            "layers": "array<int>",
        }
    ),
}

LAYOUTS = {**INPUT_LAYOUTS, **OUTPUT_LAYOUTS}
# Tables that hold the load history and cannot be rebuilt from the inputs.
HISTORY_TABLES = ["periods", "features", "run_control"]


class Store:
    """A catalog of the tables under ``root``. ``linked`` maps external table names to paths."""

    def __init__(
        self, spark: SparkSession, root: str, linked: Mapping[str, str] | None = None
    ):
        jvm.register(spark)
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._linked = dict(linked or {})

    def table(self, name: str, layout: Layout | None = None) -> Table:
        """Return a standard table, or a custom table if ``layout`` is given."""
        path = self._linked.get(name, f"{self.root}/{name}.parquet")
        return Table(self.spark, path, layout or LAYOUTS[name])

    def read(self, name: str, partitions_df: DataFrame | None = None) -> DataFrame:
        """See ``Table.read``."""
        return self._readable(name).read(partitions_df)

    def scan(self, name: str) -> DataFrame:
        """See ``Table.scan``."""
        return self._readable(name).scan()

    def branch(
        self,
        copy: Collection[str] = (),
        link: Collection[str] = (),
        root: str | None = None,
    ) -> Store:
        """Return an isolated store where jobs can run without modifying this one.

        ``root`` defaults to a new path in the shared scratch directory. Input tables and those in
        ``link`` are read from this store. Tables in ``copy`` are copied unless they already exist
        in the branch. Previously copied input tables continue to be read from the branch.
        """
        copied_inputs = {
            name
            for name in INPUT_LAYOUTS
            if root and Store(self.spark, root).table(name).exists()
        }
        linked = {
            name: self.table(name).path
            for name in {*INPUT_LAYOUTS, *link} - {*copy, *copied_inputs}
        }
        branch = Store(
            self.spark, root or scratch.new_folder(self.spark, "store"), linked
        )
        for name in copy:
            table = branch.table(name)
            if not table.exists():
                df = self.read(name)
                table.create(table.clustered(df) if table.layout.partition_by else df)
        return branch

    def _readable(self, name: str) -> Table:
        table = self.table(name)
        if name in INPUT_LAYOUTS and not table.exists():
            raise FileNotFoundError(f"the input table {name} is missing: {table.path}")
        return table
