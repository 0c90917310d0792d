"""Dimension lookups for datasets, periods, classes and zones, resolved through link tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    length,
    like,
    lit,
    lower,
    regexp_extract,
    replace,
    sequence,
    transform,
    when,
    year,
)

from landledger import settings
from landledger.functions import labels
from landledger.operators import shapes
from landledger.operators.joins import Lookup
from landledger.sources.dashboard_database import DashboardDatabase
from landledger.sources.store import Store


class Dimensions:
    """The dimension tables of a store, for all datasets or those in ``only``.

    Orphaned links are excluded. Each lookup is computed and sized on first use, then cached.
    """

    def __init__(self, store: Store | DashboardDatabase, only: Lookup | None = None):
        self.store = store
        self._only = only

    @cached_property
    def datasets(self) -> DataFrame:
        df = self.store.read("datasets").select(col("id").alias("id_data"), "name")
        return (
            df
            if self._only is None
            else self._only.attach(df, ["id_data"], "left_semi")
        )

    @cached_property
    def periods(self) -> Lookup:
        """Period lookup with ``id_period``, ``id_data``, ``start_date`` and ``end_date``."""
        df = self.store.read("periods").withColumnRenamed("id", "id_period")
        return Lookup.measured(df)

    @cached_property
    def class_links(self) -> Lookup:
        """Dataset-to-class links with ``id_data_class``, ``id_data`` and ``id_class``."""
        df = self.store.read("data_class").withColumnRenamed("id", "id_data_class")
        return Lookup.measured(df)

    @cached_property
    def loss_links(self) -> Lookup:
        """Links to the configured loss class, which clearings are assigned to."""
        is_loss = col("name") == settings.LOSS_CLASS.get(self.store.spark)
        loss_ids = (
            self.store.read("classes")
            .where(is_loss)
            .select(col("id").alias("id_class"))
        )
        return self.class_links.narrowed(
            lambda links: links.join(loss_ids, "id_class", "left_semi")
        )

    @cached_property
    def filters(self) -> Lookup:
        """Size filter lookup with ``id_filter``, ``id_data``, ``filter_name`` and ``min_area``."""
        renames = {"id": "id_filter", "name": "filter_name"}
        df = self.store.read("data_filter").withColumnsRenamed(renames)
        return Lookup.measured(df)

    @cached_property
    def registrations(self) -> Lookup:
        """The zones that datasets report on: ``id_data_loi_loinames``, dataset, layer, ``gid``."""
        df = (
            self.store.read("data_loi_loinames")
            .join(self.datasets, "id_data", "left_semi")
            .join(self._links, "id_loi_loinames")
            .join(self.zone_names, "gid", "left_semi")
            .select(col("id").alias("id_data_loi_loinames"), "id_data", "id_loi", "gid")
        )
        return Lookup.measured(df)

    @cached_property
    def zone_names(self) -> DataFrame:
        return self.store.read("loinames").select("gid", col("name").alias("zone_name"))

    @cached_property
    def layer_links(self) -> Lookup:
        """The distinct pairs of layer (``id_loi``) and zone (``gid``)."""
        return Lookup.measured(self._links.select("id_loi", "gid").distinct())

    def zones(self, layers: Sequence[int] | None = None) -> DataFrame:
        """Return ``gid`` and footprint of each usable zone, optionally filtered to ``layers``."""
        zones = self.store.scan("loinames").select("gid", "geom")
        if layers is not None:
            zones = zones.join(
                self._links.where(col("id_loi").isin(*layers)), "gid", "left_semi"
            )
        return shapes.footprints(zones)

    def reported_zones(self, units: Lookup) -> DataFrame:
        """Return ``zones`` registered to the datasets of ``units``, in their ``layers`` if given."""
        requested_keys = units.rows.select("id_data")
        if "layers" in units.rows.columns:
            requested_keys = units.rows.select(
                "id_data", explode("layers").alias("id_loi")
            )
        registered = self.registrations.narrowed(
            lambda df: df.join(requested_keys, requested_keys.columns, "left_semi")
        )
        zones = self.store.scan("loinames").select("gid", "geom")
        return shapes.footprints(registered.attach(zones, ["gid"], "left_semi"))

    def match_datasets(self, df: DataFrame) -> DataFrame:
        """Return ``n_datasets`` and ``id_data`` for each ``biome`` in ``df`` matching a dataset.

        The prefix plus the biome forms a case-insensitive LIKE pattern for the dataset name.
        ``id_data`` is null unless there is exactly one match. The pattern's literal prefix, up to
        its first wildcard, is used as the join key to avoid a cross join of biomes and datasets.
        """
        prefix = settings.DATASET_PREFIX.get(self.store.spark)
        pattern = lower(concat(lit(prefix), "biome"))
        biomes = df.select("biome").distinct()
        patterns = biomes.select(
            "biome",
            replace(pattern, lit("\\"), lit("\\\\")).alias("pattern"),
            regexp_extract(pattern, "[^_%]*", 0).alias("start"),
        )
        dataset_names = self.datasets.select("id_data", lower("name").alias("name"))
        name_prefixes = transform(
            sequence(lit(0), length("name")), lambda n: left("name", n)
        )
        return (
            patterns.join(
                dataset_names.withColumn("start", explode(name_prefixes)), "start"
            )
            .where(like("name", "pattern"))
            .groupBy("biome")
            .agg(count("*").alias("n_datasets"), _only("id_data"))
        )

    def biome_datasets(self, df: DataFrame) -> DataFrame:
        """Return ``biome`` and ``id_data`` for biomes in ``df`` that match exactly one dataset."""
        return self.match_datasets(df).where(col("n_datasets") == 1).drop("n_datasets")

    def with_fact_keys(self, units: DataFrame) -> DataFrame:
        """Add the dataset, period and class link foreign keys for each biome and year.

        Each lookup requires exactly one match. ``status`` is 'ok' or identifies the first failed
        lookup; the columns from that lookup and all later ones are null.
        """
        periods = (
            self.periods.rows.where(
                col("end_date") == labels.period_end(year("end_date"))
            )
            .groupBy("id_data", year("end_date").alias("map_year"))
            .agg(
                count("*").alias("n_periods"),
                *map(_only, ["id_period", "start_date", "end_date"]),
            )
        )
        classes = self.loss_links.rows.groupBy("id_data").agg(
            count("*").alias("n_classes"), _only("id_data_class")
        )
        status = coalesce(
            _cardinality_error("n_datasets", "no_dataset", "many_datasets"),
            _cardinality_error("n_periods", "no_period", "many_periods"),
            _cardinality_error("n_classes", "no_class", "many_classes"),
            lit("ok"),
        )
        return (
            units.join(self.match_datasets(units), "biome", "left")
            .join(periods, ["id_data", "map_year"], "left")
            .join(classes, "id_data", "left")
            .select(
                *units.columns,
                status.alias("status"),
                "id_data",
                "id_period",
                "start_date",
                "end_date",
                when(col("n_periods") == 1, col("id_data_class")).alias(
                    "id_data_class"
                ),
            )
        )

    def keyed(self, units: DataFrame) -> Lookup:
        """Apply ``with_fact_keys`` to the distinct ``units`` and keep the fully resolved ones."""
        resolved = self.with_fact_keys(units).where(col("status") == "ok")
        return Lookup.measured(resolved.drop("status", "start_date", "end_date"))

    @cached_property
    def _links(self) -> DataFrame:
        renames = {"id": "id_loi_loinames", "gid_loinames": "gid"}
        links = self.store.read("loi_loinames").withColumnsRenamed(renames)
        return links.where(col("id_loi").isNotNull())


def _only(name: str) -> Column:
    """Aggregate to the column's value if the group has exactly one row, otherwise null."""
    return when(count("*") == 1, F.min(name)).alias(name)


def _cardinality_error(
    count_col: str, missing_status: str, ambiguous_status: str
) -> Column:
    return when(col(count_col).isNull(), missing_status).when(
        col(count_col) > 1, ambiguous_status
    )
