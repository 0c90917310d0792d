"""Input readers shared by the queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from landledger.operators import facts, shapes
from landledger.operators.dimensions import Dimensions
from landledger.sources.store import Store


def read_clearings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read clearings from the source polygons; see ``shapes.clearings``."""
    return shapes.clearings(
        Store(spark, data_dir).scan("source_polygons").drop("published_at")
    )


def read_dimensions(spark: SparkSession, data_dir: str) -> Dimensions:
    return Dimensions(Store(spark, data_dir))


def read_loss_facts(
    spark: SparkSession, data_dir: str, layers: Sequence[int] | None = None
) -> DataFrame:
    """Read loss facts from the fact table; see ``facts.loss_facts``."""
    store = Store(spark, data_dir)
    return facts.loss_facts(store.scan("features"), Dimensions(store), layers)
