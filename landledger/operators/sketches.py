"""HyperLogLog sketches for estimating the distinct polygon count of any set of zones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from landledger.sources.table import Layout

_ZONE_COLUMNS = {"id_data": "bigint", "id_loi": "int", "id_data_loi_loinames": "bigint"}
LAYOUT = Layout({**_ZONE_COLUMNS, "n_facts": "bigint", "sketch": "binary"}, ["id_loi"])

# A HyperLogLog sketch with 2 ** 14 registers uses at most 16 KiB, with about 0.8% relative error.
_HLL_LG_CONFIG_K = 14


def build_polygon_sketches(loss_facts: DataFrame) -> DataFrame:
    """Return the loss fact count and a ``sketch`` of the source polygons for each registration."""
    polygon_hash = xxhash64("id_period", "polygon_number")
    return loss_facts.groupBy(*_ZONE_COLUMNS).agg(
        count("*").alias("n_facts"),
        hll_sketch_agg(polygon_hash, _HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_distinct_polygons(
    sketches: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Merge sketches per group, summing ``n_facts`` and estimating distinct ``n_polygons``."""
    return sketches.groupBy(*group_by).agg(
        F.sum("n_facts").alias("n_facts"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_polygons"),
    )
