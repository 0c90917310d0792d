"""Mergeable quantile sketches of non-negative values, stored as rows (DDSketch, Masson et al. 2019).

A sketch counts values in geometrically growing buckets, so it has a few hundred rows regardless of
input size. Merging sums the counts, which is exact and order-independent: merging the sketches of
two sources or two crawls gives the same result as sketching their union.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    count,
    lit,
    log,
    sort_array,
    struct,
    when,
)

RELATIVE_ERROR = 0.005


def build(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch of ``value_col`` per key, as rows of ``*keys, bucket, n``."""
    gamma = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
    upper_bound = F.pow(lit(gamma), ceil(log(value_col) / math.log(gamma)))
    bucket = when(col(value_col) > 0, upper_bound * (1 - RELATIVE_ERROR)).otherwise(0.0)
    return df.groupBy(*keys, bucket.alias("bucket")).agg(count("*").alias("n"))


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the sketches that share the same ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return ``n_values`` and the named quantiles per key, accurate to ``RELATIVE_ERROR``."""
    buckets = sort_array(collect_list(struct("bucket", "n"))).alias("buckets")
    histograms = sketches.groupBy(*keys).agg(buckets, F.sum("n").alias("n_values"))

    def estimate_quantile(probability: float) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            next_acc = entry.withField("n", acc["n"] + entry["n"])
            return when(acc["n"] < probability * col("n_values"), next_acc).otherwise(
                acc
            )

        initial = col("buckets")[0].withField("n", lit(0).cast("bigint"))
        return aggregate("buckets", initial, accumulate)["bucket"]

    quantile_cols = [
        estimate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return histograms.select(*keys, "n_values", *quantile_cols)
