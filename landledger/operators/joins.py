"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from landledger import scratch, settings

_MAX_HOT_KEYS = 100_000
_ROW_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, with an upper bound on its size to choose the join strategy."""

    rows: DataFrame
    max_bytes: int

    @classmethod
    def measured(cls, df: DataFrame) -> Lookup:
        """Checkpoint ``df`` and estimate its size in bytes."""
        column_sizes = [
            _estimate_bytes(col(field.name), field.dataType) for field in df.schema
        ]
        df, metrics = scratch.checkpoint_with_metrics(
            df, size=F.sum(sum(column_sizes, lit(_ROW_OVERHEAD_BYTES)))
        )
        return cls(df, metrics["size"] or 0)

    @property
    def is_empty(self) -> bool:
        return self.max_bytes == 0

    @property
    def fits_broadcast(self) -> bool:
        return self.max_bytes <= settings.BROADCAST_BYTES.get(self.rows.sparkSession)

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> Lookup:
        """Apply ``transform``, which may drop rows and columns but must not add any."""
        return Lookup(transform(self.rows), self.max_bytes)

    def select(self, *columns: Column | str) -> Lookup:
        return self.narrowed(lambda df: df.select(*columns))

    def where(self, condition: Column) -> Lookup:
        return self.narrowed(lambda df: df.where(condition))

    def attach(
        self,
        large_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        salt_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Join ``large_df`` to this lookup: by broadcast if it fits, else by ``salted_join``."""
        if self.fits_broadcast:
            return large_df.join(broadcast(self.rows), list(keys), how)
        # Force a sort-merge join, since Spark's own estimate can be far below the measured size.
        lookup_df = self.rows.hint("merge")
        if large_df.isStreaming:
            return large_df.join(lookup_df, list(keys), how)
        return salted_join(large_df, lookup_df, keys, how, salt_by)


def salted_join(
    large_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Run an inner or left (outer, semi, anti) join, salting the hot keys of ``large_df``.

    A first pass counts rows per key. The rows of a hot key are then distributed across several
    salts by hash, and the matching rows of ``other_df`` are replicated for each salt. Spark sorts
    fastest if the highest-cardinality column comes first in ``keys``.

    The hash covers the ``salt_by`` columns, by default all. It must be deterministic across task
    retries, so use ``salt_by`` to leave out any floating-point sums or merged geometries.
    """
    keys = list(keys)
    hot_keys, metrics = scratch.checkpoint_with_metrics(
        _find_hot_keys(large_df, keys), n_keys=count("*")
    )
    if not metrics["n_keys"]:
        return large_df.join(other_df, keys, how)
    n_salts = coalesce("n_salts", lit(1))
    salted = large_df.join(broadcast(hot_keys), keys, "left").select(
        *large_df.columns,
        pmod(xxhash64(*(salt_by or large_df.columns)), n_salts).alias("salt"),
    )
    replicated = other_df.join(broadcast(hot_keys), keys, "left").select(
        *other_df.columns, explode(sequence(lit(0), n_salts - 1)).alias("salt")
    )
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Find hot keys and their salt counts. A minimum row share caps them at ``_MAX_HOT_KEYS``."""
    spark = df.sparkSession
    threshold = settings.HOT_KEY_ROWS.get(spark)
    max_salts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(*keys).agg(count("*").alias("n_rows"))
    share_threshold = counts.select(F.sum("n_rows") / _MAX_HOT_KEYS).scalar()
    return counts.where(
        col("n_rows") > greatest(lit(threshold), share_threshold)
    ).select(
        *keys,
        least(ceil(col("n_rows") * 4 / threshold), lit(max_salts)).alias("n_salts"),
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0)).cast("bigint") + 16
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            16,
        )
    if isinstance(data_type, ArrayType):
        overhead = lit(24).cast("bigint")
        total = aggregate(
            value,
            overhead,
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
        return coalesce(total, overhead)
    return 8
