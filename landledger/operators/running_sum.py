"""Running sums and row numbers over groups that are too large for one window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

# Bit field widths for splitting a 64-bit sort key, lowest first; the last field is the top 24 bits.
_DIGIT_BITS = (16, 24)


def with_running_sum(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the running sum of ``value_col`` per key, including the current row.

    ``order_col`` must be a bigint that is unique within a key. Rows are summed in blocks of
    adjacent ``order_col`` values, and the block totals are summed recursively to give each block's
    offset. The size of each window partition is therefore bounded by the range of one bit field,
    regardless of key skew or the distribution of ``order_col``.
    """
    return _running_sum(df, list(keys), order_col, value_col, output_col, _DIGIT_BITS)


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the 1-based row number per key, ordered by the unique ``order_col``."""
    with_ones = df.withColumn("one", lit(1))
    return with_running_sum(with_ones, keys, order_col, "one", output_col).drop("one")


def _running_sum(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    value_col: str,
    output_col: str,
    bit_widths: Sequence[int],
) -> DataFrame:
    window = Window.orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if not bit_widths:
        return df.withColumn(
            output_col, F.sum(value_col).over(window.partitionBy(*keys))
        )
    block_col = f"block_{len(bit_widths)}"
    with_block = df.withColumn(block_col, shiftright(order_col, bit_widths[0]))
    totals = with_block.groupBy(*keys, block_col).agg(F.sum(value_col).alias("total"))
    offsets = _running_sum(
        totals, keys, block_col, "total", "through", bit_widths[1:]
    ).select(*keys, block_col, (col("through") - col("total")).alias("offset"))
    local_sums = with_block.withColumn(
        output_col, F.sum(value_col).over(window.partitionBy(*keys, block_col))
    )
    # The window has already partitioned the rows by block, so only the offsets are shuffled.
    return local_sums.join(offsets.hint("shuffle_hash"), [*keys, block_col]).select(
        *df.columns, (col("offset") + col(output_col)).alias(output_col)
    )
