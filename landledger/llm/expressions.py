"""Column expressions shared by several operators. All are evaluated in the JVM."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    lower,
    regexp_count,
    shiftrightunsigned,
    split,
    struct,
    transform,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("bigint")


def extract_terms(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric terms, ignoring case and punctuation."""
    return array_remove(
        split(lower(coalesce(text, lit(""))), r"[^\p{L}\p{M}\p{N}]+"), ""
    )


def document_key() -> Column:
    """Build a document key that tolerates null or reused IDs. Duplicate rows share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def uniform(*seeds: Column) -> Column:
    """Return a pseudorandom value in the open interval (0, 1), determined only by ``seeds``."""
    return (shiftrightunsigned(xxhash64(*seeds), 12) + 0.5) / 2.0**52


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal from JSON, avoiding the JVM call per element that ``lit`` makes."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows without needing a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def join_by_document(
    docs: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Pack documents into ``row`` structs and join ``results_df`` on ``key`` (``document_key``)."""
    packed_df = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return packed_df.join(results_df, "key", how)


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct into top-level columns, adding or replacing ``columns``."""
    row = col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")
