"""Helpers for applying NumPy and Arrow functions to a DataFrame in size-limited batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Any]

_SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to list or array.

    Batches are limited to 4 MiB unless the session already sets a limit. With Spark's default, a
    worker and its JVM can each hold several copies of 64 MiB of text.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, "4m")
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices containing about ``slice_bytes`` of ``text`` each.

    Null texts are passed as empty strings, and invalid UTF-8 bytes as replacement characters.
    """
    sanitized = df.withColumn("text", make_valid_utf8(coalesce("text", lit(""))))
    return map_batches(
        sanitized,
        lambda batches: map(func, _slice_batches(batches, slice_bytes)),
        schema,
    )


def with_text_columns(
    docs: DataFrame, func: Callable[[pa.StringArray], Columns], schema: str
) -> DataFrame:
    """Add the columns in ``schema``. ``func`` must return one value per text for each column."""
    added_schema = StructType.fromDDL(schema)
    docs = docs.drop(*added_schema.names)
    packed = docs.select(struct("*").alias("row"), "text")
    enriched = map_texts(
        packed,
        lambda batch: {"row": batch["row"], **func(batch["text"])},
        StructType([packed.schema["row"], *added_schema]),
    )
    return enriched.select("row.*", *added_schema.names)


def _slice_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        _, starts = np.unique((np.cumsum(sizes) - sizes) // n_bytes, return_index=True)
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)
