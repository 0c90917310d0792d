"""Helpers for ``foreachBatch`` queries that checkpoint to a store."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from landledger.sources.store import Store
from landledger.sources.table import Layout, Table

BatchHandler = Callable[[DataFrame, int], None]


def start(
    name: str,
    stream_df: DataFrame,
    store: Store,
    handler: BatchHandler,
    every: str | None,
) -> StreamingQuery:
    """Start or resume the query ``name``. After a failure, ``handler`` reprocesses the last batch.

    ``every`` is the trigger interval, such as "10 minutes". If it is None, the query processes all
    available data and then stops.
    """
    return _writer(name, stream_df, store, handler, every).start()


def start_aggregation(
    name: str,
    totals_df: DataFrame,
    store: Store,
    handler: BatchHandler,
    every: str | None,
) -> StreamingQuery:
    """Start a low-cardinality aggregation in complete output mode; otherwise the same as ``start``.

    Every state partition writes files in every batch, and Spark fixes the partition count from the
    session config at query start. The state is small, so the count is capped at the core count.
    """
    spark = totals_df.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(
        conf_key, min(int(original_value), spark.sparkContext.defaultParallelism)
    )
    try:
        return (
            _writer(name, totals_df, store, handler, every)
            .outputMode("complete")
            .start()
        )
    finally:
        spark.conf.set(conf_key, original_value)


def with_batch_partition(layout: Layout, partition_by: Sequence[str] = ()) -> Layout:
    """Return ``layout`` partitioned by batch, so that a replay overwrites only its own output."""
    return Layout({**layout.columns, "batch": "bigint"}, ["batch", *partition_by])


def write_batch(table: Table, df: DataFrame, batch_id: int) -> None:
    """Overwrite one batch partition of a table whose layout comes from ``with_batch_partition``."""
    columns = {
        name: dtype for name, dtype in table.layout.columns.items() if name != "batch"
    }
    layout = Layout(columns, table.layout.partition_by[1:])
    batch_table = Table(table.spark, f"{table.path}/batch={batch_id}", layout)
    batch_table.overwrite(batch_table.clustered(df) if layout.partition_by else df)


def _writer(
    name: str,
    stream_df: DataFrame,
    store: Store,
    handler: BatchHandler,
    every: str | None,
) -> DataStreamWriter:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(handler).trigger(**trigger)
    return writer.option("checkpointLocation", f"{store.root}/checkpoints/{name}")
