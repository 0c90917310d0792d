"""Monitors deliveries for each biome and year by sessionizing rows on publication time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lit,
    make_timestamp,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from landledger.conventions import UNIT_KEY
from landledger.operators import shapes
from landledger.sources.store import Store
from landledger.sources.table import Layout, Table
from landledger.streaming import batches

_LAYOUT = Layout(
    {
        "biome": "string",
        "map_year": "int",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "n_rows": "bigint",
        "n_late": "bigint",
    }
)
_MICROS_PER_HOUR = 3_600_000_000


def deliveries(store: Store) -> Table:
    """Return the deliveries table, with one row per delivery.

    ``n_late`` counts the rows published after the end of their map year (UTC).
    """
    return store.table("deliveries", _LAYOUT)


def start_monitor(
    source: DataFrame, store: Store, pause_hours: int = 12, every: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``deliveries``. A gap of at least ``pause_hours`` ends a delivery.

    Rows are counted in tumbling windows of ``pause_hours``, which allows partial aggregation before
    the shuffle; session windows would send an entire biome and year to one task. There is no
    watermark, so late data is always counted and may merge two deliveries.
    """
    gap_micros = pause_hours * _MICROS_PER_HOUR
    next_year_start = make_timestamp(
        col("map_year") + 1, *map(lit, [1, 1, 0, 0, 0, "UTC"])
    )
    windows_df = (
        shapes.labelled(source)
        .groupBy(*UNIT_KEY, window("published_at", f"{pause_hours} hours"))
        .agg(
            F.min("published_at").alias("started_at"),
            F.max("published_at").alias("ended_at"),
            count("*").alias("n_rows"),
            count_if(col("published_at") >= next_year_start).alias("n_late"),
        )
    )

    def process_batch(state_df: DataFrame, batch_id: int) -> None:
        deliveries(store).overwrite(_sessionize_windows(state_df, gap_micros))

    return batches.start_aggregation(
        "deliveries", windows_df, store, process_batch, every
    )


def _sessionize_windows(windows_df: DataFrame, min_gap_micros: int) -> DataFrame:
    window_spec = Window.partitionBy(*UNIT_KEY).orderBy("started_at")
    gap_micros = unix_micros("started_at") - lag(unix_micros("ended_at")).over(
        window_spec
    )
    flagged_df = windows_df.withColumn("follows_pause", gap_micros >= min_gap_micros)
    sessions_df = flagged_df.withColumn(
        "delivery", count_if("follows_pause").over(window_spec)
    )
    return sessions_df.groupBy(*UNIT_KEY, "delivery").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_late").alias("n_late"),
    )
