"""Raises one alert per reserve, biome and year when the cleared area reaches a threshold.

State is stored in a ledger of cleared area per publication timestamp. Late data can only move the
alert time earlier, so all later entries are compacted into the entry at that time. A reserve's
ledger therefore stops growing once its alert is triggered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from landledger import scratch
from landledger.conventions import RESERVES
from landledger.operators import shapes, zone_join
from landledger.operators.dimensions import Dimensions
from landledger.operators.running_sum import with_running_sum
from landledger.sources.store import Store
from landledger.sources.table import Layout, Table
from landledger.streaming import batches

_KEY_COLUMNS = {"gid": "bigint", "biome": "string", "map_year": "int"}
_TOTAL_COLUMNS = {"n_clearings": "bigint", "area_deg2": "double"}
_ALERTS_LAYOUT = Layout({**_KEY_COLUMNS, "reached_at": "timestamp", **_TOTAL_COLUMNS})
_LEDGER_LAYOUT = Layout(
    {**_KEY_COLUMNS, "micros": "bigint", **_TOTAL_COLUMNS, "reached": "boolean"}
)


def alerts(store: Store) -> Table:
    """Return the alerts table, with the time the threshold was reached and the current totals."""
    return store.table("reserve_alerts", _ALERTS_LAYOUT)


def start_alerts(
    source: DataFrame,
    store: Store,
    threshold_deg2: float = 2e-6,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``alerts`` from clearings with a non-null ``published_at``."""
    reserve_index = zone_join.ZoneIndex(Dimensions(store).zones([RESERVES]))

    def get_ledger(batch_id: int) -> Table:
        # Alternate between two tables so a replayed batch can still read the previous state.
        return store.table(f"reserve_ledger_{batch_id % 2}", _LEDGER_LAYOUT)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        entries_df = zone_join.clip_overlapping(
            reserve_index.candidates(shapes.footprints(batch_df))
        ).select(
            *_KEY_COLUMNS,
            unix_micros("published_at").alias("micros"),
            lit(1).alias("n_clearings"),
            col("overlap_deg2").alias("area_deg2"),
        )
        if batch_id > 0:
            entries_df = entries_df.unionByName(
                get_ledger(batch_id - 1).read().drop("reached")
            )
        get_ledger(batch_id).overwrite(_compact_ledger(entries_df, threshold_deg2))
        alerts(store).overwrite(_get_triggered_alerts(get_ledger(batch_id).read()))

    published_df = shapes.labelled(source).where(isnotnull("published_at"))
    return batches.start("alerts", published_df, store, process_batch, every)


def _compact_ledger(entries_df: DataFrame, threshold: float) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    totals_df = scratch.materialize(
        entries_df.groupBy(*_KEY_COLUMNS, "micros").agg(*sum_exprs)
    )
    cumulative_df = with_running_sum(
        totals_df, _KEY_COLUMNS, "micros", "area_deg2", "so_far"
    )
    flagged_df = cumulative_df.withColumn("reached", col("so_far") >= threshold)
    pre_alert_micros = when(~col("reached"), col("micros"))
    return flagged_df.groupBy(*_KEY_COLUMNS, "reached", pre_alert_micros).agg(
        F.min("micros").alias("micros"), *sum_exprs
    )


def _get_triggered_alerts(ledger_df: DataFrame) -> DataFrame:
    reached_at = timestamp_micros(F.min(when(col("reached"), col("micros"))))
    totals_df = ledger_df.groupBy(*_KEY_COLUMNS).agg(
        reached_at.alias("reached_at"),
        *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS],
    )
    return totals_df.where(isnotnull("reached_at"))
