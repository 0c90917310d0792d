"""Crash-safe overwrites of the fact table's period partitions.

Spark deletes a partition's files before moving the new ones in, and facts from other loaders cannot
be rebuilt. To prevent data loss, the new data is first staged next to the table and the rewrite is
recorded as pending in a journal. The next job to open the table completes any pending rewrite.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, some

from landledger.sources.store import FACT_COLUMNS, Store
from landledger.sources.table import Layout, Table

_JOURNAL_LAYOUT = Layout({"rewrite": "string", "finished": "boolean"})


def fact_table(store: Store) -> Table:
    """Return the store's fact table after completing any interrupted rewrites."""
    journal = _journal_table(store)
    if journal.exists():
        status_df = (
            journal.read().groupBy("rewrite").agg(some("finished").alias("finished"))
        )
        for pending in status_df.where("NOT finished").collect():
            _commit_rewrite(store, pending.rewrite)
    return store.table("features")


def replace_periods(store: Store, facts_df: DataFrame, periods_df: DataFrame) -> None:
    """Overwrite the given periods with ``facts_df``, which may be read from the table itself."""
    rewrite_id = uuid.uuid4().hex
    staging_table = _staged_facts_table(store, rewrite_id)
    staging_table.append(facts_df)
    _staged_periods_table(store, rewrite_id).append(periods_df)
    _append_journal_entry(store, rewrite_id, finished=False)
    _commit_rewrite(store, rewrite_id)
    staging_table.overwrite(store.read("features").limit(0))


def _commit_rewrite(store: Store, rewrite_id: str) -> None:
    table = store.table("features")
    table.replace(
        table.clustered(_staged_facts_table(store, rewrite_id).read()),
        _staged_periods_table(store, rewrite_id).read(),
    )
    _append_journal_entry(store, rewrite_id, finished=True)


def _append_journal_entry(store: Store, rewrite_id: str, finished: bool) -> None:
    entry = {"rewrite": lit(rewrite_id), "finished": lit(finished)}
    _journal_table(store).append(
        store.spark.range(1, numPartitions=1).withColumns(entry)
    )


def _journal_table(store: Store) -> Table:
    return _sidecar_table(store, "journal", _JOURNAL_LAYOUT)


def _staged_facts_table(store: Store, rewrite_id: str) -> Table:
    return _sidecar_table(store, f"{rewrite_id}/facts", Layout(FACT_COLUMNS))


def _staged_periods_table(store: Store, rewrite_id: str) -> Table:
    return _sidecar_table(
        store, f"{rewrite_id}/periods", Layout({"id_period": "bigint"})
    )


def _sidecar_table(store: Store, name: str, layout: Layout) -> Table:
    return Table(store.spark, f"{store.table('features').path}.rewrites/{name}", layout)
