"""Streaming queries that load the fact table and update the dashboard's data files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from landledger import scratch
from landledger.operators import control, facts
from landledger.operators.dimensions import Dimensions
from landledger.operators.joins import Lookup
from landledger.plans import runs
from landledger.sources import rewrites
from landledger.sources.site import Site
from landledger.sources.store import LAYOUTS, Store
from landledger.sources.table import Layout, Table
from landledger.streaming import batches


def quarantine(store: Store) -> Table:
    """Return the table where ``start_append`` quarantines facts with a null key column."""
    return store.table(
        "streamed_fact_quarantine",
        batches.with_batch_partition(LAYOUTS["fact_quarantine"]),
    )


def start_append(
    arriving: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends incoming facts to the store's fact table, deduplicated by key.

    Keys are checked against the table itself. Unlike watermarked state, it never expires, so a
    duplicate that arrives years later is skipped just like a replayed batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batches.write_batch(
            quarantine(store), facts.get_null_key_facts(batch_df), batch_id
        )
        facts.append_batch(rewrites.fact_table(store), batch_df)

    return batches.start("append", arriving, store, process_batch, every)


def start_totals(
    arriving: DataFrame, store: Store, site: Site, every: str | None = None
) -> StreamingQuery:
    """Add incoming facts to the totals in the site's data files, which must not yet include them.

    On first start, the existing totals are saved as a baseline snapshot. Incremental totals are
    kept in Spark's streaming state, which grows with the number of periods and zones, not facts.
    A dataset's files are rewritten when their fact count differs from the baseline plus the
    incremental totals. This also repairs partial writes left by a failed batch.
    """
    totals_df = facts.zone_totals(facts.resolved_facts(arriving, Dimensions(store)))
    run_log = store.table("run_control")
    baseline_table = store.table("opening_totals", Layout(dict(totals_df.dtypes)))
    if not baseline_table.exists():
        baseline_table.create(site.read("data"))

    def count_facts(df: DataFrame) -> DataFrame:
        return df.groupBy("id_data").agg(F.sum("n_features").alias("n_rows"))

    def process_batch(state_df: DataFrame, batch_id: int) -> None:
        state_df = scratch.checkpoint(
            facts.merge_zone_totals(state_df.unionByName(baseline_table.read()))
        )
        changed_datasets = Lookup.measured(
            count_facts(state_df).subtract(count_facts(site.read("data")))
        )
        site.write(
            "data",
            changed_datasets.attach(state_df, ["id_data"], "left_semi"),
            changed_datasets.rows,
        )
        log_entry_df = changed_datasets.rows.select(
            lit(f"batch-{batch_id}").alias("data_version"),
            zeroifnull(F.sum("n_rows")).alias("n_rows"),
            lit(control.SUCCESS).alias("status"),
        )
        unlogged_df = log_entry_df.join(
            control.successful_runs(run_log.read(), "publish"),
            "data_version",
            "left_anti",
        )
        control.log_run(run_log, "publish", unlogged_df, runs.now())

    return batches.start_aggregation("totals", totals_df, store, process_batch, every)
