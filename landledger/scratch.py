"""Working storage in the folder that ``spark.checkpoint.dir`` names, which outlives executors.

What queries write for their caller goes to ``results`` in that folder. Everything else there is
intermediate and can be expired once the application that wrote it has ended.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="landledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``results`` for output that the caller may want to keep."""
    return f"{shared_folder(spark)}/results/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage."""
    shared_folder(df.sparkSession)
    with _shuffle_cleanup_enabled(df.sparkSession):
        return df.select("*").checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(df.observe(observation, *metric_cols)), observation.get


def materialize(
    df: DataFrame, options: Mapping[str, str | int] | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, enabling column pruning and predicate pushdown."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/work/{uuid.uuid4().hex}"
    with _shuffle_cleanup_enabled(spark):
        df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make queries planned in this context delete their shuffle files as soon as they finish.

    Otherwise, cleanup waits for garbage collection. Use this for queries whose results are written
    to storage, since nothing will be recomputed from their shuffle files.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
