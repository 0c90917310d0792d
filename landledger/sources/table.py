"""File-based tables with an explicit schema and retry-safe writes."""

from __future__ import annotations

import posixpath
import secrets
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json


@dataclass(frozen=True)
class Layout:
    """A table's column names and SQL types, partition columns and file format."""

    columns: Mapping[str, str]
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())


@dataclass(frozen=True)
class Table:
    """A single-writer table at ``path``. Reads return an empty DataFrame until it is written."""

    spark: SparkSession
    path: str
    layout: Layout

    def exists(self) -> bool:
        file_system, path = self._location()
        return file_system.exists(path)

    def read(self, partitions_df: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions in ``partitions_df``.

        ``partitions_df`` contains values for some or all of the partition columns.
        """
        layout = self.layout
        if not self.exists():
            return self._no_rows()
        reader = self.spark.read.format(layout.format).options(**layout.options)
        df = (
            reader.schema(layout.schema)
            .load(self.path)
            .selectExpr(*self._read_columns())
        )
        return df if partitions_df is None else df.where(self._is_in(partitions_df))

    def read_picked(
        self, partitions_df: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read and filter the given partitions. Use when the matching rows are in few files.

        A first pass scans the filter columns to find matching files; only those are read in full.
        """
        df = self.read(partitions_df)
        file_name = col("_metadata.file_name")
        if not self.exists():
            return filter_fn(df)
        matching_files = (
            filter_fn(df.withColumn("file", file_name))
            .select("file")
            .distinct()
            .collect()
        )
        return filter_fn(df.where(file_name.isin([name for (name,) in matching_files])))

    def scan(self) -> DataFrame:
        """Read the table for expensive per-row work, repartitioning if it has too few splits."""
        df = self.read()
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df
            if 2 * df.rdd.getNumPartitions() > parallelism
            else df.repartition(parallelism)
        )

    def stream(self, files_per_batch: int) -> DataFrame:
        """Return a streaming DataFrame that picks up new files in the table directory."""
        reader = self.spark.readStream.format(self.layout.format).options(
            **self.layout.options
        )
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.schema(self.layout.schema).load(self.path)

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition columns to write fewer files; Spark splits skewed partitions."""
        return df.hint("rebalance", *self.layout.partition_by)

    def create(self, df: DataFrame) -> None:
        """Write a new table to a temporary path and rename it into place once complete."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_table = Table(self.spark, f"{self.path}.{uuid.uuid4().hex}", self.layout)
        temp_table.append(df)
        file_system, path = self._location()
        if not file_system.rename(temp_table._location()[1], path):
            raise OSError(f"could not create {self.path}")

    def append(self, df: DataFrame) -> None:
        # With the default attempt ID, this job would also commit task files left by a killed job.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(df).options(**attempt_options).mode("append").save(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._writer(df).save(
            self.path, mode="overwrite", partitionOverwriteMode="static"
        )

    def replace(self, df: DataFrame, partitions_df: DataFrame | None = None) -> None:
        """Overwrite the partitions in ``df`` and truncate any others in ``partitions_df``."""
        if not self.exists():
            self.append(df)
            return
        partition_filter = None if partitions_df is None else self._is_in(partitions_df)
        previous_files = (
            set() if partition_filter is None else self._first_files(partition_filter)
        )
        self._writer(df).save(
            self.path, mode="overwrite", partitionOverwriteMode="dynamic"
        )
        if previous_files:
            for stale_file in previous_files & self._first_files(partition_filter):
                self._truncate(stale_file)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        layout = self.layout
        casts = [
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in layout.columns.items()
        ]
        writer = (
            df.selectExpr(*casts).write.format(layout.format).options(**layout.options)
        )
        return writer.partitionBy(*layout.partition_by)

    def _read_columns(self) -> list[str]:
        """Build select expressions that coalesce null string partition values to empty strings.

        Partition paths do not distinguish the two, and string partition columns are never null.
        """
        return [
            (
                f"coalesce(`{name}`, '') AS `{name}`"
                if name in self.layout.partition_by and dtype == "string"
                else f"`{name}`"
            )
            for name, dtype in self.layout.columns.items()
        ]

    def _is_in(self, partitions_df: DataFrame) -> Column:
        """Build a predicate from literal partition values so that Spark can prune partitions."""
        columns = [
            column
            for column in self.layout.partition_by
            if column in partitions_df.columns
        ]
        key = to_json(struct(*columns))
        return key.isin(
            [value for (value,) in partitions_df.select(key).distinct().collect()]
        )

    def _first_files(self, partition_filter: Column) -> set[str]:
        """Return one file URI per matching non-empty partition. Each write uses new file names."""
        files_df = (
            self.read()
            .where(partition_filter)
            .withColumn("file", col("_metadata.file_path"))
        )
        first_files_df = files_df.groupBy(*self.layout.partition_by).agg(
            F.min("file").alias("file")
        )
        return {row.file for row in first_files_df.collect()}

    def _truncate(self, file_uri: str) -> None:
        """Overwrite the partition containing ``file_uri`` with an empty DataFrame."""
        layout = self.layout
        empty_df = self._no_rows().drop(*layout.partition_by)
        partition_layout = Layout(
            dict(empty_df.dtypes), (), layout.format, layout.options
        )
        Table(
            self.spark, unquote(posixpath.dirname(file_uri)), partition_layout
        ).overwrite(empty_df)

    def _no_rows(self) -> DataFrame:
        nulls = [
            lit(None).cast(dtype).alias(name)
            for name, dtype in self.layout.columns.items()
        ]
        return self.spark.range(0).select(*nulls).where(lit(False))

    def _location(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
