"""Streams JSON files with caller-specified names from the executors.

Spark's built-in writers generate file names that a browser cannot predict. This module writes
through PyArrow file systems instead, which support local, HDFS and object store paths.
"""

from __future__ import annotations

import itertools
import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from landledger import scratch

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILES_PER_BATCH = 1000


def write_lists(items_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one JSON file per ``path`` under ``output_dir`` and return ``path, n_items, n_bytes``.

    Each file contains the ``opening`` prefix, the ``item`` values sorted by ``order``, then ``]}``.
    Files are streamed rather than held in memory, and become visible only once complete. Task
    retries are idempotent.
    """
    output_uri = _qualify_path(items_df, output_dir)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(output_uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        file_stats = (
            _write_file(file_system, root, path, prefix, (item for *_, item in group))
            for (path, prefix), group in itertools.groupby(rows, lambda row: row[:2])
        )
        while stats_batch := list(itertools.islice(file_stats, _FILES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(stats_batch)

    sorted_df = items_df.repartition("path").sortWithinPartitions("path", "order")
    content_df = sorted_df.select("path", "opening", "item")
    return scratch.checkpoint(
        content_df.mapInArrow(
            write_partition, "path string, n_items long, n_bytes long"
        )
    )


def _write_file(
    file_system: fs.FileSystem, root: str, path: str, prefix: str, items: Iterable[str]
) -> dict[str, str | int]:
    if ".." in path.split("/"):
        raise ValueError(f"the file name {path!r} leads out of its folder")
    target_path = f"{root}/{path}"
    temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}"
    file_system.create_dir(posixpath.dirname(target_path))
    with file_system.open_output_stream(temp_path, buffer_size=1 << 16) as out:
        for n_items, item in enumerate(items, 1):
            out.write(((prefix if n_items == 1 else ",") + item).encode())
        out.write(b"]}")
        n_bytes = out.tell()
    file_system.move(temp_path, target_path)
    return {"path": path, "n_items": n_items, "n_bytes": n_bytes}


def _qualify_path(df: DataFrame, directory: str) -> str:
    """Resolve ``directory`` to a fully qualified URI using Spark's Hadoop configuration."""
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    qualified_path = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(
        path
    )
    return qualified_path.toUri().toASCIIString()
