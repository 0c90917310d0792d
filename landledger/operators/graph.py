"""Connected components and breadth-first search on graphs given as edge DataFrames."""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    size,
    xxhash64,
)

from landledger import scratch
from landledger.operators.joins import Lookup

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STEPS_PER_CHECKPOINT = 16


def connected_components(
    edges: DataFrame, edges_in_memory: int = 2_000_000, scope: str | None = "biome"
) -> DataFrame:
    """Label each ``node`` of the edges ``a, b`` with its ``component``, the ID of a member node.

    If ``scope`` is set, node IDs are local to that string column, which is returned first.

    Each task contracts its edges, ``edges_in_memory`` at a time, into star graphs. Nodes that
    appear in several stars connect those stars' roots, which gives a smaller graph for the next
    level. Roots are chosen in hash order, so the graph shrinks by a constant factor per level
    regardless of its diameter, and no task needs to hold a whole component in memory.
    """
    edges = edges.select((col(scope) if scope else lit("")).alias("scope"), "a", "b")
    levels = []
    for depth in itertools.count():
        node_roots, metrics = scratch.checkpoint_with_metrics(
            _compute_node_roots(edges, edges_in_memory, seed=depth),
            n_links=F.sum(2 * (size("roots") - 1)),
        )
        levels.append(
            node_roots.select("scope", "node", array_min("roots").alias("component"))
        )
        if not metrics["n_links"]:
            break
        # Coalesce because more edges per partition means fewer levels to converge.
        edges = _build_root_edges(node_roots).coalesce(
            math.ceil(metrics["n_links"] / edges_in_memory)
        )
    components = levels.pop()
    for level in reversed(levels):
        component_mapping = components.toDF("scope", "component", "merged")
        components = level.join(
            component_mapping, ["component", "scope"], "left"
        ).select("scope", "node", coalesce("merged", "component").alias("component"))
    return (
        components.withColumnRenamed("scope", scope)
        if scope
        else components.drop("scope")
    )


def nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Run BFS over ``edges`` (``biome, parent, child``) from ``origins`` (``biome, node, origin``).

    Returns each reachable node with its distance ``n_steps`` and the smallest nearest ``origin``.
    """
    frontier = Lookup.measured(origins.select("biome", "node", "origin"))
    visited = frontier.rows.withColumn("n_steps", lit(0))
    for step in itertools.count(1):
        children = frontier.attach(
            edges.withColumnRenamed("parent", "node"), ["node", "biome"]
        )
        reached = children.groupBy(col("child").alias("node"), "biome").agg(
            F.min("origin").alias("origin")
        )
        frontier = Lookup.measured(
            reached.join(visited, ["node", "biome"], "left_anti")
        )
        if frontier.is_empty:
            return visited
        visited = visited.unionByName(frontier.rows.withColumn("n_steps", lit(step)))
        if step % _STEPS_PER_CHECKPOINT == 0:
            visited = scratch.checkpoint(visited.hint("rebalance"))


def _compute_node_roots(edges: DataFrame, edges_in_memory: int, seed: int) -> DataFrame:
    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches, edges_in_memory):
            yield from _local_components_by_scope(chunk)

    ranks = [xxhash64(side, lit(seed)).alias(f"rank_{side}") for side in "ab"]
    # Sorting keeps a node's edges together and makes the output deterministic across task retries.
    sorted_edges = edges.select("scope", "a", "b", *ranks).sortWithinPartitions(
        "a", "b", "scope"
    )
    local_roots = sorted_edges.mapInArrow(
        contract_partition, "scope string, node bigint, root bigint"
    )
    return local_roots.groupBy("node", "scope").agg(collect_set("root").alias("roots"))


def _build_root_edges(node_roots: DataFrame) -> DataFrame:
    """Build edges in both directions between roots that share a node, partitioned by root."""
    edges = node_roots.select(
        "scope", array_min("roots").alias("a"), explode("roots").alias("b")
    )
    bidirectional = edges.where("a != b").selectExpr(
        "scope", "stack(2, a, b, b, a) AS (a, b)"
    )
    return bidirectional.distinct().hint("rebalance", "scope", "a")


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            buffer.append(batch.slice(start, chunk_size))
            if sum(part.num_rows for part in buffer) >= chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _local_components_by_scope(edges: pa.Table) -> Iterator[pa.RecordBatch]:
    scopes = edges["scope"].combine_chunks().dictionary_encode()
    codes = scopes.indices.to_numpy()
    endpoints = np.stack([edges[name].to_numpy() for name in ("a", "b")])
    ranks = np.stack([edges[name].to_numpy() for name in ("rank_a", "rank_b")])
    for code, scope in enumerate(scopes.dictionary):
        nodes, roots = _local_components(
            endpoints[:, codes == code], ranks[:, codes == code]
        )
        yield pa.record_batch(
            [pa.repeat(scope, len(nodes)), nodes, roots], ["scope", "node", "root"]
        )


def _local_components(
    endpoints: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of a 2 x n edge array and the lowest-ranked node in each one's component."""
    nodes, first_index, inverse = np.unique(
        endpoints.ravel(), return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks.ravel()[first_index], kind="stable")
    active_edges = np.argsort(rank_order)[inverse].reshape(endpoints.shape)
    parent = np.arange(len(nodes))
    while active_edges.size:
        np.minimum.at(parent, active_edges.max(axis=0), active_edges.min(axis=0))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
        active_edges = parent[active_edges]
        active_edges = active_edges[:, active_edges[0] != active_edges[1]]
    return nodes[rank_order], nodes[rank_order][parent]
