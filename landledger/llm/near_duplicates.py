"""Cluster near-duplicate documents using Order MinHash buckets, verified by banded alignment.

Two texts match if their word shingle sequences can be aligned so that at least ``similarity`` of
the columns are equal. This score is their Jaccard similarity when the shared shingles are in the
same order, and lower when they are reordered. Clusters are connected components of the match graph.

Buckets are neither capped in size nor expanded into all pairs:

1. Texts with identical word sequences are deduplicated.
2. Each bucket member is aligned with the member that has the lowest ID. This resolves almost all
   buckets.
3. If the other members still span several clusters, they may match each other. All candidate
   pairs among them are found through their rarest shingles, and are also aligned.

Texts without words, including nulls, form one cluster. Rows with the same ID are one document,
which matches anything that any of its texts matches. Rows with a null ID have no cluster and are
always kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from landledger import scratch
from landledger.llm import batches
from landledger.llm.order_minhash import Shingles, has_alignment, band_keys
from landledger.operators import graph

_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    shingle_words: int = 5
    similarity: float = 0.8
    # Texts of similarity s share a band with probability about s ** (band_samples * sample_size).
    # The default false negative rate is 7 in 10,000 at s = 0.8 and 1 in 100 million at s = 0.9.
    n_bands: int = 24
    band_samples: int = 3
    sample_size: int = 2


def classes(
    docs: DataFrame, nearness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the lowest ID in its cluster."""
    clustered = docs.select("doc_id").join(
        _find_duplicate_clusters(docs, nearness), "doc_id", "left"
    )
    return clustered.select("doc_id", coalesce("class_id", "doc_id").alias("class_id"))


def deduplicate(
    docs: DataFrame, nearness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per cluster, from the document with the lowest ID.

    Each task deduplicates by ID before the shuffle, so it emits only one row even for a hot key.
    """
    duplicates = _find_duplicate_clusters(docs, nearness).where("doc_id != class_id")
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("row.text"))
    )
    unique_by_id = rows.withColumn("repeat", row_number).where("repeat = 1")
    deduplicated = unique_by_id.join(duplicates, "doc_id", "left_anti").select("row.*")
    return deduplicated.union(docs.where("doc_id IS NULL"))


def _find_duplicate_clusters(docs: DataFrame, nearness: SimilarityConfig) -> DataFrame:
    """Return ``doc_id, class_id`` for the documents with at least one match."""
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    sketches = scratch.checkpoint(_sketch(texts, nearness))
    canonical_ids = scratch.checkpoint(
        sketches.groupBy("digest").agg(F.min("doc_id").alias("a"))
    )
    sketches = scratch.checkpoint(
        sketches.join(canonical_ids, "digest").withColumnRenamed("doc_id", "b")
    )
    exact_duplicates = sketches.where("a != b").select("a", "b")

    members = sketches.where("a = b").select(explode("bands").alias("bucket"), "b")
    buckets = members.groupBy("bucket").agg(
        F.min("b").alias("a"), count("*").alias("n")
    )
    star_edges = members.join(
        scratch.checkpoint(buckets.where("n > 1")), "bucket"
    ).where("a != b")
    star_edges = scratch.checkpoint(star_edges)
    pairs = scratch.checkpoint(star_edges.select("a", "b").distinct())
    candidate_ids = pairs.select(explode(array("a", "b")).alias("doc_id")).distinct()
    texts = scratch.checkpoint(
        texts.join(candidate_ids, "doc_id", "left_semi").distinct()
    )
    clusters = _connected_components(
        _aligned(pairs, texts, nearness).unionByName(exact_duplicates)
    )

    unresolved, metrics = scratch.checkpoint_with_metrics(
        _find_unresolved_members(star_edges, clusters), n=count("*")
    )
    if not metrics["n"]:
        return clusters
    cross_edges, metrics = scratch.checkpoint_with_metrics(
        _find_cross_cluster_edges(unresolved, texts, nearness), n=count("*")
    )
    return (
        _connected_components(cross_edges.union(clusters)) if metrics["n"] else clusters
    )


def _sketch(texts: DataFrame, nearness: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> batches.Columns:
        shingles = Shingles.of(batch["text"], nearness.shingle_words)
        keys = band_keys(
            shingles, nearness.n_bands, nearness.band_samples, nearness.sample_size
        )
        return {
            "doc_id": batch["doc_id"],
            "digest": [xxhash.xxh3_128_digest(hashes) for hashes in shingles.by_text()],
            "bands": list(keys.astype(np.int64)),
        }

    schema = "doc_id bigint, digest binary, bands array<bigint>"
    # Every permutation scans all of a slice's shingles, so they should fit in the CPU cache.
    return batches.map_texts(texts, sketch_batch, schema, slice_bytes=512 << 10)


def _aligned(
    pairs: DataFrame, texts: DataFrame, nearness: SimilarityConfig
) -> DataFrame:
    """Return the ``pairs`` whose documents ``a`` and ``b`` meet the similarity threshold."""
    columns = pairs.columns

    def verify_pairs(batch: pa.RecordBatch) -> batches.Columns:
        sides = [
            Shingles.of(batch[name], nearness.shingle_words)
            for name in ("text", "other")
        ]
        sequence_pairs = zip(*(side.by_text() for side in sides))
        matches = batch.filter(
            [has_alignment(a, b, nearness.similarity) for a, b in sequence_pairs]
        )
        return {name: matches[name] for name in columns}

    other_texts = texts.select(
        col("doc_id").alias("b"),
        make_valid_utf8(coalesce("text", lit(""))).alias("other"),
    )
    with_texts = pairs.join(other_texts, "b").join(
        texts.withColumnRenamed("doc_id", "a"), "a"
    )
    return scratch.checkpoint(batches.map_texts(with_texts, verify_pairs, pairs.schema))


def _connected_components(edges: DataFrame) -> DataFrame:
    nodes = graph.connected_components(edges, scope=None)
    nodes = scratch.checkpoint(nodes.select(col("node").alias("doc_id"), "component"))
    cluster_ids = scratch.checkpoint(
        nodes.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    )
    return scratch.checkpoint(nodes.join(cluster_ids, "component").drop("component"))


def _find_unresolved_members(star_edges: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return ``doc_id, class_id`` for members sharing a bucket with members of another cluster."""
    members = star_edges.where("n > 2").select("bucket", col("b").alias("doc_id"))
    members = members.join(clusters, "doc_id", "left")
    members = scratch.checkpoint(
        members.withColumn("class_id", coalesce("class_id", "doc_id"))
    )
    buckets = members.groupBy("bucket").agg(
        (F.min("class_id") < F.max("class_id")).alias("mixed")
    )
    unresolved = members.join(
        scratch.checkpoint(buckets.where("mixed")), "bucket", "left_semi"
    )
    return unresolved.select("doc_id", "class_id").distinct()


def _find_cross_cluster_edges(
    members: DataFrame, texts: DataFrame, nearness: SimilarityConfig
) -> DataFrame:
    """Return enough ``a, b`` edges to connect any two clusters that have matching ``members``.

    Each member is joined to clusters instead of individual documents. It is aligned with a
    cluster's best candidate first, and with all candidates in the size bounds only if that fails.
    """
    rare_shingles = scratch.checkpoint(
        _rare_shingles(members.join(texts, "doc_id"), nearness)
    )
    # For the shorter text of a matching pair, the bound on the other's size is at least its own.
    shorter = rare_shingles.where("reach >= size").toDF(
        "shingle", "a", "class_a", "size_a", "reach_a"
    )
    longer = rare_shingles.withColumnRenamed("doc_id", "b")
    within_bounds = expr("size_a <= least(size, reach) AND size <= reach_a")

    cluster_index = shorter.groupBy("shingle", "class_a").agg(
        F.min("size_a").alias("size_a"),
        F.max("reach_a").alias("reach_a"),
        F.max(struct("reach_a", "a")).alias("best"),
    )
    candidates = longer.join(scratch.checkpoint(cluster_index), "shingle")
    candidates, metrics = scratch.checkpoint_with_metrics(
        candidates.where(within_bounds & expr("class_a != class_id")), n=count("*")
    )
    best_pairs = candidates.groupBy("b", "class_a").agg(F.max("best")["a"].alias("a"))
    if not metrics["n"]:
        return best_pairs.select("a", "b")
    matched = _aligned(best_pairs, texts, nearness)

    unmatched = candidates.drop("size_a", "reach_a", "best").join(
        matched, ["b", "class_a"], "left_anti"
    )
    fallback_pairs = (
        unmatched.join(shorter, ["shingle", "class_a"])
        .where(within_bounds)
        .select("a", "b")
    )
    return matched.select("a", "b").union(
        _aligned(fallback_pairs.distinct(), texts, nearness)
    )


def _rare_shingles(members: DataFrame, nearness: SimilarityConfig) -> DataFrame:
    """Return ``shingle, doc_id, class_id, size, reach`` for shingles that can be a match's rarest.

    Two texts overlap at most in their rarest shared shingle and the more frequent ones. This gives
    ``reach``, an upper bound on the other text's size (positional filtering, Xiao et al. 2008).
    """

    def explode_shingles(batch: pa.RecordBatch) -> batches.Columns:
        shingles = Shingles.of(batch["text"], nearness.shingle_words)
        metadata = batch.drop_columns("text").take(shingles.rows)
        return {
            **dict(zip(metadata.column_names, metadata.columns)),
            "size": shingles.counts[shingles.rows],
            "shingle": shingles.labelled().view(np.int64),
        }

    schema = (
        "doc_id bigint, class_id bigint, text_hash int, size bigint, shingle bigint"
    )
    hashed = members.withColumn("text_hash", F.hash("text"))
    occurrences = scratch.checkpoint(
        batches.map_texts(hashed, explode_shingles, schema)
    )
    shared_shingles = scratch.checkpoint(
        occurrences.groupBy("shingle").count().where("count > 1")
    )
    frequency_window = Window.partitionBy("doc_id", "text_hash").orderBy(
        desc("count"), "shingle"
    )
    max_overlap = F.row_number().over(frequency_window)
    max_match_size = (
        max_overlap * (1 + 1 / nearness.similarity) - col("size") + _EPSILON
    )
    return (
        occurrences.join(shared_shingles, "shingle")
        .select("shingle", "doc_id", "class_id", "size", max_match_size.alias("reach"))
        .where(col("reach") >= nearness.similarity * col("size"))
    )
