"""Score documents with a distributed, unpruned n-gram model trained on the corpus itself.

The model of a large corpus does not fit on one machine, so it is never built in full or collected:

1. Documents are tokenised once, into blocks of a few hundred thousand tokens.
2. For each n-gram order, every block's distinct n-grams and counts are hash-partitioned into
   shards. Each shard sums the counts and returns the totals to each block in request order. Even
   the most frequent word is therefore shuffled only once per block, and responses need no keys.
3. Each block uses these totals to build and traverse the part of the backoff automaton reachable
   from its texts. The scores match those of the full automaton.

N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from landledger import scratch
from landledger.llm import batches
from landledger.llm.backoff_automaton import END, Automaton, Tokens
from landledger.llm.words import TokenizedTexts, run_starts

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, trains array<boolean>, labels binary, hashes binary, "
    "n_tokens bigint, n_training bigint"
)
_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)
# Rows are megabytes each, so Parquet must check page and row group sizes after every row.
_LARGE_ROW_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": "false",
}
_END_HASH = np.uint64(0x5851F42D4C957F2D)


def score(
    docs: DataFrame,
    trains: Column,
    order: int = 3,
    prior: float = 1000.0,
    block_bytes: int = 2 << 20,
    shard_tokens: int = 1_000_000,
) -> DataFrame:
    """Train on the rows where ``trains`` is true, then score every row.

    Tokens are the ASCII-lowercased words plus one end token; a null text has only the end token.
    Returns ``doc_id``, ``held_out`` (``trains`` is false or null), ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, and the text's log10 probability under an add-one
    unigram model (``base_score``) and the n-gram model (``score``). A context seen ``prior`` times
    has the same weight as its backoff context. Duplicate rows are each counted and scored.
    Without training rows, every token has probability 1.
    """
    rows = docs.select("doc_id", coalesce(trains, lit(False)).alias("trains"), "text")
    blocks = batches.map_texts(rows, _tokenize, _BLOCK_SCHEMA, block_bytes)
    blocks = scratch.materialize(
        blocks.withColumn("block", monotonically_increasing_id()),
        _LARGE_ROW_PARQUET_OPTIONS,
    )
    totals = blocks.agg(F.sum("n_tokens"), F.sum("n_training")).first()
    n_tokens, n_training = (total or 0 for total in totals)
    # Scale shuffle partitions with the shard count to keep per-task load constant as data grows.
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(n_tokens / shard_tokens), n_cores)

    counts_by_order = [_corpus_counts(blocks, n, n_shards) for n in range(1, order + 1)]
    n_types = counts_by_order[0].agg(F.sum("n_types")).first()[0] or 0
    sorted_counts = sort_array(collect_list(struct("order", "shard", "counts")))
    by_block = (
        reduce(DataFrame.union, counts_by_order)
        .repartition(2 * n_shards, "block")
        .groupBy("block")
    )
    block_counts = by_block.agg(sorted_counts.alias("answers")).hint("merge")
    blocks_with_counts = blocks.repartition(2 * n_shards, "block").join(
        block_counts, "block"
    )
    score_batches = partial(
        _score_blocks, n_training=n_training, n_types=n_types, order=order, prior=prior
    )
    return batches.map_batches(blocks_with_counts, score_batches, _SCORES_SCHEMA)


def _tokenize(batch: pa.RecordBatch) -> batches.Columns:
    words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
    labels = np.insert(words.ids + 1, np.cumsum(words.counts), END)
    return {
        "doc_ids": [batch["doc_id"].to_pylist()],
        "trains": [batch["trains"].to_pylist()],
        "labels": [_pack(labels)],
        "hashes": [_pack(np.append(_END_HASH, words.vocabulary_hashes()))],
        "n_tokens": [len(labels)],
        "n_training": [(words.counts + 1)[np.asarray(batch["trains"])].sum()],
    }


def _corpus_counts(blocks: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Return the training ``counts`` of each block's n-grams, split by shard and in hash order."""

    def build_requests(found: Iterable[pa.RecordBatch]) -> Iterator[batches.Columns]:
        for block, tokens in _read_blocks(found):
            *_, (ends, keys) = tokens.ngrams(order)
            is_training = np.repeat(block["trains"], _text_lengths(tokens))
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            counts = np.bincount(inverse[is_training[ends]], minlength=len(unique_keys))
            shards = (
                (unique_keys >> np.uint64(32)) * np.uint64(n_shards)
            ) >> np.uint64(32)
            starts = run_starts(shards)
            yield {
                "shard": shards[starts].astype(np.int32),
                "block": np.full(len(starts), block["block"]),
                "keys": [_pack(chunk) for chunk in np.split(unique_keys, starts)[1:]],
                "counts": [_pack(chunk) for chunk in np.split(counts, starts)[1:]],
            }

    requests = batches.map_batches(
        blocks, build_requests, "shard int, block long, keys binary, counts binary"
    )
    by_shard = requests.repartitionById(n_shards, "shard").groupBy("shard")
    responses = by_shard.applyInArrow(
        _lookup_shard_counts, "shard int, block long, counts binary, n_types long"
    )
    return scratch.materialize(responses, _LARGE_ROW_PARQUET_OPTIONS).withColumn(
        "order", lit(order)
    )


def _lookup_shard_counts(asked: pa.Table) -> pa.Table:
    """Sum a shard's n-gram counts and return the totals requested by each block.

    Only the first row carries ``n_types``, the shard's number of distinct training n-grams.
    """
    keys = [_unpack(chunk) for chunk in asked["keys"].to_pylist()]
    inverse = np.unique(np.concatenate(keys), return_inverse=True)[1]
    counts = np.concatenate([_unpack(chunk) for chunk in asked["counts"].to_pylist()])
    totals = np.bincount(inverse, counts)
    chunks = np.split(totals[inverse], np.cumsum([len(chunk) for chunk in keys])[:-1])
    return pa.table(
        {
            "shard": asked["shard"],
            "block": asked["block"],
            "counts": [_pack(chunk) for chunk in chunks],
            "n_types": [int(np.count_nonzero(totals))] + [0] * (len(chunks) - 1),
        }
    )


def _score_blocks(
    found: Iterable[pa.RecordBatch],
    n_training: int,
    n_types: int,
    order: int,
    prior: float,
) -> Iterator[batches.Columns]:
    root_mass = n_training + n_types + 1
    for block, tokens in _read_blocks(found):
        counts = [[np.zeros(0, np.uint64)] for _ in range(order)]
        for response in block["answers"]:
            counts[response["order"] - 1].append(_unpack(response["counts"]))
        model = Automaton(
            tokens, [np.concatenate(chunks) for chunks in counts], root_mass, prior
        )
        lengths = _text_lengths(tokens)
        sum_by_text = partial(np.bincount, np.repeat(np.arange(len(lengths)), lengths))
        yield {
            "doc_id": block["doc_ids"],
            "held_out": np.logical_not(block["trains"]),
            "n_tokens": lengths,
            "n_known": sum_by_text(model.token_counts > 0).astype(np.int64),
            "train_tokens": np.full(len(lengths), n_training),
            "base_score": sum_by_text(np.log10((model.token_counts + 1) / root_mass)),
            "score": sum_by_text(model.traverse(tokens.labels)),
        }


def _read_blocks(found: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, Tokens]]:
    for batch in found:
        for block in batch.to_pylist():
            yield block, Tokens(
                _unpack(block["labels"]).astype(np.int64), _unpack(block["hashes"])
            )


def _text_lengths(tokens: Tokens) -> np.ndarray:
    return np.diff(np.flatnonzero(tokens.labels == END), prepend=-1)


def _pack(values: np.ndarray) -> bytes:
    """Encode non-negative integers in as few byte planes as needed, for much better compression."""
    n_planes = max((int(values.max()).bit_length() + 7) // 8, 1)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return bytes([n_planes]) + planes[:n_planes].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : len(planes)] = planes.T
    return values.view("<u8").ravel()
