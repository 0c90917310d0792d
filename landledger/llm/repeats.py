"""Substring deduplication by relative Lempel-Ziv parsing (Kuruppu et al. 2010).

A word is a repeat if it lies in a window of words that also occurs earlier: in a document with a
smaller id, or at a lower offset in the same one. No task can hold all earlier text as a reference,
so the corpus is partitioned into reference blocks such that identical windows share a block:

1. A window's anchor is the minimum hash of its n-grams (its minimizer). Consecutive windows with
   the same anchor form a passage. A passage whose anchor occurs only once in the corpus cannot
   match anything and is not shuffled.
2. Passages with the same anchor form a block. In corpus order, each is factorized greedily against
   an index of the preceding ones, and each factor at least one window long is a duplicate span.
3. Blocks of frequent anchors are split to limit skew. Windows that remain literals in their part
   are then factorized against the literals of all other parts, so no matches are lost.

Words are compared verbatim and hashes are used only for partitioning, so the result is exact. Rows
with a null id cannot be ordered and are neither modified nor used as references. Duplicate rows
count as one document and get the same result. Different texts with the same id are ordered by hash.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    left,
    lit,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from landledger import scratch
from landledger.llm import batches
from landledger.llm.expressions import join_by_document, unpack_row
from landledger.llm.words import (
    TokenizedTexts,
    concat_ranges,
    run_starts,
    start_offsets,
    window_hashes,
)

_FACTOR_COLUMN_TYPES = {
    "doc_id": "bigint",
    "text_hash": "bigint",
    "start": "int",
    "length": "int",
    "source_id": "bigint",
    "source_start": "int",
    "literal": "string",
}
_PASSAGE_SCHEMA = "anchor bigint, n_parts bigint, doc_id bigint, text_hash bigint, start int, words string"
_WORD_WITH_WHITESPACE = re.compile(rb"\S+\s*")


def find_duplicate_spans(
    docs: DataFrame, window: int = 20, block_passages: int = 256
) -> DataFrame:
    """Return factors as ``doc_id, start, length, source_id, source_start`` (0-based word offsets).

    Each factor references an earlier occurrence of the same words. Factors may overlap, and
    together they cover exactly the repeats. Anchors with over ``block_passages`` passages are split.
    """
    return _compute_factors(docs, window, block_passages).drop("text_hash")


def remove_repeats(
    docs: DataFrame, window: int = 20, block_passages: int = 256
) -> DataFrame:
    """Remove duplicate spans from ``text``, and add ``n_words`` (before removal) and ``n_removed``.

    Words are removed with their trailing whitespace. Other whitespace and null texts are preserved.
    """
    doc_key = struct("doc_id", "text_hash").alias("key")
    factors = _compute_factors(docs, window, block_passages)
    spans = factors.groupBy(doc_key).agg(
        collect_list(struct("start", "length")).alias("spans")
    )
    docs_with_spans = join_by_document(docs, scratch.checkpoint(spans)).select(
        col("row").withField("text", left("row.text", lit(0))).alias("row"),
        "row.text",
        "spans",
    )
    schema = (
        docs_with_spans.drop("spans")
        .schema.add("n_words", "long")
        .add("n_removed", "long")
    )
    return unpack_row(
        batches.map_texts(docs_with_spans, _cut, schema),
        text=when(col("row.text").isNotNull(), col("text")),
        n_words=col("n_words"),
        n_removed=col("n_removed"),
    )


def _compute_factors(docs: DataFrame, window: int, block_passages: int) -> DataFrame:
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    shared_anchors = _find_shared_anchors(texts, window, block_passages)
    candidates = texts.join(shared_anchors, "doc_id").withColumn(
        "text_hash", xxhash64("text")
    )
    passages = batches.map_texts(
        candidates, partial(_extract_passages, window=window), _PASSAGE_SCHEMA
    )
    salt = pmod(xxhash64("doc_id", "start"), "n_parts")
    blocks = passages.withColumn("block", xxhash64("anchor", salt))
    parsed = scratch.checkpoint(_factorize_blocks(blocks, window))

    literals = parsed.where("literal IS NOT NULL").withColumnRenamed("literal", "words")
    literal_blocks = literals.withColumns(
        {"block": xxhash64("words"), "n_parts": lit(1)}
    )
    return (
        parsed.where("literal IS NULL")
        .unionByName(_factorize_blocks(literal_blocks, window))
        .drop("literal")
    )


def _find_shared_anchors(
    texts: DataFrame, window: int, block_passages: int
) -> DataFrame:
    """Return each document's distinct ``anchors`` that occur more than once, with ``n_parts``.

    Splitting n passages into sqrt(n) parts limits both part size and literals per window to sqrt(n).
    """

    def extract_anchors(batch: pa.RecordBatch) -> batches.Columns:
        words = TokenizedTexts.of(batch["text"])
        runs = _find_anchor_runs(words, window)
        # A passage that contains its anchor more than once may match itself, so emit it twice.
        run_indices = np.repeat(np.arange(len(runs.starts)), 1 + runs.recurs)
        rows = words.rows[runs.starts[run_indices]]
        return {
            "doc_id": batch["doc_id"].take(rows),
            "anchor": runs.anchors[run_indices],
        }

    occurrences = scratch.checkpoint(
        batches.map_texts(texts, extract_anchors, "doc_id long, anchor long")
    )
    n_parts = when(col("count") > block_passages, ceil(sqrt("count"))).otherwise(1)
    counts = occurrences.groupBy("anchor").count().where("count > 1")
    # Checkpoint both sides so Spark can split join partitions skewed by frequent anchors.
    shared_anchors = scratch.checkpoint(
        counts.select("anchor", n_parts.alias("n_parts"))
    )
    doc_anchors = collect_set(struct("anchor", "n_parts")).alias("anchors")
    return scratch.checkpoint(
        occurrences.join(shared_anchors, "anchor").groupBy("doc_id").agg(doc_anchors)
    )


class _AnchorRuns(NamedTuple):
    """Each passage's anchor, start offset, word count, and whether the anchor recurs in it."""

    anchors: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    recurs: np.ndarray


def _find_anchor_runs(words: TokenizedTexts, window: int) -> _AnchorRuns:
    ngram_size = max(window // 3, 1)
    ngram_hashes = window_hashes(words.hashes(), ngram_size).view(np.int64)
    min_hashes = ngram_hashes[: max(len(words.ids) - window + 1, 0)]
    for offset in range(1, window - ngram_size + 1):
        min_hashes = np.minimum(
            min_hashes, ngram_hashes[offset : offset + len(min_hashes)]
        )
    window_starts = words.windows(window)
    runs = run_starts(min_hashes[window_starts], words.rows[window_starts])
    starts = window_starts[runs]
    lengths = np.diff(runs, append=len(window_starts)) + window - 1
    passage_ids = np.repeat(np.arange(len(starts)), lengths - ngram_size + 1)
    is_anchor = (
        ngram_hashes[concat_ranges(starts, lengths - ngram_size + 1)]
        == min_hashes[starts][passage_ids]
    )
    return _AnchorRuns(
        min_hashes[starts], starts, lengths, np.bincount(passage_ids[is_anchor]) > 1
    )


def _extract_passages(batch: pa.RecordBatch, window: int) -> batches.Columns:
    """Extract the passages with shared anchors, skipping consecutive duplicate rows."""
    batch = batch.take(
        run_starts(batch["doc_id"].to_numpy(), batch["text_hash"].to_numpy())
    )
    words = TokenizedTexts.of(batch["text"])
    anchors, starts, lengths, _ = _find_anchor_runs(words, window)
    shared_anchors = batch["anchors"].flatten()
    shared_indices = pc.index_in(anchors, shared_anchors.field("anchor"))
    is_shared = shared_indices.is_valid().to_numpy(zero_copy_only=False)
    starts, lengths, rows = (
        starts[is_shared],
        lengths[is_shared],
        words.rows[starts[is_shared]],
    )
    passage_words = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)),
        words.vocabulary.take(words.ids[concat_ranges(starts, lengths)]),
    )
    return {
        "anchor": anchors[is_shared],
        "n_parts": shared_anchors.field("n_parts").take(shared_indices.drop_null()),
        "doc_id": batch["doc_id"].take(rows),
        "text_hash": batch["text_hash"].take(rows),
        "start": starts - start_offsets(words.counts)[rows],
        "words": pc.binary_join(passage_words, " "),
    }


def _factorize_blocks(passages: DataFrame, window: int) -> DataFrame:
    """Return the factors within each ``block``, plus the ``literal`` windows of split blocks."""
    sort_cols = ["block", "doc_id", "text_hash", "start"]

    def factorize_partition(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[batches.Columns]:
        index, previous_key = {}, [None]
        for batch in record_batches:
            rows = []
            for *sort_key, n_parts, text in zip(
                *(np.asarray(column).tolist() for column in batch)
            ):
                if sort_key[0] != previous_key[0]:
                    index = {}
                if sort_key != previous_key:
                    words = tuple(text.split(" "))
                    rows += _factorize(words, sort_key[1:], index, window, n_parts > 1)
                previous_key = sort_key
            if rows:
                yield dict(zip(_FACTOR_COLUMN_TYPES, zip(*rows)))

    blocks = passages.select(*sort_cols, "n_parts", "words").repartition("block")
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _FACTOR_COLUMN_TYPES.items()
    )
    return batches.map_batches(
        blocks.sortWithinPartitions(*sort_cols), factorize_partition, schema
    )


def _factorize(
    words: tuple[str, ...],
    location: list[int],
    index: dict,
    window: int,
    emit_literals: bool,
) -> Iterator[tuple]:
    """Factorize a passage against ``index``, adding unseen windows to the index in place."""
    doc_id, text_hash, start = location
    pos = 0
    while pos + window <= len(words):
        key = words[pos : pos + window]
        match = index.get(key)
        if match is None:
            index[key] = (words, pos, doc_id, start + pos)
            if emit_literals:
                yield doc_id, text_hash, start + pos, window, None, None, " ".join(key)
            pos += 1
            continue
        reference, offset, source_id, source_start = match
        length = window
        max_length = min(len(words) - pos, len(reference) - offset)
        while length < max_length and words[pos + length] == reference[offset + length]:
            length += 1
        yield doc_id, text_hash, start + pos, length, source_id, source_start, None
        # Resume at the first window that extends past the factor, since it may match elsewhere.
        pos += length - window + 1


def _cut(batch: pa.RecordBatch) -> batches.Columns:
    texts, n_words, n_removed = [], [], []
    for text, spans in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"]):
        if spans.is_valid:
            words = np.array(_WORD_WITH_WHITESPACE.findall(text), object)
            starts, lengths = (np.asarray(field) for field in spans.values.flatten())
            count_by_position = partial(np.bincount, minlength=len(words) + 1)
            remaining_words = words[
                np.cumsum(
                    count_by_position(starts) - count_by_position(starts + lengths)
                )[:-1]
                == 0
            ]
            text = text[: len(text) - len(text.lstrip())] + b"".join(remaining_words)
        else:
            words = remaining_words = text.split()
        texts.append(text)
        n_words.append(len(words))
        n_removed.append(len(words) - len(remaining_words))
    return {
        "row": batch["row"],
        "text": texts,
        "n_words": n_words,
        "n_removed": n_removed,
    }
