"""Detects benchmark contamination using MinHash containment search over size partitions.

A 20-word question in a 20,000-word page has a Jaccard similarity of 0.001, too low for a
fixed-length sketch to detect. As in LSH Ensemble (Zhu et al. 2016), documents and items are
therefore partitioned by shingle count, and the sketch length for each pair of partitions is derived
from their size bounds. Each document gets a bottom-k sketch of its shingle hashes. Items that share
a hash with the sketch become candidates and are verified by exact containment. Boilerplate common
to many items, such as an instruction, generates no candidates when their rarer shingles suffice.

Shingles ignore case and punctuation. Null texts and texts shorter than one shingle never match.
Duplicate documents and items are reported once, even when their ids are null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    log,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from landledger import scratch
from landledger.llm.expressions import (
    document_key,
    join_by_document,
    let,
    extract_terms,
)
from landledger.operators.joins import Lookup

_EPSILON = 1e-9


@dataclass(frozen=True)
class SearchConfig:
    shingle_words: int = 5
    # Minimum fraction of an item's distinct shingles that a document must contain to match.
    min_containment: float = 0.8
    # Upper bound on the probability of missing a match. It is far lower for verbatim copies.
    miss_rate: float = 1e-5
    # Ratio of a partition's upper size bound to its lower size bound.
    partition_ratio: float = 1.5
    # Shingles found in more items than this are boilerplate. Affects cost, not the miss rate.
    common_items: int = 4

    def shingles(self, text: Column) -> Column:
        """Return the distinct shingle hashes of a text."""
        width = self.shingle_words

        def hash_shingles(words: Column) -> Column:
            starts = sequence(lit(1), F.size(words) - width + 1)
            hashes = transform(
                starts, lambda start: xxhash64(F.slice(words, start, width))
            )
            return when(F.size(words) >= width, hashes).otherwise(array())

        word_hashes = transform(extract_terms(text), lambda word: xxhash64(word))
        return array_distinct(let(word_hashes, hash_shingles))

    def lower_bound(self, size: Column) -> Column:
        """Return the lower bound of the size partition containing ``size``."""
        partition = floor(log(self.partition_ratio, greatest(size, lit(1))))
        return F.pow(lit(self.partition_ratio), partition)

    def upper_bound(self, size: Column) -> Column:
        return self.lower_bound(size) * self.partition_ratio

    def sketch_share(self, n_shared: Column) -> Column:
        """Return the sketch-to-document size ratio for the partition of ``n_shared`` shingles.

        The k smallest of u hashes miss all s shared hashes with probability at most (1 - k/u)^s.
        """
        return 1 - F.pow(lit(self.miss_rate), 1 / self.lower_bound(n_shared))


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find ``items`` (``item_id, text``) in ``docs``. Returns ``doc_id, item_id, containment``."""
    return _find_matches(docs, items, search).select(
        "key.doc_id", "item_id", "containment"
    )


def build_report(
    docs: DataFrame, items: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each input row's ``doc_id``, ``contaminated`` flag, matched ``items`` and maximum
    ``containment`` (0 if there are no matches)."""
    per_document = _find_matches(docs, items, search).groupBy("key")
    match_summary = per_document.agg(
        sort_array(collect_set("item_id")).alias("items"),
        F.max("containment").alias("containment"),
    )
    return (
        docs.select(document_key().alias("key"))
        .join(match_summary, "key", "left")
        .select(
            "key.doc_id",
            col("containment").isNotNull().alias("contaminated"),
            coalesce("items", array()).alias("items"),
            coalesce("containment", lit(0.0)).alias("containment"),
        )
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop documents that contain any benchmark item, leaving the rest unchanged."""
    contaminated_keys = _find_matches(docs, items, search).select("key")
    return join_by_document(docs, contaminated_keys, "left_anti").select("row.*")


def _find_matches(docs: DataFrame, items: DataFrame, search: SearchConfig) -> DataFrame:
    texts = docs.select(document_key().alias("key"), "text")
    sets = scratch.checkpoint(
        items.select("item_id", "text")
        .distinct()
        .select(
            struct("item_id", xxhash64("text").alias("text_hash")).alias("item"),
            search.shingles(col("text")).alias("wanted"),
        )
    )
    candidates = _find_candidates(texts, _build_index(sets, search), search)
    return scratch.checkpoint(_verify(candidates, texts, sets, search))


def _build_index(sets: DataFrame, search: SearchConfig) -> Lookup:
    """Build an inverted index from shingle ``hash`` to ``item`` and its required sketch ``share``.

    A boilerplate shingle would join every item that has it to every document that quotes it, so
    boilerplate is excluded unless a document could match the item on boilerplate alone. In that
    case its rarest shingles are added until the item has one more indexed than a match may lack.
    """
    max_missing = floor((1 - search.min_containment) * F.size("wanted") + _EPSILON)
    postings = sets.select(
        "item", max_missing.alias("may_lack"), explode("wanted").alias("hash")
    )
    common_hashes = (
        postings.groupBy("hash").count().where(col("count") > search.common_items)
    )
    with_counts = Lookup.measured(common_hashes).attach(postings, ["hash"], "left")

    by_item = Window.partitionBy("item")
    n_indexed = greatest(count_if(isnull("count")).over(by_item), col("may_lack") + 1)
    rarity_rank = row_number().over(by_item.orderBy(asc_nulls_first("count"), "hash"))
    share = search.sketch_share(n_indexed - col("may_lack"))
    ranked = with_counts.withColumns(
        {"indexed": rarity_rank <= n_indexed, "share": share}
    )
    return Lookup.measured(ranked.where("indexed").select("item", "share", "hash"))


def _find_candidates(
    texts: DataFrame, index: Lookup, search: SearchConfig
) -> DataFrame:
    """Join document sketches to the index to find candidate document-item pairs.

    Each sketch is built once, sized for the shortest items. Longer items use only a prefix of it.
    """
    max_share = index.rows.agg(F.max("share")).first()[0] or 0.0

    def build_sketch(shingles: Column) -> Column:
        bound = search.upper_bound(F.size(shingles))
        bottom_k = F.slice(sort_array(shingles), 1, ceil(bound * max_share).cast("int"))
        return array(struct(bound.alias("size_bound"), bottom_k.alias("least")))

    sketches = texts.select(
        "key", inline(let(search.shingles(col("text")), build_sketch))
    )
    min_hashes = sketches.select(
        "key", "size_bound", posexplode("least").alias("rank", "hash")
    )
    hits = index.attach(min_hashes, ["hash"], salt_by=["key"])
    return hits.where("rank < size_bound * share").select("key", "item").distinct()


def _verify(
    candidates: DataFrame, texts: DataFrame, sets: DataFrame, search: SearchConfig
) -> DataFrame:
    """Filter candidate pairs by exact containment.

    Each document's shingles are recomputed only once, however many candidate items it has.
    """
    candidates = scratch.checkpoint(candidates)
    candidate_items = Lookup.measured(sets).attach(candidates, ["item"])
    candidate_docs = texts.join(candidates, "key", "left_semi").select(
        "key", explode(array(search.shingles(col("text")))).alias("present")
    )
    containment = F.size(array_intersect("present", "wanted")) / F.size("wanted")
    return (
        candidate_docs.join(candidate_items, "key")
        .select("key", "item.item_id", containment.alias("containment"))
        .where(col("containment") >= search.min_containment)
        .distinct()
    )
