"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are stored with one bit per language in each cell, so the AND of three cells gives
the bitmask of languages that contain an n-gram. The predicted language is the one with the
highest hit rate after correcting for its filter's false positive rate.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    shiftright,
    struct,
)

from landledger import scratch
from landledger.llm import batches
from landledger.llm.words import TokenizedTexts, window_hashes

UNDETERMINED = "und"
# Each filter takes 256 KiB, so this caps the collected and broadcast model at 64 MiB.
MAX_LANGUAGES = 256

_NGRAM_ORDERS = (2, 3, 4)
_N_CELLS = 1 << 21
# Offsets of the three 21-bit fields of an n-gram's hash that serve as its cell indices.
_PROBE_SHIFTS = (0, 21, 42)
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, with ``languages[i]`` in bit ``i % 8`` of ``cells[i // 8]``."""

    languages: Sequence[str]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's corrected n-gram hit rate per language and its n-gram count."""
        words = TokenizedTexts.of(texts)
        vocab_size = len(words.vocabulary)
        hits = np.zeros((len(self.languages), vocab_size), np.int64)
        ngrams_per_word = np.zeros(vocab_size, np.int64)
        for hashes, word_ids in _hash_ngrams(words.vocabulary):
            probed = [
                self.cells[:, (hashes >> shift) & (_N_CELLS - 1)]
                for shift in _PROBE_SHIFTS
            ]
            masks = np.bitwise_and.reduce(probed)
            ngrams_per_word += np.bincount(word_ids, minlength=vocab_size)
            for lang_index, lang_hits in enumerate(hits):
                bits = (masks[lang_index // 8] >> (lang_index % 8)) & 1
                lang_hits += np.bincount(word_ids, bits, vocab_size).astype(np.int64)
        ngram_counts = words.sum_by_text(ngrams_per_word)
        text_hits = np.stack(
            [words.sum_by_text(lang_hits) for lang_hits in hits], axis=1
        )
        fp_rates = self.false_positive_rates
        hit_rates = (text_hits / np.maximum(ngram_counts, 1)[:, None] - fp_rates) / (
            1 - fp_rates
        )
        return hit_rates.clip(0, 1), ngram_counts


def train(
    labelled_df: DataFrame, min_share: float = 4e-6, max_ratio: float = 4.0
) -> LanguageFilters:
    """Train filters on the ``text`` of rows with a non-null ``lang``, without deduplicating.

    In a large corpus, quotations and names put every n-gram in every language. A filter therefore
    includes an n-gram only if its relative frequency is at least ``min_share``, which also bounds
    the load factor, and it is at most ``max_ratio`` times as frequent in any other language.
    """
    df = labelled_df.where("lang IS NOT NULL").select("lang", "text")
    partial_df = batches.map_texts(
        df, _count_ngrams, "lang string, gram bigint, n bigint", 4 << 20
    )
    counts_df = scratch.checkpoint(
        partial_df.groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    )
    totals_df = counts_df.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = sorted(row.lang for row in totals_df.take(MAX_LANGUAGES + 1))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")

    freq = col("n") / col("total")
    cutoff = greatest(
        F.max(freq).over(Window.partitionBy("gram")) / max_ratio, lit(min_share)
    )
    ngrams_df = counts_df.join(broadcast(totals_df), "lang").withColumn(
        "typical", freq >= cutoff
    )
    cells = [pmod(shiftright("gram", shift), lit(_N_CELLS)) for shift in _PROBE_SHIFTS]
    bits_df = (
        ngrams_df.where("typical")
        .select("lang", explode(array(*cells)).alias("cell"))
        .groupBy("lang", shiftright("cell", 6).alias("slot"))
        .agg(expr("bit_or(shiftleft(1L, int(cell % 64)))").alias("bits"))
    )
    return _build_bit_sliced_filters(languages, bits_df.toArrow())


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its n-gram hit rate as ``score``.

    Only ``text`` is used. Texts that are null or contain no letters get ``und`` and 0, as do all
    texts if the model has no languages. Ties resolve to the first language in code point order.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(vars(filters))

    def predict(texts: pa.StringArray) -> batches.Columns:
        model = LanguageFilters(**broadcast_filters.value)
        if not model.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        scores, n_grams = model.shares(texts)
        best = np.array(model.languages, object)[scores.argmax(axis=1)]
        return {
            "lang_pred": np.where(n_grams > 0, best, UNDETERMINED),
            "score": scores.max(axis=1),
        }

    return batches.with_text_columns(docs, predict, "lang_pred string, score double")


def filter_by_language(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.3
) -> DataFrame:
    """Return the documents that score at least ``min_score`` in any trained language, unchanged.

    If the model has no languages to score against, keep every document that contains a letter.
    """
    if not filters.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    scored_df = identify(docs.select("text", struct("*").alias("doc")), filters)
    is_accepted = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return scored_df.where(is_accepted).select("doc.*")


def _build_bit_sliced_filters(languages: list[str], bits: pa.Table) -> LanguageFilters:
    cells = np.zeros((-(-len(languages) // 8), _N_CELLS), np.uint8)
    load_factors = np.zeros(len(languages))
    for lang_index, language in enumerate(languages):
        lang_bits = bits.filter(pc.equal(bits["lang"], language))
        slots = np.zeros(_N_CELLS // 64, "<i8")
        slots[lang_bits["slot"].to_numpy()] = lang_bits["bits"].to_numpy()
        is_set = np.unpackbits(slots.view(np.uint8), bitorder="little")
        cells[lang_index // 8] |= is_set << (lang_index % 8)
        load_factors[lang_index] = is_set.mean()
    return LanguageFilters(languages, cells, load_factors ** len(_PROBE_SHIFTS))


def _count_ngrams(batch: pa.RecordBatch) -> batches.Columns:
    partial_counts = []
    for language in batch["lang"].unique():
        words = TokenizedTexts.of(
            batch["text"].filter(pc.equal(batch["lang"], language))
        )
        word_counts = np.bincount(words.ids)
        for hashes, word_ids in _hash_ngrams(words.vocabulary):
            occurrences = pa.table({"gram": hashes, "n": word_counts[word_ids]})
            sums = occurrences.group_by("gram", use_threads=False).aggregate(
                [("n", "sum")]
            )
            partial_counts.append(
                sums.append_column("lang", pa.repeat(language, sums.num_rows))
            )
    table = pa.concat_tables(partial_counts).rename_columns({"n_sum": "n"})
    return {name: table[name].combine_chunks() for name in table.column_names}


def _hash_ngrams(vocabulary: pa.StringArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the n-gram hashes and their source words' vocabulary indices.

    Each n-gram falls within a single run of lowercased letters padded with a space at both ends.
    """
    joined = " ".join(["", *vocabulary.to_numpy(zero_copy_only=False), ""]).lower()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    word_ids = np.cumsum(code_points == _SPACE) - 1
    is_letter = _letter_mask(code_points)
    symbols = np.where(is_letter, code_points, _SPACE)
    for order in _NGRAM_ORDERS:
        hashes = window_hashes(symbols, order).view(np.int64)
        letter_masks = [
            is_letter[offset : offset + len(hashes)] for offset in range(order)
        ]
        is_valid = np.any(letter_masks, axis=0) & np.all(letter_masks[1:-1], axis=0)
        yield hashes[is_valid], word_ids[: len(hashes)][is_valid]


def _letter_mask(code_points: np.ndarray) -> np.ndarray:
    """Return a mask of letters and of combining marks (e.g. vowel signs) that follow a letter."""
    counts = np.bincount(code_points)
    category_lookup = np.zeros(len(counts), np.uint8)
    for code_point in np.flatnonzero(counts):
        category_lookup[code_point] = ord(unicodedata.category(chr(code_point))[0])
    categories = category_lookup[code_points]
    is_letter = categories == ord("L")
    return is_letter | ((categories == ord("M")) & np.roll(is_letter, 1))
