"""Quality filtering with adaptive thresholds per language and source.

A fixed cutoff tuned for English prose rejects German for its long words and a programming forum
for its symbols. Instead, each signal gets a quantile sketch per language and source. A document is
an outlier if it lies far outside its group's quartiles; the thresholds are joined back to filter.

A null language or source forms its own group. Null and empty texts fail the base rule.
Duplicate rows are counted and evaluated individually. Thresholds are inclusive.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    create_map,
    greatest,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    when,
)

from landledger import scratch
from landledger.llm import batches, quantile_sketch
from landledger.llm.expressions import unpack_row
from landledger.llm.words import TokenizedTexts
from landledger.operators.joins import Lookup

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_letterless_words",
)


@dataclass(frozen=True)
class Signal:
    """The ratio of two ``COUNT_COLUMNS``. A lower threshold applies only if ``two_sided`` is set.

    Most signals are 0 for most documents, so their interquartile range is 0. ``least_spread`` sets
    a floor on that range; without it, a single symbol would make a document an outlier.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return col(self.count) / greatest(self.per, lit(1))


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.4, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.03),
    Signal("repeated_lines", "n_dup_lines", "n_lines", 0.12),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.1),
    Signal("upper_case", "n_upper_words", "n_words", 0.05),
    Signal("letterless_words", "n_letterless_words", "n_words", 0.05),
)


@dataclass(frozen=True)
class QualityRules:
    signals: Sequence[Signal] = SIGNALS
    # The base rule. Texts that fail it have unreliable ratios and are excluded from the sketches.
    min_words: int = 50
    max_repeat_percent: int = 50
    # Thresholds lie this many interquartile ranges beyond the quartiles.
    reach: float = 3.0
    # Smaller groups fall back to their language's sketch, and smaller languages to the corpus's.
    min_group_docs: int = 30


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id, lang, source`` plus the ``compute_metrics`` and ``with_verdict`` columns."""
    projected = docs.select("doc_id", "lang", "source", "text")
    metrics = scratch.checkpoint(compute_metrics(projected, rules).drop("text"))
    return with_verdict(
        metrics, compute_thresholds(sketch(metrics, rules), rules), rules
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass, unchanged. Reads the input twice to avoid shuffling text."""
    metrics = compute_metrics(
        docs.select("lang", "source", "text", struct("*").alias("doc")), rules
    )
    thresholds = compute_thresholds(
        sketch(compute_metrics(docs.select("lang", "source", "text"), rules), rules),
        rules,
    )
    return (
        with_verdict(metrics.drop("text"), thresholds, rules)
        .where("kept")
        .select("doc.*")
    )


def compute_metrics(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``COUNT_COLUMNS`` and ``base_failed``.

    Symbols are ``#*$%&|<>``. Blank lines are ignored, and a line is a duplicate if it equals an
    earlier one. Repeat words belong to a word trigram that occurs more than once in the text.
    """
    with_counts = batches.with_text_columns(
        docs,
        _compute_text_counts,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return with_counts.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | is_repetitive
    )


def sketch(metrics: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Build a quantile sketch per ``lang, source, signal`` that can be stored and merged later."""
    values = [
        struct(lit(signal.name).alias("signal"), signal.value().alias("value"))
        for signal in rules.signals
    ]
    signal_rows = metrics.where("NOT base_failed").select(
        "lang", "source", inline(array(*values))
    )
    return quantile_sketch.build(signal_rows, ["lang", "source", "signal"], "value")


def compute_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``lang, source, signal, lowest, highest`` from any union of ``sketch`` outputs."""
    sketches = scratch.checkpoint(sketches.withColumn("language", struct("lang")))

    def compute_quartiles(output_col: str, keys: list[str], min_docs: int) -> DataFrame:
        merged = quantile_sketch.merge(sketches, keys)
        estimates = quantile_sketch.quantiles(merged, keys, {"low": 0.25, "high": 0.75})
        has_enough_docs = col("n_values") >= min_docs
        return estimates.select(
            *keys, when(has_enough_docs, struct("low", "high")).alias(output_col)
        )

    language_keys = ["language", "signal"]
    quartiles_by_level = (
        compute_quartiles("own", ["source", *language_keys], rules.min_group_docs)
        .join(
            compute_quartiles("wider", language_keys, rules.min_group_docs),
            language_keys,
        )
        .join(broadcast(compute_quartiles("widest", ["signal"], 0)), "signal")
    )
    quartiles = coalesce("own", "wider", "widest")
    min_iqrs = create_map(
        *[lit(x) for s in rules.signals for x in (s.name, s.least_spread)]
    )
    margin = rules.reach * greatest(
        quartiles["high"] - quartiles["low"], min_iqrs[col("signal")]
    )
    is_two_sided = col("signal").isin([s.name for s in rules.signals if s.two_sided])
    return quartiles_by_level.select(
        "language.lang",
        "source",
        "signal",
        when(is_two_sided, quartiles["low"] - margin).otherwise(0.0).alias("lowest"),
        (quartiles["high"] + margin).alias("highest"),
    )


def with_verdict(
    metrics: DataFrame, thresholds: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``kept`` and ``failed_signals``. Groups without thresholds use only the base rule."""
    group_key = struct("lang", "source").alias("group")
    entry = struct("signal", struct("lowest", "highest"))
    thresholds_by_group = thresholds.groupBy(group_key).agg(
        map_from_entries(collect_list(entry)).alias("limits")
    )
    keyed_metrics = metrics.select(
        group_key, *COUNT_COLUMNS, "base_failed", struct("*").alias("row")
    )
    joined = Lookup.measured(thresholds_by_group).attach(
        keyed_metrics, ["group"], "left", salt_by=COUNT_COLUMNS
    )

    def name_if_failed(signal: Signal) -> Column:
        bounds = col("limits")[signal.name]
        return when(
            ~signal.value().between(bounds["lowest"], bounds["highest"]), signal.name
        )

    failed = array_compact(array(*map(name_if_failed, rules.signals)))
    return unpack_row(
        joined, kept=~col("base_failed") & (size(failed) == 0), failed_signals=failed
    )


def _compute_text_counts(texts: pa.StringArray) -> batches.Columns:
    words = TokenizedTexts.of(texts)
    vocabulary = words.vocabulary
    n_lines, n_distinct_lines = _count_lines(texts)
    has_letter = pc.match_substring_regex(vocabulary, r"\p{L}")
    return {
        "n_words": words.counts,
        "word_chars": words.sum_by_text(pc.utf8_length(vocabulary)),
        "n_symbols": words.sum_by_text(
            pc.count_substring_regex(vocabulary, "[#*$%&|<>]")
        ),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeat_words(words),
        "n_lines": n_lines,
        "n_upper_words": words.sum_by_text(pc.utf8_is_upper(vocabulary)),
        "n_letterless_words": words.counts - words.sum_by_text(has_letter),
    }


def _count_lines(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return np.array([len(lines) for lines in lines_by_text]), np.array(
        [len(set(lines)) for lines in lines_by_text]
    )


def _count_repeat_words(words: TokenizedTexts) -> np.ndarray:
    starts = words.windows(3)
    base = len(words.vocabulary)
    # Dense-rank the prefixes first so that trigram keys fit in 64 bits without collisions.
    prefixes = (words.rows[starts] * base + words.ids[starts]) * base + words.ids[
        starts + 1
    ]
    keys = np.unique(prefixes, return_inverse=True)[1] * base + words.ids[starts + 2]
    _, trigram_ids, trigram_counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    is_repeat = np.zeros(len(words.ids), bool)
    is_repeat[starts[trigram_counts[trigram_ids] > 1, None] + np.arange(3)] = True
    return np.bincount(words.rows[is_repeat], minlength=len(words.counts))
