"""Test quality metrics and quantile sketches against exact references, and threshold filtering."""

import math
import random
from collections import Counter

import pytest

from landledger.llm import quality, quantile_sketch
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_words,
    text,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows


def expected_quality_metrics(content):
    words = split_words(content)
    lines = [line for line in (content or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in content or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_chars = len("".join(words))
    n_dup_lines = len(lines) - len(set(lines))
    return len(words), n_chars, n_symbols, n_dup_lines, len(repeated_positions), failed


def make_symbol_heavy_text(seed):
    return " ".join(f"{word}|" for word in random_words(seed, 80))


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é#", " ", "\n", "\n", "\r\n", "a b c\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(200)))) for n in range(150)
    ]
    rows += EDGE_CASE_ROWS
    metrics_df = quality.evaluate_quality(make_documents_df(spark, rows)).select(
        "doc_id", *quality.COUNT_COLUMNS[:5], "base_failed"
    )
    assert_rows(
        metrics_df, [(row[0], *expected_quality_metrics(row[1])) for row in rows]
    )


def test_merged_sketches_approximate_quantiles_of_union(spark):
    rng = random.Random(2)
    rows = [
        ("all", n % 7, rng.lognormvariate(n % 7, 2) * (n % 5 > 0)) for n in range(3000)
    ]
    values_df = spark.createDataFrame(rows, "whole string, part int, value double")
    partial_sketches_df = quantile_sketch.build(values_df, ["whole", "part"], "value")
    merged_df = quantile_sketch.merge(partial_sketches_df, ["whole"])
    assert set(merged_df.collect()) == set(
        quantile_sketch.build(values_df, ["whole"], "value").collect()
    )
    ranks = {"low": 0.1, "middle": 0.5, "high": 0.99}
    estimates = quantile_sketch.quantiles(merged_df, ["whole"], ranks).first()
    sorted_values = sorted(value for *_, value in rows)
    for name, rank in ranks.items():
        assert estimates[name] == pytest.approx(
            sorted_values[math.ceil(rank * len(sorted_values)) - 1], rel=0.0051
        )


def test_thresholds_are_per_source_with_language_fallback(spark, as_if_huge):
    rows = [(n, text(n, 80), "aa", "novels") for n in range(150)]
    rows += [(n, make_symbol_heavy_text(n), "aa", None) for n in range(200, 240)]
    probes = [(301, "novels"), (302, None), (303, "tiny")]
    rows += [(n, make_symbol_heavy_text("probe"), "aa", source) for n, source in probes]
    rows += [
        (304, text(1, 80).upper(), None, "tiny"),
        (305, text(2, 49), "aa", "novels"),
    ]
    rejected_df = quality.evaluate_quality(make_documents_df(spark, rows)).where(
        "NOT kept"
    )
    assert_rows(
        rejected_df.select("doc_id", "failed_signals"),
        [(301, ["symbols"]), (303, ["symbols"]), (304, ["upper_case"]), (305, [])],
    )


def test_filter_keeps_passing_documents_unchanged(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    assert_rows(
        quality.filter_by_quality(docs_df),
        docs_df.where("length(text) > 100").collect(),
    )
