"""Test language identification: held-out accuracy on synthetic languages and filter scoring."""

import numpy as np
import pyarrow as pa
import pytest

from landledger.llm import language
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows


def labelled(seeds, n_words):
    return [
        (seed, text(seed, n_words, lang), lang) for seed in seeds for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def filters(spark):
    noisy_rows = [
        (0, text("quote", 40, "aa"), "bb"),
        (1, text("unlabelled", 5000, "cc"), None),
    ]
    return language.train(
        make_documents_df(spark, labelled(range(40), 100) + noisy_rows + EDGE_CASE_ROWS)
    )


def test_identifies_language_of_held_out_texts(spark, filters):
    predictions = language.identify(
        make_documents_df(spark, labelled(range(100, 200), 4)), filters
    ).collect()
    assert filters.languages == sorted(SYLLABLES)
    assert all(
        row.lang_pred == row.lang and 0.7 < row.score <= 1 for row in predictions
    )


def test_only_texts_without_letters_are_undetermined(spark, filters):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ́ 😀"),
        (4, "ქართული"),
        (5, text(5, 9, "bb").upper()),
    ]
    predictions_df = language.identify(
        with_conflicting_columns(make_documents_df(spark, rows)), filters
    )
    assert_rows(
        predictions_df.selectExpr("doc_id", "lang_pred", "round(score)"),
        [
            (1, "und", 0.0),
            (2, "und", 0.0),
            (3, "und", 0.0),
            (4, "aa", 0.0),
            (5, "bb", 1.0),
        ],
    )


def test_scores_correct_for_bloom_filter_false_positives():
    rng = np.random.default_rng(1)
    saturated_bits = (rng.random((1, 1 << 21)) < 0.8).astype(np.uint8)
    filters = language.LanguageFilters(["noise"], saturated_bits, np.array([0.8**3]))
    letters = "".join(map(chr, rng.integers(0x4E00, 0x9000, 20_000)))
    hit_rates, n_grams = filters.shares(pa.array([letters]))
    assert n_grams[0] == 60_000 and hit_rates[0, 0] < 0.02


def test_supports_more_than_eight_languages(spark):
    rows = [
        (n, "".join(chr(0x4E00 + 9 * n + k) for k in range(9)), f"l{n}")
        for n in range(20)
    ]
    docs_df = make_documents_df(spark, rows)
    predictions_df = language.identify(docs_df, language.train(docs_df))
    assert_rows(
        predictions_df.select("doc_id", "lang_pred"), [(n, lang) for n, _, lang in rows]
    )


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = make_documents_df(spark, [(1, "some words")])
    assert_rows(
        language.identify(docs_df, language.train(docs_df)).select("lang_pred"),
        [("und",)],
    )


def test_filter_keeps_identified_documents_unchanged(spark, filters):
    rows = [
        (1, text(1, 30)),
        (2, "qqq xxx ქართული"),
        (3, None),
        (None, text(4, 30, "cc")),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    expected = docs_df.where("doc_id = 1 OR doc_id IS NULL").collect()
    assert_rows(language.filter_by_language(docs_df, filters), expected)


def test_filter_keeps_texts_with_letters_in_unlabelled_corpus(spark):
    docs_df = make_documents_df(spark, [(1, "some words"), (2, "12 34"), (3, None)])
    assert_rows(
        language.filter_by_language(docs_df, language.train(docs_df)).select("doc_id"),
        [(1,)],
    )
