"""Test distributed n-gram scoring against a token-by-token reference of the smoothing formula."""

import math
import random
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from landledger.llm import lm_scoring
from landledger.llm.backoff_automaton import Automaton, Tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_predictable_texts():
    """Build texts from a few fixed phrases, so that context strongly predicts the next word."""
    rng = random.Random(4)
    phrases = [
        "the Cat sat",
        "on the mat",
        "É é",
        "a dog ran off",
        "the the",
        "to a cat",
    ]
    return [(n, " ".join(rng.choices(phrases, k=rng.randrange(90)))) for n in range(60)]


def expected_scores(rows, order, prior):
    tokenized_docs = [
        (
            row[0],
            (None, *split_words((row[1] or "").translate(ASCII_LOWERCASE_TABLE)), None),
        )
        for row in rows
    ]
    counts = Counter(
        tokens[start : end + 1]
        for doc_id, tokens in tokenized_docs
        if doc_id is not None and doc_id % 4
        for end in range(1, len(tokens))
        for start in range(max(end - order + 1, 0), end + 1)
    )
    unigram_counts = [n for ngram, n in counts.items() if len(ngram) == 1]
    n_training = sum(unigram_counts)

    def smoothed_probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (n_training + len(unigram_counts) + 1)
        return (counts[ngram] + prior * smoothed_probability(ngram[1:])) / (
            counts[ngram[:-1]] + prior
        )

    for doc_id, tokens in tokenized_docs:
        ngrams = [
            tokens[max(end - order + 1, 0) : end + 1] for end in range(1, len(tokens))
        ]
        n_known = sum(counts[ngram[-1:]] > 0 for ngram in ngrams)
        base_score = math.fsum(
            math.log10(smoothed_probability(ngram[-1:])) for ngram in ngrams
        )
        score = math.fsum(math.log10(smoothed_probability(ngram)) for ngram in ngrams)
        held_out = doc_id is None or doc_id % 4 == 0
        yield doc_id, held_out, len(ngrams), n_known, n_training, base_score, score


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_do_not_depend_on_blocks_and_shards(spark, order):
    rows = make_predictable_texts() + EDGE_CASE_ROWS
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    scores_df = lm_scoring.score(
        docs_df, expr("doc_id % 4 > 0"), order, 7.0, 3000, shard_tokens=2000
    )
    assert_rows(scores_df, expected_scores(rows, order, 7.0))


def test_ngram_model_beats_unigram_baseline_on_held_out_texts(spark):
    scores_df = lm_scoring.score(
        make_documents_df(spark, make_predictable_texts()),
        expr("doc_id % 4 > 0"),
        prior=10.0,
    )
    score, base_score = (
        scores_df.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert base_score / 2 < score < 0


def test_log_probability_is_zero_without_training_data(spark):
    scores_df = lm_scoring.score(
        make_documents_df(spark, [(1, "a b"), (2, None)]), lit(False)
    )
    assert_rows(scores_df, [(1, True, 3, 0, 0, 0.0, 0.0), (2, True, 1, 0, 0, 0.0, 0.0)])


def test_transition_probabilities_sum_to_one():
    rng = np.random.default_rng(5)
    tokens = Tokens(np.append(rng.integers(0, 6, 400), 0), rng.integers(1, 1 << 63, 7))
    counts = [np.unique(keys, return_counts=True)[1] for _, keys in tokens.ngrams(3)]
    model = Automaton(tokens, counts, root_mass=401 + 6 + 1, prior=3.0)
    state = np.zeros(1, np.int64)
    for label in tokens.labels:
        _, log_probs = model.read(np.repeat(state, 7), np.arange(7))
        assert (10**log_probs).sum() == pytest.approx(1)
        state, _ = model.read(state, np.array([label]))
