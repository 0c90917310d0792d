"""Test near-duplicate clustering against brute-force pairwise alignment."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from landledger.llm import near_duplicates
from landledger.llm.order_minhash import Shingles, has_alignment, band_keys
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_words,
    text,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows

SEQUENCES = st.lists(st.integers(0, 4), min_size=1, max_size=60)


def similarity(a, b):
    lcs_row = [0] * (len(b) + 1)
    for a_item in a:
        prev_row, lcs_row = lcs_row, [0]
        for j, b_item in enumerate(b):
            lcs_row.append(
                prev_row[j] + 1
                if a_item == b_item
                else max(prev_row[j + 1], lcs_row[-1])
            )
    return lcs_row[-1] / (len(a) + len(b) - lcs_row[-1])


def expected_clusters(rows):
    shingles = {}
    for doc_id, content in rows:
        words = split_words(content.lower())
        shingles[doc_id] = [
            hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))
        ]
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            set(shingles[a]) & set(shingles[b])
            and similarity(shingles[a], shingles[b]) >= 0.8
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [(doc_id, min(clusters[doc_id])) for doc_id, _ in rows]


def families():
    """Build a near-duplicate chain, texts sharing a prefix, edited copies and a reordered text."""
    rng = random.Random(6)
    chain_words = random_words(0, 80)
    shared_prefix = random_words(1, 60)
    texts = []
    for step in range(25):
        chain_words = chain_words[6:] + random_words(f"drift {step}", 6)
        texts.append(chain_words)
    for n in range(40):
        suffix = random_words(f"own {n}", rng.randint(8, 30))
        texts += [
            shared_prefix + suffix[: rng.randint(len(suffix) - 5, len(suffix))]
            for _ in range(2)
        ]
    for n in range(40):
        edited = random_words(n % 4 + 2, 90)
        for i in rng.sample(range(90), rng.randrange(4)):
            edited[i] = rng.choice([f"typo{n}", edited[i].upper()])
        texts.append(edited)
    texts += [
        random_words(9, 100),
        random_words(9, 100)[50:] + random_words(9, 100)[:50],
        ["hi"],
        ["Hi"],
        ["hi", "all"],
    ]
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.sampled_from([0.3, 0.5, 0.8]))
def test_banded_alignment_matches_full_alignment(a, b, threshold):
    assert has_alignment(np.array(a), np.array(b), threshold) == (
        similarity(a, b) >= threshold
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    words = random_words(1, 400)
    texts = [words, words[:200] + ["typo"] + words[201:], words[::-1], words * 4]
    shingles = Shingles.of(pa.array(map(" ".join, texts)), width=1)
    keys = band_keys(shingles, n_bands=200, band_samples=1, sample_size=2)
    edited_sim, reversed_sim, repeated_sim = (keys[1:] == keys[0]).mean(axis=1)
    assert edited_sim > 0.9 and reversed_sim < 0.15 and repeated_sim < 0.15


def test_clusters_match_brute_force(spark, as_if_huge):
    rows = families()
    expected = expected_clusters(rows)
    assert 20 < len({cluster_id for _, cluster_id in expected}) < len(rows) / 2
    assert_rows(near_duplicates.classes(make_documents_df(spark, rows)), expected)


def test_large_group_avoids_all_pairs_alignment(spark, monkeypatch):
    pair_counts = []
    original_aligned = near_duplicates._aligned

    def aligned_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_aligned(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_aligned", aligned_spy)
    similar_rows = [(n, f"{text(0, 100)} visit{n}") for n in range(1500)]
    dissimilar_rows = [(n, f"{text(0, 100)} {text(n, 40)}") for n in range(1500, 3000)]
    clusters_df = near_duplicates.classes(
        make_documents_df(spark, similar_rows + dissimilar_rows)
    )
    assert_rows(clusters_df, [(n, 0 if n < 1500 else n) for n in range(3000)])
    assert sum(pair_counts) < 5 * 3000


def test_hot_key_rows_are_reduced_before_shuffle(spark):
    rows = [(1, text(1, 60))] * 500 + [(2, text(1, 60)), (3, text(3, 60))]
    deduplicated_df = near_duplicates.deduplicate(
        make_documents_df(spark, rows).repartition(4)
    )
    assert_rows(deduplicated_df.select("doc_id"), [(1,), (3,)])
    assert (
        "row_number(), 1, Partial"
        in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )


def test_deduplicate_keeps_one_unchanged_row_per_cluster(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (9010, EDGE_CASE_ROWS[5][1] + " more"),
        (None, text("nameless", 60)),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    expected_df = docs_df.where(
        "doc_id IN (9001, 9004, 9005, 9006, 9007) OR doc_id IS NULL"
    ).distinct()
    assert_rows(near_duplicates.deduplicate(docs_df), expected_df.collect())
