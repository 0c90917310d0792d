"""Test substring deduplication against a reference that tracks every window seen so far."""

import random

import pytest

from landledger.llm import repeats
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows


def make_texts_with_repeats():
    """Build texts with a shared passage, copied spans, repeated phrases and random a/b tokens."""
    rng = random.Random(3)
    shared_passage = random_words("common", 45)
    texts = [random_words(0, 90)]
    for seed in range(1, 120):
        source_words = rng.choice(texts)
        start = rng.randrange(len(source_words))
        segments = [
            random_words(seed, rng.randint(1, 30)),
            shared_passage[rng.randrange(20) : rng.randrange(25, 46)],
            source_words[start : start + rng.randint(15, 45)],
            random_words(-seed, rng.randint(1, 3)) * rng.randint(1, 25),
            rng.choices("ab", k=rng.randrange(40)),
        ]
        rng.shuffle(segments)
        texts.append(sum(segments, []))
    ids = rng.sample(range(-500, 500), len(texts))
    return [
        (doc_id, rng.choice(" \n\t").join(words)) for doc_id, words in zip(ids, texts)
    ]


def expected_deduplicated_words(rows, window):
    seen, retained_words = set(), {}
    for doc_id, content in sorted({row[:2] for row in rows if row[0] is not None}):
        words, duplicate_positions = split_words(content), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        retained_words[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    return [
        (
            row[0],
            len(split_words(row[1])),
            retained_words.get(row[0], split_words(row[1])),
        )
        for row in rows
    ]


@pytest.mark.parametrize("window, block_passages", [(20, 256), (20, 2), (7, 5), (1, 5)])
def test_removes_exactly_the_words_in_duplicate_windows(spark, window, block_passages):
    rows = make_texts_with_repeats() + EDGE_CASE_ROWS + [(9010, "again " * 5000)]
    deduplicated_rows = repeats.remove_repeats(
        make_documents_df(spark, rows), window, block_passages
    ).collect()
    actual = [
        (row.doc_id, row.n_words, split_words(row.text)) for row in deduplicated_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        expected_deduplicated_words(rows, window), key=repr
    )
    assert all(
        row.n_removed == row.n_words - len(split_words(row.text))
        for row in deduplicated_rows
    )


def test_duplicate_spans_reference_an_earlier_occurrence(spark):
    rows = make_texts_with_repeats()
    words_by_id = {doc_id: split_words(content) for doc_id, content in rows}
    spans = repeats.find_duplicate_spans(
        make_documents_df(spark, rows), block_passages=4
    ).collect()
    assert max(span.length for span in spans) > 20
    for doc_id, start, length, source_id, source_start in spans:
        assert (source_id, source_start) < (doc_id, start) and length >= 20
        assert (
            words_by_id[doc_id][start:][:length]
            == words_by_id[source_id][source_start:][:length]
        )


def test_preserves_whitespace_and_other_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(1, "a b c"), (2, " x\n\na b\tc  y\n"), (3, None)])
    )
    assert_rows(
        repeats.remove_repeats(docs_df, window=3).select(
            "doc_id", "text", "n_words", "row", "`a.b`"
        ),
        [(1, "a b c", 3, "mine", "mine"), (2, " x\n\ny\n", 5, "mine", "mine")]
        + [(3, None, 0, "mine", "mine")],
    )


def test_duplicate_rows_do_not_produce_duplicate_anchors(spark):
    words = random_words("hot", 60)
    docs_df = make_documents_df(
        spark, [(1, " ".join(words))] * 400 + [(2, " ".join(words[:30]))]
    )
    anchors_df = repeats._find_shared_anchors(
        docs_df.select("doc_id", "text"), window=20, block_passages=256
    )
    assert all(
        len(row.anchors) == len(set(row.anchors)) > 0 for row in anchors_df.collect()
    )
    removed_counts_df = repeats.remove_repeats(docs_df).select("doc_id", "n_removed")
    assert_rows(removed_counts_df, [(1, 0)] * 400 + [(2, 30)])
