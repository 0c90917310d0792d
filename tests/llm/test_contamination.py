"""Test benchmark contamination detection against a brute-force containment search."""

import re

import pytest

from landledger.llm import contamination
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_words,
    text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows

BENCHMARK_ITEMS = [
    (n, text(f"item {n}", size))
    for n, size in enumerate([5, 8, 14, 20, 35, 60, 200] * 4)
]
EDGE_CASE_ITEMS = [
    (100, None),
    (101, ""),
    (102, "too few words"),
    BENCHMARK_ITEMS[3],
    (None, BENCHMARK_ITEMS[2][1]),
]


def shingles(content):
    words = re.findall(r"[^\W_]+", (content or "").lower())
    return set(zip(*(words[offset:] for offset in range(5))))


def documents():
    """Build documents embedding items verbatim, truncated, or uppercased with added punctuation."""
    rows = list(EDGE_CASE_ROWS)
    for item_idx, (_, item_text) in enumerate(BENCHMARK_ITEMS):
        words = item_text.split()
        prefixes = [
            " ".join(words[: round(len(words) * fraction)])
            for fraction in (1, 0.9, 0.83, 0.5)
        ]
        for variant_idx, variant in enumerate([*prefixes, ",\n".join(words).upper()]):
            filler = random_words(
                f"{item_idx} {variant_idx}", 8000 if variant_idx == item_idx % 5 else 40
            )
            rows.append(
                (
                    10 * item_idx + variant_idx,
                    " ".join([*filler[:9], variant, *filler[9:]]),
                )
            )
    return rows


def expected_containment(rows, items):
    shingled_items = [(item_id, shingles(content)) for item_id, content in set(items)]
    return [
        (row[0], item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for row, doc_shingles in zip(rows, (shingles(row[1]) for row in rows))
        for item_id, item_shingles in shingled_items
        if item_shingles
        and len(item_shingles & doc_shingles) / len(item_shingles) >= 0.8
    ]


@pytest.mark.parametrize(
    "items",
    [BENCHMARK_ITEMS + EDGE_CASE_ITEMS, BENCHMARK_ITEMS[5::7] + BENCHMARK_ITEMS[6::7]],
)
def test_containment_matches_brute_force(spark, items):
    rows = documents()
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    assert_rows(
        contamination.find_benchmark_items(
            make_documents_df(spark, rows), benchmark_df
        ),
        expected_containment(rows, items),
    )


def test_duplicate_documents_are_matched_once(spark):
    docs_df = make_documents_df(
        spark, [(1, BENCHMARK_ITEMS[2][1]), (None, BENCHMARK_ITEMS[3][1])] * 3
    )
    benchmark_df = spark.createDataFrame(
        BENCHMARK_ITEMS * 2, "item_id bigint, text string"
    )
    assert_rows(
        contamination.find_benchmark_items(docs_df, benchmark_df),
        [(1, 2, 1.0), (None, 3, 1.0)],
    )


def test_decontaminate_keeps_clean_documents_without_broadcast(spark, as_if_huge):
    contaminated_rows = [
        (1, BENCHMARK_ITEMS[2][1]),
        (1, BENCHMARK_ITEMS[2][1]),
        (None, f"{BENCHMARK_ITEMS[3][1]} {BENCHMARK_ITEMS[4][1]}"),
    ]
    clean_rows = [*EDGE_CASE_ROWS, (1, "another text under the same id")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, contaminated_rows + clean_rows)
    )
    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string")
    expected = with_conflicting_columns(make_documents_df(spark, clean_rows)).collect()
    assert_rows(contamination.decontaminate(docs_df, benchmark_df), expected)
    assert_rows(
        contamination.build_report(docs_df, benchmark_df),
        [(1, True, [2], 1.0)] * 2
        + [(None, True, [3, 4], 1.0)]
        + [(row[0], False, [], 0.0) for row in clean_rows],
    )
    assert (
        contamination.decontaminate(docs_df, benchmark_df.limit(0)).count()
        == docs_df.count()
    )


def test_shared_instruction_generates_no_candidates(spark, monkeypatch):
    candidate_counts = []
    original_verify = contamination._verify

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(contamination, "_verify", verify_spy)
    instruction = text("instruction", 15)
    items = [(n, f"{instruction} {text(f'question {n}', 12)}") for n in range(200)]
    instruction_rows = [(n, f"{text(n, 30)} {instruction}") for n in range(300)]
    contaminated_rows = [
        (300 + n, f"{text(n, 30)} {item_text}") for n, item_text in items[:10]
    ]
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    matches_df = contamination.find_benchmark_items(
        make_documents_df(spark, instruction_rows + contaminated_rows), benchmark_df
    )
    assert_rows(matches_df, [(300 + n, n, 1.0) for n in range(10)])
    assert candidate_counts[0] < 20


def test_finds_items_with_mostly_shared_shingles(spark, as_if_huge):
    """The passage has 20 shingles, so on its own it matches items with up to five extra words."""
    passage = random_words("passage", 24)
    items = [
        (n, " ".join(passage + random_words(f"question {n}", n % 9))) for n in range(27)
    ]
    texts = [passage] + [
        item_text.split()[start:] for _, item_text in items[:9] for start in range(8)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    assert_rows(
        contamination.find_benchmark_items(
            make_documents_df(spark, rows), benchmark_df
        ),
        expected_containment(rows, items),
    )
