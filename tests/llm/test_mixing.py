"""Test source mixing: target sizes, hypergeometric quota splitting and the mixed output."""

import math
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, explode, lit

from landledger.llm import hypergeometric, mixing
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    text,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows, close_to, collect_rows
from tests.support.world import group, total

WEIGHTS = {
    "books": 6.0,
    "web": 1.0,
    "code": 2.0,
    None: 0.25,
    "unused": 9.0,
    "spam": 0.0,
}
RECIPE = mixing.MixConfig(size=1.1, block_words=200, shard_blocks=30)


def documents():
    rng = random.Random(7)
    sources = rng.choices(
        ["books", "web", "code", None, "spam"], [1, 8, 5, 4, 1], k=700
    )
    return [
        (n, text(n, rng.randrange(120)), "aa", source)
        for n, source in enumerate(sources)
    ]


def expected_source_targets(sizes):
    targets, budget = {"spam": 0.0}, RECIPE.size * sum(sizes.values())
    while True:
        remaining = [source for source in sizes if source not in targets]
        scale = (budget - sum(targets.values())) / sum(
            WEIGHTS[source] for source in remaining
        )
        capped = {
            source: 2.0 * sizes[source]
            for source in remaining
            if scale * WEIGHTS[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | {source: scale * WEIGHTS[source] for source in remaining}
        targets |= capped


@pytest.fixture
def weights(spark):
    return spark.createDataFrame(list(WEIGHTS.items()), "source string, weight double")


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    population, n_trials = [5, 0, 9, 2], 20_000
    sample_col = hypergeometric.sample_multivariate(
        lit(population).cast("array<bigint>"), lit(7), col("id")
    )
    observed = Counter(
        tuple(row[0]) for row in spark.range(n_trials).select(sample_col).collect()
    )
    support = [
        outcome
        for outcome in product(*(range(count + 1) for count in population))
        if sum(outcome) == 7
    ]
    assert set(observed) <= set(support)
    for outcome in support:
        expected = (
            n_trials * math.prod(map(math.comb, population, outcome)) / math.comb(16, 7)
        )
        assert abs(observed[outcome] - expected) < 4 * math.sqrt(expected) + 1


def test_split_quotas_preserves_totals_and_balances_shards(spark):
    quotas = {"a": 3_000_001, "b": 999_000, "c": 3, "d": 0}
    quotas_df = spark.createDataFrame(
        list(quotas.items()), "origin string, quota bigint"
    )
    allocations = collect_rows(
        mixing.split_quotas(quotas_df, sum(quotas.values()), n_shards=100, seed=1)
    )
    by_source = group(allocations, "origin")
    by_shard = group(allocations, "shard")
    assert {
        source: total(by_source[source,], "n_blocks") for source in quotas
    } == quotas
    assert Counter(
        total(shard_rows, "n_blocks") for shard_rows in by_shard.values()
    ) == {39_990: 96, 39_991: 4}
    stddev = math.sqrt(sum((row.n_blocks - 9990) ** 2 for row in by_source["b",]) / 100)
    assert stddev == pytest.approx(math.sqrt(39_990 * 0.25 * 0.75), rel=0.25)


def test_sampled_sizes_are_within_half_a_document_of_targets(
    spark, weights, as_if_huge
):
    rows = documents()
    sizes = Counter()
    for _, content, _, source in rows:
        sizes[source] += len(split_words(content))
    targets = expected_source_targets(sizes)
    report = collect_rows(
        mixing.report(make_documents_df(spark, rows), weights, RECIPE)
    )
    assert len(report) == len(rows) and targets["books"] == 2 * sizes["books"]
    for (source,), source_rows in group(report, "source").items():
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            close_to(targets[source]),
        )
        assert abs(total(source_rows, "taken") - targets[source]) <= 60
        epochs = targets[source] / sizes[source]
        assert {r.taken / r.size for r in source_rows if r.size} <= {
            math.floor(epochs),
            math.ceil(epochs),
        }


def test_mix_matches_report_regardless_of_partitioning(spark, weights):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, documents() + EDGE_CASE_ROWS)
    )
    mixed_df = mixing.mix(docs_df, weights, RECIPE)
    report_df = mixing.report(docs_df, weights, RECIPE).select(
        "doc_id", explode("shards")
    )
    assert_rows(mixed_df.select("doc_id", "shard"), report_df.collect())
    assert_rows(mixing.mix(docs_df.repartition(7), weights, RECIPE), mixed_df.collect())
    assert mixed_df.where("row != 'mine' OR size != 'mine'").isEmpty()
    for shard_rows in group(collect_rows(mixed_df), "shard").values():
        assert [row.position for row in shard_rows] == list(range(len(shard_rows)))
        assert len({row.source for row in shard_rows[: len(shard_rows) // 2]}) > 1
