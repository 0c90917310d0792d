"""Deterministic column expressions for hypergeometric sampling (without replacement)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    concat,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from landledger.llm.expressions import let, uniform

# Truncate the support at this many standard deviations, plus as many items, from the mean;
# the excluded probability mass is below double precision.
_TAIL = 12


def draw(n_successes: Column, n_total: Column, n_draws: Column, seed: Column) -> Column:
    """Sample the number of successes in ``n_draws`` draws from a population of ``n_total``.

    Uses the Gumbel-max trick: a single pass computes each outcome's log probability by recurrence,
    adds Gumbel noise and takes the argmax, which selects each outcome with its exact probability.
    """
    n_failures = n_total - n_successes
    mean = n_successes * (n_draws / greatest(n_total, lit(1)))
    half_width = _TAIL * (sqrt(mean) + 1)
    lower_bound = greatest(lit(0), n_draws - n_failures, floor(mean - half_width))
    upper_bound = least(n_successes, n_draws, ceil(mean + half_width))

    def make_state(log_odds: Column, best: Column, outcome: Column) -> Column:
        return struct(
            log_odds.alias("log_odds"), best.alias("best"), outcome.alias("outcome")
        )

    def update_state(acc: Column, k: Column) -> Column:
        gumbel_score = acc["log_odds"] - log(-log(uniform(seed, k)))
        pmf_ratio = (
            (n_successes - k) / (k + 1) * (n_draws - k) / (n_failures - n_draws + k + 1)
        )
        return make_state(
            acc["log_odds"] + log(pmf_ratio),
            greatest(gumbel_score, acc["best"]),
            when(gumbel_score > acc["best"], k).otherwise(acc["outcome"]),
        )

    initial_state = make_state(lit(0.0), lit(float("-inf")), lower_bound)
    return aggregate(sequence(lower_bound, upper_bound), initial_state, update_state)[
        "outcome"
    ]


def sample_multivariate(counts: Column, n_draws: Column, seed: Column) -> Column:
    """Sample per-category counts for ``n_draws`` draws from a population with the given ``counts``.

    Sampling each category against all later ones gives a multivariate hypergeometric distribution.
    """

    def make_state(n_left: Column, n_needed: Column, drawn: Column) -> Column:
        return struct(
            n_left.alias("n_left"), n_needed.alias("n_wanted"), drawn.alias("drawn")
        )

    def update_state(acc: Column, count: Column) -> Column:
        category_seed = xxhash64(seed, size(acc["drawn"]))
        return let(
            draw(count, acc["n_left"], acc["n_wanted"], category_seed),
            lambda n: make_state(
                acc["n_left"] - count,
                acc["n_wanted"] - n,
                concat(acc["drawn"], array(n)),
            ),
        )

    total = aggregate(counts, lit(0).cast("bigint"), lambda acc, count: acc + count)
    initial_state = make_state(
        total, n_draws.cast("bigint"), array().cast("array<bigint>")
    )
    return aggregate(counts, initial_state, update_state)["drawn"]
