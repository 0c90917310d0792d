"""Find substrings shared by many pages, using a suffix array over their tokens."""

from __future__ import annotations

import numpy as np

from landledger.llm.words import run_starts


def sort_suffixes(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling; ties keep text order.

    Returns the suffix array and an interval id per entry. Suffixes in an interval share this prefix.
    This depth is sufficient because a longer repeat is a chain of overlapping ``depth``-token ones.
    """
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        shifted_ranks = np.zeros_like(ranks)
        shifted_ranks[: max(len(ranks) - step, 0)] = ranks[step:]
        keys = ranks * (ranks.max(initial=0) + 1) + shifted_ranks
        prefix_length += step
        suffixes = np.argsort(
            keys, kind="stable" if prefix_length == depth else "quicksort"
        )
        intervals = np.cumsum(np.diff(keys[suffixes], prepend=-1) > 0)
        if prefix_length == depth:
            return suffixes, intervals
        ranks[suffixes] = intervals


def find_shared_runs(
    tokens: np.ndarray, page_ids: np.ndarray, length: int, min_pages: float
) -> np.ndarray:
    """Return the first position of each ``length``-token run found on at least ``min_pages`` pages.

    ``page_ids`` gives the page of each token. The tokens of a page must be contiguous.
    """
    suffixes, intervals = sort_suffixes(tokens, length)
    end_page_ids = np.append(page_ids, np.full(length, -1))[suffixes + length - 1]
    within_page = page_ids[suffixes] == end_page_ids
    suffixes = suffixes[within_page]
    intervals = intervals[within_page]
    n_pages = np.bincount(intervals[run_starts(intervals, page_ids[suffixes])])
    interval_starts = run_starts(intervals)
    return suffixes[interval_starts[n_pages[intervals[interval_starts]] >= min_pages]]
