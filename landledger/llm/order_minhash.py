"""Order MinHash sketches (Marçais et al. 2019) and banded alignment for a batch of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landledger.llm.words import (
    TokenizedTexts,
    combine_hashes,
    concat_ranges,
    run_starts,
    start_offsets,
    window_hashes,
)

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_RANK_MASK = ~_POSITION_MASK


@dataclass(frozen=True)
class Shingles:
    """The shingle hashes of each text, in text order, concatenated across all texts."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, width: int) -> Shingles:
        """Build case-insensitive shingles. A text shorter than ``width`` words has one shingle."""
        words = TokenizedTexts.of(pc.utf8_lower(texts))
        padded_lengths = np.maximum(words.counts, width)
        padded = np.zeros(padded_lengths.sum(), np.uint64)
        padded[concat_ranges(start_offsets(padded_lengths), words.counts)] = (
            words.hashes()
        )
        counts = padded_lengths - width + 1
        return cls(
            window_hashes(padded, width)[
                concat_ranges(start_offsets(padded_lengths), counts)
            ],
            counts,
        )

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def by_text(self) -> list[np.ndarray]:
        return np.split(self.hashes, start_offsets(self.counts)[1:])

    def labelled(self) -> np.ndarray:
        """Hash each shingle together with its zero-based occurrence number within its text."""
        keys = combine_hashes(self.hashes, self.rows)
        order = np.argsort(keys, kind="stable")
        starts = run_starts(keys[order])
        occurrence = np.empty(len(keys), np.int64)
        occurrence[order] = concat_ranges(
            np.zeros_like(starts), np.diff(starts, append=len(keys))
        )
        return combine_hashes(self.hashes, occurrence)


def band_keys(
    shingles: Shingles, n_bands: int, band_samples: int, sample_size: int
) -> np.ndarray:
    """Compute an LSH key for each text and band by hashing ``band_samples`` samples.

    A sample is the first ``sample_size`` labelled shingles under a random permutation, listed in
    text order. Two texts have equal samples only if they share those shingles in the same order.
    """
    labelled = shingles.labelled()
    starts = start_offsets(shingles.counts)
    positions = np.arange(len(labelled), dtype=np.uint64)
    seeds = np.arange(1, n_bands * band_samples + 1)
    multipliers = (combine_hashes(seeds, seeds) | np.uint64(1)).reshape(
        n_bands, band_samples
    )
    keys = np.repeat(multipliers[:, :1], len(starts), axis=1)
    ranks = np.empty_like(labelled)
    for (band, _), multiplier in np.ndenumerate(multipliers):
        # Store the position in the low bits so that the minimum also gives the argmin.
        np.multiply(labelled, multiplier, out=ranks)
        ranks &= _RANK_MASK
        ranks |= positions
        sample = []
        for _ in range(sample_size):
            sample.append(np.minimum.reduceat(ranks, starts) & _POSITION_MASK)
            ranks[sample[-1]] |= _RANK_MASK
        for indices in np.sort(sample, axis=0):
            keys[band] = combine_hashes(keys[band], shingles.hashes[indices])
    return keys.T


def has_alignment(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Return whether two sequences align with at least ``similarity`` of the columns matching.

    An alignment with enough matches has few gaps, so it stays in a band around the diagonal.
    Narrow bands are tried first because they are sufficient for most near-duplicates.
    """
    min_matches = math.ceil(similarity / (1 + similarity) * (len(a) + len(b)) - 1e-9)
    a, b = a[np.isin(a, b)], b[np.isin(b, a)]
    max_slack = min(len(a), len(b)) - min_matches
    if max_slack < 0 or np.array_equal(a, b):
        return max_slack >= 0
    slack = min(8, max_slack)
    while _matches_in_band(a, b, slack) < min_matches:
        if slack == max_slack:
            return False
        slack = min(16 * slack, max_slack)
    return True


def _matches_in_band(a: np.ndarray, b: np.ndarray, slack: int) -> int:
    """Return the length of the longest common subsequence within a band of the DP table.

    The band extends ``slack`` cells beyond the diagonals through the start and end corners.
    """
    shorter, longer = sorted((a, b), key=len)
    width = len(longer) - len(shorter) + 2 * slack + 1
    padded = np.pad(longer, slack)
    in_bounds = np.pad(np.ones(len(longer), bool), slack)
    scores = np.zeros(width + 1, np.int32)
    for row, item in enumerate(shorter):
        matches = (padded[row : row + width] == item) & in_bounds[row : row + width]
        np.maximum.accumulate(
            np.maximum(scores[:-1] + matches, scores[1:]), out=scores[:-1]
        )
    return int(scores.max())
