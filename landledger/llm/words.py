"""Tokenize batches of texts into flat NumPy arrays and hash their word n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened, dictionary-encoded words: word i is ``vocabulary[ids[i]]`` in text ``rows[i]``."""

    vocabulary: pa.StringArray
    ids: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> TokenizedTexts:
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_nonempty = pc.not_equal(tokens, "")
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        rows = pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy()
        counts = np.bincount(rows, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), rows, counts)

    def vocabulary_hashes(self) -> np.ndarray:
        encoded = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )

    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes()[self.ids]

    def sum_by_text(self, vocabulary_values: np.ndarray | pa.Array) -> np.ndarray:
        """Given one value per vocabulary entry, sum the values over the words of each text."""
        values = np.asarray(vocabulary_values)[self.ids]
        return np.bincount(self.rows, values, len(self.counts)).astype(np.int64)

    def windows(self, width: int) -> np.ndarray:
        """Return the start positions of all ``width``-word windows that fit within one text."""
        return concat_ranges(
            start_offsets(self.counts), np.maximum(self.counts - width + 1, 0)
        )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs (the exclusive prefix sum of ``lengths``)."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any of the columns changes value."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_run_start)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two integer arrays element-wise into order-sensitive 64-bit hashes."""
    mixed = left.astype(np.uint64, copy=False) * _GOLDEN + right.astype(
        np.uint64, copy=False
    )
    mixed = (mixed ^ (mixed >> np.uint64(30))) * _MIX_1
    mixed = (mixed ^ (mixed >> np.uint64(27))) * _MIX_2
    return mixed ^ (mixed >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash for each sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    result = hashes[:n_windows]
    for offset in range(1, width):
        result = combine_hashes(result, hashes[offset : offset + n_windows])
    return result
