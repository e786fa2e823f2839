"""Spaced seeds: hashes of masked word windows, for matching that tolerates substitutions."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from playlake.llm.words import letters_and_digits, split_words, top_bits, window_hashes

WINDOW_SIZE = 13
MIN_MATCHING_WORDS = 11
MAX_MISMATCHES = WINDOW_SIZE - MIN_MATCHING_WORDS
# For any two mismatches in a window, at least one mask fits in it without a 1 on either mismatch.
SEED_MASKS = ("11101011", "11001111")

# Padding for positions outside a text. The values differ so that padding never matches.
BEYOND_DOCUMENT, BEYOND_ITEM = 0, 1


class SeededTexts:
    """Word hashes for a batch of documents or benchmark items."""

    def __init__(self, texts: pa.Array, pad_value: int) -> None:
        self.words = split_words(texts, letters_and_digits)
        self.hashes = self.words.hashes()
        self._beyond = pad_value

    def seeds(
        self, mask: str, among: "SeedFilter | None" = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions where the mask fits within a text, and their seed hashes."""
        seeds = window_hashes(
            self.hashes, [offset for offset, bit in enumerate(mask) if bit == "1"]
        )
        positions = (
            np.arange(len(seeds))
            if among is None
            else np.flatnonzero(among.may_hold(seeds))
        )
        positions = positions[
            positions + len(mask) <= self.words.bounds[self.text_at(positions) + 1]
        ]
        return positions, seeds[positions]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.bounds, positions, "right") - 1

    def around(self, positions: np.ndarray) -> np.ndarray:
        """Return the word hashes of all windows containing each position, padded at text bounds."""
        text_indices = self.text_at(positions)[:, None]
        context_indices = context_positions(positions)
        in_bounds = (self.words.bounds[text_indices] <= context_indices) & (
            context_indices < self.words.bounds[text_indices + 1]
        )
        return np.where(
            in_bounds, self.hashes.take(context_indices, mode="clip"), self._beyond
        )

    def needed(self) -> np.ndarray:
        """Return each text's required word matches per window. Short texts must match in full."""
        return np.minimum(self.words.counts, MIN_MATCHING_WORDS)


def context_positions(positions: np.ndarray) -> np.ndarray:
    """Return the word indices covered by all windows containing each position."""
    return positions[:, None] + np.arange(1 - WINDOW_SIZE, WINDOW_SIZE)


def matching_windows(word_matches: np.ndarray, min_matches: np.ndarray) -> np.ndarray:
    """Flag the windows in each hit's context that have at least `min_matches` matching words."""
    return (
        sliding_window_view(word_matches, WINDOW_SIZE, axis=1).sum(axis=2)
        >= min_matches[:, None]
    )


@dataclass(frozen=True)
class SeedFilter:
    """A blocked Bloom filter in which each seed sets three bits in one of `2**n` 64-bit `cells`."""

    cells: np.ndarray

    @staticmethod
    def marks(seeds: np.ndarray, n_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each seed's cell index and bitmask for a filter with `2**n_bits` cells."""
        hash_bits = top_bits(seeds, n_bits + 18)
        return hash_bits >> 18, 1 << (hash_bits & 63) | 1 << (
            hash_bits >> 6 & 63
        ) | 1 << (hash_bits >> 12 & 63)

    @classmethod
    def of_marks(
        cls, cell_indices: np.ndarray, bitmasks: np.ndarray, n_bits: int
    ) -> "SeedFilter":
        cells = np.zeros(1 << n_bits, np.int64)
        np.bitwise_or.at(cells, cell_indices, bitmasks)
        return cls(cells)

    def may_hold(self, seeds: np.ndarray) -> np.ndarray:
        cell_indices, bitmasks = self.marks(seeds, len(self.cells).bit_length() - 1)
        return self.cells[cell_indices] & bitmasks == bitmasks


def filter_bits(n_seeds: int) -> int:
    """Return log2 of the filter's cell count: about one cell per seed, capped at 32 MB.

    Overfilling the filter only raises its false positive rate.
    """
    return min(n_seeds.bit_length(), 22)
