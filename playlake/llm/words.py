"""Split batches of texts into words, and hash words and word n-grams.

A normalizer maps each word character to its normalized form and each separator to a space.
"""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from playlake.llm.arrays import lengths_to_offsets, parent_indices

# 2**64 divided by the golden ratio, as a signed integer: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.int64(-0x61C8864680B583EB)


def between_blanks(character: str) -> str:
    """Map ASCII whitespace to a space and lowercase A-Z, leaving other characters unchanged."""
    if character in " \t\n\v\f\r":
        return " "
    return character.lower() if character.isascii() else character


def letters(character: str) -> str:
    """Lowercase Unicode letters and marks, and map all other characters to a space."""
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


def letters_and_digits(character: str) -> str:
    return character if character.isnumeric() else letters(character)


@dataclass(frozen=True)
class Words:
    """A batch's dictionary-encoded words, in order. The words of text `i` start at `bounds[i]`."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray
    text_offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def spans(self, text_index: int, start: int, stop: int) -> np.ndarray:
        """Return start and end code point offsets of words `start:stop`, relative to their text."""
        return self.edges[start:stop] - self.text_offsets[text_index]


def split_words(texts: pa.Array, normalizer: Callable[[str], str]) -> Words:
    """Split non-null texts into words, calling `normalizer` once per distinct character."""
    strings = texts.to_pylist()
    codepoints = code_points(" ".join(["", *strings, ""]))
    translation_table = np.bincount(codepoints).astype(np.uint32)
    distinct_codepoints = np.flatnonzero(translation_table)
    translation_table[distinct_codepoints] = [
        ord(normalizer(chr(c))) for c in distinct_codepoints
    ]
    normalized = translation_table.take(codepoints)

    in_word = normalized != ord(" ")
    spans = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2)
    offsets = lengths_to_offsets([len(string) + 1 for string in strings])
    joined_text = pa.array([str(normalized.data, "utf-32-le").strip(" ")])
    words = (
        pc.ascii_split_whitespace(joined_text)
        .flatten()[: len(spans)]
        .dictionary_encode()
    )
    bounds = np.searchsorted(spans[:, 0], offsets)
    return Words(words.dictionary, words.indices.to_numpy(), bounds, spans, offsets)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64).view(np.int64)


def window_hashes(values: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the values at `offsets` in each full sliding window. Offsets must be ascending."""
    n_windows = max(len(values) - offsets[-1], 0)
    hashes = np.zeros(n_windows, np.int64)
    for offset in offsets:
        hashes += values[offset : offset + n_windows]
        hashes *= HASH_MULTIPLIER
    return hashes


def top_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the high-order (best-mixed) bits of each hash as an integer below `2**n_bits`."""
    return (hashes.view(np.uint64) >> (64 - n_bits)).view(np.int64)
