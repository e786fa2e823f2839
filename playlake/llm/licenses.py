"""License detection using the Dice coefficient between passage and template word bigrams.

Candidate passages start and end at sentence or line boundaries, or at a template's first or last
bigram, so both standalone notices and notices embedded in long documents are detected. For bigram
sets of sizes `a` and `b`, the coefficient is at most `2 * min(a, b) / (a + b)`, so a passage is
compared only with templates whose size allows them to reach the threshold.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playlake.llm.arrays import find_sorted, run_offsets
from playlake.llm.batches import apply_text_udf
from playlake.llm.license_templates import standard_templates
from playlake.llm.words import (
    Words,
    hash_strings,
    letters_and_digits,
    split_words,
    window_hashes,
)

MIN_DICE = 0.8
# This many consecutive bigrams absent from all templates end a passage. Names and years span fewer.
MAX_GAP = 16

# Maps words that are equivalent in license text to their canonical form.
_SYNONYMS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "available": "licensed",
    "sublicence": "sublicense",
    "owner": "holder",
    "https": "http",
    "v": "version",
}
_SENTENCE_BREAK = re.compile(r"\n|[.!?;:]\S{0,3}\s")
_MATCHES_TYPE = pa.list_(
    pa.struct(
        dict(license=pa.string(), dice=pa.float64(), start=pa.int64(), end=pa.int64())
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add or replace the `licenses` column with each row's license matches, best first.

    Each match has the `license`, its `dice` coefficient, and `start` and `end` code point offsets.
    `templates` are (name, text) pairs and default to `standard_templates`. Matching ignores case,
    punctuation, whitespace and some spelling variants. Among overlapping matches, the one with the
    highest count of shared minus differing bigrams is kept, with ties broken by name. Each row's
    full text is scanned independently. Null or empty text has no matches, and empty input returns
    no rows.
    """
    scanner = _LicenseScanner(
        list(standard_templates() if templates is None else templates), min_dice
    )
    return docs.withColumn(
        "licenses", apply_text_udf(partial(map, scanner.scan), _MATCHES_TYPE)
    )


class _Match(NamedTuple):
    """A template match over the word range [`first`, `stop`).

    `doubt` is the count of differing minus shared bigrams, so the best match sorts first.
    """

    doubt: int
    license: str
    first: int
    stop: int
    dice: float


def _tokenize_and_normalize(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the tokenized texts and the hash of each vocabulary word's canonical form."""
    words = split_words(texts, letters_and_digits)
    synonym_indices = pc.index_in(words.vocabulary, pa.array(_SYNONYMS.keys()))
    canonical = pc.coalesce(
        pa.array(_SYNONYMS.values()).take(synonym_indices), words.vocabulary
    )
    return words, hash_strings(canonical)


class _LicenseScanner:
    """Matches texts against template bigram sets, which are stored sorted by size."""

    def __init__(self, templates: list[tuple[str, str]], min_dice: float) -> None:
        words, hashes = _tokenize_and_normalize(
            pa.array([text for _, text in templates], pa.string())
        )
        template_tokens = np.split(hashes[words.codes], words.bounds[1:-1])
        bigram_seqs = [window_hashes(tokens, (0, 1)) for tokens in template_tokens]
        self.openers = np.unique([seq[0] for seq in bigram_seqs if len(seq)])
        self.closers = np.unique([seq[-1] for seq in bigram_seqs if len(seq)])
        bigram_sets = [
            (name, np.unique(seq))
            for (name, _), seq in zip(templates, bigram_seqs)
            if len(seq)
        ]
        self.templates = sorted(bigram_sets, key=lambda template: len(template[1]))
        self.sizes = np.array([len(bigrams) for _, bigrams in self.templates], int)
        self.min_dice = min_dice
        # To reach `min_dice`, the smaller set and the intersection must each be at least this
        # fraction of the larger set's size.
        self.least_share = min_dice / (2 - min_dice) - 1e-9
        self.holders: dict[int, list[int]] = defaultdict(list)
        for template_id, (_, bigrams) in enumerate(self.templates):
            for bigram in bigrams.tolist():
                self.holders[bigram].append(template_id)
        self.words = np.unique(hashes)
        self.bigrams = np.array(sorted(self.holders), np.int64)
        smallest_template_ids = [
            self.holders[bigram][0] for bigram in self.bigrams.tolist()
        ]
        self.worth = 1 / (self.least_share * self.sizes[smallest_template_ids])

    def scan(self, texts: pa.Array) -> pa.Array:
        words, hashes = _tokenize_and_normalize(texts)
        bigrams = window_hashes(hashes[words.codes], (0, 1))
        matches_by_text: list[list[tuple[_Match, int, int]]] = [
            [] for _ in range(len(texts))
        ]
        strings = texts.to_pylist()
        for text_idx, start, stop in self._regions(words, hashes, bigrams):
            spans = words.spans(text_idx, start, stop)
            region = bigrams[start : stop - 1]
            is_boundary = _sentence_bounds(strings[text_idx], spans)
            is_boundary[:-2] |= find_sorted(self.openers, region) >= 0
            is_boundary[2:] |= find_sorted(self.closers, region) >= 0
            for match in _select_non_overlapping(
                self._matches(region, np.flatnonzero(is_boundary)), len(spans)
            ):
                matches_by_text[text_idx].append(
                    (match, spans[match.first, 0], spans[match.stop - 1, 1])
                )
        rows = [
            [(m.license, m.dice, *span) for m, *span in sorted(matches)]
            for matches in matches_by_text
        ]
        return pa.array(rows, _MATCHES_TYPE)

    def _regions(
        self, words: Words, hashes: np.ndarray, bigrams: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, start, stop) for word ranges with enough known bigrams to match."""
        text_indices = words.owners()
        is_known = (find_sorted(self.words, hashes) >= 0)[words.codes]
        candidates = np.flatnonzero(
            is_known[:-1] & is_known[1:] & (text_indices[:-1] == text_indices[1:])
        )
        bigram_ids = find_sorted(self.bigrams, bigrams[candidates])
        hits = candidates[bigram_ids >= 0]
        bigram_ids = bigram_ids[bigram_ids >= 0]
        offsets = run_offsets(
            text_indices[hits], np.cumsum(np.diff(hits, prepend=0) > MAX_GAP)
        )
        for run in np.flatnonzero(
            np.add.reduceat(self.worth[bigram_ids], offsets[:-1]) >= 1
        ):
            first = hits[offsets[run]]
            last = hits[offsets[run + 1] - 1]
            yield text_indices[first], first, last + 2

    def _matches(self, bigrams: np.ndarray, boundaries: np.ndarray) -> Iterator[_Match]:
        """Yield the best passage per start boundary and template, if it reaches `min_dice`."""
        overlap_counts = Counter(
            t for bigram in set(bigrams.tolist()) for t in self.holders.get(bigram, ())
        )
        in_template = {
            template_id: find_sorted(self.templates[template_id][1], bigrams) >= 0
            for template_id, n_shared in overlap_counts.items()
            if n_shared >= self.least_share * self.sizes[template_id]
        }
        if not in_template:
            return
        previous = _previous_occurrences(bigrams)
        # Allow twice the maximum set size, since a passage may repeat bigrams.
        max_length = 2 * self.sizes[max(in_template)] / self.least_share
        for start in boundaries[:-1].tolist():
            stops = boundaries[
                slice(*np.searchsorted(boundaries, [start + 2, start + 2 + max_length]))
            ]
            if not len(stops):
                continue
            passage = slice(start, stops[-1] - 1)
            last_offsets = stops - start - 2
            is_first_occurrence = previous[passage] < start
            sizes = np.cumsum(is_first_occurrence)[last_offsets]
            for template_id in in_template.keys() & self._within_bounds(
                sizes[0], sizes[-1]
            ):
                overlaps = np.cumsum(
                    is_first_occurrence & in_template[template_id][passage]
                )[last_offsets]
                total_sizes = sizes + self.sizes[template_id]
                best = np.argmax(overlaps / total_sizes)
                if (dice := 2 * overlaps[best] / total_sizes[best]) >= self.min_dice:
                    name = self.templates[template_id][0]
                    yield _Match(
                        total_sizes[best] - 3 * overlaps[best],
                        name,
                        start,
                        stops[best],
                        dice,
                    )

    def _within_bounds(self, min_size: int, max_size: int) -> range:
        """Return the indices of templates that could match a passage in this size range."""
        limits = [min_size * self.least_share, max_size / self.least_share]
        return range(*np.searchsorted(self.sizes, limits))


def _sentence_bounds(text: str, spans: np.ndarray) -> np.ndarray:
    """Return a mask over word boundaries marking the region's ends and sentence or line breaks."""
    gaps = spans.ravel()[1:-1].reshape(-1, 2).tolist()
    return np.array(
        [True, *(bool(_SENTENCE_BREAK.search(text, *gap)) for gap in gaps), True]
    )


def _previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    order = np.argsort(values, kind="stable")
    previous = np.full(len(values), -1)
    previous[order[1:]] = np.where(
        values[order[1:]] == values[order[:-1]], order[:-1], -1
    )
    return previous


def _select_non_overlapping(
    matches: Iterable[_Match], n_words: int
) -> Iterator[_Match]:
    is_covered = np.zeros(n_words, bool)
    for match in sorted(matches):
        if not is_covered[match.first : match.stop].any():
            is_covered[match.first : match.stop] = True
            yield match
