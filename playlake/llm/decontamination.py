"""Detect benchmark passages in training text using spaced seeds, tolerating word substitutions.

A document overlaps a benchmark item where 11 of 13 consecutive words match, ignoring case and
punctuation. Both sides are hashed with masks that skip some positions, the hashes are joined, and
each hit is verified by comparing the surrounding words.

For benchmarks of up to `broadcast_bytes`, the seeds are broadcast to the tasks that read the
corpus, which avoids a shuffle. Larger benchmarks use a shuffle join, with identical results. Both
strategies scan the corpus once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions.columns import total
from playlake.llm.arrays import slice_by_size, ranges
from playlake.llm.batches import apply_text_udf, sanitized_text
from playlake.llm.seed_join import (
    merge_hits_into_passages,
    text_digest,
    find_verified_hits,
)
from playlake.llm.seeds import (
    BEYOND_DOCUMENT,
    BEYOND_ITEM,
    SEED_MASKS,
    MAX_MISMATCHES,
    WINDOW_SIZE,
    SeededTexts,
    SeedFilter,
    filter_bits,
    matching_windows,
)
from playlake.operators.joins import lookup_join
from playlake.storage.workspace import materialize

BROADCAST_BYTES = 8 << 20

_HIT_BATCH_SIZE = 1 << 16
_OVERLAPS_TYPE = pa.list_(
    pa.struct(
        {
            name: pa.int64()
            for name in ("item_id", "start", "end", "n_words", "n_changed")
        }
    )
)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return one row per passage that a document shares with a benchmark item's `text`.

    The output has `doc_id`, `item_id`, the passage's `start` and `end` in code points, its length
    `n_words`, and the number of mismatched words `n_changed`. Items of 8 to 10 words must match in
    full; shorter items and null texts never match. Each row's full text is searched independently.
    Duplicate items count once, null ids are preserved, and other columns are ignored. The result
    is empty if either input is empty.
    """
    items = _items(benchmark)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    if _total_text_bytes(items) <= broadcast_bytes:
        return materialize(
            texts.select("doc_id", F.inline(_broadcast_overlaps(items))), "overlaps"
        )
    return merge_hits_into_passages(find_verified_hits(texts, items))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Drop rows in which `find_overlaps` finds a match, leaving the remaining rows unchanged."""
    items = _items(benchmark)
    if _total_text_bytes(items) <= broadcast_bytes:
        return docs.filter(F.size(_broadcast_overlaps(items)) == 0)
    texts = docs.select(F.lit(None).cast("long").alias("doc_id"), "text")
    contaminated = materialize(
        find_verified_hits(texts, items).select("digest").distinct(), "leaks"
    )
    keyed_docs = docs.select(text_digest(), F.struct("*").alias("row"))
    return lookup_join(keyed_docs, contaminated, ["digest"], "left_anti").select(
        "row.*"
    )


def _items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(F.col("item_id").cast("long"), sanitized_text()).filter(
        F.col("text") != ""
    )


def _total_text_bytes(items: DataFrame) -> int:
    return items.agg(total(F.octet_length("text"))).first()[0]


def _broadcast_overlaps(items: DataFrame) -> Column:
    """Return a column of each text's overlaps with `items`, which must fit in a task's memory."""
    index = _SeedIndex(items.distinct().toArrow().sort_by("item_id"))
    return apply_text_udf(partial(map, index.overlaps), _OVERLAPS_TYPE)


class _SeedIndex:
    """An index of benchmark seeds sorted by hash, with a Bloom filter to prefilter lookups."""

    def __init__(self, items: pa.Table) -> None:
        self.item_ids = items["item_id"].to_pylist()
        self.items = SeededTexts(items["text"], BEYOND_ITEM)
        self.needed = self.items.needed()
        self.seeds: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for mask in SEED_MASKS:
            positions, seeds = self.items.seeds(mask)
            order = np.argsort(seeds)
            self.seeds[mask] = seeds[order], positions[order]
        all_seeds = np.concatenate([seeds for seeds, _ in self.seeds.values()])
        n_bits = filter_bits(len(all_seeds))
        self.filter = SeedFilter.of_marks(*SeedFilter.marks(all_seeds, n_bits), n_bits)

    def overlaps(self, texts: pa.Array) -> pa.Array:
        docs = SeededTexts(texts, BEYOND_DOCUMENT)
        alignments: set[tuple[int, int, int]] = set()
        for doc_pos, item_pos in self._hits(docs):
            items = self.items.text_at(item_pos)
            is_match = matching_windows(
                docs.around(doc_pos) == self.items.around(item_pos), self.needed[items]
            )
            hits = np.column_stack([docs.text_at(doc_pos), items, doc_pos - item_pos])
            alignments.update(map(tuple, hits[is_match.any(axis=1)].tolist()))
        passages: list[list[tuple]] = [[] for _ in range(len(texts))]
        for doc_idx, item_idx, offset in sorted(alignments):
            passages[doc_idx] += self._passages(docs, doc_idx, item_idx, offset)
        return pa.array(passages, _OVERLAPS_TYPE)

    def _hits(self, docs: SeededTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of document positions and item positions that share a seed."""
        for mask, (item_seeds, positions) in self.seeds.items():
            doc_pos, doc_seeds = docs.seeds(mask, self.filter)
            starts = np.searchsorted(item_seeds, doc_seeds)
            counts = np.searchsorted(item_seeds, doc_seeds, "right") - starts
            for batch in slice_by_size(counts, _HIT_BATCH_SIZE):
                item_pos = positions[ranges(starts[batch], counts[batch])]
                yield np.repeat(doc_pos[batch], counts[batch]), item_pos

    def _passages(
        self, docs: SeededTexts, doc_idx: int, item_idx: int, offset: int
    ) -> Iterator[tuple]:
        """Yield runs of matching windows for an item aligned to a document at a word `offset`."""
        start = max(
            docs.words.bounds[doc_idx], self.items.words.bounds[item_idx] + offset
        )
        stop = min(
            docs.words.bounds[doc_idx + 1],
            self.items.words.bounds[item_idx + 1] + offset,
        )
        is_match = (
            docs.hashes[start:stop] == self.items.hashes[start - offset : stop - offset]
        )
        window = np.ones(WINDOW_SIZE, int)
        coverage = np.convolve(
            np.convolve(is_match, window) >= self.needed[item_idx], window, "valid"
        )
        matched = start + np.flatnonzero(is_match & (coverage > 0))
        breaks = np.flatnonzero(np.diff(matched) > MAX_MISMATCHES + 1) + 1
        for run in np.split(matched, breaks):
            spans = docs.words.spans(doc_idx, run[0], run[-1] + 1)
            yield self.item_ids[item_idx], spans[0, 0], spans[-1, 1], len(spans), len(
                spans
            ) - len(run)
