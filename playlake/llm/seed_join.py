"""Join a corpus to a benchmark of any size on spaced seeds, scanning the corpus once.

Each seed row includes the hashes of its context words, so hits are verified in the join task
without shuffling any text. A size-limited Bloom filter drops most corpus seeds before the join.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.llm.arrays import to_list_array, lengths_to_offsets
from playlake.llm.batches import rebatch_by_text_size, sanitized_text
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
    context_positions,
)
from playlake.operators.joins import lookup_join
from playlake.operators.repeat import repeat_rows
from playlake.storage.workspace import materialize

_SEED_BATCH_SIZE = 1 << 15
_ITEM_SEEDS_SCHEMA = "item_id long, item long, mask int, seed long, item_at long, theirs array<long>, needed long"
_DOCUMENT_SEEDS_SCHEMA = "doc_id long, digest binary, mask int, seed long, at long, ours array<long>, edges array<long>"
_HITS_SCHEMA = (
    "doc_id long, digest binary, item_id long, item long, mask int, at long, "
    "shift long, first long, last long, start long, end long, changed array<long>"
)


def text_digest() -> Column:
    return F.unhex(F.sha2(sanitized_text(), 256)).alias("digest")


def find_verified_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Find seeds shared by a document and an item within a window with enough matching words.

    The matching windows span words `first` to `last` (code points `start` to `end`) of the text
    identified by `digest`. `shift` is the item's word offset in that text, and `changed` lists
    the positions of mismatched words.
    """
    keyed_items = items.distinct().select(
        "item_id", F.xxhash64("text").alias("item"), "text"
    )
    item_seeds = materialize(
        keyed_items.mapInArrow(_extract_item_seeds, _ITEM_SEEDS_SCHEMA),
        "benchmark-seeds",
    )
    texts = docs.select("doc_id", text_digest(), sanitized_text())
    doc_seeds = texts.mapInArrow(
        partial(_extract_document_seeds, among=_build_seed_filter(item_seeds)),
        _DOCUMENT_SEEDS_SCHEMA,
    )
    # Spark underestimates the corpus seeds from the input file size, so prevent their broadcast.
    return lookup_join(
        doc_seeds.hint("merge"), item_seeds, ["mask", "seed"]
    ).mapInArrow(_verify_hits, _HITS_SCHEMA)


def merge_hits_into_passages(hits: DataFrame) -> DataFrame:
    """Merge each alignment's hits into passages. An alignment has at most two hits per item word.

    Duplicate input rows produce identical hits, so hits are deduplicated before merging and the
    resulting passages are repeated for each input row.
    """
    alignment_keys = ["doc_id", "digest", "item_id", "item", "shift"]
    window = Window.partitionBy(*alignment_keys).orderBy("first", "at", "mask")
    prev_max_last = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.col("gap")
    n_gap_words = F.sum(F.when(gap.between(1, MAX_MISMATCHES), gap).otherwise(0))
    n_mismatches = F.size(F.array_distinct(F.flatten(F.collect_set("changed"))))
    passages = (
        hits.groupBy(*hits.columns)
        .count()
        .withColumn("gap", F.col("first") - prev_max_last - 1)
        .withColumn("passage", F.count_if(gap > MAX_MISMATCHES).over(window))
        .groupBy(*alignment_keys, "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max("last") - F.min("first") + 1).alias("n_words"),
            (n_mismatches + n_gap_words).alias("n_changed"),
            F.max("count").alias("n_rows"),
        )
    )
    repeated_passages = repeat_rows(passages, "n_rows", ["doc_id", "digest"])
    return repeated_passages.select(
        "doc_id", "item_id", "start", "end", "n_words", "n_changed"
    )


def _build_seed_filter(seeds: DataFrame) -> SeedFilter:
    n_bits = filter_bits(seeds.count())

    def compute_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_indices, bitmasks = SeedFilter.marks(batch["seed"].to_numpy(), n_bits)
            yield pa.record_batch({"place": cell_indices, "bits": bitmasks})

    seed_bitmasks = seeds.select("seed").mapInArrow(
        compute_bitmasks, "place long, bits long"
    )
    cells = seed_bitmasks.groupBy("place").agg(F.bit_or("bits")).toArrow()
    return SeedFilter.of_marks(*(column.to_numpy() for column in cells.columns), n_bits)


def _extract_item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts, positions, seed_batch in _iter_seed_batches(
        batches, BEYOND_ITEM, "item_at", "theirs"
    ):
        yield seed_batch.append_column(
            "needed", pa.array(texts.needed()[texts.text_at(positions)])
        )


def _extract_document_seeds(
    batches: Iterator[pa.RecordBatch], among: SeedFilter
) -> Iterator[pa.RecordBatch]:
    for texts, positions, seed_batch in _iter_seed_batches(
        batches, BEYOND_DOCUMENT, "at", "ours", among
    ):
        word_spans = texts.words.edges.take(
            context_positions(positions), axis=0, mode="clip"
        )
        offsets = texts.words.text_offsets[texts.text_at(positions)]
        yield seed_batch.append_column(
            "edges", _matrix_to_lists(word_spans - offsets[:, None, None])
        )


def _iter_seed_batches(
    batches: Iterator[pa.RecordBatch],
    pad_value: int,
    position_col: str,
    context_col: str,
    among: SeedFilter | None = None,
) -> Iterator[tuple[SeededTexts, np.ndarray, pa.RecordBatch]]:
    """Yield batches of seeds, each seed with its text's keys, word position and context hashes."""
    for batch in rebatch_by_text_size(batches):
        texts = SeededTexts(batch["text"], pad_value)
        for mask_index, mask in enumerate(SEED_MASKS):
            positions, seeds = texts.seeds(mask, among)
            for start in range(0, len(seeds), _SEED_BATCH_SIZE):
                chunk = slice(start, start + _SEED_BATCH_SIZE)
                text_indices = texts.text_at(positions[chunk])
                keys = batch.drop_columns("text").take(text_indices)
                columns = dict(zip(keys.column_names, keys.columns)) | {
                    "mask": np.full(len(text_indices), mask_index, np.int32),
                    "seed": seeds[chunk],
                    position_col: positions[chunk] - texts.words.bounds[text_indices],
                    context_col: _matrix_to_lists(texts.around(positions[chunk])),
                }
                yield texts, positions[chunk], pa.record_batch(columns)


def _verify_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        word_matches = _to_matrix(batch["ours"]) == _to_matrix(batch["theirs"])
        window_matches = matching_windows(word_matches, batch["needed"].to_numpy())
        verified_rows = np.flatnonzero(window_matches.any(axis=1))
        if len(verified_rows):
            yield _compute_hit_spans(
                batch.take(verified_rows),
                word_matches[verified_rows],
                window_matches[verified_rows],
            )


def _compute_hit_spans(
    hits: pa.RecordBatch, word_matches: np.ndarray, window_matches: np.ndarray
) -> pa.RecordBatch:
    """Compute each hit's span from the first to the last matching word in its matching windows."""
    padded = np.pad(window_matches, [(0, 0), (WINDOW_SIZE - 1, WINDOW_SIZE - 1)])
    verified_matches = word_matches & sliding_window_view(
        padded, WINDOW_SIZE, axis=1
    ).any(axis=2)
    rows = np.arange(len(hits))
    columns = np.arange(verified_matches.shape[1])
    first = verified_matches.argmax(axis=1)
    last = columns[-1] - verified_matches[:, ::-1].argmax(axis=1)
    mismatches = ~word_matches & (first[:, None] < columns) & (columns < last[:, None])
    positions = hits["at"].to_numpy()
    word_spans = _to_matrix(hits["edges"])
    context_indices = context_positions(positions)
    return pa.record_batch(
        {
            name: hits[name]
            for name in ("doc_id", "digest", "item_id", "item", "mask", "at")
        }
        | {
            "shift": positions - hits["item_at"].to_numpy(),
            "first": context_indices[rows, first],
            "last": context_indices[rows, last],
            "start": word_spans[rows, 2 * first],
            "end": word_spans[rows, 2 * last + 1],
            "changed": to_list_array(
                context_indices[mismatches], lengths_to_offsets(mismatches.sum(axis=1))
            ),
        }
    )


def _matrix_to_lists(values: np.ndarray) -> pa.ListArray:
    return to_list_array(values.ravel(), np.arange(len(values) + 1) * values[0].size)


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)
