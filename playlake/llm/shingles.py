"""Build each document's set of shingles (word n-grams), sorted in a global rarest-first order.

Shingles are shuffled twice, packed into one row per batch and target partition: first by hash to
count document frequencies, then by document to assemble the sets. Each shingle is encoded as a
token that defines its sort order. From the most significant bit down, a token holds the integer
log2 of its document frequency, two bits of its hash, and a serial number. The first two fields
identify the fragment of the global order that it belongs to.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playlake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    find_sorted,
    ranges,
    run_offsets,
)
from playlake.llm.batches import rebatch_by_text_size, sanitized_text
from playlake.llm.words import (
    HASH_MULTIPLIER,
    between_blanks,
    split_words,
    top_bits,
    window_hashes,
)
from playlake.session import get_shuffle_parallelism
from playlake.storage.workspace import staged

SHINGLES_PER_TASK = 1 << 21
FRAGMENT_SHIFT = 55

_HASH_BITS_PER_FRAGMENT = 2
_HOT_BAND = 63
_SAMPLES_PER_TASK = 512
_HOT_SAMPLE_THRESHOLD = 16
# Caps the hot keys sent to tasks at 8 MB. Any shingle left out is under a millionth of the corpus.
_MAX_HOT_SHINGLES = 1 << 20

_PACKS_SCHEMA = "receiver int, doc_ids array<long>, sizes array<int>, lone array<int>, items array<long>"
_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "n_shared": pa.int64(),
        "signature": pa.binary(),
        "segments": pa.list_(pa.list_(pa.int64())),
    }
)


def build_shingle_sets(
    docs: DataFrame,
    width: int,
    min_shared: float,
    shingles_per_task: int = SHINGLES_PER_TASK,
) -> DataFrame:
    """Return one row per `doc_id` that has words, with its shingle set size in `n_shingles`.

    `segments` holds the tokens of the `n_shared` shingles that also occur elsewhere, sorted and
    split by fragment. Singleton shingles sort first and cannot contribute to an overlap.
    `segments` is empty if the shared fraction of the set is below `min_shared`. Identical sets
    have the same `signature`. Each task holds about `shingles_per_task` shingles, regardless of
    corpus size.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text()).where(
        F.isnotnull("doc_id")
    )
    n_tasks, hot = _plan_tasks(texts, width, shingles_per_task)
    return (
        texts.mapInArrow(
            partial(_partition_shingles, width=width, n_tasks=n_tasks, hot=hot),
            _PACKS_SCHEMA,
        )
        .repartitionById(n_tasks, "receiver")
        .mapInArrow(partial(_rank, n_tasks=n_tasks, hot=hot), _PACKS_SCHEMA)
        .repartitionById(n_tasks, "receiver")
        .mapInArrow(
            partial(_assemble_sets, min_shared=min_shared),
            from_arrow_schema(_SETS_SCHEMA),
        )
    )


def _plan_tasks(
    texts: DataFrame, width: int, shingles_per_task: int
) -> tuple[int, np.ndarray]:
    """Estimate the task count and find the hot shingles that would cause partition skew.

    Both come from a sample. They only affect load balancing, not results.
    """
    sample_rate = math.sqrt(min(_SAMPLES_PER_TASK / shingles_per_task, 1.0))

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        for _, hashes in _hash_shingles(batches, width):
            yield pa.record_batch(
                {"shingle": hashes[rng.random(len(hashes)) < sample_rate]}
            )

    sample = texts.sample(sample_rate, seed=0).mapInArrow(
        sample_shingles, "shingle long"
    )
    with staged(sample, "drawn-shingles") as staged_sample:
        n_tasks = max(
            get_shuffle_parallelism(texts.sparkSession),
            staged_sample.count() // _SAMPLES_PER_TASK,
        )
        frequent_shingles = (
            staged_sample.groupBy("shingle")
            .count()
            .where(F.col("count") >= _HOT_SAMPLE_THRESHOLD)
        )
        hot = frequent_shingles.orderBy(F.desc("count"), "shingle").limit(
            min(_MAX_HOT_SHINGLES, 64 * n_tasks)
        )
        return n_tasks, np.sort(hot.toArrow()["shingle"].to_numpy())


def _hash_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield per-batch arrays of document ids and hashes for each text's distinct shingles."""
    for batch in _deduplicate_batches(rebatch_by_text_size(batches)):
        words = split_words(batch["text"], between_blanks)
        # Zero-pad each text so that one with fewer than `width` words still fills a single window.
        starts = lengths_to_offsets(words.counts + width - 1)
        padded = np.zeros(starts[-1], np.int64)
        padded[ranges(starts[:-1], words.counts)] = words.hashes()
        sizes = np.maximum(words.counts - width + 1, words.counts > 0)
        hashes = window_hashes(padded, range(width))[ranges(starts[:-1], sizes)]
        for start, stop in pairwise(lengths_to_offsets(sizes)):
            hashes[start:stop].sort()
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
        unique_indices = run_offsets(doc_ids, hashes)[:-1]
        yield doc_ids[unique_indices], hashes[unique_indices]


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows by `doc_id` and text hash within each task."""
    first_seen: dict[tuple[int, int], tuple[int, int]] = {}
    for batch_index, batch in enumerate(batches):
        keys = zip(batch["doc_id"].to_pylist(), map(hash, batch["text"].to_pylist()))
        positions = ((batch_index, row_index) for row_index in range(len(batch)))
        yield batch.filter(
            [
                first_seen.setdefault(key, pos) == pos
                for key, pos in zip(keys, positions)
            ]
        )


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], width: int, n_tasks: int, hot: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Partition shingles by hash. Hot shingles need no count, so they are salted by document."""
    for doc_ids, hashes in _hash_shingles(batches, width):
        partition_keys = np.where(find_sorted(hot, hashes) < 0, hashes, doc_ids)
        yield _pack_by_partition(
            partition_keys, n_tasks, doc_ids, hashes, np.zeros(len(hashes), bool)
        )


def _rank(
    packs: Iterator[pa.RecordBatch], n_tasks: int, hot: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Encode one partition's hashes as tokens and assign them to partitions by document."""
    if not (batches := list(packs)):
        return
    table = pa.Table.from_batches(batches)
    doc_ids, sizes, hashes = _flatten_columns(table, "doc_ids", "sizes", "items")
    order = np.argsort(hashes)
    hash_offsets = run_offsets(hashes[order])
    unique_hashes = hashes[order[hash_offsets[:-1]]]
    counts = np.diff(hash_offsets)

    hot_serial = find_sorted(hot, unique_hashes)
    regular_serial = np.cumsum(counts > 1) * n_tasks + table["receiver"][0].as_py()
    frequency_band = np.where(
        hot_serial < 0, np.log2(counts).astype(np.int64), _HOT_BAND
    )
    fragment = frequency_band << _HASH_BITS_PER_FRAGMENT | top_bits(
        unique_hashes, _HASH_BITS_PER_FRAGMENT
    )
    token = fragment << FRAGMENT_SHIFT | np.where(
        hot_serial < 0, regular_serial, hot_serial
    )
    tokens = np.empty_like(hashes)
    tokens[order] = np.repeat(np.where(frequency_band > 0, token, 0), counts)

    doc_ids = np.repeat(doc_ids, sizes)
    yield _pack_by_partition(doc_ids, n_tasks, doc_ids, tokens, tokens == 0)


def _assemble_sets(
    packs: Iterator[pa.RecordBatch], min_shared: float
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(packs)):
        return
    columns = _flatten_columns(
        pa.Table.from_batches(batches), "doc_ids", "sizes", "lone", "items"
    )
    doc_ids, sizes, singleton_counts, tokens = columns
    order = np.argsort(doc_ids)
    tokens = tokens[ranges(lengths_to_offsets(sizes)[order], sizes[order])]
    doc_offsets = run_offsets(doc_ids[order])
    documents = zip(
        doc_ids[order[doc_offsets[:-1]]].tolist(),
        np.diff(lengths_to_offsets(singleton_counts[order])[doc_offsets]).tolist(),
        np.split(tokens, lengths_to_offsets(sizes[order])[doc_offsets[1:-1]]),
    )
    yield pa.RecordBatch.from_pylist(
        [_build_set_row(*doc, min_shared) for doc in documents], _SETS_SCHEMA
    )


def _build_set_row(
    doc_id: int, n_singletons: int, tokens: np.ndarray, min_shared: float
) -> dict:
    tokens.sort()
    tokens = tokens[np.diff(tokens, prepend=0) > 0]
    n_shingles = n_singletons + len(tokens)
    segments = []
    if len(tokens) >= math.floor(min_shared * n_shingles):
        segments = [
            tokens[start:stop]
            for start, stop in pairwise(run_offsets(tokens >> FRAGMENT_SHIFT))
        ]
    signature = xxhash.xxh3_128_digest(
        str(doc_id) if n_singletons else tokens.tobytes()
    )
    return dict(
        zip(_SETS_SCHEMA.names, (doc_id, n_shingles, len(tokens), signature, segments))
    )


def _pack_by_partition(
    partition_keys: np.ndarray,
    n_tasks: int,
    doc_ids: np.ndarray,
    items: np.ndarray,
    is_singleton: np.ndarray,
) -> pa.RecordBatch:
    """Pack items by document into one row per target partition. Singletons are only counted."""
    partition_ids = (top_bits(partition_keys * HASH_MULTIPLIER, 40) % n_tasks).astype(
        np.min_scalar_type(n_tasks)
    )
    order = np.argsort(partition_ids, kind="stable")
    partition_ids = partition_ids[order]
    doc_ids = doc_ids[order]
    is_emitted = ~is_singleton[order]
    partition_offsets = run_offsets(partition_ids)
    doc_offsets = run_offsets(partition_ids, doc_ids)
    item_offsets = lengths_to_offsets(is_emitted)
    list_offsets = np.searchsorted(doc_offsets, partition_offsets)
    return pa.record_batch(
        {
            "receiver": partition_ids[partition_offsets[:-1]].astype(np.int32),
            "doc_ids": to_list_array(doc_ids[doc_offsets[:-1]], list_offsets),
            "sizes": to_list_array(
                np.diff(item_offsets[doc_offsets]).astype(np.int32), list_offsets
            ),
            "lone": to_list_array(
                np.diff(doc_offsets - item_offsets[doc_offsets]).astype(np.int32),
                list_offsets,
            ),
            "items": to_list_array(
                items[order[is_emitted]], item_offsets[partition_offsets]
            ),
        }
    )


def _flatten_columns(packs: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(packs[name]).to_numpy() for name in names]
