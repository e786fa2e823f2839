"""Text quality classifier based on zstandard compression dictionaries.

One dictionary is trained on good texts and one on bad texts. A text's margin is the difference
between its two compressed sizes, normalized by its length in bytes. Repetitive text benefits from
neither dictionary, so it scores far below good prose. Isotonic regression on out-of-fold examples
calibrates the margin to the probability of a good label.

Texts are compressed in small chunks. If compressed whole, a long text would soon act as its own
dictionary, and only its beginning would affect the margin.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.arrays import lengths_to_offsets
from playlake.llm.batches import apply_text_udf, sanitized_text
from playlake.llm.sampling import hash_sample
from playlake.operators.joins import lookup_join
from playlake.storage.workspace import staged

DICTIONARY_BYTES = 64 << 10
N_FOLDS = 3

_COMPRESSION_LEVEL = 3
_CHUNK_BYTES = 256
_CHUNKS_PER_EXAMPLE = 8
# Very short texts compress equally well with either dictionary, which does not imply low quality.
# Smooth every margin with a prior equivalent to this many bytes of typical text.
_PRIOR_BYTES = 64
# Weight of the raw margin in the score. Breaks ties between texts in the same isotonic block.
_CALIBRATION_TILT = 1e-3

# Compression dictionaries in (bad, good) order.
DictionaryPair = tuple[bytes, bytes]


@dataclass(frozen=True)
class QualityModel:
    """Dictionary pairs, the median margin (`typical`) and the margin-to-score calibration curve."""

    pairs: Sequence[DictionaryPair]
    typical: float
    margins: Sequence[float]
    scores: Sequence[float]

    def score_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.cast(pa.binary()).to_pylist()
            margins = _smoothed_margins(
                _compression_savings(self.pairs, texts), _lengths(texts), self.typical
            )
            yield pa.array(np.interp(margins, self.margins, self.scores))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    max_bytes: int = 32 << 20,
) -> QualityModel:
    """Train a model on the texts in `docs` whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Whole texts are sampled by a hash of their id, up to `max_examples` texts and `max_bytes` in
    total. Empty texts, other label values and ids with conflicting labels are ignored, and rows
    are deduplicated. If either class is missing, the model predicts a constant score: the
    smoothed fraction of good examples, or 0.5 if there are no examples.
    """
    texts, is_good = _sample_training_examples(docs, labels, max_examples, max_bytes)
    if is_good.all() or not is_good.any():
        return QualityModel(
            [(b"", b"")], 0.0, [0.0], [(is_good.sum() + 1) / (len(texts) + 2)]
        )
    pairs, savings = _cross_fit(texts, is_good)
    lengths = _lengths(texts)
    prior_margin = float(np.median(savings / lengths))
    return QualityModel(
        pairs,
        prior_margin,
        *_fit_calibration(_smoothed_margins(savings, lengths, prior_margin), is_good)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the `quality_score` column, which ranges from 0 to 1.

    Each row is scored independently on its full text, so identical texts get identical scores.
    Null and empty texts get the score for a margin of 0. Empty input produces empty output.
    """
    return docs.withColumn(
        "quality_score", apply_text_udf(model.score_batches, pa.float64())
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least `min_score`, unchanged."""
    return docs.filter(apply_text_udf(model.score_batches, pa.float64()) >= min_score)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    valid_labels = labels.select(doc_id, F.col("quality").cast("double")).filter(
        "quality IN (0, 1)"
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    matched_labels = lookup_join(
        mean_labels.filter("quality IN (0, 1)"), docs.select(doc_id), ["doc_id"], "semi"
    )
    sampled_labels = hash_sample(matched_labels, "doc_id", max_examples)
    labelled_docs = docs.select(doc_id, sanitized_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    keyed_docs = labelled_docs.filter(F.col("text") != "").withColumn(
        "key", F.xxhash64("doc_id", "text")
    )

    with staged(keyed_docs, "examples") as examples:
        sizes = examples.select("key", F.octet_length("text")).distinct().orderBy("key")
        keys = []
        for key, size in sizes.limit(max_examples).collect():
            if size <= max_bytes:
                keys.append((key,))
                max_bytes -= size
        selected_keys = F.broadcast(
            docs.sparkSession.createDataFrame(keys, "key long").coalesce(1)
        )
        table = examples.join(selected_keys, "key").distinct().toArrow().sort_by("key")
    texts = np.array(table["text"].cast(pa.binary()).to_pylist(), object)
    return texts, table["quality"].to_numpy() == 1


def _cross_fit(
    texts: np.ndarray, is_good: np.ndarray
) -> tuple[list[DictionaryPair], np.ndarray]:
    """Train a dictionary pair per fold and compute each text's out-of-fold compression savings."""
    folds = np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) % N_FOLDS
    cleaned_texts = _remove_boilerplate(texts, is_good)
    pairs, savings = [], np.zeros(len(texts))
    for fold in range(N_FOLDS):
        class_samples = [
            _sample_chunks(cleaned_texts[(folds != fold) & (is_good == label)])
            for label in (False, True)
        ]
        # Use the same size for both dictionaries, since a larger one would bias the margin.
        dict_size = min(
            DICTIONARY_BYTES, *(sum(map(len, samples)) for samples in class_samples)
        )
        pairs.append(
            tuple(_train_dictionary(samples, dict_size) for samples in class_samples)
        )
        savings[folds == fold] = _compression_savings(pairs[-1:], texts[folds == fold])
    return pairs, savings


def _remove_boilerplate(texts: np.ndarray, is_good: np.ndarray) -> np.ndarray:
    """Remove lines common to both classes so they cannot end up in just one dictionary."""
    good_lines, bad_lines = (
        set(b"\n".join(texts[mask]).split(b"\n")) for mask in (is_good, ~is_good)
    )
    shared_lines = good_lines & bad_lines
    cleaned_texts = [
        b"\n".join(line for line in text.split(b"\n") if line not in shared_lines)
        for text in texts
    ]
    return np.array(cleaned_texts, object)


def _split_into_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]


def _sample_chunks(texts: Sequence[bytes]) -> list[bytes]:
    """Sample evenly spaced chunks, capped per text so that long texts do not dominate."""
    chunked_texts = map(_split_into_chunks, texts)
    return [
        chunk
        for chunks in chunked_texts
        for chunk in chunks[:: len(chunks) // _CHUNKS_PER_EXAMPLE + 1]
    ]


def _train_dictionary(samples: list[bytes], dict_size: int) -> bytes:
    """Train a dictionary, falling back to the raw samples if there is too little training data."""
    try:
        return zstandard.train_dictionary(
            dict_size, samples, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:dict_size]


def _lengths(texts: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(len, texts), np.int64)


def _compression_savings(
    pairs: Sequence[DictionaryPair], texts: Sequence[bytes]
) -> np.ndarray:
    """Return the mean bytes saved per text by the good dictionaries relative to the bad ones."""
    chunked_texts = list(map(_split_into_chunks, texts))
    sizes = [
        [_compressed_sizes(dictionary, chunked_texts) for dictionary in pair]
        for pair in pairs
    ]
    bad_sizes, good_sizes = np.mean(sizes, axis=0)
    return bad_sizes - good_sizes


def _smoothed_margins(
    savings: np.ndarray, lengths: np.ndarray, prior_margin: float
) -> np.ndarray:
    return np.where(
        lengths > 0,
        (savings + _PRIOR_BYTES * prior_margin) / (lengths + _PRIOR_BYTES),
        0,
    )


def _compressed_sizes(
    dictionary: bytes, chunked_texts: Sequence[list[bytes]]
) -> list[int]:
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    ).compress
    return [sum(map(len, map(compress, chunks))) for chunks in chunked_texts]


def _fit_calibration(
    margins: np.ndarray, is_good: np.ndarray
) -> tuple[list[float], list[float]]:
    """Fit a monotonic curve that maps each isotonic block to its smoothed positive rate."""
    unique_margins, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    blocks: list[np.ndarray] = []
    for block in np.column_stack(
        [counts, np.bincount(inverse, is_good), np.ones(len(unique_margins))]
    ):
        while blocks and blocks[-1][1] / blocks[-1][0] >= block[1] / block[0]:
            block = block + blocks.pop()
        blocks.append(block)
    sizes, n_good, n_margins = np.transpose(blocks).astype(np.int64)
    offsets = lengths_to_offsets(n_margins)
    endpoints = np.column_stack(
        [unique_margins[offsets[:-1]], unique_margins[offsets[1:] - 1]]
    ).ravel()
    positive_rates = np.maximum.accumulate((n_good + 0.5) / (sizes + 1)).repeat(2)
    return [-1.0, *endpoints, 1.0], [
        0.0,
        *(positive_rates + _CALIBRATION_TILT * ((endpoints + 1) / 2 - positive_rates)),
        1.0,
    ]
