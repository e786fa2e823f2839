"""Language identification with support for multilingual documents.

Each word is modelled as coming from one language, with a likelihood based on its character n-grams.
Expectation-maximisation estimates a document's language proportions, and the language set with the
highest likelihood after a per-language penalty is selected (compare Lui, Lau and Baldwin,
"Automatic Detection and Language Identification of Multilingual Documents", 2014).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.arrays import lengths_to_offsets, parent_indices
from playlake.llm.batches import (
    BATCH_BYTES,
    apply_text_udf,
    rebatch_by_text_size,
    sanitized_text,
    with_struct_fields,
)
from playlake.llm.words import (
    code_points,
    letters,
    split_words,
    top_bits,
    window_hashes,
)

UNDETERMINED = "und"
ORDERS = (1, 2, 3, 4)
BUCKET_BITS = 17
# EM has converged once an iteration improves the per-word log-likelihood by less than this.
TOLERANCE = 1e-5
# Log-likelihood gain required to add another language: a fixed term plus a per-word term.
PENALTY = 4.0
PENALTY_PER_WORD = 0.02

_N_BUCKETS = 1 << BUCKET_BITS
# Fraction of each language's probability mass spread uniformly to cover unseen n-grams.
_SMOOTHING = 0.01
# Likelihood floor that limits how much one word, such as a name, can count against a language.
_MIN_LIKELIHOOD = 1e-4
_RESULT_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "lang_score": pa.float64(),
        "languages": pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()})),
    }
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Log-probabilities of hashed n-grams, with one row per language in the order of `names`."""

    names: Sequence[str]
    log_probabilities: np.ndarray

    def identify(self, texts: pa.Array) -> pa.Array:
        results = [(UNDETERMINED, 0.0, [])] * len(texts)
        rows = [
            i for i, text in enumerate(texts.to_pylist()) if any(map(str.isalpha, text))
        ]
        if rows and self.names:
            words = split_words(texts.take(rows), letters)
            likelihoods = self._likelihoods(words.vocabulary).take(words.codes, axis=1)
            selected, unrestricted = _select_languages(likelihoods, words.counts)
            for row, weights, unrestricted_weights in zip(
                rows, selected.T, unrestricted.T
            ):
                ranked = np.argsort(-weights, kind="stable")[
                    : np.count_nonzero(weights)
                ]
                mixture = [(self.names[lang], weights[lang]) for lang in ranked]
                results[row] = (
                    self.names[ranked[0]],
                    unrestricted_weights[ranked[0]],
                    mixture,
                )
        return pa.array(results, _RESULT_TYPE)

    def _likelihoods(self, vocabulary: pa.StringArray) -> np.ndarray:
        """Return likelihoods per language and word, relative to the word's most likely language."""
        log_likelihoods = np.zeros((len(self.names), len(vocabulary)))
        for word_indices, buckets in _hash_ngrams(vocabulary):
            for word_scores, profile in zip(log_likelihoods, self.log_probabilities):
                word_scores += np.bincount(
                    word_indices, profile.take(buckets), len(vocabulary)
                )
        # Average over the n-gram orders, since they all describe the same characters.
        relative = np.exp((log_likelihoods - log_likelihoods.max(axis=0)) / len(ORDERS))
        return (relative + _MIN_LIKELIHOOD).astype(np.float32)


def fit_languages(docs: DataFrame, max_languages: int = 256) -> LanguageProfiles:
    """Fit an n-gram profile of `text` per `lang`, ignoring rows with a null `lang` or no letters.

    Each profile takes half a megabyte regardless of corpus size. Raises `ValueError` if there are
    more than `max_languages` languages.
    """
    labelled = docs.select(F.col("lang").cast("string"), sanitized_text()).filter(
        F.isnotnull("lang")
    )
    if labelled.select("lang").distinct().count() > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket long, n long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )

    names = pc.unique(totals["lang"]).sort()
    counts = np.zeros((len(names), _N_BUCKETS), np.float32)
    counts[
        pc.index_in(totals["lang"], names).to_numpy(), totals["bucket"].to_numpy()
    ] = totals["n"]
    probabilities = (1 - _SMOOTHING) * counts / counts.sum(axis=1, keepdims=True)
    return LanguageProfiles(
        names.to_pylist(), np.log(probabilities + _SMOOTHING / _N_BUCKETS)
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add or replace the `lang_pred`, `lang_score` and `languages` columns.

    `languages` lists each selected `lang` with its `share` of the words, sorted by descending share
    and then by name. `lang_pred` is the first entry. `lang_score` is its share in the mixture of
    all languages, so it is low for mixed or ambiguous texts. Each row's full text is classified
    independently. Null texts and texts without letters get `und` with score 0, as do all texts if
    `profiles` is empty. Empty input produces an empty result.
    """
    batch_bytes = BATCH_BYTES * 8 // max(len(profiles.names), 8)
    result = apply_text_udf(partial(map, profiles.identify), _RESULT_TYPE, batch_bytes)
    return with_struct_fields(docs, result, _RESULT_TYPE)


def _hash_ngrams(vocabulary: pa.StringArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and hash buckets for the n-grams of space-padded words, per order."""
    points = code_points(f" {'  '.join(vocabulary.to_numpy(zero_copy_only=False))} ")
    word_indices = parent_indices(pc.utf8_length(vocabulary).to_numpy() + 2)
    for order in ORDERS:
        hashes = window_hashes(points[: len(word_indices)], range(order))
        within_word = np.flatnonzero(
            word_indices[: len(hashes)] == word_indices[order - 1 :]
        )
        yield word_indices[within_word], top_bits(hashes[within_word], BUCKET_BITS)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = defaultdict(partial(np.zeros, _N_BUCKETS))
    for batch in rebatch_by_text_size(batches):
        for lang in pc.unique(batch["lang"]).to_pylist():
            words = split_words(
                batch["text"].filter(pc.equal(batch["lang"], lang)), letters
            )
            frequencies = np.bincount(words.codes)
            for word_indices, buckets in _hash_ngrams(words.vocabulary):
                totals[lang] += np.bincount(
                    buckets, frequencies[word_indices], _N_BUCKETS
                )
    for lang, counts in totals.items():
        nonzero_buckets = np.flatnonzero(counts)
        columns = [
            pa.repeat(lang, len(nonzero_buckets)),
            nonzero_buckets,
            counts[nonzero_buckets].astype(np.int64),
        ]
        yield pa.record_batch(columns, ["lang", "bucket", "n"])


def _select_languages(
    likelihoods: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return mixture weights per language and text, for the best subset and for all languages.

    Each subset starts with the best single language and grows in order of unrestricted weight. The
    search stops for a text once even the full mixture cannot offset another language's penalty.
    """
    n_languages = len(likelihoods)
    text_indices = np.arange(len(word_counts))
    unrestricted, upper_bound = _fit_mixture_weights(
        likelihoods, word_counts, np.ones((n_languages, len(word_counts)))
    )
    monolingual_scores = _sum_per_text(np.log(likelihoods), word_counts)
    selected = np.zeros_like(unrestricted)
    selected[monolingual_scores.argmax(axis=0), text_indices] = 1
    ranks = np.argsort(
        np.argsort(-(selected + unrestricted), axis=0, kind="stable"), axis=0
    )

    best_scores = monolingual_scores.max(axis=0)
    penalty = PENALTY + PENALTY_PER_WORD * word_counts
    for n_extra in range(1, n_languages):
        is_active = upper_bound - n_extra * penalty > best_scores
        if not is_active.any():
            break
        active_likelihoods = likelihoods.compress(
            np.repeat(is_active, word_counts), axis=1
        )
        weights, scores = _fit_mixture_weights(
            active_likelihoods, word_counts[is_active], ranks[:, is_active] <= n_extra
        )
        scores -= n_extra * penalty[is_active]
        is_better = scores > best_scores[is_active]
        improved = text_indices[is_active][is_better]
        selected[:, improved], best_scores[improved] = (
            weights[:, is_better],
            scores[is_better],
        )
    return selected, unrestricted


def _fit_mixture_weights(
    likelihoods: np.ndarray, word_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mixture weights over its allowed languages, and the log-likelihood.

    EM runs to convergence for each text, independently of the rest of the batch.
    """
    weights = allowed / allowed.sum(axis=0)
    scores = np.full(len(word_counts), -np.inf)
    active = np.arange(len(word_counts))
    while len(active):
        joint = np.repeat(weights[:, active].astype(np.float32), word_counts, axis=1)
        joint *= likelihoods
        marginals = joint.sum(axis=0)
        joint /= marginals
        expected_counts = _sum_per_text(joint, word_counts)
        new_scores = _sum_per_text(np.log(marginals), word_counts)
        is_improving = new_scores - scores[active] > TOLERANCE * word_counts
        weights[:, active], scores[active] = (
            expected_counts / expected_counts.sum(axis=0),
            new_scores,
        )
        if not is_improving.all():
            likelihoods = likelihoods.compress(
                np.repeat(is_improving, word_counts), axis=1
            )
            active = active[is_improving]
            word_counts = word_counts[is_improving]
    return weights, scores


def _sum_per_text(values: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(
        values, lengths_to_offsets(word_counts)[:-1], axis=-1, dtype=float
    )
