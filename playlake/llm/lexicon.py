"""Compute exact corpus token counts and encode texts as symbols from a bounded alphabet.

Text is split on ASCII whitespace, A to Z are lower-cased, and an end-of-text token is appended.
Tokens are identified by a 64-bit hash. The most frequent get a dedicated symbol. The rest share
symbols bucketed by their last two characters, with probabilities within a bucket based on counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.arrays import to_list_array, lengths_to_offsets, find_sorted
from playlake.llm.batches import apply_text_udf, rebatch_by_text_size, sanitized_text
from playlake.llm.words import between_blanks, hash_strings, split_words
from playlake.storage.workspace import materialize

# Additive smoothing applied to every token count, including the unknown token's.
SMOOTHING = 0.1
N_SUFFIX_BUCKETS = 1024
MAX_DEDICATED_SYMBOLS = 8192
MIN_DEDICATED_COUNT = 10
# Maximum number of token counts broadcast to each task, which keeps hot keys out of the join.
MAX_COMMON_TOKENS = 1 << 18

_ENCODED_TYPE = pa.struct(
    {
        "symbols": pa.binary(),
        "rare": pa.list_(pa.int64()),
        "n_tokens": pa.int64(),
        "n_common": pa.int64(),
        "log_counts": pa.float64(),
        "log_masses": pa.float64(),
    }
)


@dataclass(frozen=True)
class Alphabet:
    """The `common` token hashes in ascending order, with their `counts` and `symbols`.

    `counts` and `symbols` end with a sentinel entry for tokens that are not found. `masses` holds
    the total smoothed count of the tokens mapped to each symbol.
    """

    common: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray

    def encode(self, texts: pa.Array) -> pa.Array:
        hashes, suffix_buckets, codes, offsets = _tokenize(texts)
        indices = find_sorted(self.common, hashes)
        symbols = np.where(indices < 0, suffix_buckets, self.symbols[indices])
        log_counts = np.where(
            indices < 0, 0, np.log10(self.counts[indices] + SMOOTHING)
        )
        is_rare = (indices < 0)[codes]
        rare_offsets = lengths_to_offsets(is_rare)[offsets]
        sequences = np.split(symbols.astype(np.uint16)[codes], offsets[1:-1])
        columns = [
            pa.array([sequence.tobytes() for sequence in sequences], pa.binary()),
            to_list_array(hashes[codes[is_rare]], rare_offsets),
            np.diff(offsets),
            np.diff(offsets - rare_offsets),
            np.add.reduceat(log_counts[codes], offsets[:-1]),
            np.add.reduceat(np.log10(self.masses)[symbols][codes], offsets[:-1]),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_ENCODED_TYPE))


@dataclass(frozen=True)
class Lexicon:
    """Token counts (`token`, `n`), plus corpus totals and an alphabet small enough to broadcast."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    alphabet: Alphabet

    def encoded_text(self) -> Column:
        """Return a struct of the text's `symbols` and its `rare` tokens, whose counts need a join.

        `log_counts` is the sum of log10 smoothed counts over the remaining `n_common` tokens.
        `log_masses` is the sum of log10 symbol masses over all `n_tokens` tokens.
        """
        return apply_text_udf(partial(map, self.alphabet.encode), _ENCODED_TYPE)


def build_lexicon(docs: DataFrame, max_common: int = MAX_COMMON_TOKENS) -> Lexicon:
    """Count all tokens in the `text` column. A null text contributes only an end-of-text token."""
    partial_counts = docs.select(sanitized_text()).mapInArrow(
        _count_batch_tokens, "token long, ending long, n long"
    )
    totals = partial_counts.groupBy("token", "ending").agg(F.sum("n").alias("n"))
    counts = materialize(totals, "lexicon")
    suffix_stats = counts.groupBy("ending").agg(F.sum("n"), F.count("*")).toArrow()
    suffix_buckets, n_tokens, n_distinct = (
        column.to_numpy() for column in suffix_stats.columns
    )
    masses = np.full(N_SUFFIX_BUCKETS, SMOOTHING)
    masses[suffix_buckets] += n_tokens + SMOOTHING * n_distinct
    alphabet = _build_alphabet(_collect_frequent_tokens(counts, max_common), masses)
    return Lexicon(
        counts.drop("ending"), int(n_tokens.sum()), int(n_distinct.sum()), alphabet
    )


def _collect_frequent_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Collect tokens using the lowest power-of-two count threshold that keeps at most `limit`."""
    band = F.floor(F.log2("n")).alias("band")
    histogram = counts.groupBy(band).count().toArrow().sort_by([("band", "descending")])
    bands = histogram["band"].to_numpy()[np.cumsum(histogram["count"]) <= limit]
    table = counts.filter(band.isin(bands.tolist())).toArrow()
    return table.sort_by([("n", "descending"), ("token", "ascending")])


def _build_alphabet(most_frequent: pa.Table, suffix_masses: np.ndarray) -> Alphabet:
    tokens, suffix_buckets, counts = (
        column.to_numpy() for column in most_frequent.columns
    )
    n_dedicated = min(
        MAX_DEDICATED_SYMBOLS, np.count_nonzero(counts >= MIN_DEDICATED_COUNT)
    )
    dedicated_masses = counts[:n_dedicated] + SMOOTHING
    shared_masses = suffix_masses - np.bincount(
        suffix_buckets[:n_dedicated], dedicated_masses, N_SUFFIX_BUCKETS
    )
    symbols = np.concatenate(
        [N_SUFFIX_BUCKETS + np.arange(n_dedicated), suffix_buckets[n_dedicated:]]
    )
    order = np.argsort(tokens)
    return Alphabet(
        common=tokens[order],
        counts=np.append(counts[order], 0),
        symbols=np.append(symbols[order], 0),
        masses=np.concatenate([np.maximum(shared_masses, SMOOTHING), dedicated_masses]),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return vocabulary hashes and suffix buckets, dictionary-encoded tokens, and text offsets."""
    words = split_words(texts, between_blanks)
    # Words are never empty, so the empty string is safe to use as the end-of-text token.
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([""])])
    codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
    suffixes = pc.utf8_slice_codeunits(vocabulary, -2).dictionary_encode()
    suffix_buckets = (hash_strings(suffixes.dictionary) % N_SUFFIX_BUCKETS)[
        suffixes.indices.to_numpy()
    ]
    return (
        hash_strings(vocabulary),
        suffix_buckets,
        codes,
        lengths_to_offsets(words.counts + 1),
    )


def _count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        hashes, suffix_buckets, codes, _ = _tokenize(batch["text"])
        yield pa.record_batch(
            {"token": hashes, "ending": suffix_buckets, "n": np.bincount(codes)}
        )
