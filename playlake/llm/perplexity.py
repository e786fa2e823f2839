"""Perplexity scoring with a hidden Markov language model trained on the corpus itself."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.lexicon import MAX_COMMON_TOKENS, SMOOTHING, Lexicon, build_lexicon
from playlake.llm.markov import MarkovModel, baum_welch
from playlake.operators.joins import lookup_join
from playlake.storage.workspace import materialize


def score_likelihood(
    docs: DataFrame,
    train_filter: Column,
    n_states: int = 12,
    n_passes: int = 5,
    max_common: int = MAX_COMMON_TOKENS,
) -> DataFrame:
    """Train on the rows matching `train_filter`, then score the full text of every row.

    Each output row has `doc_id`, `learned` (whether it was used for training), `n_tokens` (its words
    plus an end-of-text token), `n_known` (tokens seen in training), `train_tokens`, and two log10
    likelihoods: `unigram_score` from smoothed token counts and `score` from the HMM. The per-token
    `perplexity` is derived from `score`.

    Null text is treated as empty and has only the end-of-text token. Duplicate rows are counted and
    scored separately, a null `doc_id` is passed through, and other columns are ignored. With no
    training data, every token is out of vocabulary and the scores remain finite. Counts for up to
    `max_common` tokens are sent to the tasks and the rest are joined, so vocabulary size is
    unbounded. Empty input returns no rows.
    """
    is_train = F.coalesce(train_filter, F.lit(False))
    lexicon = build_lexicon(docs.filter(is_train), max_common)
    rows = docs.select(
        "doc_id", is_train.alias("learned"), lexicon.encoded_text().alias("text")
    )
    row_id = F.monotonically_increasing_id().alias("row")
    encoded = materialize(rows.select(row_id, "doc_id", "learned", "text.*"), "symbols")
    model = baum_welch(
        encoded.filter("learned"), lexicon.alphabet.masses, n_states, n_passes
    )

    scored = encoded.withColumn("log_symbols", _log10_likelihood(model))
    log_counts = F.col("log_counts") + F.zeroifnull("log_rare_counts")
    log_total = math.log10(lexicon.n_tokens + SMOOTHING * (lexicon.n_distinct + 1))
    score = F.col("log_symbols") + log_counts - F.col("log_masses")
    return scored.join(_score_rare_tokens(encoded, lexicon), "row", "left").select(
        *("doc_id", "learned", "n_tokens"),
        (F.col("n_common") + F.zeroifnull("n_rare_known")).alias("n_known"),
        F.lit(lexicon.n_tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_total).alias("unigram_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _log10_likelihood(model: MarkovModel) -> Column:
    def score_sequences(sequences: pa.Array) -> pa.Array:
        return model.log10_likelihoods(sequences)

    return F.arrow_udf(score_sequences, "double")("symbols")


def _score_rare_tokens(encoded: DataFrame, lexicon: Lexicon) -> DataFrame:
    tokens = encoded.select("row", F.explode("rare").alias("token"))
    return (
        lookup_join(tokens, lexicon.counts, ["token"], "left")
        .groupBy("row")
        .agg(
            F.count("n").alias("n_rare_known"),
            F.sum(F.log10(F.zeroifnull("n") + SMOOTHING)).alias("log_rare_counts"),
        )
    )
