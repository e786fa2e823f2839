import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playlake.llm.lexicon import N_SUFFIX_BUCKETS, SMOOTHING, build_lexicon
from playlake.llm.markov import MarkovModel, baum_welch
from playlake.llm.perplexity import score_likelihood
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_tokenize,
    generate_text,
    make_documents_df,
)

MODEL = MarkovModel(
    start=np.array([0.3, 0.7]),
    transition=np.array([[0.9, 0.1], [0.4, 0.6]]),
    emission=np.array([[0.5, 0.1], [0.3, 0.2], [0.2, 0.7]]),
)
SEQUENCES = [[0, 2], [1], [2, 2, 0, 1, 0, 2], [1, 0, 0]]


def packed(sequences):
    return pa.array([np.array(sequence, np.uint16).tobytes() for sequence in sequences])


def compute_path_probabilities(sequence):
    """Return the joint probability of the sequence and each hidden state path."""
    return {
        path: MODEL.start[path[0]]
        * math.prod(MODEL.transition[step] for step in pairwise(path))
        * math.prod(
            MODEL.emission[symbol_state] for symbol_state in zip(sequence, path)
        )
        for path in product(range(2), repeat=len(sequence))
    }


def test_forward_algorithm_sums_over_all_paths_without_underflow():
    *short_scores, long_score = MODEL.log10_likelihoods(
        packed([*SEQUENCES, [1] * 20_000])
    ).to_pylist()
    assert short_scores == pytest.approx(
        [math.log10(sum(compute_path_probabilities(s).values())) for s in SEQUENCES]
    )
    assert math.log10(0.2) < long_score / 20_000 < math.log10(0.3)


def compute_counts(sequences):
    (counts_batch,) = MODEL.expected_counts(
        [pa.record_batch({"symbols": packed(sequences)})]
    )
    return np.frombuffer(b"".join(counts_batch["counts"].to_pylist())).reshape(-1, 2)


@pytest.mark.parametrize("trellis_symbols", [4, 1000])
def test_expected_counts_match_brute_force_enumeration(monkeypatch, trellis_symbols):
    monkeypatch.setattr("playlake.llm.markov.TRELLIS_SYMBOLS", trellis_symbols)
    expected = np.zeros((1 + 2 + 3, 2))
    for sequence in SEQUENCES:
        paths = compute_path_probabilities(sequence)
        for path, probability in paths.items():
            transitions = [
                (1 + state, next_state) for state, next_state in pairwise(path)
            ]
            emissions = [(3 + symbol, state) for symbol, state in zip(sequence, path)]
            for cell in [(0, path[0]), *transitions, *emissions]:
                expected[cell] += probability / sum(paths.values())
    assert compute_counts([*SEQUENCES, []]) == pytest.approx(expected, rel=1e-5)


def test_long_sequence_counts_one_start_and_every_transition():
    start_counts, transition_counts, emission_counts = np.split(
        compute_counts([[0, 1, 2, 2] * 5000]), [1, 3]
    )
    assert (start_counts.sum(), transition_counts.sum()) == pytest.approx(
        (1, 19_999), rel=1e-3
    )
    assert emission_counts.sum(axis=1) == pytest.approx([5000, 5000, 10_000], rel=1e-3)


def test_training_is_independent_of_partitioning(spark):
    sequences = np.random.default_rng(0).integers(0, 5, (30, 300))
    sequences_df = spark.createDataFrame(pa.table({"symbols": packed(sequences)}))
    single_partition, multi_partition = (
        baum_welch(sequences_df.repartition(n), np.ones(5), 3, n_passes=2)
        for n in (1, 7)
    )
    assert single_partition.emission == pytest.approx(
        multi_partition.emission, rel=1e-4
    )


def test_unigram_scores_are_exact_for_broadcast_and_joined_counts(spark):
    texts = [generate_text(seed % 50, 5 * seed, "abcD") for seed in range(60)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 60_000, "abcde")]
    tokens = [[*reference_tokenize(text), None] for text in texts]
    counts = Counter(
        token
        for doc_id, doc_tokens in enumerate(tokens)
        if doc_id % 4
        for token in doc_tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    docs_df = documents(spark, texts).withColumns(
        {"row": F.lit(0), "learned": F.lit("old")}
    )
    scored_df = score_likelihood(
        docs_df, F.col("doc_id") % 4 > 0, n_passes=1, max_common=100
    )

    for row, doc_tokens in zip(sorted(scored_df.collect()), tokens, strict=True):
        n_known = sum(token in counts for token in doc_tokens)
        assert row[1:5] == (
            row.doc_id % 4 > 0,
            len(doc_tokens),
            n_known,
            counts.total(),
        )
        expected = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in doc_tokens
        )
        assert row.unigram_score == pytest.approx(expected, rel=1e-9)
        assert -math.inf < row.score < 0


def test_symbol_masses_sum_to_smoothed_token_count(spark):
    lexicon = build_lexicon(documents(spark, [generate_text(0, 5000, "abc")]))
    vocab_size = lexicon.n_distinct + N_SUFFIX_BUCKETS
    assert len(lexicon.alphabet.masses) > N_SUFFIX_BUCKETS
    assert lexicon.alphabet.masses.sum() == pytest.approx(5001 + SMOOTHING * vocab_size)


def test_hmm_outperforms_unigrams_on_held_out_texts_and_is_sensitive_to_word_order(
    spark,
):
    rng = random.Random(0)
    topics = [generate_text(topic, 40).split() for topic in range(3)]
    texts = [" ".join(rng.choices(topics[doc_id % 3], k=200)) for doc_id in range(150)]
    ordered_text = f"{texts[0]} {texts[1]}"
    texts += [ordered_text, " ".join(rng.sample(ordered_text.split(), 400))]
    rows = sorted(
        score_likelihood(documents(spark, texts), F.col("doc_id") < 135).collect()
    )
    assert all(
        row.score > row.unigram_score + 0.3 * row.n_tokens for row in rows[135:150]
    )
    assert rows[-2].score > rows[-1].score + 100


def test_duplicate_rows_get_finite_scores_with_empty_training_set(spark):
    rows = score_likelihood(
        make_documents_df(spark, [(None, "a b")] * 2), F.col("doc_id") > 0
    ).collect()
    assert [row[:6] for row in rows] == [(None, False, 3, 0, 0, pytest.approx(0))] * 2
    assert -math.inf < rows[0].score == rows[1].score < 0
