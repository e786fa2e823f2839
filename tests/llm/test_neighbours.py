import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlake.llm.dimension_scan import (
    to_column_blocks,
    prune_candidates,
    normalize_rows,
)
from playlake.llm.neighbours import SIGNIFICANCE, VectorIndex


def embeddings(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).coalesce(3)


def brute_force_neighbours(vectors, query_id, k):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
    ranked_ids = [
        i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id
    ]
    return ranked_ids[:k], scores


def test_recall_is_high_scores_are_exact_and_duplicates_are_split_across_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 80)) * rng.uniform(0.1, 9, (3000, 1))
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    queries = df.filter("vec_id % 20 = 0")
    index = VectorIndex(df, block_rows=128)
    result = index.search(queries, 5, index.probes_for(queries, 5))
    rows = sorted(result.collect())

    n_correct = 0
    for i, query_id in enumerate(range(0, 3000, 20)):
        query_rows = rows[5 * i : 5 * i + 5]
        expected_ids, scores = brute_force_neighbours(vectors, query_id, 5)
        actual_ids = [row.vec_id for row in query_rows]
        assert [row[:2] for row in query_rows] == [
            (query_id, rank) for rank in range(1, 6)
        ]
        assert [row.score for row in query_rows] == pytest.approx(
            scores[actual_ids], abs=1e-12
        )
        assert query_id % 3 or actual_ids == expected_ids
        n_correct += len(set(actual_ids) & set(expected_ids))
    assert index.recall(result, queries, 5) == n_correct / len(rows) >= 0.95
    assert index._blocks.agg(F.max(F.length("ids"))).first()[0] < 8 * 2 * 128


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-1e300, 0.0]),
        (3, [0.0, 1e-300]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0],
    ]
    df = embeddings(
        spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    )
    df = df.withColumns({"id": F.lit(0), "score": F.lit("old")})
    assert sorted(VectorIndex(df).search(df, 5, n_probes=1).collect()) == [
        *[(1, 1, 3, 0.0), (1, 2, 2, -1.0)],
        *[(2, 1, 3, 0.0), (2, 2, 1, -1.0)],
        *[(3, 1, 1, 0.0), (3, 2, 2, 0.0)],
    ]


def test_falls_back_to_all_lists_when_probes_return_too_few_candidates(spark):
    df = embeddings(
        spark, enumerate(np.random.default_rng(0).normal(size=(200, 8)).tolist())
    )
    assert (
        VectorIndex(df).search(df.filter("vec_id = 0"), 150, n_probes=1).count() == 150
    )


def test_prunes_distant_candidates_before_reading_all_dimensions():
    class ReadCountingArray(np.ndarray):
        def take(self, indices, axis):
            read_counts.append(len(indices))
            return np.asarray(self).take(indices, axis)

    rng, read_counts = np.random.default_rng(0), []
    vectors = np.repeat(rng.normal(size=(50, 128)), 10, 0) + rng.normal(
        0, 0.3, (500, 128)
    )
    blocks = to_column_blocks(vectors, np.linalg.qr(rng.normal(size=(128, 128)))[0])
    instrumented_blocks = [block.view(ReadCountingArray) for block in blocks]
    candidate_mask = ~np.eye(500, dtype=bool)
    initial_bounds = np.full(500, np.inf)
    pairs = set(
        zip(
            *prune_candidates(
                blocks,
                instrumented_blocks,
                candidate_mask,
                initial_bounds,
                3,
                SIGNIFICANCE,
            )
        )
    )

    nearest_ids = np.argsort(-normalize_rows(vectors) @ normalize_rows(vectors).T)[
        :, 1:4
    ]
    assert all(
        (query_id, vec_id) in pairs
        for query_id in range(500)
        for vec_id in nearest_ids[query_id]
    )
    assert max(read_counts) < 0.03 * 500 * 500
