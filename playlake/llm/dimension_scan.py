"""Nearest-neighbour candidate search for a batch of queries over one block of a vector index.

After a random rotation, any `d` of `D` dimensions account for about `d / D` of a squared distance.
Dimensions are scanned in column blocks. After each block, a hypothesis test prunes candidates
whose partial distance indicates that they are farther than the query's k-th neighbour (Gao and
Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable and Efficient Distance
Comparison Operations", 2023).
"""

from collections.abc import Sequence

import numpy as np

from playlake.llm.arrays import ranges, run_offsets

COLUMN_BLOCK_SIZE = 32

# Allow for float32 rounding error so that all exact ties reach the final comparison.
_DISTANCE_TOLERANCE = 1e-5


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_rows(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity in double precision, independently for each pair."""
    left = _rescale_rows(left)
    right = _rescale_rows(right)
    norms = np.sqrt((left * left).sum(axis=1)) * np.sqrt((right * right).sum(axis=1))
    return (left * right).sum(axis=1) / norms


def to_column_blocks(vectors: np.ndarray, rotation: np.ndarray) -> list[np.ndarray]:
    """Normalize and rotate the vectors, then split into blocks of `COLUMN_BLOCK_SIZE` columns."""
    rotated = normalize_rows(vectors) @ rotation
    starts = range(0, len(rotation), COLUMN_BLOCK_SIZE)
    return [
        rotated[:, start : start + COLUMN_BLOCK_SIZE].astype(np.float32)
        for start in starts
    ]


def prune_candidates(
    queries: Sequence[np.ndarray],
    candidates: Sequence[np.ndarray],
    is_allowed: np.ndarray,
    bounds: np.ndarray,
    k: int,
    significance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs that may be among a query's `k` nearest.

    `bounds` holds an upper bound on each query's squared distance to its k-th neighbour. The
    probability of pruning a true neighbour decays exponentially in `significance` squared.
    """
    query_block = queries[0]
    cand_block = candidates[0]
    initial_distances = (
        _squared_norms(query_block)[:, None]
        + _squared_norms(cand_block)
        - 2 * query_block @ cand_block.T
    )
    initial_distances[~is_allowed] = np.inf
    bounds = (
        np.minimum(
            bounds, _estimate_distance_bounds(queries, candidates, initial_distances, k)
        )
        + _DISTANCE_TOLERANCE
    )

    dims_read = np.cumsum([block.shape[1] for block in queries])
    tolerances = np.minimum(
        dims_read / dims_read[-1] * (1 + significance / np.sqrt(dims_read)) ** 2, 1
    )
    rows, columns = np.nonzero(
        is_allowed & (initial_distances <= tolerances[0] * bounds[:, None])
    )
    distances = initial_distances[rows, columns]
    for query_block, cand_block, tolerance in zip(
        queries[1:], candidates[1:], tolerances[1:]
    ):
        distances += _squared_norms(
            query_block.take(rows, axis=0) - cand_block.take(columns, axis=0)
        )
        within_bound = distances <= tolerance * bounds[rows]
        rows = rows[within_bound]
        columns = columns[within_bound]
        distances = distances[within_bound]
    return rows, columns


def top_k_per_query(
    rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's `k` highest scores, breaking ties by smallest id."""
    order = np.lexsort((ids, -scores, rows))
    offsets = run_offsets(rows[order])
    return order[ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]


def _estimate_distance_bounds(
    queries: Sequence[np.ndarray],
    candidates: Sequence[np.ndarray],
    initial_distances: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return each query's maximum full squared distance over its `k` nearest in the first block."""
    if initial_distances.shape[1] < k:
        return np.full(len(initial_distances), np.inf)
    top_k = np.argpartition(initial_distances, k - 1, axis=1)[:, :k]
    distances = np.take_along_axis(initial_distances, top_k, axis=1)
    for query_block, cand_block in zip(queries[1:], candidates[1:]):
        distances += _squared_norms(query_block[:, None] - cand_block[top_k])
    return distances.max(axis=1)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", vectors, vectors)


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale rows by a power of two, which is exact, to avoid overflow or underflow when squared."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)
