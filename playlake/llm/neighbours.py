"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index.

Vectors are clustered into inverted lists, which are stored in blocks of bounded size and searched
with an adaptive dimension scan. A task scans one block for a batch of the queries that probe its
list, so even a skewed list with a third of all vectors is distributed across the cluster. The
nearest lists are scanned first, and their results set the distance bound used to prune candidates
in the remaining lists.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.arrays import run_offsets
from playlake.llm.dimension_scan import (
    top_k_per_query,
    to_column_blocks,
    cosine_similarities,
    prune_candidates,
    normalize_rows,
)
from playlake.operators.joins import lookup_join
from playlake.operators.ranking import top_k
from playlake.storage.workspace import materialize

BLOCK_ROWS = 1024
SIGNIFICANCE = 2.1
INITIAL_PROBES = 8
MAX_LISTS = 4096

_QUERY_BATCH_SIZE = 64
_ROWS_PER_CENTROID = 16
_CLUSTERING_ITERATIONS = 6
_BLOCKS_SCHEMA = (
    "list long, block long, ids binary, vectors binary, columns array<binary>"
)
_PROBES_SCHEMA = "list long, query_ids binary, queries binary, bounds binary"
_HITS_SCHEMA = "query_id long, vec_id long, score double, list long"


class VectorIndex:
    """An IVF index of valid `embedding` vectors, keyed by `vec_id`. Other columns are ignored.

    A row is excluded, both as a candidate and as a query, if its id is null or its vector is null,
    is all zeros, contains a null or non-finite value, or does not have the most common dimension.
    Rows are deduplicated by id, keeping the lexicographically smallest vector. Centroids are fitted
    on at most `max_sample` vectors.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        max_sample: int = 65_536,
        block_rows: int = BLOCK_ROWS,
    ) -> None:
        valid_vectors = materialize(_get_valid_vectors(embeddings), "vectors")
        dim_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
        self._length, n_rows = dim_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        vectors = valid_vectors.filter(F.size("vector") == self._length)
        _, sample = self._sample(vectors, max_sample)
        n_lists = min(math.isqrt(n_rows), len(sample) // _ROWS_PER_CENTROID, MAX_LISTS)
        self._space = _Space.fit(sample, n_lists)

        assignments = vectors.mapInArrow(
            self._space.assign, "list long, id long, vector array<double>"
        )
        assignments = materialize(assignments, "lists")
        block_counts = assignments.groupBy("list").agg(
            F.ceil(F.count("*") / block_rows).alias("n_blocks")
        )
        block_id = F.pmod(F.xxhash64("id"), "n_blocks")
        block_assignments = assignments.join(
            F.broadcast(block_counts), "list"
        ).withColumn("block", block_id)
        self._blocks = materialize(
            _pack_blocks(block_assignments, self._space.rotation), "blocks"
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        n_probes: int,
        significance: float = SIGNIFICANCE,
    ) -> DataFrame:
        """Find each query's `k` nearest neighbours in its `n_probes` nearest lists.

        Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the double-precision cosine
        similarity of the original vectors. Self-matches are excluded and ties go to the smaller id.
        If a query's initial probes find fewer than `k` neighbours, it falls back to probing all
        lists, so it returns fewer than `k` rows only if the index has no more candidates.
        """
        vectors = self._as_queries(queries)
        n_initial = min(INITIAL_PROBES, n_probes)
        n_lists = len(self._space.centroids)
        unbounded = vectors.withColumns(
            {"n_probes": F.lit(n_initial), "bound": F.lit(math.inf)}
        )
        initial_hits = materialize(
            _top_k_hits(self._scan(unbounded, 0, k, significance), k), "nearby"
        )

        kth_scores = initial_hits.filter(F.col("rank") == k).select(
            F.col("query_id").alias("id"), "score"
        )
        bounded = vectors.join(kth_scores, "id", "left").withColumns(
            {
                "n_probes": F.when(F.isnull("score"), n_lists).otherwise(n_probes),
                "bound": F.coalesce(2 - 2 * F.col("score"), F.lit(math.inf)),
            }
        )
        remaining_hits = self._scan(bounded, n_initial, k, significance)
        return _top_k_hits(initial_hits.drop("rank").union(remaining_hits), k).drop(
            "list"
        )

    def probes_for(
        self, queries: DataFrame, k: int, recall: float = 0.97, max_queries: int = 256
    ) -> int:
        """Estimate the minimum number of lists to probe to reach the target `recall`.

        Ground truth is computed by brute force over the full index for up to `max_queries` queries.
        """
        ids, vectors = self._sample(self._as_queries(queries), max_queries)
        ground_truth = self._brute_force(ids, vectors, k).toArrow()
        if not len(ground_truth):
            return 1
        list_ranks = np.argsort(self._space.nearest_lists(vectors), axis=1)
        required_probes = (
            list_ranks[
                np.searchsorted(ids, ground_truth["query_id"]),
                ground_truth["list"].to_numpy(),
            ]
            + 1
        )
        return int(np.quantile(required_probes, recall, method="higher"))

    def recall(
        self, results: DataFrame, queries: DataFrame, k: int, max_queries: int = 256
    ) -> float:
        """Compute recall@k of `results` on a sample of at most `max_queries` queries.

        The sample is independent of the one used by `probes_for`.
        """
        sample = self._sample(self._as_queries(queries), max_queries, seed=1)
        ground_truth = self._brute_force(*sample, k).select("query_id", "vec_id")
        joined = ground_truth.join(results, ["query_id", "vec_id"], "left")
        n_found, n_true = joined.agg(F.count("score"), F.count("*")).first()
        return n_found / n_true if n_true else 1.0

    def _as_queries(self, queries: DataFrame) -> DataFrame:
        return _get_valid_vectors(queries).filter(F.size("vector") == self._length)

    def _sample(
        self, df: DataFrame, limit: int, seed: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash-sample about `limit` rows, never more, and return ids and vectors sorted by id."""
        sample_key = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(df.count(), 1)))
        table = df.withColumn("draw", sample_key).filter(sample_key < limit).toArrow()
        table = table.sort_by([("draw", "ascending"), ("id", "ascending")])[
            :limit
        ].sort_by("id")
        return table["id"].to_numpy(), _to_matrix(table["vector"], self._length)

    def _scan(
        self, queries: DataFrame, n_done: int, k: int, significance: float
    ) -> DataFrame:
        probes = queries.mapInArrow(
            partial(self._space.probe, n_done=n_done), _PROBES_SCHEMA
        )
        block_probes = lookup_join(
            probes, self._blocks.select("list", "block"), ["list"]
        )
        tiles = lookup_join(block_probes, self._blocks, ["list", "block"])
        return tiles.mapInArrow(
            partial(self._space.scan, k=k, significance=significance), _HITS_SCHEMA
        )

    def _brute_force(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> DataFrame:
        search_blocks = partial(
            _brute_force_search, query_ids=query_ids, queries=queries, k=k
        )
        return _top_k_hits(
            self._blocks.drop("columns").mapInArrow(search_blocks, _HITS_SCHEMA), k
        )


def _get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("vector", lambda x: x != 0)
    valid_vectors = vectors.filter(F.isnotnull("id") & is_finite & is_nonzero)
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    top_hits = top_k(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_hits.select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score", "list"
    )


@dataclass(frozen=True)
class _Space:
    """The IVF centroids and random rotation, with the executor-side operations that use them."""

    centroids: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int) -> "_Space":
        """Fit spherical k-means, or use a single list if there are too few vectors to cluster."""
        rng = np.random.default_rng(0)
        dim = sample.shape[1]
        rotation, _ = np.linalg.qr(rng.normal(size=(dim, dim)))
        if n_lists < 2:
            return cls(np.ones((1, dim)), rotation)
        unit_vectors = normalize_rows(sample)
        centroids = rng.choice(unit_vectors, n_lists, replace=False)
        for _ in range(_CLUSTERING_ITERATIONS):
            # Start from a tiny multiple of the old centroid so an empty cluster keeps its position.
            sums = centroids * 1e-6
            np.add.at(sums, _nearest_centroids(unit_vectors, centroids), unit_vectors)
            centroids = normalize_rows(sums)
        return cls(centroids, rotation)

    def nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Return all list ids per vector, nearest first, independent of other rows in the batch."""
        similarities = np.einsum("vd,cd->vc", normalize_rows(vectors), self.centroids)
        return np.argsort(-similarities, axis=1, kind="stable")

    def assign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = normalize_rows(
                _to_matrix(batch["vector"], len(self.rotation))
            )
            yield batch.add_column(
                0, "list", pa.array(_nearest_centroids(unit_vectors, self.centroids))
            )

    def probe(
        self, batches: Iterator[pa.RecordBatch], n_done: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield a row per probed list and query batch, skipping each query's first `n_done` lists."""
        for batch in (
            b[i:][:BLOCK_ROWS] for b in batches for i in range(0, len(b), BLOCK_ROWS)
        ):
            vectors = _to_matrix(batch["vector"], len(self.rotation))
            columns = batch["id"].to_numpy(), vectors, batch["bound"].to_numpy()
            list_ranks = np.argsort(self.nearest_lists(vectors), axis=1).T
            list_ids, rows = np.nonzero(
                (n_done <= list_ranks) & (list_ranks < batch["n_probes"].to_numpy())
            )
            for start, stop in pairwise(run_offsets(list_ids)):
                packed = [[column[rows[start:stop]].tobytes()] for column in columns]
                names = ["list", "query_ids", "queries", "bounds"]
                yield pa.record_batch([list_ids[start : start + 1], *packed], names)

    def scan(
        self, tiles: Iterator[pa.RecordBatch], k: int, significance: float
    ) -> Iterator[pa.RecordBatch]:
        for tile in _rows(tiles):
            block = _Block(tile, k)
            query_ids = np.frombuffer(tile["query_ids"], int)
            bounds = np.frombuffer(tile["bounds"])
            queries = np.frombuffer(tile["queries"]).reshape(len(query_ids), -1)
            candidate_columns = [
                block.matrix(column, np.float32) for column in tile["columns"]
            ]
            for chunk in _query_slices(len(query_ids)):
                query_columns = to_column_blocks(queries[chunk], self.rotation)
                is_not_self = query_ids[chunk, None] != block.ids
                pairs = prune_candidates(
                    query_columns,
                    candidate_columns,
                    is_not_self,
                    bounds[chunk],
                    k,
                    significance,
                )
                yield block.hits(query_ids[chunk], queries[chunk], *pairs)


def _pack_blocks(block_assignments: DataFrame, rotation: np.ndarray) -> DataFrame:
    """Pack each block into one row with its ids, original vectors and rotated column blocks."""

    def pack_block(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        vectors = _to_matrix(table["vector"], len(rotation))
        block = {
            "list": key[0].as_py(),
            "block": key[1].as_py(),
            "ids": table["id"].to_numpy().tobytes(),
            "vectors": vectors.tobytes(),
            "columns": [
                columns.tobytes() for columns in to_column_blocks(vectors, rotation)
            ],
        }
        return pa.Table.from_pylist([block])

    return block_assignments.groupBy("list", "block").applyInArrow(
        pack_block, _BLOCKS_SCHEMA
    )


class _Block:
    """A stored block, deserialized for a top-k search.

    Duplicate vectors always tie, so only the `k + 1` copies with the smallest ids can be returned.
    """

    def __init__(self, row: dict, k: int) -> None:
        ids = np.frombuffer(row["ids"], np.int64)
        vector_bytes = np.frombuffer(
            row["vectors"], f"V{len(row['vectors']) // len(ids)}"
        )
        _, duplicate_groups = np.unique(vector_bytes, return_inverse=True)
        self._list = row["list"]
        self._k = k
        self._size = len(ids)
        self._eligible = top_k_per_query(
            duplicate_groups, np.zeros(len(ids)), ids, k + 1
        )
        self.ids = ids[self._eligible]
        self.vectors = self.matrix(row["vectors"], np.float64)

    def matrix(self, buffer: bytes, dtype: type) -> np.ndarray:
        return np.frombuffer(buffer, dtype).reshape(self._size, -1)[self._eligible]

    def hits(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        query_idx: np.ndarray,
        candidate_idx: np.ndarray,
    ) -> pa.RecordBatch:
        """Compute exact scores for the given query-candidate pairs and keep the top k per query."""
        scores = cosine_similarities(queries[query_idx], self.vectors[candidate_idx])
        ids = self.ids[candidate_idx]
        best = top_k_per_query(query_idx, scores, ids, self._k)
        columns = [
            query_ids[query_idx[best]],
            ids[best],
            scores[best],
            np.full(len(best), self._list),
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score", "list"])


def _brute_force_search(
    blocks: Iterator[pa.RecordBatch], query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    for row in _rows(blocks):
        block = _Block(row, k)
        unit_vectors = normalize_rows(block.vectors)
        for chunk in _query_slices(len(query_ids)):
            is_not_self = query_ids[chunk, None] != block.ids
            similarities = np.where(
                is_not_self, normalize_rows(queries[chunk]) @ unit_vectors.T, -np.inf
            )
            kth_scores = np.sort(similarities, axis=1)[:, -k:][:, :1]
            pairs = np.nonzero(is_not_self & (similarities >= kth_scores - 1e-12))
            yield block.hits(query_ids[chunk], queries[chunk], *pairs)


def _nearest_centroids(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(unit_vectors, len(unit_vectors) // BLOCK_ROWS + 1)
    return np.concatenate([np.argmax(chunk @ centroids.T, axis=1) for chunk in chunks])


def _query_slices(n_queries: int) -> Iterator[slice]:
    return (
        slice(i, i + _QUERY_BATCH_SIZE) for i in range(0, n_queries, _QUERY_BATCH_SIZE)
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dim)
