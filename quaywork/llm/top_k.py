"""Exact top-k inner product search using the threshold algorithm.

See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware" (2001). Vectors are
hash-partitioned into shards of bounded size, each with one sorted list per dimension. A query
scans every list from its highest-scoring end and scores each vector it visits. The values at the
current depth give an upper bound on the score of any unseen vector, so the scan stops once that
bound falls below the k-th score. Queries are sent to shards in blocks, and nothing is broadcast.

The scan stops early when a few dimensions dominate. With many equally weighted dimensions it
visits most vectors, but the result is still exact.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DEPTH_GROWTH = 2
_LONG = np.iinfo(np.int64)
_MATCH_COLUMNS = "query_id", "query_hash", "vec_id", "score"


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of floor(scale * x) for each x in ``embedding``.

    Rows whose embedding is null or contains a null, NaN or infinite component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    shard_rows: int = 16384,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. A query never matches its own id, and
    ties go to the smaller id. Shorter vectors are zero-padded, and scores are clamped to the int64
    range. Rows with a null id or vector are ignored. Duplicate vectors remain separate candidates,
    while queries are deduplicated.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors = _select_valid_vectors(vectors)
    queries = (
        _select_valid_vectors(queries)
        .distinct()
        .withColumn("query_hash", F.xxhash64("vector"))
    )
    n_blocks = max(math.ceil(queries.count() / block_rows), 1)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(vectors.count() / shard_rows), math.ceil(parallelism / n_blocks)
    )

    def search_shard(query_block: pa.Table, candidates: pa.Table) -> pa.Table:
        results = [np.empty((len(_MATCH_COLUMNS), 0), np.int64)]
        if len(query_block) and len(candidates):
            query_matrix, matrix = _exact_matrices(
                query_block["vector"], candidates["vector"]
            )
            index = SortedLists(candidates["vec_id"].to_numpy(), matrix)
            keys = zip(
                query_block["vec_id"].to_numpy(), query_block["query_hash"].to_numpy()
            )
            for (query_id, query_hash), query in zip(keys, query_matrix):
                ids, scores, _ = index.search(query, k, query_id)
                results.append(
                    np.stack(np.broadcast_arrays(query_id, query_hash, ids, scores))
                )
        return pa.table(dict(zip(_MATCH_COLUMNS, np.hstack(results))))

    def group_by_cell(df: DataFrame, cells: Column):
        replicated = df.withColumn("cell", F.explode(cells))
        return replicated.repartitionById(n_blocks * n_shards, "cell").groupBy("cell")

    block, shard = (
        F.pmod(F.hash("vec_id", "vector"), F.lit(n)) for n in (n_blocks, n_shards)
    )
    blocks = group_by_cell(
        queries, F.sequence(block * n_shards, (block + 1) * n_shards - 1)
    )
    shards = group_by_cell(
        vectors, F.sequence(shard, F.lit(n_blocks * n_shards - 1), F.lit(n_shards))
    )
    matches = blocks.cogroup(shards).applyInArrow(
        search_shard, ", ".join(f"{c} long" for c in _MATCH_COLUMNS)
    )

    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = matches.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


class SortedLists:
    """Index of one shard, with random access to vectors and sorted access to each dimension."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self._ids, self._matrix = ids, matrix
        self._rows = np.argsort(np.ascontiguousarray(matrix.T), axis=1)
        self._values = np.take_along_axis(matrix.T, self._rows, axis=1)

    def search(
        self, query: np.ndarray, k: int, own_id: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids, their scores and the number of vectors visited."""
        desc_dims = np.flatnonzero(query > 0) if query.any() else [0]
        asc_dims = np.flatnonzero(query < 0)
        seen, size = self._ids == own_id, len(self._ids)
        ids = scores = np.empty(0, np.int64)

        depth = 0
        while not seen.all():
            step = slice(depth, depth := min(max(depth * _DEPTH_GROWTH, k), size))
            visited = np.zeros(size, bool)
            visited[self._rows[asc_dims, step]] = True
            visited[self._rows[:, ::-1][desc_dims, step]] = True
            new_rows = np.flatnonzero(visited > seen)
            seen |= visited

            new_scores = _as_long(self._matrix.take(new_rows, axis=0) @ query)
            is_candidate = new_scores >= (scores[-1] if len(scores) == k else _LONG.min)
            ids = np.concatenate([ids, self._ids[new_rows[is_candidate]]])
            scores = np.concatenate([scores, new_scores[is_candidate]])
            top_indices = np.lexsort((ids, ~scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]

            # Continue if the bound equals the k-th score: an unseen vector with a lower id may tie.
            frontier = np.where(
                query > 0, self._values[:, -depth], self._values[:, depth - 1]
            )
            if len(scores) == k and max(int(frontier @ query), _LONG.min) < int(
                scores[-1]
            ):
                break
        return ids, scores, int(seen.sum())


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()


def _exact_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Build equal-width, zero-padded matrices in the fastest dtype that keeps products exact."""
    arrays = [column.combine_chunks() for column in columns]
    lengths = [vectors.value_lengths().to_numpy() for vectors in arrays]
    width = max(1, *(int(sizes.max()) for sizes in lengths))
    matrices, score_bound = [], width
    for vectors, sizes in zip(arrays, lengths):
        matrix = np.zeros((len(vectors), width), np.int64)
        matrix[np.arange(width) < sizes[:, None]] = (
            vectors.flatten().fill_null(0).to_numpy()
        )
        score_bound *= max(int(matrix.max()), -int(matrix.min()), 1)
        matrices.append(matrix)
    precision_limits = {
        np.float32: 2**24,
        np.float64: 2**53,
        np.int64: 2**63,
        object: math.inf,
    }
    dtype = next(
        dtype for dtype, limit in precision_limits.items() if score_bound < limit
    )
    return [matrix.astype(dtype) for matrix in matrices]


def _as_long(scores: np.ndarray) -> np.ndarray:
    clamped = (
        np.clip(scores, _LONG.min, _LONG.max) if scores.dtype == object else scores
    )
    return clamped.astype(np.int64)
