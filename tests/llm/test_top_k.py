import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quaywork.llm import queries
from quaywork.llm.top_k import SortedLists, top_k
from quaywork.session import create_small_df
from tests.llm.corpora import write_table

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def create_edge_case_embeddings() -> pa.Table:
    vectors = (np.random.default_rng(1).integers(-2, 3, (260, 3)) / 7).tolist()
    vectors[50] = [0.0, 0.0, 0.0]
    vectors[100:105] = [
        None,
        [1, None, 1],
        [math.nan, 1, 1],
        [math.inf, 1, 1],
        [-math.inf, 0, 0],
    ]
    embedding = pa.array(vectors, pa.list_(pa.float32()))
    return pa.table(
        {"vec_id": range(-50, 210), "embedding": embedding, "score": ["x"] * 260}
    )


def brute_force_top_k(
    query_rows: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scores = (
            (sum(a * b for a, b in zip(query, v)), n)
            for n, v in candidates
            if n != query_id
        )
        best = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), n) for score, n in scores
        )[:k]
        results += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(best, 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("case", ["sample", "odd", "few", "empty"])
def test_nearest_embeddings_match_reference_sql(spark, data_root, tmp_path, case):
    embeddings = {
        "sample": pq.read_table(data_root / "sf0.1" / "embeddings.parquet"),
        "odd": create_edge_case_embeddings(),
        "few": create_edge_case_embeddings().slice(0, 3),
        "empty": create_edge_case_embeddings().slice(0, 0),
    }[case]
    actual_df = queries.nearest_embeddings(
        spark, write_table(tmp_path, "embeddings", embeddings)
    )
    with duckdb.connect() as conn:
        expected = conn.register("embeddings", embeddings).sql(
            queries.NEAREST_EMBEDDINGS_SQL
        )
        assert sorted(map(tuple, actual_df.collect())) == sorted(expected.fetchall())


def test_handles_ties_ragged_vectors_and_overflow_across_shards_and_blocks(spark):
    rng = np.random.default_rng(2)
    candidates = [(n, rng.integers(-3, 4, n % 5).tolist()) for n in range(120)]
    candidates += [
        (200, [2**40, -(2**40)]),
        (201, [2**62, 2**61]),
        (202, [2**27 + 1] * 3),
        candidates[7],
    ]
    query_rows = candidates[::8]
    null_rows = [(None, [9, 9]), (300, None)]
    dfs = (
        create_small_df(spark, rows + null_rows, VECTOR_SCHEMA)
        for rows in (query_rows + query_rows[:2], candidates)
    )
    actual = top_k(*dfs, k=4, shard_rows=40, block_rows=6).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(query_rows, candidates, 4)


def test_search_terminates_early_with_exact_results():
    rng = np.random.default_rng(3)
    matrix = rng.normal(0, 100, (20_000, 3)).astype(np.int64)
    index = SortedLists(np.arange(len(matrix)), matrix)
    for query in rng.integers(-9, 10, (20, 3)):
        ids, scores, num_visited = index.search(query, 5, own_id=-1)
        assert ids.tolist() == np.argsort(-(matrix @ query), kind="stable")[:5].tolist()
        assert scores.tolist() == (matrix[ids] @ query).tolist()
        assert num_visited < len(matrix) / 4
