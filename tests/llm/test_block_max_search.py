import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import sorted_rows, submit_cases, table
from venuerec.llm.block_max_search import BLOCK_ROWS, BlockIndex, quantize, top_k

SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "id": pa.int64(),
        "vector": pa.int64(),
    }
)
RANDOM_VECTORS = list(
    enumerate(np.random.default_rng(0).normal(size=(700, 6)).tolist())
)
TIED_VECTORS = list(
    enumerate(
        np.random.default_rng(1).integers(-1, 2, size=(400, 3)).astype(float).tolist()
    )
)
VALID_VECTORS = [
    (0, [1.0, -0.0001]),
    (-10, [0.5]),
    (10, []),
    (11, [1.0, 2.0, 3.0]),
    (20, [2e6 + 1 / 1024, 1.0]),
    (21, [2e6]),
]
INVALID_VECTORS = [
    (30, None),
    (40, [1.0, None]),
    (50, [math.nan]),
    (60, [-math.inf]),
    (70, [1e30]),
    (None, [9.0]),
]
DUPLICATE_ID_VECTORS = [VALID_VECTORS[0], (11, [0.0])]


def brute_force(rows, k):
    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows
    }
    for query_id in (vec_id for vec_id in vectors if vec_id % 10 == 0):
        scores = {
            candidate_id: sum(
                map(int.__mul__, vectors[query_id], vectors[candidate_id])
            )
            for candidate_id in vectors.keys() - {query_id}
        }
        for rank, candidate_id in enumerate(
            sorted(
                scores, key=lambda candidate_id: (-scores[candidate_id], candidate_id)
            )[:k],
            1,
        ):
            yield query_id, rank, candidate_id, scores[candidate_id]


@pytest.fixture(scope="module")
def cases(spark):
    def run_search(rows, **tile_sizes):
        vectors = quantize(table(spark, rows, SCHEMA))
        return top_k(vectors.filter("id % 10 = 0"), vectors, 7, **tile_sizes).collect()

    return submit_cases(
        random=lambda: run_search(RANDOM_VECTORS),
        tiled=lambda: run_search(RANDOM_VECTORS, range_rows=45, query_rows=9),
        tied=lambda: run_search(TIED_VECTORS),
        odd=lambda: run_search(VALID_VECTORS + INVALID_VECTORS + DUPLICATE_ID_VECTORS),
        no_queries=lambda: run_search(RANDOM_VECTORS[1:9]),
        empty=lambda: run_search([]),
    )


@pytest.mark.parametrize(
    ("case", "rows"),
    [
        ("random", RANDOM_VECTORS),
        ("tiled", RANDOM_VECTORS),
        ("tied", TIED_VECTORS),
        ("odd", VALID_VECTORS),
        ("no_queries", []),
        ("empty", []),
    ],
)
def test_top_k_matches_brute_force(cases, case, rows):
    assert sorted_rows(cases[case].result()) == sorted_rows(brute_force(rows, 7))


def test_prunes_most_blocks_when_vectors_are_clustered_by_id():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.integers(-500, 500, (100, 16)), 40, axis=0) + rng.integers(
        -20, 20, (4000, 16)
    )
    index = BlockIndex(np.arange(4000), vectors)
    _, scores = index.search(np.full(40, -1), vectors[::100], 10)
    assert np.array_equal(scores, -np.sort(-vectors[::100] @ vectors.T)[:, :10])
    assert index.blocks_scored < 0.05 * 40 * 4000 / BLOCK_ROWS


def test_search_stops_after_one_block_for_identical_vectors():
    index = BlockIndex(np.arange(1000), np.ones((1000, 4), np.int64))
    ids, _ = index.search(np.array([1]), np.ones((1, 4), np.int64), 3)
    assert (ids.tolist(), index.blocks_scored) == ([[0, 2, 3]], 1)


@pytest.mark.parametrize("largest", [2, 1000, 10**9])
def test_multi_round_search_is_exact_with_ties_and_beyond_double_precision(largest):
    vectors = np.random.default_rng(3).integers(-largest, largest, (9001, 8))
    ids, scores = BlockIndex(np.arange(9001), vectors).search(
        np.full(91, -1), vectors[::100], 10
    )
    dot_products = vectors[::100] @ vectors.T
    assert np.array_equal(ids, np.argsort(-dot_products, kind="stable")[:, :10])
    assert np.array_equal(scores, -np.sort(-dot_products)[:, :10])
