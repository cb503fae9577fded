from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from tastemill.llm.vector_search import VerticalBlock, quantize, top_inner_products
from tests.support import collect_sorted_tuples

EDGE_CASE_VECTORS = [
    (0, [1.0, -0.001]),
    (0, [1.0, -0.001]),
    (1, None),
    (2, [nan, 1.0]),
    (3, [None, 1.0]),
    (4, [-inf, 1.0]),
    (5, []),
    (6, [0.5]),
    (7, [0.5, 0.0, 9.0]),
    (7, [0.25, 0.0, 9.0]),
    (None, [9.0, 9.0]),
    (10, [3e6 + 1 / 256, 1e6]),
    (11, [3e6 + 3 / 256, 1e6]),
]


def brute_force(rows, k):
    valid_rows = [
        (i, v)
        for i, v in rows
        if None not in (i, v) and all(x is not None and isfinite(x) for x in v)
    ]
    vectors = {
        vec_id: [floor(256 * x) for x in vector]
        for vec_id, vector in sorted(valid_rows)
    }
    results = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 5 == 0):
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], v)), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def search(spark, rows, k, **options):
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = quantize(embeddings.selectExpr("*", "1 AS vector", "2 AS score"), 256)
    return collect_sorted_tuples(
        top_inner_products(vectors.filter("vec_id % 5 = 0"), vectors, k, **options)
    )


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_VECTORS, EDGE_CASE_VECTORS[:1], []],
    ids=["odd", "alone", "empty"],
)
def test_matches_brute_force_on_edge_case_and_empty_tables(spark, rows):
    assert search(spark, rows, 7) == brute_force(rows, 7)


def test_matches_brute_force_with_duplicate_vectors_across_blocks(spark):
    vectors = np.random.default_rng(0).normal(size=(900, 20))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    assert search(spark, rows, 5, block_components=2000) == brute_force(rows, 5)


def test_bounds_prune_most_candidates_and_preserve_top_k():
    vectors = np.floor(np.random.default_rng(1).normal(size=(5000, 64)) * 32)
    query_ids, item_ids, scores = VerticalBlock(np.arange(5000), vectors).survivors(
        np.arange(40), vectors[:40], 5
    )
    exact_scores = vectors[:40] @ vectors.T
    np.fill_diagonal(exact_scores, -np.inf)
    assert len(query_ids) < 40 * 50 and np.array_equal(
        scores, exact_scores[query_ids, item_ids]
    )
    assert {(q, i) for q in range(40) for i in np.argsort(-exact_scores[q])[:5]} <= set(
        zip(query_ids, item_ids)
    )
