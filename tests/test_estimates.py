"""Tests that queries with approximate or non-unique results stay within their documented error bounds."""

from math import ceil, floor

import numpy as np
import pytest

from tastemill.plans import statistics, taste_space
from tastemill.sources import tables
from tastemill.sources.store import Store
from tests.support import collect_sorted_tuples

TOKENS = r"list_filter(regexp_split_to_array(lower(coalesce(tags, '')), '[| \t\n\v\f\r]'), lambda t: t <> '')"


@pytest.fixture(
    scope="module", params=["large_shop_dir", "small_shop_dir", "odd_shop_dir"]
)
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_to_exact(approx, exact, query_vectors, item_vectors, score_threshold):
    """Check the scores, ranking and recall of approximate top-k results against the exact results.

    ``approx`` has the columns query, item, score and rank; ``exact`` has the first three.
    """
    approx = approx.set_axis(["query", "item", "score", "place"], axis=1).sort_values(
        ["query", "place"]
    )
    exact = exact.set_axis(["query", "item", "score"], axis=1)
    true_scores = [
        query_vectors[query] @ item_vectors[item]
        for query, item in zip(approx["query"], approx.item)
    ]
    np.testing.assert_allclose(approx.score, true_scores, atol=1e-9)
    assert (approx.score > score_threshold).all() and not approx.duplicated(
        ["query", "item"]
    ).any()
    assert (
        approx.place == approx.groupby("query").cumcount() + 1
    ).all() and approx.place.max() <= 20
    assert approx.index.equals(
        approx.sort_values(
            ["query", "score", "item"], ascending=[True, False, True]
        ).index
    )
    is_top_k = (
        approx.score >= approx["query"].map(exact.groupby("query").score.min()) - 1e-9
    )
    assert is_top_k.sum() >= 0.9 * len(exact)
    assert approx["query"].nunique() >= 0.99 * exact["query"].nunique()


def test_distinct_rater_estimates_ignore_duplicates_and_row_order(
    spark, large_shop_dir
):
    ratings = Store(spark, large_shop_dir).read(tables.RATINGS)
    baseline, duplicated = (
        statistics.estimate_distinct_raters(df)
        for df in (ratings, ratings.union(ratings).repartition(7))
    )
    assert collect_sorted_tuples(
        baseline.drop("rating_count")
    ) == collect_sorted_tuples(duplicated.drop("rating_count"))


def test_clustering_is_independent_of_row_order_and_partitioning(spark, shop_dir):
    factors = Store(spark, shop_dir).read(tables.PRODUCT_FACTORS)
    baseline, repartitioned = (
        taste_space.cluster_products(df) for df in (factors, factors.repartition(5))
    )
    assert collect_sorted_tuples(
        baseline.drop("squared_distance")
    ) == collect_sorted_tuples(repartitioned.drop("squared_distance"))


def test_empty_input_yields_no_similar_pairs(spark, empty_shop_dir):
    rows = collect_sorted_tuples(
        taste_space.approx_similarity_table_size(spark, empty_shop_dir)
    )
    assert rows == [(percent, 0, 0) for percent in range(10, 100, 10)]
