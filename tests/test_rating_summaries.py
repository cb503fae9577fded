"""Test that ratings looked up by key are aggregated in partitions of bounded size."""

import re
from unittest.mock import patch

from tastemill.plans import loading
from tests.support import get_query_plan, collect_sorted_tuples


def test_partition_count_scales_with_stored_ratings(spark, store):
    ratings = spark.range(20_000).selectExpr(
        "id DIV 2 AS user_id", "1L AS product_id", "3D AS score", "id AS ts"
    )
    loading.store_ratings(store, ratings)
    with patch.object(loading, "_BYTES_PER_TASK", 4000):
        summary = loading.summarize_ratings_for_keys(store, "product", ratings)
    assert (
        int(
            re.search(
                r"hashpartitioning\(product_id#\w+, user_id#\w+, (\d+)\)",
                get_query_plan(summary),
            )[1]
        )
        > 16
    )
    assert collect_sorted_tuples(summary) == [("product", 1, 20_000, 10_000, 19_999)]
