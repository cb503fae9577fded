"""Test that paths within a cluster of similar products are compared without being shuffled."""

from tastemill.operators import graph
from tastemill.sources.scratch import materialize
from tests.traffic import measure_shuffle_bytes


def test_strongest_paths_does_not_shuffle_candidate_paths(spark):
    pairs = spark.range(30_000).selectExpr(
        "id DIV 100 AS product_id", "id DIV 10000 * 100 + id % 100 AS similar_id"
    )
    edges = materialize(
        pairs.filter("product_id <> similar_id").selectExpr(
            "*", "0.85 + rand(0) / 20 AS similarity"
        )
    )
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: graph.strongest_paths(edges, 0.6))
        < 160 * 30_000
    )
