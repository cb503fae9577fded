"""Test uncapped neighbour lists, whose entries far outnumber the products."""

from tastemill.plans.model_lists import product_neighbours
from tests.support import get_query_plan


def test_uncapped_lists_from_low_rank_model_are_not_shuffled(spark):
    products = spark.range(70_000).selectExpr(
        "id AS product_id", "array(1D, sin(id), cos(id)) AS features"
    )
    downstream_plan, scoring_node, _ = get_query_plan(
        product_neighbours(products, 3)
    ).partition("MapInArrow")
    assert scoring_node and "Exchange" not in downstream_plan
