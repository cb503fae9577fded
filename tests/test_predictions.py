"""Test that each rating is joined with its user and product factors in a single task."""

from unittest.mock import patch

import pytest

from tastemill.operators import als
from tests.support import collect_sorted_tuples
from tests.traffic import measure_shuffle_bytes


def test_factor_vectors_are_not_shuffled_per_rating(spark):
    vectors = spark.range(500).selectExpr(
        "id", "transform(sequence(1, 50), n -> xxhash64(id, n) / 1e19) AS features"
    )
    ratings = spark.range(250_000).selectExpr(
        "id % 500 AS user_id", "id DIV 500 AS product_id"
    )
    users = vectors.toDF("user_id", "features")
    products = vectors.toDF("product_id", "features")
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: als.with_predictions(ratings, users, products, 50)
        )
        < 20 * 250_000
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_tiled_join_handles_duplicate_unknown_and_null_ids(spark, how):
    ratings = spark.range(300).selectExpr(
        "nullif(id % 13, 3) AS user_id", "nullif(id % 11, 4) AS product_id"
    )
    vectors = spark.range(10).selectExpr("id", "array(double(id), 1D) AS features")
    users = vectors.toDF("user_id", "features")
    products = vectors.toDF("product_id", "features")
    with patch.object(als, "_TILE_BYTES", 300):
        result = als.with_predictions(ratings, users, products, 2, how).select(
            *ratings.columns, "prediction"
        )
    expected = ratings.selectExpr(
        "*",
        "if(user_id < 10 AND product_id < 10, user_id * product_id + 1D, NULL) AS dot",
    )
    assert collect_sorted_tuples(result) == collect_sorted_tuples(
        expected if how == "left" else expected.dropna()
    )


def test_second_product_block_adds_little_shuffle_overhead(spark):
    vectors = spark.range(2000).selectExpr(
        "id", "transform(sequence(1, 50), n -> xxhash64(id, n) / 1e19) AS features"
    )
    ratings = spark.range(20_000).selectExpr(
        "pmod(xxhash64(id), 2000) AS user_id", "id % 2000 AS product_id"
    )
    users, products = vectors.toDF("user_id", "features"), vectors.toDF(
        "product_id", "features"
    )
    products = products.selectExpr("product_id", "reverse(features) AS features")
    with patch.object(als, "parallelism", return_value=4):
        single_block_bytes = measure_shuffle_bytes(
            spark, lambda: als.with_predictions(ratings, users, products, 50)
        )
        with patch.object(als, "_TILE_BYTES", 1000 * 480):
            assert (
                measure_shuffle_bytes(
                    spark, lambda: als.with_predictions(ratings, users, products, 50)
                )
                < 1.1 * single_block_bytes
            )


@pytest.mark.parametrize("tile_rows", [4, 5])
def test_few_product_blocks_yield_one_prediction_per_rating(spark, tile_rows):
    ratings = spark.range(300).selectExpr(
        "nullif(id % 13, 3) AS user_id", "nullif(id % 11, 4) AS product_id"
    )
    vectors = spark.range(10).selectExpr("id", "array(double(id), 1D) AS features")
    users = vectors.toDF("user_id", "features")
    products = vectors.toDF("product_id", "features")
    with patch.object(als, "_TILE_BYTES", tile_rows * 96):
        result = als.with_predictions(ratings, users, products, 2, "left").select(
            *ratings.columns, "prediction"
        )
    expected = ratings.selectExpr(
        "*",
        "if(user_id < 10 AND product_id < 10, user_id * product_id + 1D, NULL) AS dot",
    )
    assert collect_sorted_tuples(result) == collect_sorted_tuples(expected)
