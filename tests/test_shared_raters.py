"""Test which users are included in the per-product rater bitmasks."""

from unittest.mock import patch

from tastemill.operators import cooccurrence


def test_bitmasks_exclude_users_with_low_catalogue_coverage(spark):
    pairs = spark.range(3000).selectExpr(
        "id DIV 5 AS user_id", "id DIV 10 * 5 + id % 5 AS product_id"
    )
    with patch.object(
        cooccurrence, "mask_index", wraps=cooccurrence.mask_index
    ) as mask_index_spy:
        result = cooccurrence.co_rated_neighbours(pairs, 20, 2, basket_size=4).collect()
    masked_df, num_words, *_ = mask_index_spy.call_args.args
    assert num_words == 1 and masked_df.isEmpty()
    expected = [
        (a, b, 2)
        for a in range(1500)
        for b in range(a - a % 5, a - a % 5 + 5)
        if a != b
    ]
    assert (
        sorted((row.product_id, row.similar_id, row.shared_raters) for row in result)
        == expected
    )
