"""Tests for model training, tuning and refresh, using brute-force baselines and holdout accuracy."""

import numpy as np
import pandas as pd
import pytest
from tastemill.operators import als
from tastemill.sources import tables


def assert_ranking_matches(ids, scores, expected):
    """Assert that the ranking matches the expected top 20, allowing near-ties to be ordered differently."""
    np.testing.assert_allclose(scores, [score for _, score in expected[:20]], atol=1e-8)
    np.testing.assert_allclose(
        scores, [dict(expected)[item] for item in ids], atol=1e-8
    )


@pytest.mark.parametrize(
    ("score", "block_rows"), [(9e18, None), (1e200, None), (-1e200, 8)]
)
def test_fit_returns_finite_factors_with_extreme_score(spark, score, block_rows):
    rows = [(user, product, 3.0, 0) for user in range(6) for product in range(4)] + [
        (1, 1, score, 0)
    ]
    model = als.fit(
        spark.createDataFrame(rows, tables.RATINGS.schema), block_rows=block_rows
    )
    assert (
        np.isfinite(
            [vector for _, vector in model.users.union(model.products).collect()]
        ).sum()
        == 10 * 3
    )
