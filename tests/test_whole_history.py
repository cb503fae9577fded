"""Test the top-k and stable sort helpers used to aggregate and rank scores within a task."""

import numpy as np

from tastemill.operators.matrices import top_k_indices_per_group, stable_argsort


def test_top_k_per_group_distinguishes_scores_beyond_single_precision():
    group_ids = np.array([0, 0, 0, 0, 3, 3, 3])
    scores = np.array([1, 1 + 1e-9, -2, 1, -1e300, 0, np.nan])
    assert top_k_indices_per_group(group_ids, scores, 2).tolist() == [1, 0, 6, 5]


def test_argsort_is_stable_for_small_and_large_keys():
    assert [
        stable_argsort(np.array([max_key, 0, max_key, 1])).tolist()
        for max_key in (2, 2**62)
    ] == [[1, 3, 0, 2]] * 2
