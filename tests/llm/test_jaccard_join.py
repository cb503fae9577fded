import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm.divide_skip import InvertedIndex
from tastemill.llm.jaccard_join import (
    find_near_duplicate_groups,
    assign_unmatched_to_cells,
)
from tastemill.sources.scratch import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    ascii_lower,
    generate_text,
    standing,
    split_words,
)
from tests.support import collect_sorted_tuples


def brute_force(rows, length=5, percent=80):
    shingles = {}
    for doc_id, text in standing(rows).items():
        words = tuple(split_words(ascii_lower(text)))
        shingles[doc_id] = {
            words[pos : pos + length] for pos in range(max(len(words) - length + 1, 1))
        } - {()}
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            labels[a] != labels[b]
            and shingles[a]
            and 100 * len(shingles[a] & shingles[b])
            >= percent * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [(doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id in shingles]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 25), min_size=1), min_size=1, max_size=25),
    st.integers(1, 12),
    st.randoms(),
)
def test_divide_skip_returns_exactly_the_sets_meeting_min_overlap(
    sets, min_overlap, rng
):
    index = InvertedIndex(
        np.cumsum([0, *map(len, sets)]),
        np.array([element for elements in sets for element in elements]),
    )
    query_id = rng.randrange(len(sets))
    candidate_ids = [set_id for set_id in range(len(sets)) if rng.random() < 0.8]
    overlaps = [
        (set_id, len(sets[query_id] & sets[set_id])) for set_id in candidate_ids
    ]
    assert list(index.search(query_id, min_overlap, candidate_ids)) == [
        pair for pair in overlaps if pair[1] >= min_overlap
    ]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=["odd", "no words", "empty"]
)
def test_handles_edge_cases_and_empty_input(spark, rows):
    assert collect_sorted_tuples(
        find_near_duplicate_groups(documents(spark, rows))
    ) == brute_force(rows)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{pos}" for pos in range(200)]
    rows = [(size, " ".join(words[: size + 4])) for size in (51, 64, 80, 100, 125, 157)]
    groups = collect_sorted_tuples(find_near_duplicate_groups(documents(spark, rows)))
    assert [component for _, _, component in groups] == [51, 64, 64, 64, 64, 157]


def test_large_groups_stay_connected_with_small_cells(spark):
    rng = random.Random(0)
    texts = [generate_text(1, 150), generate_text(2, 150)]
    for seed in range(250):
        texts.append(
            apply_random_edits(
                rng.choice(texts[:2] if seed % 2 else texts), seed, rng.randrange(7)
            )
        )
    texts += [
        f"{generate_text(3, 100)} {generate_text(seed, seed % 30)}"
        for seed in range(100, 160)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert collect_sorted_tuples(
        find_near_duplicate_groups(documents(spark, rows), cell_documents=6)
    ) == brute_force(rows)


def test_dense_sets_match_brute_force_at_low_threshold(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(map(str, rng.sample(range(30), rng.randint(1, 10)))))
        for doc_id in range(200)
    ]
    groups = find_near_duplicate_groups(
        documents(spark, rows), shingle_words=1, percent=50, cell_documents=8
    )
    assert collect_sorted_tuples(groups) == brute_force(rows, 1, 50)


def get_outlier_comparison_groups(spark, members, cell_documents):
    """Return (query IDs, candidate IDs) per group, given one leader's ``(n_shingles, reach, stray)`` in ID order."""
    rows = [
        (-1, doc_id, size, size, max_size, doc_id, is_outlier)
        for doc_id, (size, max_size, is_outlier) in enumerate(members)
    ]
    schema = "leader long, doc_id long, n_shingles long, shared int, reach long, label long, stray boolean"
    groups = defaultdict(lambda: ([], []))
    for row in (
        assign_unmatched_to_cells(
            create_small_dataframe(spark, rows, schema), cell_documents
        )
        .toArrow()
        .to_pylist()
    ):
        groups[row["cell"], row["shift"]][not row["guest"]].append(row["doc_id"])
    return list(groups.values())


def test_outliers_are_compared_with_all_size_compatible_documents(spark):
    rng = random.Random(2)
    sizes = [rng.randint(1, 400) for _ in range(300)]
    members = [
        (size, round(size * rng.uniform(0.8, 1.25)), rng.random() < 0.3)
        for size in sizes
    ]
    pairs = {
        (a, b)
        for queries, candidates in get_outlier_comparison_groups(spark, members, 5)
        for a in queries
        for b in candidates
    }
    for a, (size, max_size, is_outlier) in enumerate(members):
        compatible = [
            b
            for b, (other_size, other_max, _) in enumerate(members)
            if other_size <= max_size and size <= other_max
        ]
        assert not is_outlier or all((a, b) in pairs for b in compatible)


def test_outlier_replication_and_comparison_group_size_are_bounded(spark):
    duplicates = [(1000, 1200, False)] * 5000
    short_duplicates = [(900, 1100, False)] * 3
    outliers = [(1000, 910, True)] * 5000
    groups = get_outlier_comparison_groups(
        spark, duplicates + short_duplicates + outliers, 50
    )
    assert sum(len(queries) for queries, _ in groups) <= 2 * len(outliers)
    assert (
        max(len(queries) + len(candidates) for queries, candidates in groups) <= 4 * 50
    )


def test_outliers_join_component_through_single_short_duplicate(spark):
    words = [f"w{pos}" for pos in range(204)]
    texts = [apply_random_edits(" ".join(words), seed, 1) for seed in range(30)] + [
        " ".join(words),
        " ".join(words[:184]),
    ]
    texts += [
        " ".join(
            words[: 168 + seed % 8] + [f"{seed}x{n}" for n in range(36 - seed % 8)]
        )
        for seed in range(40)
    ]
    rows = list(enumerate(texts))
    expected = brute_force(rows)
    assert 32 < sum(component == 0 for _, _, component in expected) < len(rows)
    assert (
        collect_sorted_tuples(
            find_near_duplicate_groups(documents(spark, rows), cell_documents=4)
        )
        == expected
    )
