import random
from collections import defaultdict

import pytest

from tastemill.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpora import EDGE_CASE_ROWS, documents, ascii_lower, standing
from tests.support import collect_sorted_tuples


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in standing(rows).items():
        groups[ascii_lower(text)].append(doc_id)
    return sorted(
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    assert collect_sorted_tuples(
        find_exact_duplicates(documents(spark, rows))
    ) == brute_force(rows)


def test_distinguishes_texts_sharing_high_frequency_blocks(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices("aAé", k=rng.randrange(9))))
        for doc_id in range(600)
    ]
    rows += [(doc_id, "aaéaaéaa") for doc_id in range(600, 900)]
    assert collect_sorted_tuples(
        find_exact_duplicates(documents(spark, rows), block_bytes=2, crowded_copies=150)
    ) == brute_force(rows)
