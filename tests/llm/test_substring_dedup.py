import random
from collections import Counter

import pytest

from tastemill.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    index_by_doc_id,
    documents,
    standing,
    split_words,
)


def assert_matches_brute_force(spark, rows, window):
    texts = {
        doc_id: tuple(split_words(text)) for doc_id, text in standing(rows).items()
    }
    counts = Counter(
        words[pos : pos + window]
        for words in texts.values()
        for pos in range(len(words) - window + 1)
    )
    cleaned = index_by_doc_id(remove_repeated_passages(documents(spark, rows), window))
    assert cleaned.keys() == texts.keys()
    for doc_id, words in texts.items():
        removed_positions = {
            pos + i
            for pos in range(len(words))
            if counts[words[pos : pos + window]] > 1
            for i in range(window)
        }
        row = cleaned[doc_id]
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert [
            pos for start, end in row.removed for pos in range(start, end)
        ] == sorted(removed_positions)
        assert split_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    return cleaned


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_covers_generate_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=["odd", "no words", "empty"]
)
def test_handles_edge_cases_and_empty_input(spark, rows):
    assert_matches_brute_force(spark, rows, 35)


def test_detects_window_length_passage_at_every_offset_pair(spark):
    rows = []
    for length in (34, 35):
        for offsets in ((first, second) for first in range(21) for second in range(21)):
            passage = [f"p{len(rows)}.{pos}" for pos in range(length)]
            for offset in offsets:
                rows.append(
                    (
                        len(rows),
                        " ".join(
                            [
                                *(f"own{len(rows)}.{pos}" for pos in range(offset)),
                                *passage,
                            ]
                        ),
                    )
                )
    cleaned = assert_matches_brute_force(spark, rows, 35)
    assert Counter(row.n_removed for row in cleaned.values()) == {0: 882, 35: 882}


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 5000), (5, 6), (13, 2)])
def test_random_texts_with_frequent_repeats_match_brute_force(
    spark, window, vocabulary
):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(map(str, rng.choices(range(vocabulary), k=doc_id))))
        for doc_id in range(90)
    ]
    assert_matches_brute_force(spark, rows, window)


def test_preserves_whitespace_in_remaining_text(spark):
    cleaned = assert_matches_brute_force(
        spark, [(1, " Title\n\na b\tc  last\n"), (2, "A b c\nfirst a b c\n")], 3
    )
    assert (cleaned[1].text, cleaned[2].text) == (" Title\n\nlast\n", "A b c\nfirst ")
