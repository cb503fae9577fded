from collections import Counter
from itertools import combinations
from math import hypot

import numpy as np
import pytest

from tastemill.llm import string_kernel
from tastemill.llm.toxicity import label_sentences, score_toxicity, train_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    index_by_doc_id,
    documents,
    labels,
    generate_text,
    standing,
)

# Synthetic test data: mild insults embedded in generated sentences.
INSULTS = ["nitwit", "buffoon", "dimbulb"]


def generate_document(doc_id: int) -> str:
    middle_word = INSULTS[doc_id % 3] if doc_id % 5 == 0 else "kalo"
    return f"{generate_text(doc_id, 30)}. {generate_text(-doc_id - 1000, 6)} {middle_word} {generate_text(doc_id + 5000, 6)}.\n{generate_text(1, 9)}"


@pytest.fixture(scope="module")
def sentences(spark):
    rows = [(doc_id, generate_document(doc_id)) for doc_id in range(100, 400)]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (None, 1),
        (4, None),
        (1, 1),
        (2, 0),
        (13, 0),
    ]
    return label_sentences(
        documents(spark, rows + EDGE_CASE_ROWS), labels(spark, label_rows)
    )


@pytest.fixture(scope="module")
def model(sentences):
    return train_toxicity(sentences)


def brute_force_features(word: str) -> Counter:
    padded = f"^{word}$".ljust(string_kernel.SUBSEQUENCE_LENGTH, "$")
    weights = Counter()
    for positions in combinations(range(len(padded)), string_kernel.SUBSEQUENCE_LENGTH):
        if (
            num_skips := positions[-1] - positions[0] + 1 - len(positions)
        ) <= string_kernel.MAX_SKIPS:
            weights["".join(padded[position] for position in positions)] += (
                string_kernel.DECAY**num_skips
            )
    return Counter(
        {key: weight / hypot(*weights.values()) for key, weight in weights.items()}
    )


def test_kernel_equals_sum_over_common_subsequences():
    words = ["a", "ab", "banana", "bandana", "ananas", "aaaaaaa", "größe", "gröxße"]
    features = list(map(brute_force_features, words))
    expected = [
        [sum(left[key] * right[key] for key in left) for right in features]
        for left in features
    ]
    np.testing.assert_allclose(
        string_kernel.kernel_matrix(words, words), expected, atol=1e-12
    )


def test_only_sentences_with_insults_are_labelled_toxic(sentences):
    assert Counter(
        row.cue for row in sentences.filter("toxic").collect()
    ) == dict.fromkeys(INSULTS, 20)


def test_flags_plain_and_obfuscated_insults_but_not_clean_text(spark, model):
    # The obfuscated spellings are synthetic.
    variants = [
        "nitwit",
        "BUFFOON!!",
        "nitxwit",
        "buffooon",
        "dim-bulb",
        "n.i.t.w.i.t",
        "b u f f o o n",
        "ka,nitwit,lo",
    ]
    toxic = [
        (
            doc_id,
            f"{generate_text(doc_id, 10)} {variant} {generate_text(doc_id + 50, 10)}",
        )
        for doc_id, variant in enumerate(variants)
    ]
    toxic.append((50, f"{generate_text(7, 40_000)} nitwit dimbulb"))
    clean = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(1000, 1100)]
    scored = index_by_doc_id(score_toxicity(documents(spark, toxic + clean), model))
    assert {doc_id for doc_id, row in scored.items() if row.score >= 0.7} == dict(
        toxic
    ).keys()
    assert scored[2].worst_word == "nitxwit"


def test_repeated_words_do_not_dilute_toxicity_score(spark, model):
    rows = [
        (repeats, f"{'nitwit ' * repeats}{'kalo mi ' * repeats}")
        for repeats in (2, 50_000)
    ]
    scored = index_by_doc_id(score_toxicity(documents(spark, rows), model))
    assert scored[50_000].score == scored[2].score >= 0.7


def test_scores_edge_case_rows(spark, model):
    scored = index_by_doc_id(score_toxicity(documents(spark, EDGE_CASE_ROWS), model))
    assert scored.keys() == standing(EDGE_CASE_ROWS).keys()
    assert all(0 <= row.score < 0.7 for row in scored.values())
    assert {
        (scored[doc_id].score, scored[doc_id].worst_word) for doc_id in (1, 2, 3)
    } == {(0, None)}
    assert scored[-(2**63)][1:] == scored[2**63 - 1][1:]


def test_model_trained_on_empty_table_flags_nothing(spark):
    empty_model = train_toxicity(
        label_sentences(documents(spark, []), labels(spark, []))
    )
    assert score_toxicity(documents(spark, []), empty_model).collect() == []
    assert (
        score_toxicity(documents(spark, [(1, "nitwit")]), empty_model).first().score
        < 0.1
    )
