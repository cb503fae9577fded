import random
from collections import Counter
from math import isfinite, log10

import numpy as np
import pytest

from tastemill.llm.language_model import score_documents, train_language_model
from tastemill.llm.maxent import (
    BRANCHES,
    FEATURES,
    LEAVES,
    MaxEnt,
    hash_context_features,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    index_by_doc_id,
    documents,
    ascii_lower,
    generate_text,
    standing,
    split_words,
)


def tokenize(text):
    return [*split_words(ascii_lower(text)), None]


def generate_skip_pattern(seed: int) -> list[str]:
    """Interleave a counting sequence with random words, a pattern that only skip-gram features can capture."""
    rng = random.Random(seed)
    return [
        word
        for step in range(seed, seed + 50)
        for word in (f"n{step % 20}", f"x{rng.randrange(200)}")
    ]


def test_probabilities_sum_to_one_for_random_context():
    rng = np.random.default_rng(0)
    masses = rng.integers(1, 100, LEAVES).astype(float)
    model = MaxEnt(masses, rng.normal(size=(256, BRANCHES)).astype(np.float32))
    context = np.repeat(
        rng.integers(0, 2**32, (len(FEATURES), 1), np.uint32), LEAVES, axis=1
    )
    assert np.average(
        10 ** model.gains(context, np.arange(LEAVES)), weights=masses
    ) == pytest.approx(1, abs=1e-5)


def test_context_does_not_cross_document_boundaries():
    batch_features = hash_context_features(
        np.array([0, 3, 5]), np.array([7, 8, 9, 1, 2])
    )
    assert np.array_equal(
        batch_features[:, 3:], hash_context_features(np.array([0, 2]), np.array([1, 2]))
    )


@pytest.mark.parametrize("training", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_counts_are_exact_for_frequent_rare_and_unseen_words(spark, training):
    rows = [*EDGE_CASE_ROWS, (20, f"never seen ONE {generate_text(9, 30)}")]
    model = train_language_model(
        documents(spark, training), table_bits=10, most_frequent=500
    )
    scored = index_by_doc_id(score_documents(documents(spark, rows), model))
    counts = Counter(
        token for text in standing(training).values() for token in tokenize(text)
    )
    assert scored.keys() == standing(rows).keys() and model.total == counts.total()
    for doc_id, text in standing(rows).items():
        row, token_counts = scored[doc_id], [counts[token] for token in tokenize(text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(log10((c + 1) / (model.total + len(counts) + 1)) for c in token_counts)
        )
        assert isfinite(row.score) and row.score < 0
    assert scored[-(2**63)].score == pytest.approx(scored[2**63 - 1].score)
    assert score_documents(documents(spark, []), model).collect() == []


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark):
    model = train_language_model(
        documents(
            spark,
            [(seed, " ".join(generate_skip_pattern(seed))) for seed in range(3000)],
        )
    )
    words = generate_skip_pattern(5000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    scored = index_by_doc_id(score_documents(documents(spark, rows), model))
    ideal_score = 50 * log10(1 / 200)
    assert (
        ideal_score
        > scored[1].score
        > ideal_score - 25
        > scored[1].base_score
        > scored[2].score
    )
