import pytest
from pyspark.sql import functions as F

from tastemill.llm.mixing import classify_topic, mix_to_targets
from tastemill.llm.queries import with_topics
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    index_by_doc_id,
    documents,
    standing,
    split_words,
)
from tests.support import spark_to_pandas


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus where language and topic correlate with source, so one scaling pass cannot meet all targets."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(id % 7) + 1) AS text",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 9 THEN 'books' ELSE 'spam' END AS source",
        "if(pmod(hash(id, 1), 10) < if(id % 10 < 6, 8, 4), 'en', 'de') AS lang",
        "if(pmod(hash(id, 2), 10) < if(id % 10 < 6, 3, 7), 'science', 'sport') AS topic",
    )


def sum_weighted_tokens(mixed, dimension, weight_col):
    return (mixed.n_tokens * mixed[weight_col]).groupby(mixed[dimension]).sum()


def test_meets_all_marginal_targets_simultaneously(corpus):
    targets = {
        "source": {"web": 1, "books": 1},
        "lang": {"en": 3, "de": 2},
        "topic": {"science": 2, "sport": 1},
    }
    mixed = spark_to_pandas(mix_to_targets(corpus, targets, token_share=0.2))
    for dimension, weights in targets.items():
        expected = {
            value: 0.2 * mixed.n_tokens.sum() * w / sum(weights.values())
            for value, w in weights.items()
        }
        assert sum_weighted_tokens(mixed, dimension, "probability")[
            list(expected)
        ].to_dict() == pytest.approx(expected, rel=0.003)
        assert sum_weighted_tokens(mixed, dimension, "sampled")[
            list(expected)
        ].to_dict() == pytest.approx(expected, rel=0.07)
    assert not mixed.sampled[mixed.source == "spam"].any()


def test_flattens_shares_without_targets_regardless_of_partitioning(corpus):
    first, second = (
        spark_to_pandas(
            mix_to_targets(
                docs, dimensions=["source"], token_share=0.3, flattening=0.5
            ).orderBy("doc_id")
        )
        for docs in (corpus, corpus.repartition(5, "lang"))
    )
    sqrt_tokens = first.groupby("source").n_tokens.sum() ** 0.5
    expected = sum_weighted_tokens(first, "source", "probability")
    assert list(expected / expected.sum()) == pytest.approx(
        list(sqrt_tokens / sqrt_tokens.sum())
    )
    assert first.sampled.equals(second.sampled)


def test_undersized_source_is_fully_sampled_without_duplicates(corpus):
    mixed = spark_to_pandas(
        mix_to_targets(corpus, {"source": {"spam": 1, "web": 1}}, dimensions=["source"])
    )
    assert mixed.doc_id.is_unique and mixed.sampled[mixed.source == "spam"].all()


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=["odd", "no tokens", "empty"]
)
def test_handles_edge_cases_and_empty_input(spark, rows):
    mixed = index_by_doc_id(mix_to_targets(with_topics(documents(spark, rows))))
    assert {i: row.n_tokens for i, row in mixed.items()} == {
        i: len(split_words(t)) for i, t in standing(rows).items()
    }
    assert all(
        0 <= row.probability <= 1 and (row.lang == "unknown") == (i % 3 == 2)
        for i, row in mixed.items()
    )


def test_classify_topic_returns_first_matching_topic(spark):
    texts = spark.createDataFrame(
        [("a goal and an atom",), ("a goal",), ("",), (None,)], "text string"
    )
    topics = texts.select(
        classify_topic(F.col("text"), {"science": ["cell", "atom"], "sport": ["goal"]})
    )
    assert [row[0] for row in topics.collect()] == [
        "science",
        "sport",
        "general",
        "general",
    ]
