"""Test the predefined queries against the sample tables."""

import zlib

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tastemill.llm import queries, queries_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    spark_to_pandas,
    sample_dir,
)

REFERENCE_SQL = {
    queries.exact_duplicate_groups: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.nearest_embeddings: queries_sql.TOP_INNER_PRODUCTS,
    queries.repeated_passage_removal: queries_sql.WORDS_OUTSIDE_REPEATED_WINDOWS,
    queries.near_duplicate_components: queries_sql.SHINGLE_COMPONENTS,
}


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


def assign_folds(doc_ids, n_folds):
    return np.array([zlib.crc32(str(doc_id).encode()) % n_folds for doc_id in doc_ids])


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert (
        assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir) > 0
    )


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.quality_scores, "quality", 0.5), (queries.toxicity_scores, "toxic", 0.7)],
)
def test_classifier_is_accurate_on_the_held_out_fold(
    spark, data_dir, query, label, threshold
):
    scored = spark_to_pandas(query(spark, data_dir))
    assert np.array_equal(scored.held_out, assign_folds(scored.doc_id, 3) == 1)
    assert scored.score.between(0, 1).all() and np.array_equal(
        scored.predicted, scored.score >= threshold
    )
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    is_correct = held_out.predicted == held_out[label]
    assert (
        is_correct.mean() > 0.95
        and is_correct.groupby(held_out[label]).mean().min() > 0.8
    )


def test_held_out_labels_are_not_used_for_training(spark, data_dir):
    assert set(
        assign_folds(
            spark_to_pandas(
                queries.load_training_labels(spark, data_dir, "toxic")
            ).doc_id,
            3,
        )
    ) == {0, 2}


def test_language_model_has_exact_counts_and_outperforms_unigram_on_held_out_fold(
    spark, data_dir
):
    scored = queries.language_model_scores(spark, data_dir).toArrow()
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        doc_ids = pd.read_parquet(f"{data_dir}/documents.parquet").doc_id
        conn.register(
            "folds",
            pa.table({"doc_id": doc_ids, "held_out": assign_folds(doc_ids, 7) == 2}),
        )
        expected = conn.sql(queries_sql.UNIGRAM_SCORES).to_arrow_table()
    assert_same_rows(scored.select(expected.column_names), expected)
    held_out = scored.to_pandas().query("held_out")
    assert held_out.score.sum() > held_out.base_score.sum()


def test_piece_checksums_match_tokenized_texts(spark, data_dir):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path())
    docs = pd.read_parquet(f"{data_dir}/documents.parquet")
    ids = {
        i: [*tokenizer.encode(t, add_special_tokens=False).ids, 2]
        for i, t in zip(docs.doc_id, docs.text)
    }
    pieces = queries.packed_sequences(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.doc_id], "<u4")[piece.start :][: piece.length]
        )


def test_mixture_samples_half_of_tokens_in_expectation(spark, data_dir):
    mixed = spark_to_pandas(queries.source_mixture(spark, data_dir))
    assert np.average(mixed.probability, weights=mixed.n_tokens) == pytest.approx(
        0.5, abs=0.01
    )
