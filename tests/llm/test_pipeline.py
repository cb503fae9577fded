import pytest

import corpus_pipeline
from tastemill.llm.corpus import read_table, materialize_and_release_shuffles
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    index_by_doc_id,
    documents,
    apply_random_edits,
    labels,
    generate_text,
)

CLEAN_DOCS = [(doc_id, generate_text(doc_id, 120)) for doc_id in range(100, 200)]
# Deliberately corrupted synthetic text.
LOW_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id, 60).upper().replace(" ", "!! "))
    for doc_id in range(200, 230)
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[0][1].capitalize()),
    (301, apply_random_edits(CLEAN_DOCS[1][1], 0, 1)),
]


def write_corpus(spark, data_dir, rows) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    quality_labels = labels(
        spark, [(doc_id, int(doc_id < 200)) for doc_id in range(150, 215)]
    )
    quality_labels.toDF("doc_id", "quality").write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + EDGE_CASE_ROWS
    )
    docs = original = read_table(spark, data_dir, "documents")
    *filters, (_, pack) = corpus_pipeline.STAGES
    ids_by_stage = []
    for _, stage in filters:
        docs = materialize_and_release_shuffles(stage(spark, docs, data_dir))
        assert docs.dtypes == original.dtypes
        ids_by_stage.append(
            {doc_id for doc_id in index_by_doc_id(docs) if 100 <= doc_id < 1000}
        )
    high_quality_ids, exact_deduped_ids, near_deduped_ids, sampled_ids = ids_by_stage
    assert high_quality_ids == dict(CLEAN_DOCS + DUPLICATE_DOCS).keys()
    assert (
        high_quality_ids - exact_deduped_ids,
        exact_deduped_ids - near_deduped_ids,
    ) == ({100}, {301})
    assert set() < sampled_ids < near_deduped_ids
    assert {
        piece.doc_id for piece in pack(spark, docs, data_dir).collect()
    } == index_by_doc_id(docs).keys()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:4])
def test_downstream_stages_handle_raw_edge_case_rows(spark, name, stage):
    docs = documents(spark, EDGE_CASE_ROWS)
    filtered = stage(spark, docs, "")
    assert filtered.dtypes == docs.dtypes
    assert (
        set()
        < {(row.doc_id, row.text) for row in index_by_doc_id(filtered).values()}
        < set(EDGE_CASE_ROWS)
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
