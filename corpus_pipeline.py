"""Pipeline from raw documents to packed training sequences: quality filter, exact and near dedup, mixing and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and ``labels`` tables.
Every stage except the last filters rows and leaves all columns unchanged, including nulls and extra columns. Rows are
deduplicated by ``doc_id``, and rows with a null ``doc_id`` are dropped. Null text is treated as empty, long text is
never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tastemill.llm.corpus import (
    deduplicate_by_key,
    read_table,
    materialize_and_release_shuffles,
)
from tastemill.llm.exact_dedup import find_exact_duplicates
from tastemill.llm.jaccard_join import find_near_duplicate_groups
from tastemill.llm.mixing import mix_to_targets
from tastemill.llm.packing import pack_documents
from tastemill.llm.quality import score_quality
from tastemill.llm.queries import (
    END_ID,
    resolve_tokenizer_path,
    load_training_labels,
    with_topics,
)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the quality classifier. Ties get the same decision; keep all if either label class is missing."""
    return _keep(
        docs,
        score_quality(docs, load_training_labels(spark, sf_dir, "quality")).filter(
            "accepted"
        ),
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the largest ``doc_id`` in each group."""
    return _keep(docs, find_exact_duplicates(docs).filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` per connected component (Jaccard similarity >= 0.8 on five-word shingles)."""
    return _keep(docs, find_near_duplicate_groups(docs).filter("doc_id = component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and topic distributions. Null is its own category."""
    return _keep(docs, mix_to_targets(with_topics(docs)).filter("sampled"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of packed 4096-token sequences, with token IDs. Empty text yields only the end token."""
    return pack_documents(docs, resolve_tokenizer_path(), END_ID)


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release_shuffles(stage(spark, docs, sf_dir))
    return docs


def _keep(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    return deduplicate_by_key(docs).join(
        selected_df.select("doc_id"), "doc_id", "left_semi"
    )
