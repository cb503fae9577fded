"""Predefined queries over a directory containing the ``documents``, ``labels`` and ``embeddings`` tables.

Each query applies one operator to a whole table. Large outputs are reduced to digests, and one fold of the documents
is held out of training so that the models can be evaluated from the result.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.corpus import WORD_PATTERN, ascii_lower, read_table, prepare_texts
from tastemill.llm.exact_dedup import find_exact_duplicates
from tastemill.llm.jaccard_join import find_near_duplicate_groups
from tastemill.llm.language_model import score_documents, train_language_model
from tastemill.llm.mixing import classify_topic, mix_to_targets
from tastemill.llm.packing import pack_documents
from tastemill.llm.quality import score_quality
from tastemill.llm.substring_dedup import remove_repeated_passages
from tastemill.llm.toxicity import label_sentences, score_toxicity, train_toxicity
from tastemill.llm.vector_search import quantize, top_inner_products

TOXICITY_THRESHOLD = 0.7
VECTOR_SCALE, QUERY_EVERY, NEIGHBOURS = 256, 50, 5
TOKENIZER, END_ID = "word_bpe_49k.json", 2
# (number of folds, index of the held-out fold)
LABEL_HOLDOUT_FOLD = 3, 1
TEXT_HOLDOUT_FOLD = 7, 2


def held_out(num_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == fold).alias(
        "held_out"
    )


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load ``(doc_id, label)`` from one column of ``labels``, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~held_out(*LABEL_HOLDOUT_FOLD)
    )
    return labels.select("doc_id", F.col(label_col).alias("label"))


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the packing tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER)


def with_topics(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", "text", "lang", "source", classify_topic(F.col("text")).alias("topic")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the id to keep, and the SHA-256 of its normalised text."""
    docs = read_table(spark, data_dir, "documents")
    digests = prepare_texts(docs).select(
        "doc_id", F.sha2(ascii_lower(F.col("text")), 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, with ``predicted`` set to 1 for good documents."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"),
        load_training_labels(spark, data_dir, "quality"),
    )
    predicted = F.col("accepted").cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out(*LABEL_HOLDOUT_FOLD), "score", predicted, "strength"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and most toxic word, with ``predicted`` set to 1 for toxic documents."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(
        label_sentences(docs, load_training_labels(spark, data_dir, "toxic"))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out(*LABEL_HOLDOUT_FOLD), "score", predicted, "worst_word"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth embedding, ranked by quantized inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), VECTOR_SCALE)
    return top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome.

    The sample targets half the tokens and flattens the source, language and topic distributions.
    """
    return mix_to_targets(with_topics(read_table(spark, data_dir, "documents")))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences and the CRC-32 of its token ids."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(tokenizer_dir),
        END_ID,
    )
    digest = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's removed word count and the SHA-256 of its remaining words joined by spaces."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    remaining_text = F.concat_ws(
        " ", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the maximum-entropy model and under a unigram model."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~held_out(*TEXT_HOLDOUT_FOLD)))
    train_tokens = F.lit(model.total).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out(*TEXT_HOLDOUT_FOLD),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
