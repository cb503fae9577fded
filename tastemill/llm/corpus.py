"""Shared Spark utilities for corpus operators: input cleaning, text expressions and scratch tables."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill import session
from tastemill.sources.scratch import materialize_and_release_shuffles

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure(spark: SparkSession) -> SparkSession:
    """Use small Arrow batches unless already configured, since arrays derived from text are many times its size."""
    if session.configure(spark).conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")
    return spark


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_col`` for each key.

    Only the keys are shuffled to detect duplicates, so a table with unique keys stays a plain scan.
    """
    configure(df.sparkSession)
    df = df.filter(F.col(key).isNotNull())
    duplicate_keys = df.select(key).groupBy(key).count().filter("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return df
    row_struct = F.struct("*")
    max_row = F.max_by(row_struct, F.struct(order_col, F.to_json(row_struct))).alias(
        "row"
    )
    deduped_df = materialize_and_release_shuffles(
        df.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(max_row)
        .select("row.*")
    )
    return df.join(deduped_df.select(key), key, "left_anti").unionByName(deduped_df)


def prepare_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one ``(doc_id, text, *extra_cols)`` row per document, with non-null ``doc_id`` and ``text``."""
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_cols,
    )
    return session.repartition_if_small(deduplicate_by_key(texts))


def stratified_sample(
    texts: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample up to ``max_per_label`` documents per label (0 and 1) by hash, returning ``(doc_id, text, label)``.

    ``labels`` has columns ``(doc_id, label)``. Null labels and documents with conflicting labels are excluded.
    """
    by_doc = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
    )
    consistent_df = by_doc.agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    ).filter("label = highest")
    matched_df = consistent_df.join(
        texts.select("doc_id"), "doc_id", "left_semi"
    ).select("doc_id", "label")
    negative_df, positive_df = (
        matched_df.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_per_label)
        for label in (0, 1)
    )
    return texts.join(F.broadcast(negative_df.unionByName(positive_df)), "doc_id")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII input uses ``lower``, which is equivalent and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )
