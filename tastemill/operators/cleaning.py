"""Validation and deduplication rules for stored tables. The store itself enforces no key or range constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.defaults import SIMILARITY_THRESHOLD, STORED_MODEL_RANK
from tastemill.functions.numbers import is_finite
from tastemill.functions.vectors import is_nonzero, is_valid_vector, l2_normalize
from tastemill.operators.ranking import flatten_neighbours, get_latest_by_key


def has_ids() -> Column:
    """Return whether a rating has non-null user and product ids."""
    return F.expr("user_id IS NOT NULL AND product_id IS NOT NULL")


def is_complete() -> Column:
    """Return whether a rating has both ids, a timestamp and a finite score. The result is never null."""
    return (
        has_ids() & F.expr("ts IS NOT NULL AND score IS NOT NULL") & is_finite("score")
    )


def scored_ratings(ratings: DataFrame) -> DataFrame:
    """Return the ratings valid for training: those with both ids and a finite score. Duplicates are kept."""
    return ratings.filter(has_ids() & is_finite("score"))


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return non-null ``(user_id, product_id)`` pairs, regardless of score or timestamp. Duplicates are kept."""
    return ratings.filter(has_ids()).select("user_id", "product_id")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Drop redelivered events, which are identical in every column."""
    # Deduplicating by id keeps streaming state small; in batch, distinct() is faster as it avoids a first() per column.
    return (
        events.dropDuplicates(["event_id"]) if events.isStreaming else events.distinct()
    )


def complete_events(events: DataFrame) -> DataFrame:
    """Filter to complete rating events and deduplicate them."""
    return deduplicate_events(events.filter(is_complete()))


def get_latest_catalog(products: DataFrame) -> DataFrame:
    """Return the latest catalog row for each product."""
    return get_latest_by_key(
        products.filter("product_id IS NOT NULL"), ["product_id"], ["row_id"]
    )


def catalog_ids(products: DataFrame) -> DataFrame:
    """Return the distinct non-null product ids in the catalog."""
    return products.select("product_id").dropna().distinct()


def filter_valid_vectors(
    factors: DataFrame, rank: int = STORED_MODEL_RANK
) -> DataFrame:
    """Keep rows whose ``features`` consist of exactly ``rank`` finite values."""
    return factors.filter(is_valid_vector("features", rank))


def normalize_factors(factors: DataFrame, rank: int = STORED_MODEL_RANK) -> DataFrame:
    """Keep valid nonzero vectors and L2-normalize them so that dot products equal cosine similarities."""
    return (
        filter_valid_vectors(factors, rank)
        .filter(is_nonzero("features"))
        .withColumn("features", l2_normalize("features"))
    )


def stored_similarities(neighbour_lists: DataFrame) -> DataFrame:
    """Return one ``(product_id, similar_id, similarity)`` row per listed pair, with its maximum finite similarity."""
    entries = (
        flatten_neighbours(neighbour_lists).dropna().filter(is_finite("similarity"))
    )
    return entries.groupBy("product_id", "similar_id").agg(
        F.max("similarity").alias("similarity")
    )


def similarity_edges(
    neighbour_lists: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return the stored similarities above ``threshold``, excluding self-loops."""
    similarities = stored_similarities(neighbour_lists)
    return similarities.filter(
        (F.col("similarity") > threshold) & F.expr("product_id <> similar_id")
    )


def filter_valid_served_lists(served_lists: DataFrame) -> DataFrame:
    """Keep served lists with a non-null user id and timestamp."""
    return served_lists.filter("user_id IS NOT NULL AND served_ts IS NOT NULL")


def explode_served_products(served_lists: DataFrame) -> DataFrame:
    """Explode each list into one row per distinct product, with its first 1-based position as ``place``.

    Null entries still occupy a position. Deduplication happens within each row, so this needs no shuffle and also
    works on streaming DataFrames.
    """
    other_cols = [name for name in served_lists.columns if name != "recs"]
    sorted_entries_sql = "sort_array(transform(recs, (e, i) -> named_struct('product_id', e.product_id, 'place', i + 1)))"
    dedup_sql = (
        "filter(entries, (e, i) -> NOT e.product_id <=> get(entries, i - 1).product_id)"
    )
    return served_lists.selectExpr(
        *other_cols, f"{sorted_entries_sql} AS entries"
    ).selectExpr(*other_cols, f"inline({dedup_sql})")
