"""Additive rating aggregates that can be updated incrementally without rescanning existing rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numbers import finite_or_null


def rating_totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ratings by product and any additional keys.

    ``rating_count`` counts all rows; ``scored_count`` and ``score_sum`` include only finite scores.
    """
    score = finite_or_null("score")
    return (
        ratings.filter("product_id IS NOT NULL")
        .groupBy("product_id", *keys)
        .agg(
            F.count("*").alias("rating_count"),
            F.count(score).alias("scored_count"),
            F.sum(score).alias("score_sum"),
        )
    )


def sum_by_key(totals: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all non-key columns."""
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in totals.columns if name not in keys)
    )


def with_average(totals: DataFrame) -> DataFrame:
    """Add ``avg_score``, which is null where there is no finite score."""
    return totals.withColumn("avg_score", F.try_divide("score_sum", "scored_count"))


def product_statistics(ratings: DataFrame) -> DataFrame:
    """Return ``(product_id, rating_count, avg_score)`` over all ratings, including duplicates."""
    return with_average(rating_totals(ratings)).select(
        "product_id", "rating_count", "avg_score"
    )
