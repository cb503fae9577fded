"""Numeric column expressions for scoring and hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemill.defaults import LIKE_THRESHOLD, SCORE_DECIMALS


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(value) < float("inf")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return F.when(is_finite(col_name), F.col(col_name))


def is_like(col_name: str) -> Column:
    """Check whether a finite score exceeds ``LIKE_THRESHOLD``. A score of exactly 3 is not a like."""
    return F.col(col_name) > LIKE_THRESHOLD


def round_score(value: Column) -> Column:
    """Round to ``SCORE_DECIMALS`` places for comparison. Several times faster than ``round``, which uses decimals."""
    scale = 10.0**SCORE_DECIMALS
    return F.rint(value * scale) / scale + 0.0


def hash_bucket(num_buckets: Column | int, *cols: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed bucket from 0 to ``num_buckets - 1``."""
    return F.pmod(F.xxhash64(*cols), F.lit(num_buckets)).cast("int")


def hash_fraction(seed: int, *cols: Column | str) -> Column:
    """Hash the seed and columns to a deterministic value in [0, 1), independent of row order and partitioning."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / float(2**53)


def priority(base_score: Column, likes: Column, dislikes: Column) -> Column:
    """Boost a candidate's mean weighted score for liked similar products and penalize it for disliked ones."""
    one = F.lit(1)
    return (
        base_score
        + F.log10(F.greatest(likes, one))
        - F.log10(F.greatest(dislikes, one))
    )
