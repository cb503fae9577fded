"""Strict string parsing. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemill.functions.numbers import is_finite

_CONTROLS_AND_SPACE = "".join(map(chr, range(0x21)))
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[\x00-\x20]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[\x00-\x20]*+\z"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020. Other Unicode whitespace is preserved."""
    return F.btrim(text, F.lit(_CONTROLS_AND_SPACE))


def parse_integer(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a bigint. The value must be unpadded and fit in 64 bits."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_score(text: Column) -> Column:
    """Parse a finite decimal number as a double, allowing padding and an exponent."""
    number = text.try_cast("double")
    # Adding zero normalizes -0.0 to 0.0, so that equal scores are also equal as binary keys.
    return F.when(text.rlike(_DECIMAL) & is_finite(number), number + 0.0)


def tokenize_tags(tags: Column | str) -> Column:
    """Lowercase tags and split on ``|`` and ASCII whitespace, keeping duplicates. Null yields an empty array."""
    return F.array_remove(F.split(F.lower(F.coalesce(tags, F.lit(""))), r"[|\s]+"), "")


def parse_category_ids(categories: Column | str) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty category IDs."""
    return F.array_remove(
        F.array_distinct(F.transform(F.split(categories, ","), trimmed)), ""
    )
