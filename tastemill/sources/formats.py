"""Parsers for the shop's text formats. All work on both batch and streaming DataFrames.

Fields are split on every delimiter, quoting is not supported and extra fields are ignored. Line and message parsers
keep every input row and set ``reason`` to the first validation error, or to null if the text is well-formed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.defaults import RATING_MARKER, RECENT_KEY_PREFIX
from tastemill.functions.text import parse_integer, parse_score, trimmed

RATING_COLUMNS = ("user_id", "product_id", "score", "ts")
# Catalog line format: id ^ name ^ category ids ^ item code ^ image URL ^ category names ^ tags.
PRODUCT_TEXT_FIELDS = {"product_name": 1, "categories": 2, "image_url": 4, "tags": 6}
_CATEGORY_NAMES_FIELD = 5
_PRODUCT_FIELD_COUNT = 7


def parse_product_lines(lines: DataFrame) -> DataFrame:
    """Add the catalog columns and ``reason`` to rows whose ``body`` is a ``^``-delimited line."""
    parsed = _add_columns_with_pushdown_barrier(
        lines.withColumn("fields", F.split("body", r"\^", _PRODUCT_FIELD_COUNT + 1)),
        product_id=parse_integer(F.get("fields", 0)),
        **{
            name: trimmed(F.get("fields", index))
            for name, index in PRODUCT_TEXT_FIELDS.items()
        },
    )
    reason = _structure_error_reason(_PRODUCT_FIELD_COUNT).when(
        F.isnull("product_id"), "bad_id"
    )
    return parsed.withColumn("reason", reason).drop("fields")


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add the rating columns and ``reason`` to rows whose ``body`` is ``user,product,score,ts``."""
    return _parse_ratings(lines, ",")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the rating columns and ``reason`` to rows whose ``body`` is ``user|product|score|ts``."""
    return _parse_ratings(messages, r"\|")


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the well-formed rows of a parser's output, without the ``reason`` and ``body`` columns."""
    return parsed.filter("reason IS NULL").drop("reason", "body")


def filter_malformed(parsed: DataFrame) -> DataFrame:
    """Return the malformed rows of a parser's output."""
    return parsed.filter("reason IS NOT NULL")


def extract_category_names(parsed_product_lines: DataFrame) -> DataFrame:
    """Extract ``(category, category_name)`` pairs from well-formed lines that have as many names as category ids."""
    names = F.split_part("body", F.lit("^"), F.lit(_CATEGORY_NAMES_FIELD + 1))
    arrays = parsed_product_lines.filter("reason IS NULL").select(
        F.transform(F.split("categories", ","), trimmed).alias("category"),
        F.transform(F.split(names, r"\|"), trimmed).alias("category_name"),
    )
    pairs = arrays.filter("size(category) = size(category_name)").select(
        F.inline(F.arrays_zip(*arrays.columns))
    )
    return pairs.filter("category <> '' AND category_name <> ''")


def log_payload(body: str) -> Column:
    """Extract the trimmed text after a log record's first rating marker, up to the next marker or the end.

    The result is null if the record has no marker.
    """
    return F.when(
        F.col(body).contains(RATING_MARKER),
        trimmed(F.split_part(body, F.lit(RATING_MARKER), F.lit(2))),
    )


def recent_list_key(user_id: Column) -> Column:
    """Build the storage key for a user's recent ratings."""
    return F.concat(F.lit(RECENT_KEY_PREFIX), user_id.cast("string"))


def recent_list_entry(rating: Column) -> Column:
    """Format a rating struct as a ``product:score`` entry for a recent-ratings list."""
    return F.concat_ws(
        ":", rating["product_id"].cast("string"), rating["score"].cast("string")
    )


def parse_recent_entries(recent_lists: DataFrame) -> DataFrame:
    """Parse users' recent-ratings lists into ``(list_key, user_id, recency, product_id, score)`` rows.

    ``recency`` is the 1-based position in the stored list. Malformed entries are dropped without renumbering the rest.
    """
    user_id = parse_integer(F.substr("list_key", F.lit(len(RECENT_KEY_PREFIX) + 1)))
    entries = (
        recent_lists.filter(F.col("list_key") == recent_list_key(user_id))
        .withColumn("user_id", user_id)
        .select("list_key", "user_id", F.posexplode("entries").alias("place", "entry"))
        .withColumn("fields", F.split("entry", ":", 3))
    )
    parsed = _add_columns_with_pushdown_barrier(
        entries,
        product_id=parse_integer(trimmed(F.get("fields", 0))),
        score=parse_score(F.get("fields", 1)),
    )
    return parsed.selectExpr(
        "list_key", "user_id", "place + 1 AS recency", "product_id", "score"
    ).dropna()


def _parse_ratings(df: DataFrame, separator: str) -> DataFrame:
    parsed = _add_columns_with_pushdown_barrier(
        df.withColumn("fields", F.split("body", separator, len(RATING_COLUMNS) + 1)),
        user_id=parse_integer(F.get("fields", 0)),
        product_id=parse_integer(F.get("fields", 1)),
        score=parse_score(F.get("fields", 2)),
        ts=parse_integer(F.get("fields", 3)),
    )
    reason = (
        _structure_error_reason(len(RATING_COLUMNS))
        .when(F.isnull("user_id") | F.isnull("product_id"), "bad_id")
        .when(F.isnull("score"), "bad_score")
        .when(F.isnull("ts"), "bad_time")
    )
    return parsed.withColumn("reason", reason).drop("fields")


def _structure_error_reason(field_count: int) -> Column:
    is_blank = F.isnull("body") | ~F.col("body").rlike(r"[^\x00-\x20]")
    return F.when(is_blank, "blank").when(
        F.size("fields") < field_count, "too_few_fields"
    )


def _add_columns_with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so that predicate pushdown does not duplicate the parsing expressions."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )
