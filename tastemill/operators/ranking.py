"""Top-k selection, and conversion between ranked rows and nested lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.numbers import hash_bucket

# Up to this limit, Spark applies the window group limit on the map side, before the shuffle.
_MAP_SIDE_LIMIT = 1000
_SALT_BUCKETS = 256


def top_k(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows per key according to ``order_by``, numbered from 1 in ``rank_col``.

    A hot key is reduced by a partial top-k in many tasks before the final ranking runs in one.
    """

    def limit_per_group(
        input_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    if k >= _MAP_SIDE_LIMIT:
        df = limit_per_group(df, *keys, hash_bucket(_SALT_BUCKETS, *df.columns))
    return limit_per_group(df, *keys)


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values."""
    return top_k(df, keys, [F.desc(name) for name in order_by], 1, "_place").drop(
        "_place"
    )


def collect_ordered_list(order_col: str, *fields: str) -> Column:
    """Aggregate a group of bounded size into an array of structs sorted by ``order_col``."""
    return F.sort_array(
        F.collect_list(F.struct(order_col, F.struct(*fields).alias("entry")))
    )["entry"]


def sort_by_score_desc(entries: Column) -> Column:
    """Sort an array of ``(id, score)`` structs by descending score, breaking ties by ascending id."""
    keyed = F.transform(
        entries,
        lambda entry: F.struct((-entry["score"]).alias("key"), entry.alias("entry")),
    )
    return F.sort_array(keyed)["entry"]


def flatten(
    df: DataFrame, array_col: str = "recs", keep_empty: bool = False
) -> DataFrame:
    """Explode a list into one row per entry, with the other columns, a 1-based ``rank`` and the entry's fields.

    With ``keep_empty``, an empty or null list produces one row with rank 0.
    """
    other_cols = [name for name in df.columns if name != array_col]
    explode = F.posexplode_outer if keep_empty else F.posexplode
    entries = df.select(*other_cols, explode(array_col).alias("place", "entry"))
    return entries.select(
        *other_cols, F.expr("coalesce(place + 1, 0) AS rank"), "entry.*"
    )


def flatten_neighbours(neighbour_lists: DataFrame) -> DataFrame:
    """Explode neighbour lists into ``(product_id, rank, similar_id, similarity)``, ranked in stored order."""
    entries = neighbour_lists.select(
        "product_id", F.posexplode("recs").alias("place", "entry")
    )
    return entries.selectExpr(
        "product_id",
        "place + 1 AS rank",
        "entry.product_id AS similar_id",
        "entry.score AS similarity",
    )


def popularity_order() -> list[Column]:
    """Return the sort order shared by all popularity rankings."""
    return [F.desc("rating_count"), F.asc("product_id")]
