"""Upsert, export and evaluate the recommendation lists served to users."""

from itertools import pairwise
from math import inf

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemill.defaults import LIST_SIZE
from tastemill.functions.dates import DAY, day_number, second_of_day
from tastemill.functions.numbers import finite_or_null, is_like
from tastemill.operators.cleaning import (
    catalog_ids,
    get_latest_catalog,
    is_complete,
    filter_valid_served_lists,
    rated_pairs,
    explode_served_products,
)
from tastemill.operators.ranking import flatten, get_latest_by_key, collect_ordered_list
from tastemill.operators.totals import product_statistics
from tastemill.sources import tables
from tastemill.sources.merges import upsert_newer
from tastemill.sources.scratch import materialize
from tastemill.sources.store import Store

_WRITE_ORDER = ["served_ts", "list_id"]
_LOG_BATCHES = 3


def apply_list_writes(store: Store, writes: DataFrame) -> None:
    """Upsert a batch of list writes into ``current_lists``, ignoring writes older than the user's current list."""
    upsert_newer(
        store, tables.CURRENT_LISTS, filter_valid_served_lists(writes), _WRITE_ORDER
    )


def get_latest_lists(served_lists: DataFrame) -> DataFrame:
    """Return the latest valid served list for each user."""
    return get_latest_by_key(
        filter_valid_served_lists(served_lists), ["user_id"], _WRITE_ORDER
    )


def export_lists(store: Store) -> None:
    """Overwrite ``storefront_lists`` with each user's latest list as a JSON line, enriched with product details.

    List order is preserved. Duplicates, products missing from the catalog and already-rated products are excluded.
    """
    ratings = store.read(tables.RATINGS)
    latest = get_latest_lists(store.read(tables.SERVED_LISTS))
    details = get_latest_catalog(store.read(tables.PRODUCTS)).join(
        product_statistics(ratings), "product_id", "left"
    )
    unrated = explode_served_products(latest).join(
        rated_pairs(ratings).distinct(), ["user_id", "product_id"], "left_anti"
    )
    entries = collect_ordered_list(
        "place", "product_id", "product_name", "image_url", "avg_score"
    ).alias("products")
    store.replace(
        tables.STOREFRONT_LISTS,
        unrated.join(details, "product_id").groupBy("user_id").agg(entries),
    )


def compute_list_quality(
    served_lists: DataFrame, events: DataFrame, k: int = LIST_SIZE
) -> DataFrame:
    """Compute precision, recall and NDCG at ``k`` for each list whose user liked a product in the next 24 hours.

    Avoids a many-to-many join of lists and events, which is costly for active users; see ``_build_like_intervals``.
    """
    served_at = {"day": day_number("served_ts"), "second": second_of_day("served_ts")}
    valid_lists = filter_valid_served_lists(served_lists).withColumns(served_at)
    like_intervals = materialize(_build_like_intervals(events))
    hits = (
        explode_served_products(valid_lists.withColumn("recs", F.slice("recs", 1, k)))
        .join(like_intervals, ["user_id", "product_id", "day"])
        .filter("second < gap_start OR second >= gap_end")
        .groupBy("list_id")
        .agg(
            F.expr("count(*) AS hit_count"), F.expr("sum(1 / log2(place + 1)) AS gain")
        )
    )
    liked_counts = _count_active_intervals(valid_lists, like_intervals).filter(
        "liked_count > 0"
    )
    eligible_lists = valid_lists.drop("recs").join(
        liked_counts, ["user_id", "day", "second"]
    )
    ideal_dcg = f"aggregate(sequence(1, least(liked_count, {k})), 0D, (total, place) -> total + 1 / log2(place + 1))"
    return (
        eligible_lists.join(hits, "list_id", "left")
        .fillna(0, ["hit_count", "gain"])
        .selectExpr(
            "list_id",
            "user_id",
            "liked_count",
            "hit_count",
            f"hit_count / {k} AS precision_at_{k}",
            f"hit_count / liked_count AS recall_at_{k}",
            f"gain / {ideal_dcg} AS ndcg_at_{k}",
        )
    )


def compute_exposure(
    served_lists: DataFrame, products: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute impressions, distinct users, average position and rating count for each catalog or served product."""
    impressions = explode_served_products(served_lists).groupBy("product_id")
    impressions = impressions.agg(
        F.count("*").alias("list_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.avg("place").alias("avg_place"),
    )
    catalog = catalog_ids(products).withColumn("in_catalog", F.lit(True))
    return (
        catalog.join(impressions, "product_id", "full")
        .join(product_statistics(ratings).drop("avg_score"), "product_id", "left")
        .fillna(
            {"in_catalog": False, "list_count": 0, "user_count": 0, "rating_count": 0}
        )
    )


def _build_like_intervals(events: DataFrame) -> DataFrame:
    """Build the serving-time intervals that are followed by a like within 24 hours, per user, product and day.

    A time qualifies if it is before the day's last like or at most 24 hours before the next day's first like. Any
    number of events therefore reduces to one excluded range, ``[gap_start, gap_end)``, in seconds of the day.
    """
    likes = events.filter(is_complete() & is_like("score"))
    likes = likes.select(
        "user_id",
        "product_id",
        day_number("ts").alias("day"),
        second_of_day("ts").alias("second"),
    )
    bounds = f"stack(2, day, second, {DAY}L, day - 1, 0L, second) AS (day, gap_start, gap_end)"
    by_day = likes.selectExpr("user_id", "product_id", bounds).groupBy(
        "user_id", "product_id", "day"
    )
    return by_day.agg(
        F.expr("max(gap_start) AS gap_start"),
        F.expr("greatest(max(gap_start), min(gap_end)) AS gap_end"),
    )


def _count_active_intervals(served_lists: DataFrame, intervals: DataFrame) -> DataFrame:
    """Compute a running count of active intervals per user and day. Each window has at most one row per second."""
    deltas = intervals.selectExpr(
        "user_id", "day", "stack(3, 0L, 1, gap_start, -1, gap_end, 1) AS (second, step)"
    )
    deltas = deltas.union(served_lists.selectExpr("user_id", "day", "second", "0"))
    deltas_per_second = deltas.groupBy("user_id", "day", "second").agg(
        F.sum("step").alias("step")
    )
    running_window = Window.partitionBy("user_id", "day").orderBy("second")
    return deltas_per_second.withColumn(
        "liked_count", F.sum("step").over(running_window)
    )


def upsert_user_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full log of list writes in consecutive batches and return each user's current list."""
    store = Store.over(spark, data_dir)
    write_log = store.read(tables.SERVED_LISTS)
    boundaries = write_log.approxQuantile(
        "list_id", [batch / _LOG_BATCHES for batch in range(1, _LOG_BATCHES)], 0.01
    )
    for low, high in pairwise([-inf, *boundaries, inf]):
        apply_list_writes(
            store,
            write_log.filter((F.col("list_id") > low) & (F.col("list_id") <= high)),
        )
    entries = flatten(store.read(tables.CURRENT_LISTS), keep_empty=True)
    return entries.select(
        "user_id",
        "rank",
        "list_id",
        "product_id",
        finite_or_null("score").alias("score"),
    )


def export_user_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the storefront's lists and read them back, one row per entry."""
    store = Store.over(spark, data_dir)
    export_lists(store)
    return flatten(store.read(tables.STOREFRONT_LISTS), "products")


def served_list_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the served lists against the live rating events."""
    store = Store.over(spark, data_dir)
    return compute_list_quality(
        store.read(tables.SERVED_LISTS), store.read(tables.RATING_EVENTS)
    )


def product_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-product exposure in the served lists, for measuring catalog coverage and popularity bias."""
    store = Store.over(spark, data_dir)
    return compute_exposure(
        *map(store.read, (tables.SERVED_LISTS, tables.PRODUCTS, tables.RATINGS))
    )
