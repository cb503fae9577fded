"""Batch parsing and serialization of the streaming text formats: rating messages and recent-rating lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.defaults import HISTORY_SIZE
from tastemill.operators.cleaning import is_complete
from tastemill.operators.ranking import collect_ordered_list, top_k
from tastemill.sources import tables
from tastemill.sources.formats import (
    RATING_COLUMNS,
    parse_messages,
    parse_recent_entries,
    recent_list_entry,
    recent_list_key,
)
from tastemill.sources.store import Store


def typed_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into an ``is_valid`` flag and the four rating columns, all null if it is malformed."""
    value_exprs = (
        f"if(reason IS NULL, {name}, NULL) AS {name}" for name in RATING_COLUMNS
    )
    return parse_messages(messages).selectExpr(
        "message_id", "reason IS NULL AS is_valid", *value_exprs
    )


def write_recent_lists(store: Store, size: int = HISTORY_SIZE) -> None:
    """Overwrite ``recent_lists`` with each user's latest ``size`` complete stored ratings, newest first."""
    ratings = store.read(tables.RATINGS).filter(is_complete())
    recent_ratings = top_k(
        ratings, ["user_id"], [F.desc("ts"), "product_id", F.desc("score")], size
    )
    user_lists = recent_ratings.groupBy("user_id").agg(
        collect_ordered_list("rank", "product_id", "score").alias("ratings")
    )
    serialized_cols = {
        "list_key": recent_list_key(F.col("user_id")),
        "entries": F.transform("ratings", recent_list_entry),
    }
    store.replace(tables.RECENT_LISTS, user_lists.withColumns(serialized_cols))


def parse_rating_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived rating messages into typed events."""
    return typed_messages(Store.over(spark, data_dir).read(tables.RATING_MESSAGES))


def parse_recent_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the exported recent-rating lists into typed rows, preserving each entry's list position."""
    return parse_recent_entries(
        Store.over(spark, data_dir).read(tables.RECENT_LISTS)
    ).drop("list_key")


def build_recent_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recent-rating lists from the stored ratings and read their entries back."""
    store = Store.over(spark, data_dir)
    write_recent_lists(store)
    return parse_recent_entries(store.read(tables.RECENT_LISTS)).drop("user_id")
