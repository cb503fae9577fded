"""Streaming monitors for log health, model error and recommendation attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastemill.defaults import STORED_MODEL_RANK, TRIGGER_INTERVAL
from tastemill.functions.dates import DAY, HOUR, day_number, hour_start
from tastemill.operators.als import with_predictions
from tastemill.operators.cleaning import (
    complete_events,
    filter_valid_served_lists,
    explode_served_products,
)
from tastemill.plans.model_lists import load_model_factors
from tastemill.sources import tables
from tastemill.sources.formats import log_payload, parse_messages
from tastemill.sources.merges import add_to_stored_totals
from tastemill.sources.scratch import materialize
from tastemill.sources.store import Store
from tastemill.sources.topics import read_recorded_stream
from tastemill.streaming.runner import AVAILABLE_NOW, for_each_batch

# A rating is late if it reaches the log more than this many seconds after its event time.
_LATENESS_THRESHOLD = HOUR


def hourly_log_health(log: DataFrame) -> DataFrame:
    """Count log records per UTC arrival hour, including those with a missing, empty, valid, malformed or late rating."""
    parsed = parse_messages(log.withColumn("body", log_payload("body")))
    return parsed.groupBy(hour_start("arrived_at").alias("hour_start")).agg(
        F.expr("count(*) AS record_count"),
        F.expr("count_if(body IS NULL) AS unmarked_count"),
        F.expr("count_if(body = '') AS empty_count"),
        F.expr("count_if(reason IS NULL) AS valid_count"),
        F.expr("count_if(body <> '' AND reason IS NOT NULL) AS malformed_count"),
        F.expr(
            f"count_if(reason IS NULL AND ts < unix_seconds(arrived_at) - {_LATENESS_THRESHOLD}) AS late_count"
        ),
    )


def start_log_health(
    log: DataFrame, store: Store, interval: str | None = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Start a query that upserts hourly log metrics into ``log_health``."""

    def upsert_batch(updated_hours: DataFrame, label: str) -> None:
        store.upsert(tables.LOG_HEALTH, updated_hours, label)

    return for_each_batch(
        hourly_log_health(log),
        store,
        "log_health",
        upsert_batch,
        interval,
        mode="update",
    )


def start_model_error(
    events: DataFrame,
    store: Store,
    interval: str | None = TRIGGER_INTERVAL,
    rank: int = STORED_MODEL_RANK,
) -> StreamingQuery:
    """Track the exported model's coverage and error in ``hourly_model_error``. The model is loaded once at startup."""
    user_factors, product_factors = load_model_factors(store, rank)

    def update_error_metrics(batch: DataFrame, label: str) -> None:
        batch_user_factors = user_factors.join(
            batch.select("user_id").distinct(), "user_id", "left_semi"
        )
        batch_product_factors = product_factors.join(
            batch.select("product_id").distinct(), "product_id", "left_semi"
        )
        predictions = with_predictions(
            batch, batch_user_factors, batch_product_factors, rank, "left"
        )
        by_hour = predictions.groupBy(hour_start("arrived_at").alias("hour_start"))
        batch_totals = by_hour.agg(
            F.expr("count(*) AS event_count"),
            F.expr("count_if(NOT user_known) AS unknown_users"),
            F.expr("count_if(NOT product_known) AS unknown_products"),
            F.expr("count(prediction) AS scored_count"),
            F.expr("sum(pow(score - prediction, 2)) AS squared_error"),
        )
        totals = add_to_stored_totals(
            store, tables.HOURLY_MODEL_ERROR, materialize(batch_totals)
        )
        rmse = F.sqrt(F.try_divide("squared_error", "scored_count"))
        store.upsert(tables.HOURLY_MODEL_ERROR, totals.withColumn("rmse", rmse), label)

    return for_each_batch(
        complete_events(events), store, "model_error", update_error_metrics, interval
    )


def attribute_events_to_recommendations(
    served_lists: DataFrame, events: DataFrame
) -> DataFrame:
    """Join each served list to the events in which its user rated one of its products within the next 24 hours.

    The serving day is part of the join key. This reduces skew from hot user-product pairs and limits each event's
    comparisons to two days of lists.
    """
    impressions = explode_served_products(
        filter_valid_served_lists(served_lists)
    ).withColumn("day", day_number("served_ts"))
    event_day = day_number("ts")
    ratings = (
        complete_events(events)
        .drop("arrived_at")
        .withColumn("day", F.explode(F.array(event_day - 1, event_day)))
    )
    return (
        impressions.join(ratings, ["user_id", "product_id", "day"])
        .withColumn("delay_seconds", F.try_subtract("ts", "served_ts"))
        .filter(F.col("delay_seconds").between(1, DAY))
        .select(tables.LIST_HITS.columns)
    )


def start_list_hits(
    served_lists: DataFrame,
    events: DataFrame,
    store: Store,
    interval: str | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Join the two streams and append the matches to ``list_hits``, regardless of which side arrives first."""

    def append_batch(matches: DataFrame, label: str) -> None:
        store.append(tables.LIST_HITS, matches, label)

    return for_each_batch(
        attribute_events_to_recommendations(served_lists, events),
        store,
        "list_hits",
        append_batch,
        interval,
    )


def stream_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded log and return its hourly health metrics."""
    store = Store.over(spark, data_dir)
    start_log_health(
        read_recorded_stream(spark, data_dir, tables.APP_LOG), store, AVAILABLE_NOW
    ).awaitTermination()
    return store.read(tables.LOG_HEALTH)


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded events and return the exported model's hourly error."""
    store = Store.over(spark, data_dir)
    start_model_error(
        read_recorded_stream(spark, data_dir, tables.RATING_EVENTS),
        store,
        AVAILABLE_NOW,
    ).awaitTermination()
    return store.read(tables.HOURLY_MODEL_ERROR).drop("squared_error")


def stream_list_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded served lists and events and return the ratings attributed to recommendations."""
    store = Store.over(spark, data_dir)
    streams = (
        read_recorded_stream(spark, data_dir, table)
        for table in (tables.SERVED_LISTS, tables.RATING_EVENTS)
    )
    start_list_hits(*streams, store, AVAILABLE_NOW).awaitTermination()
    return store.read(tables.LIST_HITS)
