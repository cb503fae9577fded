"""Test that streaming jobs produce the same tables regardless of batching, arrival order and restarts."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tastemill.operators.realtime import VectorSimilarities
from tastemill.plans.model_lists import product_neighbours
from tastemill.sources import lookups, tables
from tastemill.sources.external import external_store
from tastemill.sources.store import Store
from tastemill.sources.topics import FileTopic
from tastemill.streaming import (
    monitors,
    monitors_sql,
    popularity,
    popularity_sql,
    recommender,
    recommender_sql,
    relay_sql,
    storefront,
    storefront_sql,
    user_state,
    user_state_sql,
)
from tastemill.streaming.runner import AVAILABLE_NOW
from tests.shops import write_input_tables, write_table
from tests.support import assert_matches_sql, stop_before_write, collect_sorted_tuples

NUM_BATCHES = 3


class MicroBatchFeeder:
    """Split a table into randomly ordered micro-batches and write them to a source directory one at a time."""

    def __init__(
        self, store: Store, data_dir: str, table: tables.Table, source_root: Path
    ):
        self._rows = pq.read_table(f"{data_dir}/{table.name}.parquet")
        self._order = random.Random(table.name).sample(
            range(len(self._rows)), len(self._rows)
        )
        self._folder = source_root / table.name
        self._folder.mkdir()
        self.stream = FileTopic(self._folder, files_per_batch=1).subscribe(
            store.spark, table
        )

    def deliver(self, batch_index: int) -> None:
        staging_path = self._folder / f".{batch_index}"
        pq.write_table(
            self._rows.take(self._order[batch_index::NUM_BATCHES]), staging_path
        )
        staging_path.rename(self._folder / f"{batch_index}.parquet")


@pytest.fixture
def rough_ride(spark, odd_shop_dir, tmp_path):
    """Return a runner that starts a job with a new Store per micro-batch and injects one failure in the second."""

    def run(start_query, *input_tables, failing_write=1):
        def open_store():
            return Store(spark, tmp_path / "store", Store(spark, odd_shop_dir))

        def process_available():
            start_query(
                *(feeder.stream for feeder in feeders), open_store(), AVAILABLE_NOW
            ).awaitTermination()

        feeders = [
            MicroBatchFeeder(open_store(), odd_shop_dir, table, tmp_path)
            for table in input_tables
        ]
        for batch_index in range(NUM_BATCHES):
            for feeder in feeders:
                feeder.deliver(batch_index)
            if batch_index == 1:
                with stop_before_write(failing_write), pytest.raises(
                    StreamingQueryException, match="Stopped"
                ):
                    process_available()
            process_available()
        return open_store()

    return run


@pytest.mark.parametrize("failing_write", [2, 3])
def test_recommender(rough_ride, odd_shop_dir, failing_write):
    store = rough_ride(
        recommender.start_recommender, tables.RATING_EVENTS, failing_write=failing_write
    )
    assert_matches_sql(
        recommender.current_recommendations(store),
        recommender_sql.LISTS_FROM_EVENTS,
        odd_shop_dir,
    )


def test_recommender_from_vectors(rough_ride, odd_shop_dir):
    def start_query(events, store, interval):
        similarities = VectorSimilarities(store.read(tables.PRODUCT_FACTORS))
        return recommender.start_recommender(events, store, interval, similarities)

    store = rough_ride(start_query, tables.RATING_EVENTS, failing_write=3)
    assert_matches_sql(
        recommender.current_recommendations(store),
        recommender_sql.LISTS_FROM_VECTORS,
        odd_shop_dir,
    )


def test_recommender_from_stored_history(rough_ride, odd_shop_dir):
    store = rough_ride(
        recommender.start_stored_history_recommender,
        tables.RATING_MESSAGES,
        failing_write=2,
    )
    recs = recommender.current_recommendations(store)
    assert_matches_sql(recs, recommender_sql.LISTS_FROM_STORED_HISTORY, odd_shop_dir)


def test_published_lists(spark, rough_ride, odd_shop_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(lookups, "BUCKET_BYTES", 4000)
    options = {"path": str(tmp_path / "shop")}

    def start_query(messages, store, interval):
        return storefront.start_list_publisher(
            messages, store, "json", options, interval
        )

    rough_ride(start_query, tables.RATING_MESSAGES, failing_write=2)
    entries = storefront.published_entries(external_store(spark, "json", options))
    assert_matches_sql(entries, storefront_sql.PUBLISHED_LISTS, odd_shop_dir)


def test_relay_and_recommender_end_to_end(spark, rough_ride, odd_shop_dir, tmp_path):
    topic = FileTopic(str(tmp_path / "topic"))

    def start_query(log, store, interval):
        return recommender.start_live_path(log, topic, store, interval)[1]

    store = rough_ride(start_query, tables.APP_LOG, failing_write=3)
    relayed = spark.read.parquet(topic.path).selectExpr(
        "message_id AS record_id", "message_key", "body AS payload"
    )
    assert_matches_sql(relayed, relay_sql.RELAYED_PAYLOADS, odd_shop_dir)
    assert_matches_sql(
        recommender.current_recommendations(store),
        recommender_sql.LISTS_FROM_LOG,
        odd_shop_dir,
    )


def test_user_state(rough_ride, odd_shop_dir):
    store = rough_ride(
        user_state.start_user_state, tables.RATING_EVENTS, failing_write=2
    )
    assert_matches_sql(
        user_state.current_user_state(store),
        user_state_sql.RECENT_RATINGS,
        odd_shop_dir,
    )


def test_restart_loads_ratings_stored_between_runs(spark, store):
    for product in (1, 2, 1):
        store.append(
            tables.RATINGS,
            spark.createDataFrame([(7, product, 4.0, 0)], tables.RATINGS.schema),
        )
        user_state.seed_rated_products(store)
    assert collect_sorted_tuples(store.read(tables.RATED_PRODUCTS)) == [(7, 1), (7, 2)]


def test_live_statistics(rough_ride, odd_shop_dir):
    store = rough_ride(popularity.start_live_statistics, tables.RATING_EVENTS)
    assert_matches_sql(
        popularity.live_statistics(store), popularity_sql.LIVE_STATISTICS, odd_shop_dir
    )


def test_hot_products(rough_ride, odd_shop_dir):
    store = rough_ride(popularity.start_hot_products, tables.RATING_EVENTS)
    assert_matches_sql(
        store.read(tables.HOT_PRODUCTS),
        popularity_sql.SLIDING_WINDOW_RANKINGS,
        odd_shop_dir,
    )


def test_log_health(rough_ride, odd_shop_dir):
    store = rough_ride(monitors.start_log_health, tables.APP_LOG)
    assert_matches_sql(
        store.read(tables.LOG_HEALTH), monitors_sql.HOURLY_LOG_HEALTH, odd_shop_dir
    )


def test_model_error(rough_ride, odd_shop_dir):
    hourly_errors = rough_ride(monitors.start_model_error, tables.RATING_EVENTS).read(
        tables.HOURLY_MODEL_ERROR
    )
    assert_matches_sql(
        hourly_errors.drop("squared_error"),
        monitors_sql.HOURLY_MODEL_ERROR,
        odd_shop_dir,
    )


def test_list_hits(rough_ride, odd_shop_dir):
    store = rough_ride(
        monitors.start_list_hits, tables.SERVED_LISTS, tables.RATING_EVENTS
    )
    assert_matches_sql(
        store.read(tables.LIST_HITS),
        monitors_sql.FOLLOWED_RECOMMENDATIONS,
        odd_shop_dir,
    )


def test_batch_failing_after_final_write_is_not_double_counted(
    spark, empty_shop_dir, tmp_path, monkeypatch
):
    store = Store.over(spark, empty_shop_dir)
    write_table(
        tmp_path / "in",
        tables.RATING_EVENTS,
        [(1, 7, 5, 4.0, 0, None), (2, 7, 5, 2.0, 0, None)],
    )
    events = FileTopic(tmp_path / "in").subscribe(spark, tables.RATING_EVENTS)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Store, "prune", None)
        popularity.start_live_statistics(
            events, store, AVAILABLE_NOW
        ).awaitTermination()
    popularity.start_live_statistics(events, store, AVAILABLE_NOW).awaitTermination()
    assert collect_sorted_tuples(
        store.read(tables.LIVE_STATISTICS).select(
            "product_id", "rating_count", "avg_score"
        )
    ) == [(5, 2, 3.0)]


def assert_heavy_hitters(result, users, products):
    total = len(users)
    counts = {"user": Counter(users), "product": Counter(products)}
    rows = collect_sorted_tuples(result)
    required_keys = {
        (kind, key)
        for kind in counts
        for key, count in counts[kind].items()
        if count > 0.005 * total
    }
    assert required_keys and required_keys <= {row[:2] for row in rows}
    for kind, key, estimate, message_count in rows:
        assert message_count == total and counts[kind][key] >= 0.004 * total
        assert abs(estimate - counts[kind][key]) <= 0.001 * total


def test_heavy_hitters_state_is_bounded_for_high_cardinality_ids(
    spark, store, tmp_path
):
    users = [n % 7 if n % 25 == 0 else 1000 + n for n in range(30_000)]
    products = [5 if n >= 29_800 else 10 + n // 2 for n in range(30_000)]
    for batch_index in range(5):
        rows = [
            (n, None, f"{users[n]}|{products[n]}|4|0")
            for n in range(batch_index * 6000, (batch_index + 1) * 6000)
        ]
        write_table(
            tmp_path / "in", tables.RATING_MESSAGES, rows, f"{batch_index}.parquet"
        )
        messages = FileTopic(tmp_path / "in").subscribe(spark, tables.RATING_MESSAGES)
        popularity.start_heavy_hitters(
            messages, store, AVAILABLE_NOW
        ).awaitTermination()
    assert store.read(tables.HEAVY_HITTERS).count() == 4000
    assert_heavy_hitters(popularity.heavy_hitters(store), users, products)


def test_empty_recommendations_overwrite_only_the_affected_user(spark, tmp_path):
    store = Store.over(
        spark,
        write_input_tables(
            tmp_path, {tables.NEIGHBOUR_LISTS: [(1, [(2, 0.75)]), (2, [(1, 0.75)])]}
        ),
    )
    batches = [
        [(1, 7, 1, 4.0, 10, None), (2, 8, 1, 2.0, 10, None)],
        [(3, 7, 99, 4.0, 20, None)],
    ]
    expected_per_batch = [
        [(7, 1, 2, 3.0), (8, 1, 2, 1.5)],
        [(7, 0, None, None), (8, 1, 2, 1.5)],
    ]
    for batch_index, (events, expected) in enumerate(zip(batches, expected_per_batch)):
        write_table(
            tmp_path / "in", tables.RATING_EVENTS, events, f"{batch_index}.parquet"
        )
        stream = FileTopic(tmp_path / "in").subscribe(spark, tables.RATING_EVENTS)
        recommender.start_recommender(stream, store, AVAILABLE_NOW).awaitTermination()
        assert (
            collect_sorted_tuples(recommender.current_recommendations(store))
            == expected
        )
