"""Test that replaying the timeline in blocks matches the plain joins without shuffling their fan-out."""

from unittest.mock import patch

from tastemill.operators.cleaning import complete_events
from tastemill.operators.history import build_timeline, with_history
from tastemill.operators.realtime import (
    StoredSimilarities,
    TimelineSimilarities,
    rank_candidates,
)
from tastemill.plans.replay import Replay
from tastemill.sources import lookups, tables
from tastemill.sources.scratch import create_small_dataframe
from tastemill.sources.store import Store
from tests.support import assert_same_rows
from tests.traffic import measure_shuffle_bytes


def test_splitting_users_and_lists_across_blocks_preserves_results(spark, odd_shop_dir):
    store = Store(spark, odd_shop_dir)
    neighbour_lists = store.read(tables.NEIGHBOUR_LISTS)
    timeline = build_timeline(complete_events(store.read(tables.RATING_EVENTS)))
    triggers = timeline.select("moment", "user_id", "product_id")
    rated = triggers.withColumnRenamed("moment", "since")
    sources = StoredSimilarities(neighbour_lists), TimelineSimilarities(
        neighbour_lists, timeline, 3, timeline.count() // 20
    )
    expected, result = (
        rank_candidates(
            source.candidates(triggers, rated), with_history(timeline), source
        )
        for source in sources
    )
    assert_same_rows(result.select(expected.columns).toArrow(), expected.toArrow())


def test_candidates_are_not_shuffled_once_per_history_entry(spark):
    event_exprs = (
        "id AS event_id",
        "id DIV 100 AS user_id",
        "pmod(xxhash64(id), 50) AS product_id",
        "4D AS score",
        "id AS ts",
    )
    neighbour_lists = [
        (product, [(100 + 20 * product + n, 0.9) for n in range(20)])
        for product in range(50)
    ]
    stored_dfs = create_small_dataframe(
        spark, neighbour_lists, tables.NEIGHBOUR_LISTS.schema
    ), create_small_dataframe(spark, [], tables.RATINGS.schema)
    assert (
        0
        < measure_shuffle_bytes(
            spark,
            lambda: Replay(
                spark.range(5000).selectExpr(*event_exprs), *stored_dfs
            ).lists(),
        )
        < 5000 * 20 * 40
    )


def test_hit_rate_does_not_shuffle_recommendation_lists(spark):
    event_exprs = (
        "id AS event_id",
        "id DIV 10 AS user_id",
        "pmod(xxhash64(id), 90) AS product_id",
        "4D AS score",
        "id AS ts",
    )
    neighbour_lists = [
        (product, [((product + 3 * n + 1) % 90, 0.7 + n / 100) for n in range(25)])
        for product in range(90)
    ]
    stored_dfs = create_small_dataframe(
        spark, neighbour_lists, tables.NEIGHBOUR_LISTS.schema
    ), create_small_dataframe(spark, [], tables.RATINGS.schema)
    replay = Replay(spark.range(5000).selectExpr(*event_exprs), *stored_dfs)
    assert (
        measure_shuffle_bytes(spark, replay.hit_rate)
        - measure_shuffle_bytes(spark, replay.lists)
        < 5000 * 50
    )


def test_replay_does_not_write_neighbour_lookup_buckets(spark):
    events = spark.range(1).selectExpr(
        "id AS event_id", "id AS user_id", "id AS product_id", "4D AS score", "id AS ts"
    )
    neighbour_lists = [(0, [(n, 1 - n / 1000) for n in range(300)])]
    stored_dfs = create_small_dataframe(
        spark, neighbour_lists, tables.NEIGHBOUR_LISTS.schema
    ), create_small_dataframe(spark, [], tables.RATINGS.schema)
    with patch.object(
        lookups, "write_buckets", wraps=lookups.write_buckets
    ) as write_buckets_spy:
        result = (
            Replay(events, *stored_dfs)
            .candidates()
            .select("rank", "candidate_id")
            .collect()
        )
    assert sorted(result) == [(n, n) for n in range(1, 21)]
    assert not write_buckets_spy.called
