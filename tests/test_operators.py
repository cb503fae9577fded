"""Test that the code paths for hot keys and long lists, triggered by low thresholds, produce the same results."""

import random
from math import log10

import pytest
from pyspark.sql import functions as F

from tastemill.operators import graph
from tastemill.operators.cleaning import complete_events
from tastemill.operators.cooccurrence import co_rated_neighbours
from tastemill.operators.history import build_timeline, with_history
from tastemill.operators.positions import with_position
from tastemill.operators.ranking import top_k
from tastemill.operators.realtime import StoredSimilarities
from tastemill.plans import replay
from tastemill.sources import tables
from tastemill.sources.scratch import create_small_dataframe
from tastemill.sources.store import Store
from tests.support import get_query_plan, session_settings, collect_sorted_tuples

SIMILARITY_SCHEMA = "product_id bigint, similar_id bigint, similarity double"


def test_positions_are_consecutive_across_partitions(spark):
    df = spark.range(5000).selectExpr("if(id % 3 = 0, 0, id % 11) AS hot", "id")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = with_position(df, ["hot", F.desc("id")])
    expected = sorted(collect_sorted_tuples(df), key=lambda row: (row[0], -row[1]))
    assert len(numbered.inputFiles()) == 8
    assert collect_sorted_tuples(numbered.select("position", "hot", "id")) == [
        (n, *row) for n, row in enumerate(expected, 1)
    ]


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_limits_hot_key_rows_before_final_shuffle(spark, k):
    ranked = top_k(
        spark.range(9000).selectExpr("least(id % 3, 1) AS key", "id"),
        ["key"],
        [F.desc("id")],
        k,
    )
    assert collect_sorted_tuples(ranked.filter("key = 0").select("rank", "id")) == [
        (n + 1, 8997 - 3 * n) for n in range(k)
    ]
    assert (
        "Partial" in get_query_plan(ranked)
        if k == 3
        else get_query_plan(ranked).count("hashpartitioning") == 2
    )


@pytest.mark.parametrize("chunk_rows", [7, 50])
def test_history_is_independent_of_chunk_size(spark, odd_shop_dir, chunk_rows):
    timeline = build_timeline(
        complete_events(Store(spark, odd_shop_dir).read(tables.RATING_EVENTS))
    )
    assert collect_sorted_tuples(
        with_history(timeline, chunk_rows=chunk_rows)
    ) == collect_sorted_tuples(with_history(timeline))


@pytest.mark.parametrize("head_size", [3, 22])
def test_finds_candidates_beyond_head_size(spark, odd_shop_dir, head_size):
    store = Store(spark, odd_shop_dir)
    neighbour_lists = store.read(tables.NEIGHBOUR_LISTS)
    triggers = build_timeline(complete_events(store.read(tables.RATING_EVENTS)))
    triggers = triggers.select("moment", "user_id", "product_id")
    rated = triggers.groupBy("user_id", "product_id").agg(
        F.min("moment").alias("since")
    )
    baseline = StoredSimilarities(neighbour_lists)
    small_head = StoredSimilarities(neighbour_lists, head_size=head_size)
    assert collect_sorted_tuples(
        small_head.candidates(triggers, rated)
    ) == collect_sorted_tuples(baseline.candidates(triggers, rated))


def test_candidates_for_repeated_ratings_are_independent_of_head_size(spark):
    neighbour_lists = create_small_dataframe(
        spark,
        [(0, [(n, 1 - n // 2 / 1000) for n in range(1, 400)])],
        tables.NEIGHBOUR_LISTS.schema,
    )
    product_expr = "if(id % 25 = 0, id DIV 25, 0) AS product_id"
    triggers = spark.range(1, 9900).selectExpr(
        "id + 16770000 AS moment", "if(id < 9800, 7L, 8L) AS user_id", product_expr
    )
    rated = triggers.groupBy("user_id", "product_id").agg(
        F.min("moment").alias("since")
    )
    rated = rated.union(
        create_small_dataframe(
            spark, [(7, 30, None), (8, 2, None)], rated.schema.simpleString()
        )
    )
    baseline = StoredSimilarities(neighbour_lists, head_size=500)
    small_head = StoredSimilarities(neighbour_lists, head_size=20)
    assert collect_sorted_tuples(
        small_head.candidates(triggers, rated)
    ) == collect_sorted_tuples(baseline.candidates(triggers, rated))


def test_priorities_match_worked_example(spark):
    edges = {
        (1, 2): 0.9,
        (1, 3): 0.8,
        (1, 4): 0.7,
        (2, 4): 0.8,
        (2, 5): 0.7,
        (3, 5): 0.6,
        (3, 6): 0.9,
        (3, 7): 0.7,
    }
    neighbour_lists = [
        (a, [(b, score)])
        for pair, score in edges.items()
        for a, b in (pair, pair[::-1])
    ]
    events = [
        (n, 100, *rating, n, None)
        for n, rating in enumerate([(7, 1.0), (6, 3.0), (5, 2.0), (4, 4.0), (1, 5.0)])
    ]
    inputs = (
        (events, tables.RATING_EVENTS),
        (neighbour_lists, tables.NEIGHBOUR_LISTS),
        ([], tables.RATINGS),
    )
    replayed = replay.Replay(
        *(create_small_dataframe(spark, rows, table.schema) for rows, table in inputs)
    )
    latest_recs = (
        replayed.lists()
        .filter("event_id = 4")
        .select("rank", "product_id", "likes", "dislikes", "priority")
    )
    assert collect_sorted_tuples(latest_recs) == [
        (1, 2, 2, 1, pytest.approx(9.1 / 3 + log10(2))),
        (2, 3, 1, 2, pytest.approx(7.4 / 3 - log10(2))),
    ]


def test_connected_components_handles_long_chains(spark):
    edges = (
        spark.range(3000)
        .filter("id % 1000 > 0")
        .selectExpr("id AS product_id", "id - 1 AS similar_id")
    )
    components = graph.connected_components(spark.range(3001).toDF("product_id"), edges)
    assert collect_sorted_tuples(components) == [
        (n, n // 1000 * 1000, 1000 if n < 3000 else 1) for n in range(3001)
    ]


def test_strongest_paths_prefers_higher_strength_over_fewer_hops(spark):
    edges = [(n, n + 1, 0.99) for n in range(11)] + [
        (0, 50, 0.8),
        (50, 11, 0.8),
        (11, 0, 2.0),
    ]
    result = graph.strongest_paths(
        create_small_dataframe(spark, edges, SIMILARITY_SCHEMA), 0.6
    )
    path_strengths = {(a, b): strength for a, b, strength in result.collect()}
    assert path_strengths[0, 11] == pytest.approx(0.99**11)
    assert path_strengths[10, 1] == pytest.approx(0.99**2)
