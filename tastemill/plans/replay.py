"""Replay archived events through the real-time recommender to explain and backtest its recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.defaults import HISTORY_SIZE, LIST_SIZE
from tastemill.operators.cleaning import complete_events, rated_pairs
from tastemill.operators.history import build_timeline, with_history
from tastemill.operators.realtime import TimelineSimilarities, rank_candidates
from tastemill.sources import tables
from tastemill.sources.scratch import materialize
from tastemill.sources.store import Store


class Replay:
    """Point-in-time recommender state and output for each event. Results never depend on later events."""

    def __init__(
        self,
        events: DataFrame,
        neighbour_lists: DataFrame,
        ratings: DataFrame,
        k: int = LIST_SIZE,
    ):
        self._k = k
        self._moments = build_timeline(complete_events(events))
        self._similarities = TimelineSimilarities(neighbour_lists, self._moments)
        users = self._moments.select("user_id").distinct()
        initial_pairs = (
            rated_pairs(ratings).join(users, "user_id").selectExpr("*", "0L AS moment")
        )
        all_pairs = initial_pairs.unionByName(
            self._moments.select(initial_pairs.columns)
        )
        self._rated = materialize(
            all_pairs.groupBy("user_id", "product_id").agg(
                F.min("moment").alias("since")
            )
        )

    @classmethod
    def of(cls, store: Store) -> "Replay":
        """Create a replay from the store's recorded events."""
        return cls(
            *map(
                store.read,
                (tables.RATING_EVENTS, tables.NEIGHBOUR_LISTS, tables.RATINGS),
            )
        )

    def candidates(self) -> DataFrame:
        """Return, for each event, the most similar products that the user had not yet rated."""
        return self._candidates().select(
            "event_id", "rank", "user_id", "candidate_id", "similarity"
        )

    def lists(self) -> DataFrame:
        """Return the recommendations after each event, with the components of each priority score."""
        columns = [
            "event_id",
            "rank",
            "user_id",
            "product_id",
            "base",
            "likes",
            "dislikes",
            "priority",
        ]
        return self._lists().select(columns)

    def hit_rate(self) -> DataFrame:
        """Return the next-item hit count and cumulative hit rate at each rank. Rank 0 counts the misses."""
        next_events = self._moments.selectExpr(
            "user_id", "moment - 1 AS moment", "product_id"
        )
        trials = materialize(
            next_events.join(self._moments, ["user_id", "moment"], "left_semi")
        )
        hits = self._similarities.entries_for(self._lists(), trials)
        num_trials = trials.count()
        count_exprs = [
            f"{num_trials}L - count(*)",
            *(f"count_if(rank = {rank})" for rank in range(1, self._k + 1)),
        ]
        histogram = hits.selectExpr(
            f"array({', '.join(count_exprs)}) AS counts", f"{num_trials}L AS trials"
        )
        cumulative_hits = (
            "aggregate(slice(counts, 2, hit_rank), 0L, (total, count) -> total + count)"
        )
        rank_counts = histogram.selectExpr(
            "*", "posexplode(counts) AS (hit_rank, trial_count)"
        )
        return rank_counts.selectExpr(
            "hit_rank",
            "trial_count",
            f"try_divide({cumulative_hits}, trials) AS hit_rate",
        )

    def _candidates(self) -> DataFrame:
        triggers = self._moments.select("moment", "event_id", "user_id", "product_id")
        return self._similarities.candidates(triggers, self._rated, self._k)

    def _lists(self) -> DataFrame:
        return rank_candidates(
            self._candidates(), with_history(self._moments), self._similarities
        )


def event_histories(events: DataFrame, history_size: int = HISTORY_SIZE) -> DataFrame:
    """Return the user's history as of each event, one row per entry; ``recency`` 1 is the event itself."""
    timeline = with_history(build_timeline(complete_events(events)), history_size)
    entries = timeline.select(
        "event_id", "user_id", F.posexplode("history").alias("place", "past")
    )
    return entries.selectExpr(
        "event_id",
        "place + 1 AS recency",
        "user_id",
        "past.event_id AS past_event_id",
        "past.product_id",
        "past.score",
    )


def history_as_of_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's recent ratings as of each recorded event."""
    return event_histories(Store.over(spark, data_dir).read(tables.RATING_EVENTS))


def unseen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrated candidate products for each recorded event."""
    return Replay.of(Store.over(spark, data_dir)).candidates()


def replay_event_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored recommendations after each recorded event."""
    return Replay.of(Store.over(spark, data_dir)).lists()


def replay_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit rate of the replayed recommendations against each user's next recorded event."""
    return Replay.of(Store.over(spark, data_dir)).hit_rate()
