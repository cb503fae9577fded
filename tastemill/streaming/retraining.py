"""Retrain on stored and streamed ratings, and hot-swap the new model into the running recommender.

Two independent streams read the same events and share only ``saved_model``, so slow training never blocks
recommendations. Each new similarity table is represented by its product vectors. This gives the same
recommendations as the full, uncapped table, which at a low rank would contain most product pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tastemill.defaults import MODEL_RANK, MODEL_REG, TRIGGER_INTERVAL
from tastemill.operators import als
from tastemill.operators.cleaning import is_complete
from tastemill.operators.realtime import (
    SimilaritySource,
    StoredSimilarities,
    VectorSimilarities,
)
from tastemill.plans.training import load_model, save_model
from tastemill.sources import tables
from tastemill.sources.scratch import ScratchArea
from tastemill.sources.store import Store
from tastemill.streaming.recommender import start_recommender
from tastemill.streaming.relay import land_ratings
from tastemill.streaming.runner import AVAILABLE_NOW, for_each_batch

RETRAINING_INTERVAL = "1 hour"


class LatestSimilarityProvider:
    """Callable that returns the latest saved model's similarities, or the stored neighbour lists if no model exists."""

    def __init__(self, store: Store):
        self._store = store
        self._area = ScratchArea(store.spark)
        self._version: int | None = None
        self._similarities: SimilaritySource | None = None

    def __call__(self) -> SimilaritySource:
        version = self._store.version(tables.SAVED_MODEL)
        if version != self._version:
            self._area.clear()
            with self._area.in_use():
                self._similarities, self._version = self._prepare(version), version
        return self._similarities

    def _prepare(self, version: int) -> SimilaritySource:
        if version == 0:
            return StoredSimilarities(self._store.read(tables.NEIGHBOUR_LISTS))
        model = load_model(self._store)
        return VectorSimilarities(model.products, model.rank)


def start_retraining(
    events: DataFrame,
    store: Store,
    interval: str | None = RETRAINING_INTERVAL,
    rank: int = MODEL_RANK,
    reg: float = MODEL_REG,
) -> StreamingQuery:
    """Ingest each micro-batch of new events, then fit and save a model on the stored and streamed ratings."""

    def retrain(batch: DataFrame, idempotency_key: str) -> None:
        land_ratings(store, tables.RETRAINING_RATINGS, batch, idempotency_key)
        if not store.has(tables.SAVED_MODEL, idempotency_key):
            ratings = store.read(tables.RATINGS).union(
                store.read(tables.RETRAINING_RATINGS)
            )
            save_model(store, als.fit(ratings, rank, reg), ratings, idempotency_key)

    return for_each_batch(
        events.filter(is_complete()), store, "retraining", retrain, interval
    )


def start_refreshing_recommender(
    events: DataFrame,
    store: Store,
    interval: str | None = TRIGGER_INTERVAL,
    retraining_interval: str = RETRAINING_INTERVAL,
    rank: int = MODEL_RANK,
    reg: float = MODEL_REG,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the recommender and retraining streams. Each batch is scored with the latest committed similarities."""
    recommender = start_recommender(
        events, store, interval, LatestSimilarityProvider(store)
    )
    retraining_trigger = (
        AVAILABLE_NOW if interval is AVAILABLE_NOW else retraining_interval
    )
    return recommender, start_retraining(events, store, retraining_trigger, rank, reg)
