"""Merge a batch into a keyed table. Stored rows with keys outside the batch are filtered out before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.ranking import get_latest_by_key
from tastemill.operators.totals import sum_by_key
from tastemill.sources.store import Store
from tastemill.sources.tables import Table


def upsert_newer(
    store: Store, table: Table, updates: DataFrame, order_by: Sequence[str]
) -> None:
    """Upsert the latest row per key according to ``order_by``, unless the stored row is at least as recent."""
    existing = _read_matching_rows(store, table, updates).select(
        *table.key, F.struct(*order_by).alias("standing")
    )
    is_newer = F.isnull("standing") | (F.struct(*order_by) > F.col("standing"))
    store.upsert(
        table,
        get_latest_by_key(updates, table.key, order_by)
        .join(existing, list(table.key), "left")
        .filter(is_newer),
    )


def add_to_stored_totals(store: Store, table: Table, deltas: DataFrame) -> DataFrame:
    """Return the stored totals plus the deltas for each key in ``deltas``, over the columns common to both."""
    columns = [name for name in table.columns if name in deltas.columns]
    return sum_by_key(
        _read_matching_rows(store, table, deltas)
        .select(columns)
        .union(deltas.select(columns)),
        *table.key
    )


def _read_matching_rows(store: Store, table: Table, batch: DataFrame) -> DataFrame:
    keys = batch.select(*table.key).distinct()
    return store.read(table, lambda df: df.join(keys, list(table.key), "left_semi"))
