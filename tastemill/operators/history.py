"""Users' recent rating history, both current and as of each event."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.defaults import HISTORY_SIZE
from tastemill.operators.positions import with_position
from tastemill.operators.ranking import top_k

_CHUNK_ROWS = 100_000


def get_recent_events(events: DataFrame, size: int = HISTORY_SIZE) -> DataFrame:
    """Return each user's latest ``size`` events by ``(ts, event_id)``, with ``recency`` 1 for the most recent."""
    return top_k(
        events, ["user_id"], [F.desc("ts"), F.desc("event_id")], size, "recency"
    )


def build_timeline(events: DataFrame) -> DataFrame:
    """Number already deduplicated events with a unique ``moment``, consecutive per user in ``(ts, event_id)`` order."""
    events = events.select("event_id", "user_id", "product_id", "score", "ts")
    return with_position(events, ["user_id", "ts", "event_id"], "moment")


def with_history(
    timeline: DataFrame, size: int = HISTORY_SIZE, chunk_rows: int = _CHUNK_ROWS
) -> DataFrame:
    """Add a ``history`` column holding the current event and the user's preceding events, newest first.

    To avoid skew, the window is partitioned by timeline chunk, and each chunk overlaps the end of the previous one.
    A very active user is therefore spread across many tasks.
    """
    chunk_expr = f"moment DIV {chunk_rows}"
    chunked = timeline.selectExpr(
        "*",
        f"explode(sequence({chunk_expr}, (moment + {size - 1}) DIV {chunk_rows})) AS chunk",
    )
    window = (
        Window.partitionBy("user_id", "chunk")
        .orderBy(F.desc("moment"))
        .rowsBetween(0, size - 1)
    )
    history = F.collect_list(F.struct("event_id", "product_id", "score")).over(window)
    return (
        chunked.withColumn("history", history)
        .filter(f"chunk = {chunk_expr}")
        .drop("chunk")
    )
