"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``popularity``."""

from tastemill.plans.shared_sql import EVENTS, IN_CALENDAR, MEAN_SCORE, rank_by
from tastemill.plans.statistics_sql import OLD_AND_NEW_RATINGS

LIVE_STATISTICS = f"""
WITH {OLD_AND_NEW_RATINGS}
SELECT product_id, count(*) AS rating_count, count(*) FILTER (is_new) AS event_count, {MEAN_SCORE} AS avg_score
FROM old_and_new GROUP BY product_id
"""

SLIDING_WINDOW_RANKINGS = f"""
WITH {EVENTS}, counts AS (
    SELECT (ts // 21600 - steps_back) * 21600 AS window_start, product_id, count(*) AS rating_count
    FROM complete_events, range(4) slides (steps_back) WHERE {IN_CALENDAR} GROUP BY ALL
)
SELECT window_start, {rank_by("window_start", "rating_count DESC, product_id")} AS rank, product_id, rating_count
FROM counts QUALIFY rank <= 20
"""
