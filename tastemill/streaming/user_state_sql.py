"""DuckDB reference SQL for the query in ``user_state``."""

from tastemill.plans.shared_sql import EVENTS, rank_by

RECENT_RATINGS = f"""
WITH {EVENTS}, sizes AS (
    SELECT user_id, count(product_id) AS rated_count
    FROM (SELECT user_id, product_id FROM complete_events UNION SELECT user_id, product_id FROM ratings)
    GROUP BY user_id
)
SELECT user_id, {rank_by("user_id", "ts DESC, event_id DESC")} AS recency, event_id, product_id, score, rated_count
FROM complete_events JOIN sizes USING (user_id) QUALIFY recency <= 21
"""
