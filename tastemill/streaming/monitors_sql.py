"""DuckDB SQL equivalents of the queries in ``monitors``."""

from tastemill.plans.shared_sql import (
    EVENTS,
    HOUR_START,
    PAYLOADS,
    PREDICTION,
    PRODUCT_VECTORS,
    SHOWN,
    USER_VECTORS,
    rating_fields,
)

HOURLY_LOG_HEALTH = f"""
WITH {PAYLOADS}, {rating_fields("records", "payloads", "|")}
SELECT {HOUR_START} AS hour_start, count(*) AS record_count, count(*) FILTER (body IS NULL) AS unmarked_count,
       count(*) FILTER (body = '') AS empty_count, count(*) FILTER (is_valid) AS valid_count,
       record_count - unmarked_count - empty_count - valid_count AS malformed_count,
       count(*) FILTER (is_valid AND ts < floor(epoch_us(arrived_at) / 1000000) - 3600) AS late_count
FROM records GROUP BY 1
"""

HOURLY_MODEL_ERROR = f"""
WITH {EVENTS}, {USER_VECTORS}, {PRODUCT_VECTORS}
SELECT {HOUR_START} AS hour_start, count(*) AS event_count, count(*) - count(taste) AS unknown_users,
       count(*) - count(traits) AS unknown_products, count({PREDICTION}) AS scored_count,
       sqrt(avg(pow(score - {PREDICTION}, 2))) AS rmse
FROM complete_events LEFT JOIN user_vectors USING (user_id) LEFT JOIN product_vectors USING (product_id) GROUP BY 1
"""

FOLLOWED_RECOMMENDATIONS = f"""
WITH {EVENTS}, {SHOWN}
SELECT list_id, event_id, user_id, product_id, score, place, ts - served_ts AS delay_seconds
FROM shown JOIN complete_events USING (user_id, product_id) WHERE ts::HUGEINT - served_ts BETWEEN 1 AND 86400
"""
