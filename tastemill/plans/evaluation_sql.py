"""DuckDB reference SQL for the exact queries in ``evaluation``."""

from tastemill.plans.shared_sql import (
    PREDICTION,
    PRODUCT_VECTORS,
    SCORED_RATINGS,
    USER_VECTORS,
    YEAR_MONTH,
    finite,
)

EVENT_PREDICTIONS = f"""
WITH {USER_VECTORS}, {PRODUCT_VECTORS}
SELECT event_id, user_id, product_id, score, round({PREDICTION}, 9) AS prediction,
       round(score - {PREDICTION}, 9) AS residual
FROM (SELECT DISTINCT event_id, user_id, product_id, {finite("score")} AS score FROM rating_events)
JOIN user_vectors USING (user_id) JOIN product_vectors USING (product_id)
"""

MONTHLY_ERROR = f"""
WITH {USER_VECTORS}, {PRODUCT_VECTORS}, {SCORED_RATINGS}, errors AS (
    SELECT {YEAR_MONTH} AS year_month, score - {PREDICTION} AS miss
    FROM scored_ratings LEFT JOIN user_vectors USING (user_id) LEFT JOIN product_vectors USING (product_id)
)
SELECT year_month, count(*) AS rating_rows, count(miss) AS scored_rows, sqrt(avg(miss * miss)) AS rmse
FROM errors WHERE year_month <> 0 GROUP BY year_month
UNION ALL SELECT 0, count(*), count(miss), sqrt(avg(miss * miss)) FROM errors
"""
