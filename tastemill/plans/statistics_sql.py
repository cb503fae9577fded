"""DuckDB reference SQL for the exact queries in ``statistics``."""

from tastemill.plans.shared_sql import (
    IN_CALENDAR,
    MEAN_SCORE,
    RATING_FIGURES,
    YEAR_MONTH,
)

STATISTICS = f"""
WITH {RATING_FIGURES}
SELECT 'count' AS statistic, product_id, 0::BIGINT AS year_month, rating_count, NULL::DOUBLE AS avg_score
FROM rating_figures
UNION ALL SELECT 'average', product_id, 0, NULL, avg_score FROM rating_figures
UNION ALL SELECT 'monthly', product_id, {YEAR_MONTH}, count(*), NULL
          FROM ratings WHERE product_id IS NOT NULL GROUP BY 2, 3
"""

OLD_AND_NEW_RATINGS = """old_and_new AS (
    SELECT product_id, score, ts, false AS is_new FROM ratings WHERE product_id IS NOT NULL
    UNION ALL
    SELECT product_id, score, ts, true FROM (SELECT DISTINCT * FROM rating_events) WHERE product_id IS NOT NULL
)"""

UPDATED_MONTHLY_STATISTICS = f"""
WITH {OLD_AND_NEW_RATINGS}
SELECT product_id, {YEAR_MONTH} AS year_month, count(*) AS rating_count, count(*) FILTER (is_new) AS added_count,
       {MEAN_SCORE} AS avg_score
FROM old_and_new GROUP BY 1, 2
"""

SHANGHAI_MONTHLY_LISTING = f"""
WITH dated AS (
    SELECT product_id, timezone('Asia/Shanghai', to_timestamp(ts)) AS moment
    FROM ratings WHERE product_id IS NOT NULL AND {IN_CALENDAR}
), counts AS (
    SELECT year(moment) * 100 + month(moment) AS year_month, product_id, count(*) AS rating_count
    FROM dated GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY year_month DESC, rating_count DESC, product_id) AS position FROM counts
"""
