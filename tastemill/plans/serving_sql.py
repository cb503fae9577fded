"""DuckDB reference SQL for the queries in ``serving``."""

from tastemill.plans.shared_sql import (
    CATALOG,
    EVENTS,
    RATING_FIGURES,
    SHOWN,
    finite,
    rank_by,
)

_LATEST_LISTS_CTE = """standing AS (
    SELECT * FROM served_lists WHERE user_id IS NOT NULL AND served_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY served_ts DESC, list_id DESC) = 1
)"""

LATEST_LISTS = f"""
WITH {_LATEST_LISTS_CTE}
SELECT user_id, CAST(place AS INTEGER) AS rank, list_id, entry.product_id AS product_id,
       {finite("entry.score")} AS score
FROM (SELECT *, unnest(recs) AS entry, generate_subscripts(recs, 1) AS place FROM standing)
UNION ALL SELECT user_id, 0, list_id, NULL, NULL FROM standing WHERE coalesce(len(recs), 0) = 0
"""

STOREFRONT_ENTRIES = f"""
WITH {_LATEST_LISTS_CTE}, {SHOWN}, {CATALOG}, {RATING_FIGURES}
SELECT user_id, {rank_by("user_id", "place")} AS rank, product_id, product_name, image_url, avg_score
FROM shown SEMI JOIN standing USING (list_id) ANTI JOIN ratings USING (user_id, product_id)
JOIN catalogue USING (product_id) LEFT JOIN rating_figures USING (product_id)
"""

LIST_QUALITY = f"""
WITH {EVENTS}, {SHOWN}, liked AS (
    SELECT DISTINCT list_id, user_id, product_id FROM served_lists JOIN complete_events USING (user_id)
    WHERE score > 3 AND ts::HUGEINT - served_ts BETWEEN 1 AND 86400
), judged AS (
    SELECT list_id, user_id, count(*) AS liked_count, count(place) AS hit_count, sum(1 / log2(place + 1)) AS gain
    FROM liked LEFT JOIN (SELECT * FROM shown WHERE place <= 20) USING (list_id, user_id, product_id) GROUP BY ALL
)
SELECT list_id, user_id, liked_count, hit_count,
       hit_count / 20 AS precision_at_20, hit_count / liked_count AS recall_at_20,
       coalesce(gain, 0) / list_sum([1 / log2(n + 2) FOR n IN range(least(liked_count, 20))]) AS ndcg_at_20
FROM judged
"""

EXPOSURE = f"""
WITH {SHOWN}, {CATALOG}, {RATING_FIGURES}
SELECT product_id, row_id IS NOT NULL AS in_catalog,
       count(list_id) AS list_count, count(DISTINCT user_id) AS user_count,
       avg(place) AS avg_place, coalesce(min(rating_count), 0) AS rating_count
FROM catalogue FULL JOIN shown USING (product_id) LEFT JOIN rating_figures USING (product_id) GROUP BY 1, 2
"""
