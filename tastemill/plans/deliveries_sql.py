"""DuckDB reference SQL for the queries in ``deliveries``."""

from tastemill.plans.shared_sql import (
    CATALOG,
    DELIVERY,
    EVENTS,
    IS_COMPLETE,
    integer,
    rating_fields,
    trimmed,
)

MERGED_CATALOG = f"""
WITH {CATALOG}, {DELIVERY}
SELECT d.*, CASE WHEN c.product_id IS NULL THEN 'inserted'
                 WHEN d.product_name = c.product_name AND d.categories = c.categories
                      AND d.image_url = c.image_url AND d.tags = c.tags THEN 'unchanged'
                 ELSE 'updated' END AS outcome
FROM delivery d LEFT JOIN catalogue c ON d.product_id = c.product_id
UNION ALL
SELECT product_id, product_name, categories, image_url, tags, 'kept'
FROM catalogue ANTI JOIN delivery USING (product_id)
"""

CATEGORY_NAMES = f"""
WITH lists AS (
    SELECT string_split(f[3], ',') AS ids, string_split(f[6], '|') AS names
    FROM (SELECT string_split(body, '^') AS f FROM product_lines)
    WHERE len(f) >= 7 AND {integer("f[1]")} IS NOT NULL AND len(ids) = len(names)
), counted AS (
    SELECT {trimmed("id")} AS category, {trimmed("name")} AS label, count(*) AS n
    FROM (SELECT unnest(ids) AS id, unnest(names) AS name FROM lists) WHERE category <> '' AND label <> '' GROUP BY ALL
)
SELECT category, first(label ORDER BY n DESC, label) AS category_name, CAST(sum(n) AS BIGINT) AS mention_count,
       max(n) / sum(n) AS name_share
FROM counted GROUP BY category
"""

NEW_RATINGS = f"""
WITH {rating_fields("delivered", "rating_lines", ",")}
SELECT user_id, product_id, score, ts FROM delivered WHERE is_valid
EXCEPT SELECT user_id, product_id, score, ts FROM ratings
"""

CURRENT_SCORES = f"""
WITH {EVENTS}
SELECT user_id, product_id, score, ts, origin
FROM (
    SELECT user_id, product_id, score, ts, event_id, 'event' AS origin FROM complete_events
    UNION ALL SELECT user_id, product_id, score, ts, 0, 'stored' FROM ratings WHERE {IS_COMPLETE}
)
QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY ts DESC, origin, event_id DESC, score DESC) = 1
"""
