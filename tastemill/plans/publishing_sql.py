"""DuckDB reference SQL for the query in ``publishing``."""

from tastemill.plans.loading_sql import LOADED_ROWS
from tastemill.plans.shared_sql import finite

PUBLISHED_ROWS = f"""
SELECT * FROM ({LOADED_ROWS}) WHERE dataset = 'products'
UNION ALL BY NAME
SELECT 'ratings' AS dataset, product_id, user_id, {finite("score")} AS score, ts FROM ratings
UNION ALL BY NAME
SELECT 'neighbour_lists' AS dataset, product_id, {finite("entry.score")} AS score, CAST(place AS INTEGER) AS place,
       entry.product_id AS similar_id
FROM (SELECT product_id, unnest(recs) AS entry, generate_subscripts(recs, 1) AS place FROM neighbour_lists)
UNION ALL BY NAME
SELECT 'neighbour_lists' AS dataset, product_id, 0 AS place FROM neighbour_lists WHERE coalesce(len(recs), 0) = 0
"""
