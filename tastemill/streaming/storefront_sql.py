"""DuckDB reference SQL for the query in ``storefront``."""

from tastemill.plans.serving_sql import LATEST_LISTS
from tastemill.plans.shared_sql import finite
from tastemill.streaming.recommender_sql import LISTS_FROM_STORED_HISTORY

PUBLISHED_LISTS = f"""
WITH live AS ({LISTS_FROM_STORED_HISTORY})
SELECT user_id, rank, product_id, {finite("priority")} AS score, 'live' AS origin FROM live
UNION ALL SELECT user_id, rank, product_id, score, 'kept' FROM ({LATEST_LISTS}) ANTI JOIN live USING (user_id)
"""
