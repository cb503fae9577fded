"""DuckDB reference SQL for the queries in ``archives``."""

from tastemill.plans.shared_sql import (
    IS_COMPLETE,
    integer,
    rank_by,
    rating_fields,
    score,
    trimmed,
)

PARSED_MESSAGES = f"""
WITH {rating_fields("messages", "rating_messages", "|")}
SELECT message_id, is_valid, user_id, product_id, score, ts FROM messages WHERE is_valid
UNION ALL SELECT message_id, is_valid, NULL, NULL, NULL, NULL FROM messages WHERE NOT is_valid
"""

RECENT_LIST_ENTRIES = f"""
SELECT try_cast(list_key[8:] AS BIGINT) AS user_id, CAST(place AS INTEGER) AS recency,
       {integer(trimmed("f[1]"))} AS product_id, {score("f[2]")} AS score
FROM (
    SELECT list_key, generate_subscripts(entries, 1) AS place, string_split(unnest(entries), ':') AS f FROM recent_lists
)
WHERE regexp_full_match(list_key, 'userId:(0|-?[1-9][0-9]*)')
  AND user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL
"""

LATEST_STORED_RATINGS = f"""
SELECT 'userId:' || user_id AS list_key, {rank_by("user_id", "ts DESC, product_id, score DESC")} AS recency,
       product_id, score
FROM ratings WHERE {IS_COMPLETE} QUALIFY recency <= 21
"""
