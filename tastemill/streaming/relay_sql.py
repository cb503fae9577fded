"""DuckDB reference SQL for the queries in ``relay``."""

from tastemill.plans.shared_sql import PAYLOADS, rating_fields

RELAYED_PAYLOADS = f"""
WITH {PAYLOADS}
SELECT record_id, string_split(body, '|')[1] AS message_key, body AS payload FROM payloads WHERE body <> ''
"""

DISTINCT_MESSAGE_RATINGS = f"""
WITH {rating_fields("messages", "rating_messages", "|")}
SELECT DISTINCT user_id, product_id, score, ts FROM messages WHERE is_valid
"""
