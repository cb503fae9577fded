"""DuckDB SQL equivalents of the queries in ``recommender``."""

from tastemill.plans.archives_sql import RECENT_LIST_ENTRIES
from tastemill.plans.shared_sql import (
    COSINES,
    EVENTS,
    PAYLOADS,
    PRIORITY,
    SIMILARITIES,
    rank_by,
    rating_fields,
)


def _build_final_lists_sql(
    compared: str = "similarity", reported: str = "round(value, 9)"
) -> str:
    """Build the recommendation SQL on top of the ``latest``, ``history``, ``rated`` and ``similarities`` CTEs."""
    return f"""candidates AS (
    SELECT user_id, similar_id AS candidate_id FROM latest l JOIN similarities s USING (product_id)
    ANTI JOIN rated r ON r.user_id = l.user_id AND r.product_id = s.similar_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {compared} DESC, similar_id) <= 20
), terms AS (
    SELECT user_id, candidate_id, {PRIORITY} AS value
    FROM candidates JOIN history h USING (user_id)
    JOIN similarities s ON s.product_id = candidate_id AND s.similar_id = h.product_id AND {compared} > 0.6
    GROUP BY user_id, candidate_id
)
SELECT user_id, {rank_by("user_id", "round(value, 9) DESC, candidate_id")} AS rank, candidate_id AS product_id,
       {reported} AS priority
FROM terms
UNION ALL SELECT user_id, 0, NULL, NULL FROM latest ANTI JOIN terms USING (user_id)"""


_STATE_FROM_EVENTS = f"""history AS (
    SELECT user_id, product_id, score, {rank_by("user_id", "ts DESC, event_id DESC")} AS recency
    FROM complete_events QUALIFY recency <= 21
), latest AS (SELECT user_id, product_id FROM history WHERE recency = 1),
rated AS (SELECT user_id, product_id FROM complete_events UNION SELECT user_id, product_id FROM ratings)"""

LISTS_FROM_EVENTS = (
    f"WITH {EVENTS}, {SIMILARITIES}, {_STATE_FROM_EVENTS}, {_build_final_lists_sql()}"
)

LISTS_FROM_VECTORS = f"""
WITH {EVENTS}, {COSINES},
similarities AS (SELECT product_id, similar_id, cosine AS similarity FROM cosines WHERE round(cosine, 9) > 0.6),
{_STATE_FROM_EVENTS}, {_build_final_lists_sql(compared="round(similarity, 9)", reported="value")}
"""

LISTS_FROM_LOG = f"""
WITH {PAYLOADS}, {rating_fields("messages", "payloads", "|")},
complete_events AS (SELECT record_id AS event_id, * FROM messages WHERE is_valid),
{SIMILARITIES}, {_STATE_FROM_EVENTS}, {_build_final_lists_sql()}
"""

LISTS_FROM_STORED_HISTORY = f"""
WITH {rating_fields("messages", "rating_messages", "|")}, {SIMILARITIES}, latest AS (
    SELECT user_id, product_id FROM messages WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY arrived_at DESC, message_id DESC) = 1
), history AS (SELECT * FROM ({RECENT_LIST_ENTRIES}) WHERE recency <= 21),
rated AS (SELECT user_id, product_id FROM ratings), {_build_final_lists_sql()}
"""
