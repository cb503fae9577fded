"""DuckDB reference SQL for the queries in ``replay``."""

from tastemill.plans.shared_sql import EVENTS, PRIORITY, SIMILARITIES, rank_by

_REPLAY_CTES = f"""{EVENTS}, {SIMILARITIES}, turns AS (
    SELECT *, {rank_by("user_id", "ts, event_id")} AS turn FROM complete_events
), histories AS (
    SELECT e.event_id, e.turn - past.turn + 1 AS recency, e.user_id, past.event_id AS past_event_id,
           past.product_id, past.score
    FROM turns e JOIN turns past ON past.user_id = e.user_id AND e.turn - past.turn BETWEEN 0 AND 20
), candidates AS (
    SELECT event_id, {rank_by("event_id", "similarity DESC, similar_id")} AS rank, user_id,
           similar_id AS candidate_id, similarity
    FROM turns e JOIN similarities s USING (product_id)
    ANTI JOIN ratings r ON r.user_id = e.user_id AND r.product_id = s.similar_id
    ANTI JOIN turns past ON past.user_id = e.user_id AND past.product_id = s.similar_id AND past.turn <= e.turn
    QUALIFY rank <= 20
), terms AS (
    SELECT event_id, user_id, candidate_id, avg(similarity * score) AS base,
           CAST(count(*) FILTER (score > 3) AS INTEGER) AS likes,
           CAST(count(*) FILTER (score <= 3) AS INTEGER) AS dislikes,
           round({PRIORITY}, 9) AS priority
    FROM (SELECT event_id, candidate_id FROM candidates) JOIN histories h USING (event_id)
    JOIN similarities s ON s.product_id = candidate_id AND s.similar_id = h.product_id AND similarity > 0.6
    GROUP BY event_id, user_id, candidate_id
), lists AS (
    SELECT event_id, {rank_by("event_id", "priority DESC, candidate_id")} AS rank, user_id,
           candidate_id AS product_id, base, likes, dislikes, priority
    FROM terms
)"""

EVENT_HISTORIES = f"WITH {_REPLAY_CTES} SELECT * FROM histories"

EVENT_CANDIDATES = f"WITH {_REPLAY_CTES} SELECT * FROM candidates"

EVENT_LISTS = f"WITH {_REPLAY_CTES} SELECT * FROM lists"

HIT_RATES = f"""
WITH {_REPLAY_CTES}, trials AS (
    SELECT event_id, lead(product_id) OVER (PARTITION BY user_id ORDER BY turn) AS next_id FROM turns
    QUALIFY next_id IS NOT NULL
), outcomes AS (
    SELECT coalesce(rank, 0) AS outcome
    FROM trials t LEFT JOIN lists l ON l.event_id = t.event_id AND product_id = next_id
)
SELECT CAST(n AS INTEGER) AS hit_rank, (SELECT count(*) FROM outcomes WHERE outcome = n) AS trial_count,
       (SELECT avg(CAST(outcome BETWEEN 1 AND n AS INTEGER)) FROM outcomes) AS hit_rate
FROM range(21) ranks (n)
"""
