"""DuckDB reference SQL for the exact-search queries in ``model_lists``."""

from tastemill.plans.shared_sql import (
    COSINES,
    PREDICTION,
    PRODUCT_VECTORS,
    USER_VECTORS,
    rank_by,
)

_SCORES = f"""{USER_VECTORS}, {PRODUCT_VECTORS}, scores AS (
    SELECT user_id, product_id, round({PREDICTION}, 9) AS score FROM user_vectors, product_vectors
)"""

TOP_PRODUCTS = f"""
WITH {_SCORES}
SELECT user_id, {rank_by("user_id", "score DESC, product_id")} AS rank, product_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""

TOP_UNSEEN_PRODUCTS = f"""
WITH {_SCORES}
SELECT user_id, {rank_by("user_id", "score DESC, product_id")} AS rank, product_id, score
FROM scores SEMI JOIN products USING (product_id) ANTI JOIN ratings USING (user_id, product_id)
WHERE score > 0 QUALIFY rank <= 20
"""

TOP_AUDIENCES = f"""
WITH {_SCORES}
SELECT product_id, {rank_by("product_id", "score DESC, user_id")} AS rank, user_id, score
FROM scores ANTI JOIN ratings USING (user_id, product_id) WHERE score > 0 QUALIFY rank <= 20
"""

SIMILAR_PAIRS = f"""
WITH {COSINES}
SELECT product_id, similar_id, round(cosine, 9) AS similarity
FROM cosines WHERE similarity > 0.6 AND product_id <> similar_id
"""
