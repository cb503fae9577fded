"""DuckDB reference SQL for the bias baseline in ``training``."""

from tastemill.plans.shared_sql import SCORED_RATINGS

_ITERATIONS = ", ".join(f"""products_{n} AS MATERIALIZED (
    SELECT product_id, count(*) AS rating_count, avg(centred - bias) / 1.1 AS bias
    FROM offsets JOIN users_{n - 1} USING (user_id) GROUP BY product_id
), users_{n} AS MATERIALIZED (
    SELECT user_id, count(*) AS rating_count, avg(centred - bias) / 1.1 AS bias
    FROM offsets JOIN products_{n} USING (product_id) GROUP BY user_id
)""" for n in range(1, 6))

BIASES = f"""
WITH {SCORED_RATINGS}, overall AS (SELECT avg(score) AS global_mean FROM scored_ratings),
offsets AS (SELECT user_id, product_id, score - global_mean AS centred FROM scored_ratings, overall),
users_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS bias FROM offsets), {_ITERATIONS}
SELECT 'user' AS kind, user_id AS id, rating_count, global_mean, round(bias, 9) AS bias FROM users_5, overall
UNION ALL SELECT 'product', product_id, rating_count, global_mean, round(bias, 9) FROM products_5, overall
"""
