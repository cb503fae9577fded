"""DuckDB reference SQL for the queries in ``charts``."""

from tastemill.plans.shared_sql import (
    CATALOG,
    IN_CALENDAR,
    RATING_FIGURES,
    USER_VECTORS,
    rank_by,
    trimmed,
)

MONTHLY_CHARTS = f"""
WITH {CATALOG}, counts AS (
    SELECT date_trunc('month', make_timestamp(ts * 1000000)) AS start, product_id, count(*) AS n
    FROM ratings WHERE product_id IS NOT NULL AND {IN_CALENDAR} GROUP BY ALL
)
SELECT year(c.start) * 100 + month(c.start) AS year_month, {rank_by("c.start", "c.n DESC, c.product_id")} AS rank,
       c.product_id, product_name, c.n AS rating_count, coalesce(earlier.n, 0) AS previous_count
FROM counts c
LEFT JOIN counts earlier ON earlier.product_id = c.product_id AND earlier.start + INTERVAL 1 MONTH = c.start
LEFT JOIN catalogue ON catalogue.product_id = c.product_id
QUALIFY rank <= 20
"""

CATEGORY_CHARTS = f"""
WITH {CATALOG}, {RATING_FIGURES}, members AS (
    SELECT DISTINCT product_id, {trimmed("piece")} AS category
    FROM (SELECT product_id, unnest(string_split(categories, ',')) AS piece FROM catalogue)
)
SELECT category, {rank_by("category", "coalesce(f.rating_count, 0) DESC, product_id")} AS rank, product_id,
       coalesce(f.rating_count, 0) AS rating_count, avg_score
FROM members LEFT JOIN rating_figures f USING (product_id) WHERE category <> '' QUALIFY rank <= 20
"""

BEST_RATED_LISTING = """
WITH scored AS (SELECT product_id, score FROM ratings WHERE product_id IS NOT NULL AND isfinite(score)), damped AS (
    SELECT product_id, count(*) AS scored_count, avg(score) AS avg_score,
           round((sum(score) + 20 * (SELECT avg(score) FROM scored)) / (count(*) + 20), 9) AS damped_score
    FROM scored GROUP BY product_id
)
SELECT *, row_number() OVER (ORDER BY damped_score DESC, product_id) AS position FROM damped
"""

FALLBACK_LISTS = f"""
WITH {USER_VECTORS}, {RATING_FIGURES}, cold AS (
    SELECT DISTINCT user_id FROM rating_events ANTI JOIN user_vectors USING (user_id) WHERE user_id IS NOT NULL
), offers AS (
    SELECT * FROM cold, rating_figures WHERE product_id IN (SELECT product_id FROM products)
)
SELECT user_id, {rank_by("user_id", "rating_count DESC, product_id")} AS rank, product_id, rating_count
FROM offers ANTI JOIN ratings USING (user_id, product_id) ANTI JOIN rating_events USING (user_id, product_id)
QUALIFY rank <= 20
"""
