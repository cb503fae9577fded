"""DuckDB reference SQL for the queries in ``reports``."""

from tastemill.plans.shared_sql import CATALOG, IS_COMPLETE, MEAN_SCORE

PRODUCT_REPORT = f"""
WITH {CATALOG}
SELECT product_id, row_id IS NOT NULL AS in_catalog, product_name, count(r.product_id) AS rating_count,
       count(DISTINCT user_id) AS raters, count(*) FILTER (isfinite(score) AND score > 3) AS likes,
       count(*) FILTER (isfinite(score) AND score <= 3) AS dislikes, {MEAN_SCORE} AS avg_score,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM catalogue FULL JOIN ratings r USING (product_id) WHERE product_id IS NOT NULL GROUP BY 1, 2, 3
"""

INTEGRITY_VIOLATION_COUNTS = rf"""
WITH {CATALOG}, complete AS (SELECT * FROM ratings WHERE {IS_COMPLETE})
SELECT 'incomplete_ratings' AS check_name, count(*) AS flaw_count FROM ratings WHERE NOT ({IS_COMPLETE})
UNION ALL SELECT 'repeated_ratings', count(*) - count(DISTINCT (user_id, product_id, score, ts)) FROM complete
UNION ALL SELECT 'conflicting_pairs', count(*)
          FROM (SELECT 1 FROM complete GROUP BY user_id, product_id HAVING count(DISTINCT score) > 1)
UNION ALL SELECT 'orphan_ratings', count(*) FROM complete ANTI JOIN products USING (product_id)
UNION ALL SELECT 'products_without_id', count(*) FROM products WHERE product_id IS NULL
UNION ALL SELECT 'repeated_products', count(product_id)
          FROM (SELECT product_id FROM products GROUP BY product_id HAVING count(*) > 1)
UNION ALL SELECT 'untagged_rows', count(*) FROM products WHERE regexp_full_match(coalesce(tags, ''), '[| \t\n\v\f\r]*')
UNION ALL SELECT 'unrated_products', count(*) FROM catalogue ANTI JOIN complete USING (product_id)
UNION ALL SELECT 'products_without_neighbours', count(*)
          FROM catalogue ANTI JOIN (SELECT product_id FROM neighbour_lists WHERE len(recs) > 0) USING (product_id)
"""
