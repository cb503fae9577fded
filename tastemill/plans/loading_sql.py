"""DuckDB reference SQL for the queries in ``loading``."""

from tastemill.plans.shared_sql import integer, rating_fields, trimmed

_PARSED_FIELDS = f"""product_fields AS (
    SELECT *, string_split(body, '^') AS f, {integer("f[1]")} AS product_id FROM product_lines
), {rating_fields("rating_fields", "rating_lines", ",")}"""

LOADED_ROWS = f"""
WITH {_PARSED_FIELDS}
SELECT 'products' AS dataset, product_id, {trimmed("f[2]")} AS product_name, {trimmed("f[3]")} AS categories,
       {trimmed("f[5]")} AS image_url, {trimmed("f[7]")} AS tags
FROM product_fields WHERE len(f) >= 7 AND product_id IS NOT NULL
UNION ALL BY NAME
SELECT 'ratings' AS dataset, product_id, user_id, score, ts FROM rating_fields WHERE is_valid
"""

MALFORMED_LINES = f"""
WITH {_PARSED_FIELDS}, checked AS (
    SELECT 'products' AS dataset, line_id,
           CASE WHEN {trimmed("body")} = '' THEN 'blank' WHEN len(f) < 7 THEN 'too_few_fields'
                WHEN product_id IS NULL THEN 'bad_id' END AS reason, body
    FROM product_fields
    UNION ALL
    SELECT 'ratings', line_id,
           CASE WHEN {trimmed("body")} = '' THEN 'blank' WHEN len(string_split(body, ',')) < 4 THEN 'too_few_fields'
                WHEN user_id IS NULL OR product_id IS NULL THEN 'bad_id' WHEN score IS NULL THEN 'bad_score'
                WHEN ts IS NULL THEN 'bad_time' END, body
    FROM rating_fields
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

RATING_LOOKUPS = " UNION ALL ".join(f"""
SELECT '{kind}' AS kind, id, count({kind}_id) AS rating_count, count(DISTINCT {counterpart}_id) AS partner_count,
       max(ts) AS last_ts
FROM (SELECT DISTINCT {kind}_id AS id FROM rating_events WHERE {kind}_id IS NOT NULL)
LEFT JOIN ratings ON id = {kind}_id GROUP BY id
""" for kind, counterpart in (("user", "product"), ("product", "user")))
