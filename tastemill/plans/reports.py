"""SQL views and reports over the stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.defaults import LIKE_THRESHOLD
from tastemill.operators.cleaning import is_complete
from tastemill.sources import tables
from tastemill.sources.store import Store
from tastemill.sources.tables import Table

_PRODUCT_REPORT_VIEW = f"""
CREATE OR REPLACE TEMPORARY VIEW product_report AS
WITH catalog AS (
    SELECT product_id, max_by(product_name, row_id) AS product_name
    FROM products WHERE product_id IS NOT NULL GROUP BY product_id
), rated AS (
    SELECT product_id, count(*) AS rating_count, count(DISTINCT user_id) AS raters,
           count_if(finite > {LIKE_THRESHOLD}) AS likes, count_if(finite <= {LIKE_THRESHOLD}) AS dislikes,
           avg(finite) AS avg_score, min(ts) AS first_ts, max(ts) AS last_ts
    FROM (SELECT *, if(abs(score) < double('infinity'), score, NULL) AS finite FROM ratings)
    WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT product_id, catalog.product_id IS NOT NULL AS in_catalog, product_name,
       coalesce(rating_count, 0) AS rating_count, coalesce(raters, 0) AS raters, coalesce(likes, 0) AS likes,
       coalesce(dislikes, 0) AS dislikes, avg_score, first_ts, last_ts
FROM catalog FULL JOIN rated USING (product_id)
"""


def register_views(store: Store, *extra_tables: Table) -> None:
    """Register ``products``, ``ratings``, ``product_report`` and any extra tables as temporary views."""
    for table in {tables.PRODUCTS, tables.RATINGS, *extra_tables}:
        store.read(table).createOrReplaceTempView(table.name)
    store.spark.sql(_PRODUCT_REPORT_VIEW)


def integrity_report(
    ratings: DataFrame, products: DataFrame, neighbour_lists: DataFrame
) -> DataFrame:
    """Return ``(check_name, flaw_count)`` for nine data quality checks.

    The store does not enforce these checks, but violations break or bias the recommenders. Each table is scanned
    once and aggregated into per-product metrics, from which all checks are computed.
    """
    flagged_ratings = ratings.withColumn("complete", is_complete())
    pair_stats = (
        flagged_ratings.groupBy(flagged_ratings.columns)
        .count()
        .groupBy("complete", "user_id", "product_id")
        .agg(
            F.expr("sum(count) AS copies"),
            F.expr("count(*) AS variants"),
            F.expr("min(score) < max(score) AS torn"),
        )
    )
    metric_dfs = [
        pair_stats.selectExpr(
            "product_id",
            "if(complete, 0, copies) AS incomplete",
            "if(complete, copies, 0) AS rated",
            "if(complete, copies - variants, 0) AS repeated",
            "if(complete AND torn, 1, 0) AS conflicting",
        ),
        products.select(
            "product_id",
            F.lit(1).alias("listed"),
            F.when(F.col("tags").rlike(r"[^|\s]"), 0).otherwise(1).alias("untagged"),
        ),
        neighbour_lists.filter("size(recs) > 0").selectExpr(
            "product_id", "1 AS linked"
        ),
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        metric_dfs,
    )
    product_metrics = combined.groupBy("product_id").agg(
        *(
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in combined.columns[1:]
        )
    )
    in_catalog = "product_id IS NOT NULL AND listed > 0"
    checks = {
        "incomplete_ratings": "sum(incomplete)",
        "repeated_ratings": "sum(repeated)",
        "conflicting_pairs": "sum(conflicting)",
        "orphan_ratings": "sum(rated) FILTER (WHERE listed = 0)",
        "products_without_id": "sum(listed) FILTER (WHERE product_id IS NULL)",
        "repeated_products": f"count_if({in_catalog} AND listed > 1)",
        "untagged_rows": "sum(untagged)",
        "unrated_products": f"count_if({in_catalog} AND rated = 0)",
        "products_without_neighbours": f"count_if({in_catalog} AND linked = 0)",
    }
    counts = product_metrics.selectExpr(
        *(f"coalesce({expr}, 0) AS {name}" for name, expr in checks.items())
    )
    return counts.unpivot([], list(checks), "check_name", "flaw_count")


def sql_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the SQL views for each product's catalog entry and rating statistics."""
    register_views(Store.over(spark, data_dir))
    return spark.sql("SELECT * FROM product_report")


def store_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks on the stored ratings, catalog and neighbour lists."""
    store = Store.over(spark, data_dir)
    return integrity_report(
        *map(store.read, (tables.RATINGS, tables.PRODUCTS, tables.NEIGHBOUR_LISTS))
    )
