"""Nightly full-table export to the external store read by the storefront."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.numbers import finite_or_null
from tastemill.plans.loading import get_input_file_paths, parse_file
from tastemill.sources import tables
from tastemill.sources.external import Options, external_store
from tastemill.sources.formats import accepted
from tastemill.sources.scratch import new_run_path
from tastemill.sources.store import Store


def publish_tables(
    store: Store, table_names: Sequence[str], source_format: str, options: Options = ()
) -> None:
    """Overwrite the named tables in an external store with those in ``store``, leaving other tables unchanged.

    Rows are copied as is, including duplicates, nulls and nested arrays. Reruns are idempotent.
    """
    external = external_store(store.spark, source_format, options)
    for table in map(tables.BY_NAME.__getitem__, table_names):
        external.replace(table, store.read(table))


def publish_external_tables(
    spark: SparkSession, data_dir: str, source_format: str = "parquet"
) -> DataFrame:
    """Publish twice, loading a new catalog in between, and return the external rows with lists exploded."""
    store = Store.over(spark, data_dir)
    options = {"path": new_run_path(spark)}
    publish_tables(
        store, ["products", "ratings", "neighbour_lists"], source_format, options
    )
    new_catalog = accepted(
        parse_file(spark, "products", get_input_file_paths(data_dir)[0])
    )
    store.replace(tables.PRODUCTS, new_catalog.withColumnRenamed("line_id", "row_id"))
    publish_tables(store, ["ratings", "products"], source_format, options)

    external = external_store(spark, source_format, options)
    products = external.read(tables.PRODUCTS).selectExpr(
        "'products' AS dataset", "* EXCEPT (row_id)"
    )
    ratings = external.read(tables.RATINGS).selectExpr("'ratings' AS dataset", "*")
    neighbour_lists = external.read(tables.NEIGHBOUR_LISTS)
    entries = neighbour_lists.select(
        "product_id", F.posexplode_outer("recs").alias("at", "entry")
    ).selectExpr(
        "'neighbour_lists' AS dataset",
        "product_id",
        "entry.score",
        "coalesce(at + 1, 0) AS place",
        "entry.product_id AS similar_id",
    )
    combined = products.unionByName(ratings, allowMissingColumns=True).unionByName(
        entries, allowMissingColumns=True
    )
    return combined.withColumn("score", finite_or_null("score"))
