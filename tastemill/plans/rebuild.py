"""Run the full batch pipeline as a single resumable job."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.defaults import LIST_SIZE
from tastemill.operators.cleaning import get_latest_catalog
from tastemill.operators.ranking import flatten
from tastemill.plans.content import write_content_lists
from tastemill.plans.loading import get_input_file_paths, load_files
from tastemill.plans.statistics import STATISTICS_TABLES, write_statistics
from tastemill.plans.training import recommend_offline
from tastemill.sources import tables
from tastemill.sources.store import Store
from tastemill.sources.tables import Table


def rebuild(
    store: Store, product_file: str, rating_file: str, run_id: str | None = None
) -> None:
    """Load both input files, then rebuild the statistics and the content-based and model-based recommendations.

    Every table is published under ``run_id``, so a rerun with the same ID skips completed stages.
    """
    run_id = run_id or uuid.uuid4().hex

    def is_pending(*outputs: Table) -> bool:
        return not all(store.has(table, run_id) for table in outputs)

    if is_pending(tables.PRODUCTS, tables.RATINGS, tables.RATINGS_BY_PRODUCT):
        load_files(store, product_file, rating_file, run_id=run_id)
    if is_pending(*STATISTICS_TABLES):
        write_statistics(store, run_id=run_id)
    if is_pending(tables.CONTENT_RECS):
        write_content_lists(store, run_id=run_id)
    if is_pending(tables.USER_RECS, tables.NEIGHBOUR_LISTS):
        recommend_offline(store, neighbours=LIST_SIZE, run_id=run_id)


def product_overview(store: Store) -> DataFrame:
    """Summarize the output tables with one row per product that is in the catalog or has ratings."""

    def count_by_product(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("product_id").agg(F.count("*").alias(alias))

    def count_neighbours(table: Table, alias: str) -> DataFrame:
        return (
            store.read(table)
            .groupBy("product_id")
            .agg(F.expr(f"int(sum(size(recs))) AS {alias}"))
        )

    summaries = [
        get_latest_catalog(store.read(tables.PRODUCTS)).select(
            "product_id", "product_name"
        ),
        store.read(tables.PRODUCT_COUNTS).select("product_id", "rating_count"),
        count_by_product(store.read(tables.MONTHLY_COUNTS), "months_rated"),
        store.read(tables.PRODUCT_AVERAGES).select("product_id", "avg_score"),
        count_neighbours(tables.CONTENT_RECS, "content_neighbours"),
        count_neighbours(tables.NEIGHBOUR_LISTS, "model_neighbours"),
        count_by_product(flatten(store.read(tables.USER_RECS)), "times_recommended"),
    ]
    all_products = summaries[0].join(summaries[1], "product_id", "full")
    overview = reduce(
        lambda acc, df: acc.join(df, "product_id", "left"), summaries[2:], all_products
    )
    count_columns = [
        "rating_count",
        "months_rated",
        "content_neighbours",
        "model_neighbours",
        "times_recommended",
    ]
    return overview.fillna(0, count_columns)


def rebuild_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full rebuild from the input files and return the product overview."""
    store = Store.over(spark, data_dir)
    rebuild(store, *get_input_file_paths(data_dir))
    return product_overview(store)
