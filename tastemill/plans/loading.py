"""Validate and load the catalog and ratings input files, and look up stored ratings."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.session import estimate_source_bytes, task_count
from tastemill.sources import tables
from tastemill.sources.formats import (
    RATING_COLUMNS,
    accepted,
    parse_product_lines,
    parse_rating_lines,
    filter_malformed,
)
from tastemill.sources.lines import read_lines
from tastemill.sources.lookups import KeyLookup
from tastemill.sources.scratch import materialize, create_small_dataframe
from tastemill.sources.store import Store

_PARSERS = {"products": parse_product_lines, "ratings": parse_rating_lines}
_RATING_TABLES_BY_KIND = {"user": tables.RATINGS, "product": tables.RATINGS_BY_PRODUCT}
# Ratings take over 10x their stored size in memory, so limit the input bytes per task for the distinct count.
_BYTES_PER_TASK = 4 << 20


class MalformedLineError(ValueError):
    """Raised when a line cannot be parsed during a strict load."""


def load_files(
    store: Store,
    product_file: str,
    rating_file: str,
    strict: bool = False,
    run_id: str | None = None,
) -> None:
    """Overwrite the catalog and ratings tables with the valid lines of the input files, keeping duplicates.

    Malformed lines go to ``rejected_lines``. In strict mode they fail the run before any other table is overwritten.
    """
    products = parse_file(store.spark, "products", product_file)
    ratings = parse_file(store.spark, "ratings", rating_file)
    store.replace(tables.REJECTED_LINES, get_malformed_lines(products, ratings), run_id)
    if strict and (
        line := store.read(tables.REJECTED_LINES).orderBy("dataset", "line_id").first()
    ):
        raise MalformedLineError(
            f"line {line.line_id} of the {line.dataset} file: {line.reason}"
        )
    store.replace(
        tables.PRODUCTS,
        accepted(products).withColumnRenamed("line_id", "row_id"),
        run_id,
    )
    store_ratings(store, accepted(ratings), run_id)


def validate_files(store: Store, product_file: str, rating_file: str) -> DataFrame:
    """Write malformed lines to ``invalid_lines`` and return line counts per file, without loading the data."""
    products = parse_file(store.spark, "products", product_file)
    ratings = parse_file(store.spark, "ratings", rating_file)
    store.replace(tables.INVALID_LINES, get_malformed_lines(products, ratings))
    counts = [
        "count(*) AS lines_read",
        "count_if(reason IS NULL) AS accepted",
        "count(reason) AS rejected",
    ]
    summary = products.selectExpr("'products' AS dataset", *counts).union(
        ratings.selectExpr("'ratings'", *counts)
    )
    store.replace(tables.VALIDATION_SUMMARY, summary)
    return store.read(tables.VALIDATION_SUMMARY)


def parse_file(spark: SparkSession, dataset: str, location: str) -> DataFrame:
    """Parse and materialize a ``"products"`` or ``"ratings"`` file for reuse. Only malformed lines keep raw text."""
    parsed = _PARSERS[dataset](read_lines(spark, location)).withColumn(
        "body", F.expr("nvl2(reason, body, NULL)")
    )
    return materialize(parsed).withColumns(
        {"dataset": F.lit(dataset), "source": F.lit(str(location))}
    )


def get_malformed_lines(*parsed_dfs: DataFrame) -> DataFrame:
    """Return the malformed lines of the parsed files, each with its rejection reason and source."""
    return reduce(
        DataFrame.union,
        (
            filter_malformed(df).select(tables.REJECTED_LINES.columns)
            for df in parsed_dfs
        ),
    )


def store_ratings(store: Store, ratings: DataFrame, run_id: str | None = None) -> None:
    """Overwrite both sorted ratings tables: one for lookup by user and one for lookup by product."""
    for table in _RATING_TABLES_BY_KIND.values():
        store.replace(table, ratings.select(*RATING_COLUMNS), run_id)


def ratings_of(store: Store, kind: str, wanted_id: int) -> DataFrame:
    """Return the ratings for one ``"user"`` or ``"product"``, reading only pages that may contain the ID."""
    return store.read(
        _RATING_TABLES_BY_KIND[kind],
        KeyLookup(
            create_small_dataframe(store.spark, [(wanted_id,)], f"{kind}_id bigint")
        ),
    )


def summarize_ratings_for_keys(store: Store, kind: str, df: DataFrame) -> DataFrame:
    """Return the rating count, distinct counterpart count and latest timestamp for each user or product in ``df``."""
    key, counterpart_key = (
        ("user_id", "product_id") if kind == "user" else ("product_id", "user_id")
    )
    lookup_keys = df.select(key).dropna().distinct()
    ratings = store.read(_RATING_TABLES_BY_KIND[kind], KeyLookup(lookup_keys))
    num_partitions = task_count(
        store.spark, estimate_source_bytes(ratings) / _BYTES_PER_TASK
    )
    grouped = ratings.repartition(num_partitions, key, counterpart_key).groupBy(key)
    summary = grouped.agg(
        F.count("*").alias("rating_count"),
        F.count_distinct(counterpart_key).alias("partner_count"),
        F.max("ts").alias("last_ts"),
    )
    result = lookup_keys.join(summary, key, "left").fillna(
        0, ["rating_count", "partner_count"]
    )
    return result.select(F.lit(kind).alias("kind"), "*").withColumnRenamed(key, "id")


def get_input_file_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the archived catalog and ratings input lines under ``data_dir``."""
    return f"{data_dir}/product_lines.parquet", f"{data_dir}/rating_lines.parquet"


def load_catalog_and_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both input files and return the union of the resulting products and ratings tables."""
    store = Store.over(spark, data_dir)
    load_files(store, *get_input_file_paths(data_dir))
    products = store.read(tables.PRODUCTS).selectExpr(
        "'products' AS dataset", "* EXCEPT (row_id)"
    )
    ratings = store.read(tables.RATINGS).selectExpr("'ratings' AS dataset", "*")
    return products.unionByName(ratings, allowMissingColumns=True)


def validate_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both input files and return each malformed line with its rejection reason."""
    store = Store.over(spark, data_dir)
    validate_files(store, *get_input_file_paths(data_dir))
    return store.read(tables.INVALID_LINES).drop("source")


def keyed_rating_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted ratings tables, then summarize the ratings for each user and product in the live events."""
    store = Store.over(spark, data_dir)
    store_ratings(store, store.read(tables.RATINGS))
    events = store.read(tables.RATING_EVENTS)
    return summarize_ratings_for_keys(store, "user", events).union(
        summarize_ratings_for_keys(store, "product", events)
    )
