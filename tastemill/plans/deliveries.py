"""Incremental merges of incoming data into the stored tables. Each is idempotent and writes only changed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators.cleaning import get_latest_catalog, is_complete
from tastemill.operators.positions import with_position
from tastemill.operators.ranking import get_latest_by_key
from tastemill.plans.loading import (
    get_malformed_lines,
    get_input_file_paths,
    parse_file,
)
from tastemill.sources import tables
from tastemill.sources.formats import (
    PRODUCT_TEXT_FIELDS,
    RATING_COLUMNS,
    accepted,
    extract_category_names,
    parse_product_lines,
)
from tastemill.sources.lines import read_lines
from tastemill.sources.lookups import bloom_filter
from tastemill.sources.merges import upsert_newer
from tastemill.sources.scratch import materialize
from tastemill.sources.store import Store

# The latest rating takes precedence. On equal timestamps, an event overrides a stored row, whose event_id is null.
_PRECEDENCE_COLS = ["ts", "event_id", "score"]


def get_latest_delivered_products(parsed_lines: DataFrame) -> DataFrame:
    """Return the last valid input line for each product."""
    return get_latest_by_key(accepted(parsed_lines), ["product_id"], ["line_id"])


def merge_catalog(store: Store, product_file: str, run_id: str | None = None) -> None:
    """Upsert a catalog file without deleting rows. Record each incoming product's outcome in ``catalog_changes``."""
    parsed_lines = parse_file(store.spark, "products", product_file)
    products = store.read(tables.PRODUCTS)
    text_fields = F.struct(*PRODUCT_TEXT_FIELDS)
    existing = get_latest_catalog(products).select(
        "product_id", text_fields.alias("stored")
    )
    outcome = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.col("stored") == text_fields, "unchanged")
        .otherwise("updated")
    )
    compared = (
        get_latest_delivered_products(parsed_lines)
        .join(existing, "product_id", "left")
        .withColumn("outcome", outcome)
    )
    incoming = with_position(compared.drop("stored"), ["line_id"])

    quarantine_malformed_lines(store, parsed_lines)
    store.replace(tables.CATALOG_CHANGES, incoming, run_id)
    max_row_id = products.agg(F.max("row_id")).first()[0] or 0
    changed = incoming.filter("outcome <> 'unchanged'").withColumn(
        "row_id", F.col("position") + max_row_id
    )
    store.upsert(tables.PRODUCTS, changed, run_id)


def category_directory(lines: DataFrame) -> DataFrame:
    """Return each category's most frequent name in a catalog file, its mention count, and that name's share.

    Category names are not retained by the regular load.
    """
    name_counts = (
        extract_category_names(parse_product_lines(lines))
        .groupBy("category", "category_name")
        .count()
    )
    return name_counts.groupBy("category").agg(
        F.expr("min(struct(-count, category_name)).category_name AS category_name"),
        F.expr("sum(count) AS mention_count"),
        F.expr("max(count) / sum(count) AS name_share"),
    )


def append_ratings(store: Store, rating_file: str, run_id: str | None = None) -> None:
    """Deduplicate a file's ratings and append those not already stored. Existing rows are unchanged.

    Each sorted copy of the ratings is checked independently, so a rerun recovers from a failure between the writes.
    """
    parsed_lines = parse_file(store.spark, "ratings", rating_file)
    quarantine_malformed_lines(store, parsed_lines)
    incoming = materialize(accepted(parsed_lines).select(*RATING_COLUMNS).distinct())
    secondary_tables = (
        [tables.RATINGS_BY_PRODUCT] if store.version(tables.RATINGS_BY_PRODUCT) else []
    )
    for table in [tables.RATINGS, *secondary_tables]:
        store.append(table, find_new_rows(store.read(table), incoming), run_id)


def find_new_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows that are not in ``existing``.

    A Bloom filter drops nearly all non-matching existing rows before the shuffle.
    """
    return incoming.join(
        bloom_filter(incoming)(existing).distinct(), incoming.columns, "left_anti"
    )


def quarantine_malformed_lines(store: Store, parsed_lines: DataFrame) -> None:
    """Append a file's malformed lines to ``rejected_lines``, skipping those recorded by a previous run."""
    store.append(
        tables.REJECTED_LINES,
        get_malformed_lines(parsed_lines).subtract(store.read(tables.REJECTED_LINES)),
    )


def start_current_scores(store: Store) -> None:
    """Initialize ``current_scores`` with the latest complete stored rating for each user and product."""
    ratings = (
        store.read(tables.RATINGS)
        .filter(is_complete())
        .withColumn("event_id", F.lit(None).cast("bigint"))
    )
    store.replace(
        tables.CURRENT_SCORES,
        get_latest_by_key(ratings, tables.CURRENT_SCORES.key, _PRECEDENCE_COLS),
    )


def merge_events(store: Store, events: DataFrame) -> None:
    """Upsert complete events into ``current_scores``, replacing existing rows only with newer events."""
    upsert_newer(
        store, tables.CURRENT_SCORES, events.filter(is_complete()), _PRECEDENCE_COLS
    )


def merge_catalog_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incoming file into a copy of the catalog and return it with each product's merge outcome."""
    store = Store.over(spark, data_dir)
    store.replace(tables.PRODUCTS, get_latest_catalog(store.read(tables.PRODUCTS)))
    merge_catalog(store, get_input_file_paths(data_dir)[0])
    merged = store.read(tables.PRODUCTS).join(
        store.read(tables.CATALOG_CHANGES), "product_id", "left"
    )
    return merged.fillna({"outcome": "kept"}).drop("row_id")


def category_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a display name for each category id in the incoming catalog file."""
    return category_directory(read_lines(spark, get_input_file_paths(data_dir)[0]))


def append_rating_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incoming file to a copy of the stored ratings and return the newly added rows."""
    store = Store.over(spark, data_dir)
    store.replace(tables.RATINGS, store.read(tables.RATINGS))
    append_ratings(store, get_input_file_paths(data_dir)[1])
    return store.last_appended(tables.RATINGS)


def merge_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest score for each user and product across stored ratings and live events."""
    store = Store.over(spark, data_dir)
    start_current_scores(store)
    merge_events(store, store.read(tables.RATING_EVENTS))
    return store.read(tables.CURRENT_SCORES).selectExpr(
        *RATING_COLUMNS, "nvl2(event_id, 'event', 'stored') AS origin"
    )
