"""Compute recommendations from model factors: top products per user, top users per product, and similar products."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.defaults import LIST_SIZE, SIMILARITY_THRESHOLD, STORED_MODEL_RANK
from tastemill.operators.cleaning import (
    catalog_ids,
    normalize_factors,
    rated_pairs,
    filter_valid_vectors,
)
from tastemill.operators.ranking import flatten, flatten_neighbours
from tastemill.operators.search import (
    all_matches,
    approximate_matches,
    best_matches,
    cell_index,
    direction_index,
    sketch_block_rows,
    sketch_index,
    vector_block_rows,
    vector_index,
)
from tastemill.sources import tables
from tastemill.sources.scratch import materialize
from tastemill.sources.store import Store

# Only products with a predicted score strictly above this are recommended.
_SCORE_THRESHOLD = 0.0


def load_model_factors(
    store: Store, rank: int = STORED_MODEL_RANK
) -> tuple[DataFrame, DataFrame]:
    """Load the valid user and product factor vectors of the exported model."""
    users = store.read(tables.USER_FACTORS)
    products = store.read(tables.PRODUCT_FACTORS)
    return filter_valid_vectors(users, rank), filter_valid_vectors(products, rank)


def top_predictions(
    queries: DataFrame,
    items: DataFrame,
    rank: int,
    k: int = LIST_SIZE,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Return the exact top ``k`` items with a positive predicted score for each query vector.

    ``exclude`` holds ``(user_id, product_id)`` pairs to filter out before selecting the top ``k``.
    """
    index = sketch_index(items, queries, rank, k if exclude is None else None)
    return best_matches(index, queries, k, _SCORE_THRESHOLD, exclude)


def product_neighbours(
    products: DataFrame,
    rank: int,
    k: int | None = None,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return ``(product_id, recs)`` with all (or the top ``k``) neighbours above the cosine similarity threshold."""
    unit_vectors = materialize(normalize_factors(products, rank))
    if k is None:
        # A single block yields complete lists in the scoring task; multiple blocks need a shuffle to merge results.
        return all_matches(
            vector_index(unit_vectors, rank, block_rows=vector_block_rows(rank)),
            unit_vectors,
            threshold,
        )
    return best_matches(
        direction_index(unit_vectors, rank, k), unit_vectors, k, threshold
    )


def write_user_lists(
    store: Store, rank: int = STORED_MODEL_RANK, k: int = LIST_SIZE
) -> None:
    """Overwrite ``user_recs`` using the exported model. Already-rated products are not excluded."""
    store.replace(
        tables.USER_RECS, top_predictions(*load_model_factors(store, rank), rank, k)
    )


def write_similar_products(
    store: Store, rank: int = STORED_MODEL_RANK, threshold: float = SIMILARITY_THRESHOLD
) -> None:
    """Overwrite ``neighbour_lists`` with the exported model's full similarity table."""
    store.replace(
        tables.NEIGHBOUR_LISTS,
        product_neighbours(store.read(tables.PRODUCT_FACTORS), rank, None, threshold),
    )


def user_top_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's top products from the exported model and read them back."""
    store = Store.over(spark, data_dir)
    write_user_lists(store)
    return flatten(store.read(tables.USER_RECS))


def user_top_unseen_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top catalog products, excluding those they have already rated."""
    store = Store.over(spark, data_dir)
    users, products = load_model_factors(store)
    candidates = products.join(catalog_ids(store.read(tables.PRODUCTS)), "product_id")
    return flatten(
        top_predictions(
            users,
            candidates,
            STORED_MODEL_RANK,
            exclude=rated_pairs(store.read(tables.RATINGS)),
        )
    )


def product_top_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top users by predicted score, excluding those who have already rated it."""
    store = Store.over(spark, data_dir)
    users, products = load_model_factors(store)
    return flatten(
        top_predictions(
            products,
            users,
            STORED_MODEL_RANK,
            exclude=rated_pairs(store.read(tables.RATINGS)),
        )
    )


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exported model's full similarity table and read it back as product pairs."""
    store = Store.over(spark, data_dir)
    write_similar_products(store)
    return flatten_neighbours(store.read(tables.NEIGHBOUR_LISTS)).drop("rank")


def approx_user_top_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate top products, scoring only a few index cells per user."""
    users, products = load_model_factors(Store.over(spark, data_dir))
    index = cell_index(
        products, STORED_MODEL_RANK, LIST_SIZE, sketch_block_rows(STORED_MODEL_RANK)
    )
    recs = approximate_matches(index, users, LIST_SIZE, _SCORE_THRESHOLD)
    return flatten(recs).select("user_id", "product_id", "score", "rank")


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's approximate nearest neighbours, searching only nearby index cells."""
    unit_vectors = materialize(
        normalize_factors(Store.over(spark, data_dir).read(tables.PRODUCT_FACTORS))
    )
    recs = approximate_matches(
        cell_index(unit_vectors, STORED_MODEL_RANK, LIST_SIZE),
        unit_vectors,
        LIST_SIZE,
        SIMILARITY_THRESHOLD,
    )
    return flatten_neighbours(recs).select(
        "product_id", "similar_id", "similarity", "rank"
    )
