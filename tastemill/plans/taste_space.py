"""Product embedding analysis: clustering, similar-pair count estimation and cold-start vector prediction."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.defaults import SEED, STORED_MODEL_RANK
from tastemill.functions.numbers import hash_bucket
from tastemill.functions.text import tokenize_tags
from tastemill.functions.vectors import dot, is_nonzero, squared_distance
from tastemill.operators.cleaning import (
    get_latest_catalog,
    normalize_factors,
    filter_valid_vectors,
)
from tastemill.operators.matrices import to_matrix
from tastemill.operators.positions import with_position
from tastemill.sources import tables
from tastemill.sources.scratch import materialize, create_small_dataframe
from tastemill.sources.store import Store

_NUM_CLUSTERS = 20
_POINTS_PER_TASK = 100_000
_THRESHOLD_PERCENTS = tuple(range(10, 100, 10))
# This many comparisons per product keep the standard error below max(10% of the pair count, product count) / 5.
_SAMPLED_PARTNERS = 1024
# Sentinel token shared by all products in the tag model; real tokens are never empty.
_GLOBAL_TOKEN = ""


def cluster_products(
    factors: DataFrame, num_clusters: int = _NUM_CLUSTERS, rank: int = STORED_MODEL_RANK
) -> DataFrame:
    """Cluster normalized product vectors with k-means, identifying each cluster by its smallest product id."""
    points = materialize(normalize_factors(factors, rank)).withColumn(
        "point", array_to_vector(F.col("features"))
    )
    if num_points := points.count():
        # Initialization depends on partitioning and row order, so derive both from the data for reproducibility.
        num_partitions = max(4, ceil(num_points / _POINTS_PER_TASK))
        partitioned = points.repartition(
            num_partitions, "product_id"
        ).sortWithinPartitions("product_id")
        model = KMeans(
            k=num_clusters, seed=SEED, featuresCol="point", predictionCol="cluster"
        ).fit(partitioned)
        assigned = model.transform(points)
    else:
        assigned = points.withColumn("cluster", F.lit(0))
    summary = assigned.groupBy("cluster").agg(
        F.min("product_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        _weighted_vector_mean("features").alias("centre"),
    )
    distance = squared_distance("features", "centre").alias("squared_distance")
    return assigned.join(F.broadcast(summary), "cluster").select(
        "product_id", "cluster_id", "cluster_size", distance
    )


def estimate_similar_pairs(
    factors: DataFrame, rank: int = STORED_MODEL_RANK
) -> DataFrame:
    """Estimate the number of ordered pairs in a similarity table at cosine thresholds from 10% to 90%.

    Products are hashed into buckets of a fixed target size. The pairs within buckets are a uniform sample of all
    pairs, so the cost scales linearly with catalog size.
    """
    points = materialize(normalize_factors(factors, rank))
    num_products = points.count()

    def count_pairs(group: pa.Table) -> pa.Table:
        vectors = to_matrix(group["features"], rank)
        cosines = (vectors @ vectors.T)[np.triu_indices(len(vectors), 1)]
        counts = [
            np.count_nonzero(cosines > percent / 100) for percent in _THRESHOLD_PERCENTS
        ]
        return pa.table(
            {
                "percent": _THRESHOLD_PERCENTS,
                "similar": counts,
                "compared": [len(cosines)] * len(counts),
            }
        )

    schema = "percent bigint, similar bigint, compared bigint"
    bucket = hash_bucket(max(1, ceil(num_products / _SAMPLED_PARTNERS)), "product_id")
    grouped = points.withColumn("hand", bucket).groupBy("hand")
    zero_counts = create_small_dataframe(
        factors.sparkSession,
        [(percent, 0, 0) for percent in _THRESHOLD_PERCENTS],
        schema,
    )
    similar_fraction = F.expr("coalesce(try_divide(sum(similar), sum(compared)), 0)")
    return (
        grouped.applyInArrow(count_pairs, schema)
        .union(zero_counts)
        .groupBy(F.col("percent").cast("int").alias("threshold_percent"))
        .agg(
            F.lit(num_products).cast("bigint").alias("product_count"),
            F.rint(similar_fraction * float(num_products * (num_products - 1)))
            .cast("bigint")
            .alias("pair_estimate"),
        )
    )


def predict_vectors_from_tags(
    products: DataFrame, factors: DataFrame, rank: int = STORED_MODEL_RANK
) -> DataFrame:
    """Predict each catalog product's vector from its tags, as ``(product_id, is_cold, is_held_out, features)``.

    A token's centroid is the mean vector of the products with that token. A prediction is a weighted mean of these
    centroids, giving more weight to tokens whose products have similar vectors. A random 20% of the products with
    a vector are held out of training for evaluation.
    """
    catalog = get_latest_catalog(products).select(
        "product_id", F.sort_array(tokenize_tags("tags")).alias("tokens")
    )
    catalog = materialize(catalog)
    labeled = catalog.join(
        filter_valid_vectors(factors, rank).filter(is_nonzero("features")), "product_id"
    )
    labeled = with_position(
        labeled, [F.xxhash64(F.lit(SEED), "product_id"), "product_id"]
    )
    labeled = labeled.withColumn(
        "is_held_out", F.col("position") <= labeled.count() // 5
    )

    tokens_with_global = F.array_append("tokens", _GLOBAL_TOKEN)
    training = labeled.filter("NOT is_held_out").withColumn(
        "energy", dot("features", "features", rank)
    )
    centroids = (
        training.withColumn("token", F.explode(F.array_distinct(tokens_with_global)))
        .groupBy("token")
        .agg(
            _weighted_vector_mean("features").alias("centre"),
            F.avg("energy").alias("energy"),
            F.count("*").alias("examples"),
        )
    )
    # Fraction of the products' mean squared norm explained by the token's centroid, with shrinkage for rare tokens.
    coherence = F.try_divide(dot("centre", "centre", rank), "energy") * F.expr(
        "examples / (examples + 2)"
    )
    centroids = centroids.select(
        "token", "centre", F.greatest(F.pow(coherence, 2), F.lit(1e-9)).alias("trust")
    )

    # Predict once per distinct bag of tokens so that equal bags get bit-identical vectors.
    bags = (
        catalog.select("tokens")
        .distinct()
        .withColumn("bag", F.expr("unhex(sha2(array_join(tokens, '|'), 256))"))
    )
    bag_centroids = bags.select(
        "bag", F.explode(tokens_with_global).alias("token")
    ).join(centroids, "token")
    predictions = bags.join(
        bag_centroids.groupBy("bag").agg(
            _weighted_vector_mean("centre", F.col("trust")).alias("predicted")
        ),
        "bag",
    )
    return (
        catalog.join(predictions, "tokens", "left")
        .join(labeled.select("product_id", "is_held_out"), "product_id", "left")
        .selectExpr(
            "product_id",
            "is_held_out IS NULL AS is_cold",
            "coalesce(is_held_out, false) AS is_held_out",
            f"coalesce(predicted, array_repeat(0D, {rank})) AS features",
        )
    )


def _weighted_vector_mean(column: str, weight: Column | None = None) -> Column:
    return vector_to_array(Summarizer.mean(array_to_vector(F.col(column)), weight))


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the exported model's product vectors."""
    return cluster_products(Store.over(spark, data_dir).read(tables.PRODUCT_FACTORS))


def approx_similarity_table_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the exported model's similarity table at each threshold, without building it."""
    return estimate_similar_pairs(
        Store.over(spark, data_dir).read(tables.PRODUCT_FACTORS)
    )


def cold_product_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a factor vector for every catalog product using only its tags."""
    store = Store.over(spark, data_dir)
    return predict_vectors_from_tags(
        store.read(tables.PRODUCTS), store.read(tables.PRODUCT_FACTORS)
    )
