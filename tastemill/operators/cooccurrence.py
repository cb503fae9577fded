"""Exact nearest-neighbour products by rater co-occurrence, avoiding pair explosion for the heaviest users.

A user who rated much of the catalog would generate a quadratic number of product pairs. Instead, each of the heaviest
users is assigned one bit, and each product gets a bitmask of those who rated it: their contribution to a pair's count
is the popcount of the two masks' bitwise AND. Masks are compared by a tiled search that keeps only each product's top
matches. Only the remaining, smaller baskets are counted pairwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numbers import hash_bucket, round_score
from tastemill.operators.ranking import flatten_neighbours, top_k
from tastemill.operators.search import best_matches, mask_index
from tastemill.operators.search.matching import BLOCK_ROWS
from tastemill.session import parallelism
from tastemill.sources.scratch import materialize, create_small_dataframe

_BASKET_SIZE = 256
_MASK_BITS = 4096
# Each bit is compared for every product pair, so it only pays off for users who rated over this fraction of products.
_MIN_DENSITY = 0.01


def co_rated_neighbours(
    pairs: DataFrame,
    k: int,
    min_shared: int,
    basket_size: int = _BASKET_SIZE,
    mask_bits: int = _MASK_BITS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find each product's top ``k`` neighbours from ``(user_id, product_id)`` rows.

    Returns ``(product_id, rank, similar_id, shared_raters, similarity)``, where ``similarity`` is the cosine
    similarity of the two sets of raters. Pairs must have at least ``min_shared`` raters in common.
    """
    pairs = materialize(pairs.distinct())
    heavy_users = materialize(
        pairs.groupBy("user_id").count().filter(f"count > {basket_size}")
    )
    count_threshold = _MIN_DENSITY * pairs.select("product_id").distinct().count()
    mask_users = (
        heavy_users.filter(F.col("count") > count_threshold)
        .orderBy(F.desc("count"), "user_id")
        .take(mask_bits)
    )
    user_bits = [(row.user_id, bit) for bit, row in enumerate(mask_users)]
    mask_words = range((max(len(mask_users), 1) + 63) // 64)
    pairs_with_bits = pairs.join(
        create_small_dataframe(
            pairs.sparkSession, user_bits, "user_id bigint, bit int"
        ),
        "user_id",
        "left",
    )
    mask_sql = ", ".join(
        f"bit_or(if(bit DIV 64 = {word}, shiftleft(1L, bit % 64), 0L))"
        for word in mask_words
    )
    agg_exprs = F.expr(f"array({mask_sql}) AS mask"), F.expr("count(*) AS size")
    products = materialize(pairs_with_bits.groupBy("product_id").agg(*agg_exprs))
    other_products = products.toDF("similar_id", "other_mask", "other_size")
    shared_bits_sql = " + ".join(
        f"bit_count(mask[{word}] & other_mask[{word}])" for word in mask_words
    )
    popcount_sql = " + ".join(f"bit_count(mask[{word}])" for word in mask_words)

    def keep_top_k(scored: DataFrame) -> DataFrame:
        return top_k(scored, ["product_id"], [F.desc("similarity"), "similar_id"], k)

    def with_similarity(pair_counts: DataFrame) -> DataFrame:
        candidates = pair_counts.join(products, "product_id").filter(
            f"count + {popcount_sql} >= {min_shared}"
        )
        joined = candidates.join(other_products, "similar_id")
        shared_counts = joined.withColumn(
            "shared_raters", F.expr(f"count + {shared_bits_sql}")
        )
        cosine = round_score(
            F.expr("shared_raters / sqrt(double(size) * other_size)")
        ).alias("similarity")
        eligible_pairs = shared_counts.filter(F.col("shared_raters") >= min_shared)
        return eligible_pairs.select(
            "product_id", "similar_id", "shared_raters", cosine
        )

    basket_matches = with_similarity(
        _count_cooccurrences(
            pairs_with_bits.filter("bit IS NULL"), heavy_users, basket_size
        )
    ).selectExpr(
        "stack(2, product_id, similar_id, similar_id, product_id) AS (product_id, similar_id)",
        "shared_raters",
        "similarity",
    )
    mask_candidates = products.filter(
        f"aggregate(mask, 0, (bits, word) -> bits + bit_count(word)) >= {min_shared}"
    )
    mask_neighbours = best_matches(
        mask_index(mask_candidates, len(mask_words), min_shared, k, block_rows),
        mask_candidates,
        k,
        0.0,
    )
    mask_matches = with_similarity(
        flatten_neighbours(mask_neighbours).selectExpr(
            "product_id", "similar_id", "0L AS count"
        )
    )
    # For a pair found by both paths, the mask-only count is too low, so take the maximum.
    grouped = (
        keep_top_k(basket_matches)
        .unionByName(keep_top_k(mask_matches))
        .groupBy("product_id", "similar_id")
    )
    merged = grouped.agg(
        F.max("shared_raters").alias("shared_raters"),
        F.max("similarity").alias("similarity"),
    )
    return keep_top_k(merged).select(
        "product_id", "rank", "similar_id", "shared_raters", "similarity"
    )


def _count_cooccurrences(
    pairs: DataFrame, heavy_users: DataFrame, basket_size: int
) -> DataFrame:
    """Count shared raters for each pair with ``product_id < similar_id``, splitting large baskets into chunks."""
    num_chunks = F.expr(f"coalesce(ceil(count / {basket_size}), 1L)")
    group_keys = [
        "user_id",
        num_chunks.alias("pieces"),
        hash_bucket(num_chunks, "product_id").alias("piece"),
    ]
    baskets = (
        pairs.join(heavy_users, "user_id", "left")
        .groupBy(*group_keys)
        .agg(F.expr("collect_list(product_id) AS basket"))
    )
    num_partitions = parallelism(pairs.sparkSession)
    within_chunk_pairs = (
        baskets.repartition(num_partitions, "user_id", "piece")
        .selectExpr("basket", "posexplode(basket) AS (place, a)")
        .selectExpr("a", "explode(slice(basket, 1, place)) AS b")
    )
    chunked_baskets = baskets.filter("pieces > 1")
    cross_chunk_pairs = (
        chunked_baskets.filter("piece > 0")
        .selectExpr(
            "user_id", "piece", "basket", "explode(sequence(0, piece - 1)) AS earlier"
        )
        .join(
            chunked_baskets.selectExpr(
                "user_id", "piece AS earlier", "basket AS earlier_basket"
            ),
            ["user_id", "earlier"],
        )
        .repartition(num_partitions, "user_id", "piece", "earlier")
        .selectExpr("explode(basket) AS a", "earlier_basket")
        .selectExpr("a", "explode(earlier_basket) AS b")
    )
    canonical_pairs = within_chunk_pairs.unionByName(cross_chunk_pairs).selectExpr(
        "least(a, b) AS product_id", "greatest(a, b) AS similar_id"
    )
    return canonical_pairs.groupBy("product_id", "similar_id").count()
