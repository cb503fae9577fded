"""Matrix factorization with alternating least squares (ALS): training and prediction.

Every fit uses ``least_squares``, so the same ratings produce the same model at any scale. Spark ML's estimator is
unsuitable: it requires 32-bit ids, holds all ratings for an id in a single task, always initializes randomly and fits
one hyperparameter setting at a time.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.defaults import MODEL_ITERATIONS, MODEL_RANK, MODEL_REG, SEED
from tastemill.functions.numbers import hash_bucket
from tastemill.functions.vectors import dot
from tastemill.operators.blocks import BlockPartitioner
from tastemill.operators.cleaning import rated_pairs, scored_ratings
from tastemill.operators.least_squares import (
    LeastSquares,
    both_equations,
    gram_matrix,
    unpacked,
)
from tastemill.operators.matrices import values
from tastemill.operators.ridge import Setting, Stack
from tastemill.session import parallelism, repartition_if_small
from tastemill.sources.scratch import (
    ScratchArea,
    materialize,
    scratch_scope,
    materialize_and_release_shuffles,
)

ENTITY_TYPES = ("user", "product")
# Maximum total rank of the settings fitted together in one pass.
_RANKS_PER_PASS = 600
# Target shuffle size per step. Large inputs fit fewer settings per pass, down to the highest-rank setting alone.
_STEP_BYTES = 2 << 30
# Memory budget for each side's vectors in a prediction task, and the fixed overhead per vector, in bytes.
_TILE_BYTES, _VECTOR_OVERHEAD = 128 << 20, 80
# Up to this many product bands, replicating vectors to all their tiles is cheaper than finding which tiles need them.
_FEW_BANDS = 3


@dataclass(frozen=True)
class FactorModel:
    """The ``(user_id, features)`` and ``(product_id, features)`` factors, with their training hyperparameters."""

    users: DataFrame
    products: DataFrame
    rank: int
    reg: float
    iterations: int
    seed: int


def union_users_and_products(users: DataFrame, products: DataFrame) -> DataFrame:
    """Union per-user and per-product rows into one DataFrame keyed by ``kind`` and ``id``."""
    entity_dfs = [
        df.select(F.lit(kind).alias("kind"), "*").withColumnRenamed(f"{kind}_id", "id")
        for kind, df in zip(ENTITY_TYPES, (users, products))
    ]
    return entity_dfs[0].unionByName(entity_dfs[1], allowMissingColumns=True)


def explode_rating_entities(ratings: DataFrame) -> DataFrame:
    """Return two ``(kind, id)`` rows per rating: one for its user and one for its product."""
    return ratings.selectExpr(
        "stack(2, 'user', user_id, 'product', product_id) AS (kind, id)"
    )


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Return ``(kind, id, rating_count)`` for every user and product in the ratings."""
    return (
        explode_rating_entities(ratings)
        .groupBy("kind", "id")
        .agg(F.count("*").alias("rating_count"))
    )


def aggregate_pair_scores(ratings: DataFrame) -> DataFrame:
    """Count and sum the valid scores per user and product, giving the sufficient statistics for least squares."""
    grouped = scored_ratings(ratings).groupBy("user_id", "product_id")
    totals = grouped.agg(F.count("*").alias("ratings"), F.sum("score").alias("target"))
    return totals.withColumn("weight", F.col("ratings").cast("double"))


def fit(
    ratings: DataFrame,
    rank: int = MODEL_RANK,
    reg: float = MODEL_REG,
    iterations: int = MODEL_ITERATIONS,
    seed: int = SEED,
    block_rows: int | None = None,
) -> FactorModel:
    """Fit an explicit-feedback model, regularizing each vector by ``reg`` times its rating count.

    Product factors are updated last. ``block_rows`` controls task size and does not affect the result.
    """
    pairs = materialize_and_release_shuffles(aggregate_pair_scores(ratings))
    stack = Stack((Setting(rank, reg),))
    solvers = both_equations(pairs, stack, block_rows)
    users, products = _run_als_iterations(
        solvers, init_product_factors(pairs, stack, seed), stack, iterations
    )
    return _unpack_model(users, products, stack, iterations, seed)


def fit_implicit(
    ratings: DataFrame,
    rank: int = 64,
    reg: float = 0.5,
    alpha: float = 10.0,
    iterations: int = 4,
    seed: int = SEED,
) -> FactorModel:
    """Fit an implicit-feedback model that ignores rating scores (Hu, Koren and Volinsky, 2008).

    Unrated pairs have preference 0 and confidence 1. Rated pairs have preference 1 and confidence
    ``1 + alpha * log2(1 + rating count)``.
    """
    weight_sql = f"{float(alpha)}D * log2(1 + count)"
    pair_counts = rated_pairs(ratings).groupBy("user_id", "product_id").count()
    pairs = pair_counts.selectExpr(
        "user_id",
        "product_id",
        "1L AS ratings",
        f"{weight_sql} AS weight",
        f"1 + {weight_sql} AS target",
    )
    pairs = materialize_and_release_shuffles(pairs)
    stack = Stack((Setting(rank, reg),), np.float32)
    initial_factors = init_product_factors(pairs, stack, seed, lowest=-1.0)
    users, products = _run_als_iterations(
        both_equations(pairs, stack), initial_factors, stack, iterations, implicit=True
    )
    return _unpack_model(users, products, stack, iterations, seed)


def holdout_errors(
    train: DataFrame,
    test: DataFrame,
    settings: Sequence[Setting],
    iterations: int = MODEL_ITERATIONS,
    seed: int = SEED,
) -> Iterator[dict[Setting, tuple[int, float | None]]]:
    """Fit each setting on ``train`` and yield the number of ``test`` ratings it can score and their RMSE.

    Settings are batched into a few passes, and those in a pass share every scan and shuffle of the ratings.
    Results are yielded as each pass completes.
    """
    pairs = materialize_and_release_shuffles(aggregate_pair_scores(train))
    stacks = list(_batch_settings(settings, pairs.count()))
    solvers = both_equations(pairs, max(stacks, key=lambda stack: stack.width))
    for stack in stacks:
        with scratch_scope(pairs.sparkSession):
            users, products = _run_als_iterations(
                solvers, init_product_factors(pairs, stack, seed), stack, iterations
            )
            errors = _evaluate_stack(test, users, products, stack)
        yield errors


def with_predictions(
    df: DataFrame, users: DataFrame, products: DataFrame, rank: int, how: str = "inner"
) -> DataFrame:
    """Add the unclipped dot product as ``prediction``, plus flags for whether the user and product have factors.

    With ``how="left"``, rows with missing factors are kept with a null prediction.
    """
    users = users.selectExpr("user_id", "features AS taste")
    products = products.selectExpr("product_id", "features AS traits")
    if df.isStreaming:
        joined = df.join(users, "user_id", how).join(products, "product_id", how)
    else:
        joined = _join_factors_by_tile(
            df, users, products, _TILE_BYTES // (8 * rank + _VECTOR_OVERHEAD), how
        )
    return joined.select(
        *df.columns,
        F.isnotnull("taste").alias("user_known"),
        F.isnotnull("traits").alias("product_known"),
        dot("taste", "traits", rank).alias("prediction"),
    )


def _join_factors_by_tile(
    df: DataFrame, users: DataFrame, products: DataFrame, tile_rows: int, how: str
) -> DataFrame:
    """Join both factor tables within (user band, product band) tiles to avoid shuffling rows with vectors attached."""
    num_product_bands = max(1, ceil(products.count() / tile_rows))
    num_user_bands = max(
        ceil(users.count() / tile_rows),
        ceil(parallelism(df.sparkSession) / num_product_bands),
    )
    user_band = hash_bucket(num_user_bands, "user_id")
    product_band = hash_bucket(num_product_bands, "product_id")
    partitioner = BlockPartitioner(num_user_bands * num_product_bands)
    df = df.withColumn("block", user_band * num_product_bands + product_band)
    if num_product_bands <= _FEW_BANDS:
        users = users.withColumn(
            "block",
            F.explode(
                F.sequence(
                    user_band * num_product_bands,
                    (user_band + 1) * num_product_bands - 1,
                )
            ),
        )
        product_blocks = F.sequence(
            product_band, F.lit(partitioner.count - 1), F.lit(num_product_bands)
        )
        products = products.withColumn("block", F.explode(product_blocks))
    else:
        # Replicate vectors only to the blocks that need them, so each side's copies never outnumber the input rows.
        df = materialize_and_release_shuffles(df)
        users = _replicate_to_blocks(users, df)
        products = _replicate_to_blocks(products, df)
    df = partitioner.place(df).join(partitioner.hold(users), ["block", "user_id"], how)
    return df.join(partitioner.hold(products), ["block", "product_id"], how)


def _replicate_to_blocks(vectors: DataFrame, df: DataFrame) -> DataFrame:
    """Replicate each vector to every ``block`` in which ``df`` references its id."""
    join_key = vectors.columns[0]
    blocks_by_id = df.groupBy(join_key).agg(F.collect_set("block").alias("block"))
    return vectors.join(blocks_by_id, join_key).withColumn("block", F.explode("block"))


def _batch_settings(settings: Sequence[Setting], pair_count: int) -> Iterator[Stack]:
    rank_budget = _STEP_BYTES // (np.dtype(np.float32).itemsize * max(pair_count, 1))
    ranks_per_pass = min(
        _RANKS_PER_PASS, max(rank_budget, *(setting.rank for setting in settings))
    )
    batch: list[Setting] = []
    for setting in settings:
        if batch and sum(other.rank for other in batch) + setting.rank > ranks_per_pass:
            yield Stack(tuple(batch), np.float32)
            batch = []
        batch.append(setting)
    yield Stack(tuple(batch), np.float32)


def _run_als_iterations(
    solvers: tuple[LeastSquares, LeastSquares],
    products: DataFrame,
    stack: Stack,
    iterations: int,
    implicit: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Run ALS, updating users and then products in each iteration, and return the packed factors of both.

    Disk usage is limited to one step's shuffle files and two iterations' factors at a time.
    """
    user_solver, product_solver = solvers

    def update_factors(solver: LeastSquares, fixed_factors: DataFrame) -> DataFrame:
        return materialize_and_release_shuffles(
            solver.solve(
                fixed_factors,
                stack,
                gram_matrix(fixed_factors, stack) if implicit else None,
            )
        )

    current_scratch = ScratchArea(products.sparkSession)
    previous_scratch = ScratchArea(products.sparkSession)
    for _ in range(1, iterations):
        with current_scratch.in_use():
            products = update_factors(
                product_solver, update_factors(user_solver, products)
            )
        previous_scratch.clear()
        current_scratch, previous_scratch = previous_scratch, current_scratch
    users = update_factors(user_solver, products)
    previous_scratch.clear()
    return users, update_factors(product_solver, users)


def _evaluate_stack(
    test: DataFrame, users: DataFrame, products: DataFrame, stack: Stack
) -> dict[Setting, tuple[int, float | None]]:
    offsets = np.cumsum([0, *(setting.rank for setting in stack.settings[:-1])])

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = stack.matrix(batch["user"]) * stack.matrix(batch["product"])
            errors = values(batch["score"])[:, None] - np.add.reduceat(
                terms, offsets, axis=1, dtype=np.float64
            )
            columns = [
                np.arange(len(offsets)),
                np.full(len(offsets), len(batch)),
                (errors * errors).sum(axis=0),
            ]
            yield pa.record_batch(columns, ["place", "scored", "squared"])

    joined = repartition_if_small(test).join(users.toDF("user_id", "user"), "user_id")
    joined = joined.join(products.toDF("product_id", "product"), "product_id").select(
        "score", "user", "product"
    )
    partial_sums = joined.mapInArrow(
        sum_squared_errors, "place bigint, scored bigint, squared double"
    ).groupBy("place")
    totals = materialize_and_release_shuffles(
        partial_sums.agg(
            F.expr("sum(scored) AS n"),
            F.expr("sqrt(sum(squared) / sum(scored)) AS rmse"),
        )
    ).collect()
    metrics = {i: (count, rmse) for i, count, rmse in totals}
    return {
        setting: metrics.get(i, (0, None)) for i, setting in enumerate(stack.settings)
    }


def init_product_factors(
    pairs: DataFrame, stack: Stack, seed: int, lowest: float = 0.0
) -> DataFrame:
    """Draw product factors uniformly from ``[lowest, 1)`` by hashing the id and seed, then scale to about unit norm."""
    uniform_sql = f"{lowest}D + {1 - lowest}D * shiftrightunsigned(xxhash64({seed}L, product_id, i), 11) / pow(2, 53)"
    factor_exprs = (
        f"flatten(array_repeat(transform(sequence(1, {rank}), i -> ({uniform_sql}) * sqrt(3 / {rank})), {len(regs)}))"
        for _, rank, regs in stack.by_rank()
    )
    product_ids = pairs.select("product_id").distinct()
    return product_ids.selectExpr(
        "product_id AS id", f"concat({', '.join(factor_exprs)}) AS features"
    )


def _unpack_model(
    users: DataFrame, products: DataFrame, stack: Stack, iterations: int, seed: int
) -> FactorModel:
    (setting,) = stack.settings
    users = unpacked(users, stack, "user_id")
    products = unpacked(products, stack, "product_id")
    return FactorModel(
        materialize(users),
        materialize(products),
        setting.rank,
        setting.reg,
        iterations,
        seed,
    )
