"""Exact top-k inner product search using branch and bound over columnar vectors (de Vries et al., 2002).

Each pair of a query block and an item block is processed in one task. Items are stored by dimension, and scores are
accumulated one band of dimensions at a time. The remaining dimensions can add at most the product of the two remaining
norms (Cauchy-Schwarz), so candidates that cannot reach their query's k-th best score are pruned before the next band.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.llm.arrays import unpack_list_array, concat_ranges, run_offsets
from tastemill.llm.corpus import deduplicate_by_key, materialize_and_release_shuffles
from tastemill.session import task_count

BLOCK_COMPONENTS = 1 << 21
_PAIRS_PER_BATCH = 1 << 20
_NUM_BANDS = 8
# Once at most this fraction of pairs remains, scoring a sparse list is cheaper than a dense matrix product.
_SPARSE_THRESHOLD = 1 / 16


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each ``embedding`` component to ``floor(scale * x)`` and return ``(vec_id, vector)`` as a scratch table.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. The rest are deduplicated by id,
    keeping the greatest vector. Extra columns are ignored.
    """
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS embedding"
    )
    finite = vectors.filter(F.forall("embedding", lambda x: F.abs(x) < float("inf")))
    quantized = finite.select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x * scale)).alias("vector")
    )
    return deduplicate_by_key(
        materialize_and_release_shuffles(quantized), "vec_id", "vector"
    )


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` top items per query as ``(query_id, rank, vec_id, score)``, excluding self-matches.

    Both inputs must be in the format returned by ``quantize``. Ties go to the smaller id. Shorter vectors, including
    empty ones, are zero-padded. If either input is empty, so is the result. Raises an error if a score could overflow
    64 bits.
    """
    spark = items.sparkSession
    shapes = (
        df.selectExpr("count(*)", "coalesce(max(size(vector)), 0)").first()
        for df in (queries, items)
    )
    (query_count, query_dim), (item_count, item_dim) = shapes
    dim = max(query_dim, item_dim, 1)
    num_query_blocks = max(ceil(query_count * dim / block_components), 1)
    num_item_blocks = max(
        ceil(item_count * dim / block_components),
        ceil(spark.sparkContext.defaultParallelism / num_query_blocks),
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ):
        # The aliases avoid ambiguous column references when both sides come from the same DataFrame.
        replicated = df.selectExpr(
            "vec_id AS vec_id",
            "vector AS vector",
            f"pmod(xxhash64(vec_id), {num_blocks}) AS {block_col}",
            f"explode(sequence(0L, {num_other_blocks - 1}L)) AS {other_block_col}",
        )
        num_partitions = task_count(spark, num_query_blocks * num_item_blocks)
        return replicated.repartition(
            num_partitions, "query_block", "item_block"
        ).groupBy("query_block", "item_block")

    candidates = (
        group_by_tile(
            queries, "query_block", num_query_blocks, "item_block", num_item_blocks
        )
        .cogroup(
            group_by_tile(
                items, "item_block", num_item_blocks, "query_block", num_query_blocks
            )
        )
        .applyInArrow(
            lambda left, right: _search_tile(left, right, dim, k),
            "query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class VerticalBlock:
    """Item vectors in columnar layout, with dimensions sorted by descending sum of squares and split into bands."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        dim_order = np.argsort(
            -np.square(vectors, dtype=float).sum(axis=0), kind="stable"
        )
        self._dimensions = np.array_split(dim_order, min(_NUM_BANDS, len(dim_order)))
        self._bands = self._cut(vectors)
        self._norms = _remaining_norms(self._bands)

    def survivors(
        self, query_ids: np.ndarray, vectors: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query indices, item indices and exact scores of the top-``k`` candidates left after pruning."""
        query_bands = self._cut(vectors)
        query_norms = _remaining_norms(query_bands)
        # Scores are integers but bounds are floats, so allow for rounding error.
        tolerance = 0.5 + 1e-12 * query_norms[0] * self._norms[0].max()
        band_iter = zip(query_bands, self._bands, query_norms[1:], self._norms[1:])

        is_candidate = query_ids[:, None] != self.ids
        partial_scores = np.zeros(is_candidate.shape, vectors.dtype)
        lower_bounds = np.full(len(vectors), -np.inf)
        for query_band, item_band, query_tail_norms, item_tail_norms in band_iter:
            partial_scores += query_band.T @ item_band
            if len(self.ids) > k:
                lower_bounds = np.maximum(
                    lower_bounds,
                    self._floors(
                        query_bands, np.where(is_candidate, partial_scores, -np.inf), k
                    )
                    - tolerance,
                )
            is_candidate &= (
                partial_scores + np.outer(query_tail_norms, item_tail_norms)
                >= lower_bounds[:, None]
            )
            if is_candidate.mean() <= _SPARSE_THRESHOLD:
                break

        query_idx, item_idx = np.nonzero(is_candidate)
        scores = partial_scores[query_idx, item_idx]
        for query_band, item_band, query_tail_norms, item_tail_norms in band_iter:
            for query_values, item_values in zip(query_band, item_band):
                scores += query_values[query_idx] * item_values[item_idx]
            keep = (
                scores + query_tail_norms[query_idx] * item_tail_norms[item_idx]
                >= lower_bounds[query_idx]
            )
            query_idx = query_idx[keep]
            item_idx = item_idx[keep]
            scores = scores[keep]
        return query_idx, item_idx, scores

    def _cut(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [
            np.ascontiguousarray(vectors[:, dimensions].T)
            for dimensions in self._dimensions
        ]

    def _floors(
        self, query_bands: list[np.ndarray], partial_scores: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a lower bound on each query's k-th best score: the minimum full score of its current top k items."""
        top_idx = np.argpartition(partial_scores, -k, axis=1)[:, -k:]
        band_scores = (
            np.einsum("dq,dqk->qk", query_band, item_band[:, top_idx])
            for query_band, item_band in zip(query_bands, self._bands)
        )
        return sum(band_scores).min(axis=1)


def _remaining_norms(bands: list[np.ndarray]) -> np.ndarray:
    """Return a matrix whose row b holds each vector's norm over ``bands[b:]``. The last row is zero."""
    squared_norms = [np.square(band, dtype=float).sum(axis=0) for band in bands]
    return np.sqrt(
        np.cumsum([np.zeros_like(squared_norms[0]), *reversed(squared_norms)], axis=0)
    )[::-1]


def _rows_to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    offsets, values = unpack_list_array(table["vector"])
    matrix = np.zeros((len(table), dim), np.int64)
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = values
    return matrix


def _choose_exact_dtype(queries: np.ndarray, items: np.ndarray) -> type:
    """Prefer float64, which multiplies fastest and is exact while sums fit in 53 bits; otherwise use int64."""
    score_bound = (
        np.linalg.norm(queries, axis=1).max() * np.linalg.norm(items, axis=1).max()
    )
    if score_bound >= 2**63:
        raise OverflowError(
            "Inner products of these vectors may not fit 64 bits; quantize with a smaller scale."
        )
    return np.float64 if score_bound < 2**52 else np.int64


def _search_tile(queries: pa.Table, items: pa.Table, dim: int, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(items):
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = _rows_to_matrix(queries, dim)
        item_vectors = _rows_to_matrix(items, dim)
        dtype = _choose_exact_dtype(query_vectors, item_vectors)
        block = VerticalBlock(items["vec_id"].to_numpy(), item_vectors.astype(dtype))
        batch_size = ceil(_PAIRS_PER_BATCH / len(items))
        for start in range(0, len(queries), batch_size):
            batch_ids = query_ids[start : start + batch_size]
            query_idx, item_idx, scores = block.survivors(
                batch_ids, query_vectors[start : start + batch_size].astype(dtype), k
            )
            offsets = run_offsets(query_idx)
            top_idx = np.lexsort((block.ids[item_idx], -scores, query_idx))[
                concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))
            ]
            results.append(
                np.stack(
                    [
                        batch_ids[query_idx[top_idx]],
                        block.ids[item_idx[top_idx]],
                        scores[top_idx].astype(np.int64),
                    ]
                )
            )
    return pa.table(dict(zip(("query_id", "vec_id", "score"), np.hstack(results))))
