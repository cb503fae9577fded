"""Exact search over any index: route queries to blocks, balance load across tiles, and merge partial results."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from math import ceil
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numbers import hash_bucket
from tastemill.operators.positions import with_position
from tastemill.operators.ranking import sort_by_score_desc, top_k
from tastemill.operators.search.tiles import Block, TileSearch
from tastemill.session import parallelism, task_count
from tastemill.sources.scratch import (
    materialize,
    materialize_and_release_shuffles,
    create_small_dataframe,
)

# Approximate number of items per block. A task holds only one block in memory: 26 MB at rank 50.
BLOCK_ROWS = 65_536
# A block that receives more queries than this is replicated across tasks, regardless of cluster size.
_VISITS_PER_TASK = 500_000
# If a block needs more replicas than this, items are repartitioned first to parallelize the replication.
_MAX_COPIES_PER_TASK = 16
# Safety margin on score bounds, so that rounding errors never prune a match.
SCORE_TOLERANCE = 1e-6


@dataclass
class Index(ABC):
    """Base class for search indexes that partition items into blocks.

    ``items`` has the columns ``id`` and ``block``; ``item`` is the name of the item id field in results.
    A visit is a row that routes one query to one block.
    """

    item: str
    items: DataFrame
    block_count: int
    open_block: Callable[[pa.Table], Block]
    block_rows: int = field(default=BLOCK_ROWS, kw_only=True)
    # True if the first pass searches its blocks exhaustively, so its results are reused and the second pass skips them.
    keeps_first_look: ClassVar[bool] = False

    @abstractmethod
    def prepare(self, queries: DataFrame) -> DataFrame:
        """Convert queries keyed by ``id`` to the format that the other methods expect."""

    @abstractmethod
    def visits(
        self, queries: DataFrame, threshold: float, floors: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per query and block whose scores may reach the query's ``floor`` (default ``threshold``).

        Multi-block visits are counted before the search runs, so routing is materialized with one row per query.
        """

    def promising_visits(self, queries: DataFrame, threshold: float) -> DataFrame:
        """Return the first-pass visits, which route each query only to where its best matches are most likely."""
        return self.visits(queries, threshold)


@dataclass
class SingleBlockIndex(Index):
    """Index for items known to fit in a single block, which needs no routing."""

    encode: Callable[[DataFrame], DataFrame] = lambda queries: queries

    def prepare(self, queries: DataFrame) -> DataFrame:
        return self.encode(queries)

    def visits(
        self, queries: DataFrame, threshold: float, floors: DataFrame | None = None
    ) -> DataFrame:
        return with_score_floor(queries, threshold, floors).withColumn(
            "block", F.lit(0)
        )


@dataclass
class LengthIndex(Index):
    """Index partitioned by descending ``length``, for scores bounded by query length times item length.

    The first block holds the most likely matches for every query. Later blocks are searched only while the upper
    bound given by their ``longest`` item still reaches the query's score floor.
    """

    longest: list[float]
    measure: Callable[[DataFrame], DataFrame]
    encode: Callable[[DataFrame], DataFrame]
    keeps_first_look: ClassVar[bool] = True

    def prepare(self, queries: DataFrame) -> DataFrame:
        return materialize(self.measure(self.encode(queries)))

    def promising_visits(self, queries: DataFrame, threshold: float) -> DataFrame:
        return with_score_floor(queries, threshold, None).withColumn("block", F.lit(0))

    def visits(
        self, queries: DataFrame, threshold: float, floors: DataFrame | None = None
    ) -> DataFrame:
        first_block = 0 if floors is None else 1
        max_lengths_sql = ", ".join(
            f"double('{length}')" for length in self.longest[first_block:]
        )
        block_count_expr = f"size(filter(array({max_lengths_sql}), item -> item * length * {1 + SCORE_TOLERANCE}D + {SCORE_TOLERANCE}D >= floor)) AS reached"
        routed = materialize_and_release_shuffles(
            with_score_floor(queries, threshold, floors)
            .selectExpr("*", block_count_expr)
            .filter("reached > 0")
        )
        return routed.selectExpr(
            "*",
            f"explode(sequence({first_block}, {first_block} + reached - 1)) AS block",
        ).drop("reached")


def build_length_index(
    items: DataFrame,
    open_block: Callable[[pa.Table], Block],
    with_length: Callable[[DataFrame], DataFrame],
    k: int | None = None,
    block_rows: int = BLOCK_ROWS,
    encode: Callable[[DataFrame], DataFrame] = lambda queries: queries,
) -> Index:
    """Build an index of items whose first column is the id. ``with_length`` adds ``length`` to items and queries.

    Pass ``k`` if the index will only serve top-k searches without exclusions, so that excess duplicate items can
    be pruned. ``encode`` adds any other query columns that a block needs for scoring.
    """
    item_id_col, *content_cols = items.columns
    items = items.withColumnRenamed(item_id_col, "id")
    if (item_count := items.count()) > block_rows:
        ordered = with_position(
            with_length(prune_duplicate_items(items, content_cols, k)),
            [F.desc("length"), "id"],
        )
        items = ordered.withColumn(
            "block", F.expr(f"int((position - 1) DIV {block_rows})")
        ).drop("position")
        max_lengths = [
            length
            for _, length in sorted(items.groupBy("block").max("length").collect())
        ]
        if len(max_lengths) > 1:
            return LengthIndex(
                item_id_col,
                items,
                len(max_lengths),
                open_block,
                max_lengths,
                with_length,
                encode,
                block_rows=block_rows,
            )
    return SingleBlockIndex(
        item_id_col,
        items.withColumn("block", F.lit(0)),
        1,
        open_block,
        encode,
        block_rows=min(item_count, block_rows),
    )


def best_matches(
    index: Index,
    queries: DataFrame,
    k: int,
    threshold: float,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Return each query's exact top ``k`` items scoring strictly above ``threshold``, as ``(query id, recs)``.

    Ties are broken by ascending item id. The first column of ``queries`` is the query id; if it has the same name
    as the index's item id, self-matches are skipped. ``exclude`` holds (query id, item id) pairs to remove before
    taking the top k. Queries without a match are omitted.

    With multiple blocks, a first pass over the most promising block gives each query a score floor, a lower bound
    on its k-th best score. The second pass then prunes candidates that cannot reach that floor.
    """
    query_id_col = queries.columns[0]
    prepared = index.prepare(queries.withColumnRenamed(query_id_col, "id"))
    exclusions = (
        None
        if exclude is None
        else _group_exclusions_by_block(index, exclude.select(query_id_col, index.item))
    )
    if index.block_count == 1:
        return search_visits(
            index,
            index.visits(prepared, threshold),
            query_id_col,
            k,
            threshold,
            exclusions,
        )
    first_pass = materialize_and_release_shuffles(
        search_visits(
            index,
            index.promising_visits(prepared, threshold),
            query_id_col,
            k,
            threshold,
            exclusions,
        )
    )
    floors = first_pass.selectExpr(
        f"{query_id_col} AS id", f"get(recs, {k - 1}).score AS floor"
    )
    partial_results = _search_tiles(
        index,
        index.visits(prepared, threshold, floors),
        query_id_col,
        k,
        threshold,
        exclusions,
    )
    return _merge_partial_results(
        (
            partial_results.union(first_pass)
            if index.keeps_first_look
            else partial_results
        ),
        k,
    )


def all_matches(index: Index, queries: DataFrame, threshold: float) -> DataFrame:
    """Return all items scoring strictly above ``threshold``, sorted by descending score.

    The result has one ``(query id, recs)`` row per query with at least one match.
    """
    query_id_col = queries.columns[0]
    prepared = index.prepare(queries.withColumnRenamed(query_id_col, "id"))
    return search_visits(
        index, index.visits(prepared, threshold), query_id_col, None, threshold
    )


def search_visits(
    index: Index,
    visits: DataFrame,
    query_id_col: str,
    k: int | None,
    threshold: float,
    exclusions: DataFrame | None = None,
) -> DataFrame:
    """Return each query's top ``k`` matches (all if None) in the blocks it is routed to, as ``(query id, recs)``."""
    partial_results = _search_tiles(
        index, visits, query_id_col, k, threshold, exclusions
    )
    return (
        partial_results
        if index.block_count == 1
        else _merge_partial_results(partial_results, k)
    )


def with_score_floor(
    queries: DataFrame, threshold: float, floors: DataFrame | None
) -> DataFrame:
    """Add a ``floor`` column with each query's minimum candidate score, defaulting to ``threshold``."""
    if floors is None:
        return queries.withColumn("floor", F.lit(float(threshold)))
    return queries.join(floors, "id", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(float(threshold)))
    )


def prune_duplicate_items(
    items: DataFrame, content_cols: Sequence[str], k: int | None
) -> DataFrame:
    """Keep the ``k + 1`` smallest ids among items with identical content, or all items if ``k`` is None.

    Ties are broken by ascending id, so no other duplicate can reach the top k if only self-matches are excluded.
    """
    return (
        items
        if k is None
        else top_k(
            items, [F.xxhash64(*content_cols), *content_cols], ["id"], k + 1
        ).drop("rank")
    )


def _merge_partial_results(partial_results: DataFrame, k: int | None) -> DataFrame:
    """Merge the per-block result lists, each already limited to ``k``, into one list per query."""
    query_id_col = partial_results.columns[0]
    recs = sort_by_score_desc(F.flatten(F.collect_list("recs")))
    grouped = partial_results.repartition(
        parallelism(partial_results.sparkSession), query_id_col
    ).groupBy(query_id_col)
    return grouped.agg((recs if k is None else F.slice(recs, 1, k)).alias("recs"))


def _group_exclusions_by_block(index: Index, excluded_pairs: DataFrame) -> DataFrame:
    """Collect excluded item ids per query and block, so that each set is bounded by the block size."""
    item_blocks = index.items.selectExpr("id AS item_id", "block")
    pairs_with_block = (
        excluded_pairs.toDF("id", "item_id")
        .filter("id IS NOT NULL")
        .join(item_blocks, "item_id")
    )
    exclusions = pairs_with_block.groupBy("id", "block").agg(
        F.collect_set("item_id").alias("barred")
    )
    return (
        exclusions
        if index.block_count == 1
        else materialize_and_release_shuffles(exclusions)
    )


def _search_tiles(
    index: Index,
    visits: DataFrame,
    query_id_col: str,
    k: int | None,
    threshold: float,
    exclusions: DataFrame | None,
) -> DataFrame:
    """Search each tile and return one partial result list per query and block."""
    layout = _TileLayout(index, visits)
    if exclusions is None:
        visits = visits.withColumn("barred", F.lit(None).cast("array<bigint>"))
    else:
        visits = visits.join(exclusions, ["id", "block"], "left")
    search = TileSearch(
        index.open_block, index.item, k, threshold, skip_self=query_id_col == index.item
    )
    schema = f"id bigint, recs array<struct<{index.item}: bigint, score: double>>"
    return (
        layout.arrange(index.items, visits)
        .mapInArrow(search.run, schema)
        .toDF(query_id_col, "recs")
    )


class _TileLayout:
    """Assigns items and queries to tiles.

    A tile is one replica of a block with an even share of its queries. To mitigate skew, blocks that receive more
    queries get more replicas.
    """

    def __init__(self, index: Index, visits: DataFrame):
        self._spark = index.items.sparkSession
        self._has_one_block = index.block_count == 1
        # Each tile replicates its block, so keep the tile count close to the core count when blocks are large.
        tile_budget = (
            parallelism(self._spark) * BLOCK_ROWS // max(index.block_rows, BLOCK_ROWS)
        )
        cores = self._spark.sparkContext.defaultParallelism
        if self._has_one_block:
            self._copies = {0: max(cores, tile_budget)}
        else:
            visit_counts = dict(visits.groupBy("block").count().collect())
            visits_per_task = min(
                ceil(sum(visit_counts.values()) / max(cores, 2 * tile_budget)),
                _VISITS_PER_TASK,
            )
            self._copies = {
                block: ceil(count / visits_per_task)
                for block, count in sorted(visit_counts.items())
            }

    def arrange(self, items: DataFrame, visits: DataFrame) -> DataFrame:
        """Union items and visits, partition by ``tile``, and sort each tile's items before its visits.

        If visits have a ``turn`` column, uniform from 0 to 1, it determines their replica and processing order.
        """
        tile_count = sum(self._copies.values())
        if max(self._copies.values(), default=0) > _MAX_COPIES_PER_TASK:
            items = items.repartition(
                task_count(self._spark, tile_count / _MAX_COPIES_PER_TASK), "id"
            )
        replicate_expr = (
            "explode(sequence(first_tile, first_tile + copies - 1)) AS tile"
        )
        sort_cols = ["tile", "is_visit"]
        replica_idx = hash_bucket(F.col("copies"), "id")
        if "turn" in visits.columns:
            sort_cols = [*sort_cols, "turn"]
            replica_idx = F.expr("least(int(turn * copies), copies - 1)")
        items = self._with_range(items).selectExpr(
            "*", replicate_expr, "false AS is_visit"
        )
        visits = self._with_range(visits).withColumns(
            {"tile": F.col("first_tile") + replica_idx, "is_visit": F.lit(True)}
        )
        return (
            items.unionByName(visits, allowMissingColumns=True)
            .drop("block", "first_tile", "copies")
            .repartitionById(task_count(self._spark, tile_count), "tile")
            .sortWithinPartitions(*sort_cols)
        )

    def _with_range(self, df: DataFrame) -> DataFrame:
        """Add ``first_tile`` and the replica count ``copies`` for each row's block, dropping blocks with no queries."""
        if self._has_one_block:
            return df.withColumns(
                {"first_tile": F.lit(0), "copies": F.lit(self._copies[0])}
            )
        tile_ranges = list(
            zip(
                self._copies,
                accumulate(self._copies.values(), initial=0),
                self._copies.values(),
            )
        )
        return df.join(
            create_small_dataframe(
                self._spark, tile_ranges, "block int, first_tile int, copies int"
            ),
            "block",
        )
