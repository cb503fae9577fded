"""Real-time recommendation logic, applied to a batch of triggers.

A trigger ``(moment, user_id, product_id)`` is a new rating event, identified by its sequence number ``moment``. Its
candidates are the most similar products that the user has not rated. Each candidate is then scored against the
user's recent ratings to get its priority.

``rated`` rows are ``(user_id, product_id, since)``: effective from the moment ``since``, or always if it is null.
"""

from copy import copy
from math import ceil
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.defaults import (
    HISTORY_SIZE,
    LIST_SIZE,
    SIMILARITY_THRESHOLD,
    STORED_MODEL_RANK,
)
from tastemill.functions.numbers import is_like, priority, round_score
from tastemill.functions.vectors import dot
from tastemill.operators.blocks import BlockPartitioner
from tastemill.operators.cleaning import normalize_factors, stored_similarities
from tastemill.operators.long_lists import HEAD_SIZE, list_heads
from tastemill.operators.ranking import flatten, top_k
from tastemill.operators.search import best_matches, direction_index
from tastemill.session import parallelism, task_count
from tastemill.sources.lookups import KeyedCopy, KeyLookup
from tastemill.sources.scratch import materialize, materialize_and_release_shuffles

# Long neighbour lists are pruned over successively smaller spans of 2**bits moments, down to single moments.
_SPAN_BITS = (24, 18, 12, 6, 0)
# Number of timeline moments whose neighbour lists are held by one task.
_MOMENTS_PER_BLOCK = 50_000
_ALREADY_RATED_CONDITION = "user_id = rater_id AND candidate_id = rated_id AND (since IS NULL OR since <= moment)"
_EXPLODE_CANDIDATES_EXPR = (
    "inline(arrays_zip(candidates, similarities)) AS (candidate_id, similarity)"
)


class SimilaritySource(Protocol):
    """A source of product similarities, prepared once and reused across batches."""

    def near(
        self, products: DataFrame, paired_products: DataFrame | None = None
    ) -> Self:
        """Return a view that looks up by ``product_id`` only the rows needed to compare the two sets of products."""

    def candidates(
        self, triggers: DataFrame, rated: DataFrame, k: int = LIST_SIZE
    ) -> DataFrame:
        """Return ``(moment, user_id, candidate_id, similarity, rank)``, excluding rated products before the top-k."""

    def with_histories(self, candidates: DataFrame, histories: DataFrame) -> DataFrame:
        """Join candidates to the ``history`` of their moment, partitioned as ``similar_pairs`` expects."""

    def similar_pairs(self, pairs: DataFrame) -> DataFrame:
        """Keep the rows whose ``candidate_id`` is similar to their ``product_id``, and add ``similarity``."""

    def reported(self, value: Column) -> Column:
        """Return a priority at this source's output precision."""


class StoredSimilarities:
    """Similarities looked up in a table of neighbour lists.

    ``keyed`` writes copies laid out for key lookups, so that a small batch reads only the rows it needs. Jobs that
    scan the full table can disable it to skip those copies.
    """

    def __init__(
        self,
        neighbour_lists: DataFrame,
        threshold: float = SIMILARITY_THRESHOLD,
        head_size: int = HEAD_SIZE,
        keyed: bool = True,
    ):
        self._threshold = threshold
        edges = stored_similarities(neighbour_lists)
        self._keyed_edges = KeyedCopy(edges) if keyed else None
        self._edges = (
            self._keyed_edges.read()
            if keyed
            else materialize_and_release_shuffles(edges)
        )
        self._heads, self._long_lists = list_heads(self._edges, head_size)
        self._keyed_heads = (
            KeyedCopy(self._heads)
            if keyed and self._long_lists is not None
            else self._keyed_edges
        )

    def near(
        self, products: DataFrame, paired_products: DataFrame | None = None
    ) -> Self:
        if self._keyed_edges is None:
            return self
        view = copy(self)
        lookup = KeyLookup(products.distinct())
        view._edges, view._heads = self._keyed_edges.read(
            lookup
        ), self._keyed_heads.read(lookup)
        return view

    def candidates(
        self, triggers: DataFrame, rated: DataFrame, k: int = LIST_SIZE
    ) -> DataFrame:
        """Find candidates in the list heads, falling back to the full list only if a head yields fewer than ``k``."""
        head_matches = self._from_heads(triggers, rated, k)
        if self._long_lists is None:
            return head_matches
        head_matches = materialize_and_release_shuffles(head_matches)
        long_list_triggers = triggers.join(self._long_lists, "product_id", "left_semi")
        fallback_triggers = materialize(
            long_list_triggers.join(
                head_matches.filter(f"rank = {k}"), "moment", "left_anti"
            )
        )
        max_repeats = (
            fallback_triggers.groupBy("user_id", "product_id")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        if max_repeats is None:
            return head_matches
        search = (
            _nearest_unrated
            if max_repeats <= 2 ** _SPAN_BITS[-2]
            else _nearest_unrated_by_spans
        )
        # The head is a prefix of the full list, so its matches remain valid and only the later ranks are new.
        full_matches = search(fallback_triggers, self._edges, rated, k).join(
            fallback_triggers.drop("user_id"), "moment"
        )
        heads = self._heads.selectExpr("product_id", "similar_id AS candidate_id")
        return head_matches.unionByName(
            full_matches.join(heads, heads.columns, "left_anti").select(
                head_matches.columns
            )
        )

    def with_histories(self, candidates: DataFrame, histories: DataFrame) -> DataFrame:
        return _repartition_by_moment(candidates).join(histories, "moment")

    def similar_pairs(self, pairs: DataFrame) -> DataFrame:
        return pairs.join(self._close(), ["candidate_id", "product_id"])

    def reported(self, value: Column) -> Column:
        return round_score(value)

    def _close(self) -> DataFrame:
        return self._edges.filter(F.col("similarity") > self._threshold).toDF(
            "candidate_id", "product_id", "similarity"
        )

    def _from_heads(self, triggers: DataFrame, rated: DataFrame, k: int) -> DataFrame:
        return _nearest_unrated(triggers, self._heads, rated, k)


class TimelineSimilarities(StoredSimilarities):
    """Stored similarities for all moments from ``build_timeline``. Extra trigger columns pass through to candidates.

    Consecutive moments form a block, and the neighbour lists it needs are shuffled to it as arrays. The fan-outs
    (moments by neighbours, and candidates by history entries) then stay local to a task.
    """

    def __init__(
        self,
        neighbour_lists: DataFrame,
        timeline: DataFrame,
        head_size: int = HEAD_SIZE,
        block_rows: int = _MOMENTS_PER_BLOCK,
    ):
        super().__init__(neighbour_lists, head_size=head_size, keyed=False)
        self._moments = timeline
        moment_count = timeline.count() + HISTORY_SIZE
        self._blocks = BlockPartitioner(
            task_count(timeline.sparkSession, moment_count / block_rows)
        )
        self._span = ceil(moment_count / self._blocks.count)

    def with_histories(self, candidates: DataFrame, histories: DataFrame) -> DataFrame:
        block_histories = self._blocks.hold(self._with_block(histories))
        return self._blocks.place(self._with_block(candidates)).join(
            block_histories, ["block", "moment"]
        )

    def similar_pairs(self, pairs: DataFrame) -> DataFrame:
        last_block_expr = f"int((moment + {HISTORY_SIZE - 1}) DIV {self._span})"
        history_events = self._moments.selectExpr(
            "*",
            f"explode(sequence(int(moment DIV {self._span}), {last_block_expr})) AS block",
        )
        block_edges = self._blocks.place(
            _neighbour_lists_by_block(history_events, self._close())
        ).selectExpr("block", "product_id", _EXPLODE_CANDIDATES_EXPR)
        return pairs.join(
            block_edges.hint("shuffle_hash"), ["block", "candidate_id", "product_id"]
        )

    def entries_for(self, ranked_candidates: DataFrame, keys: DataFrame) -> DataFrame:
        """Filter ranked candidates to the ``(moment, product_id)`` keys, within the tasks that produced them."""
        block_keys = self._blocks.hold(self._with_block(keys))
        return ranked_candidates.join(
            block_keys, ["block", "moment", "product_id"], "left_semi"
        )

    def _from_heads(self, triggers: DataFrame, rated: DataFrame, k: int) -> DataFrame:
        triggers = self._with_block(triggers)
        partitioner = self._blocks
        neighbour_lists = partitioner.hold(
            _neighbour_lists_by_block(
                triggers, self._heads.withColumnRenamed("similar_id", "candidate_id")
            )
        )
        neighbours = (
            partitioner.place(triggers)
            .join(neighbour_lists, ["block", "product_id"])
            .selectExpr(*triggers.columns, _EXPLODE_CANDIDATES_EXPR)
        )
        rated = partitioner.hold(
            rated.join(triggers.select("block", "user_id").distinct(), "user_id")
        )
        rated = rated.selectExpr(
            "block AS home", "user_id AS rater_id", "product_id AS rated_id", "since"
        )
        unrated = neighbours.join(
            rated, F.expr(f"block = home AND {_ALREADY_RATED_CONDITION}"), "left_anti"
        )
        return top_k(unrated, ["moment", "block"], _similarity_order(), k).drop(
            "block", "product_id"
        )

    def _with_block(self, df: DataFrame) -> DataFrame:
        return df.withColumn("block", F.expr(f"int(moment DIV {self._span})"))


class VectorSimilarities:
    """Cosine similarities computed on demand from product vectors, without materializing all similar pairs."""

    def __init__(
        self,
        factors: DataFrame,
        rank: int = STORED_MODEL_RANK,
        threshold: float = SIMILARITY_THRESHOLD,
    ):
        self._rank, self._threshold = rank, threshold
        self._keyed_directions = KeyedCopy(normalize_factors(factors, rank))
        self._directions = self._keyed_directions.read()
        self._index = direction_index(self._directions, rank)

    def near(
        self, products: DataFrame, paired_products: DataFrame | None = None
    ) -> Self:
        view = copy(self)
        keys = products if paired_products is None else products.union(paired_products)
        view._directions = self._keyed_directions.read(KeyLookup(keys.distinct()))
        return view

    def candidates(
        self, triggers: DataFrame, rated: DataFrame, k: int = LIST_SIZE
    ) -> DataFrame:
        """Find candidates for online use. Assumes one trigger per user and excludes all their ``rated`` products."""
        queries = triggers.join(self._directions, "product_id").select(
            "user_id", "features"
        )
        matches = flatten(
            best_matches(self._index, queries, k, self._threshold, exclude=rated)
        )
        matches = matches.selectExpr(
            "user_id", "product_id AS candidate_id", "score AS similarity", "rank"
        )
        return triggers.select("moment", "user_id").join(matches, "user_id")

    def with_histories(self, candidates: DataFrame, histories: DataFrame) -> DataFrame:
        return _repartition_by_moment(candidates).join(histories, "moment")

    def similar_pairs(self, pairs: DataFrame) -> DataFrame:
        vectors = self._directions
        vector_pairs = pairs.join(
            vectors.toDF("candidate_id", "candidate"), "candidate_id"
        ).join(vectors, "product_id")
        # The generator blocks predicate pushdown, which would compute each cosine twice.
        cosine = F.explode(F.array(dot("candidate", "features", self._rank)))
        scored_pairs = vector_pairs.select(*pairs.columns, cosine.alias("similarity"))
        return scored_pairs.filter(round_score(F.col("similarity")) > self._threshold)

    def reported(self, value: Column) -> Column:
        return value


def rank_candidates(
    candidates: DataFrame, histories: DataFrame, similarities: SimilaritySource
) -> DataFrame:
    """Rank each trigger's candidates against its ``(moment, history)`` row, an array of products and scores.

    Returns ``(moment, user_id, product_id, base, likes, dislikes, priority, rank)``. Only history entries similar
    to the candidate contribute: ``base`` is their mean ``similarity * score``. Candidates without any are dropped.
    """
    entries = similarities.with_histories(
        candidates, histories.select("moment", "history")
    )
    other_cols = entries.drop(
        "moment", "candidate_id", "similarity", "rank", "history"
    ).columns
    entries = entries.withColumn("entry", F.explode("history"))
    pairs = entries.select(
        "moment", *other_cols, "candidate_id", "entry.product_id", "entry.score"
    )
    candidate_stats = (
        similarities.similar_pairs(pairs)
        .groupBy("moment", *other_cols, F.col("candidate_id").alias("product_id"))
        .agg(
            F.expr("avg(similarity * score) AS base"),
            F.count_if(is_like("score")).cast("int").alias("likes"),
            F.count_if(~is_like("score")).cast("int").alias("dislikes"),
        )
    )
    raw_priority = priority(F.col("base"), F.col("likes"), F.col("dislikes"))
    rank = F.row_number().over(
        Window.partitionBy("moment", *other_cols).orderBy(
            round_score(raw_priority).desc(), "product_id"
        )
    )
    return candidate_stats.withColumns(
        {"priority": similarities.reported(raw_priority), "rank": rank}
    )


def _repartition_by_moment(df: DataFrame) -> DataFrame:
    """Repartition before a fan-out. Later steps group by moment, so they need no shuffle if lookups are broadcast."""
    return df.repartition(parallelism(df.sparkSession), "moment")


def _neighbour_lists_by_block(events: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``candidates`` and ``similarities`` arrays for each distinct ``(block, product_id)`` in ``events``."""
    neighbour_lists = edges.groupBy("product_id").agg(
        F.expr("collect_list(struct(candidate_id, similarity)) AS edges")
    )
    neighbour_lists = neighbour_lists.selectExpr(
        "product_id",
        "edges.candidate_id AS candidates",
        "edges.similarity AS similarities",
    )
    return (
        events.select("block", "product_id")
        .distinct()
        .join(neighbour_lists, "product_id")
    )


def _nearest_unrated(
    triggers: DataFrame, edges: DataFrame, rated: DataFrame, k: int
) -> DataFrame:
    neighbours = _repartition_by_moment(triggers).join(edges, "product_id")
    neighbours = neighbours.selectExpr(
        "moment", "user_id", "similar_id AS candidate_id", "similarity"
    )
    rated = rated.selectExpr("user_id AS rater_id", "product_id AS rated_id", "since")
    return top_k(
        neighbours.join(rated, F.expr(_ALREADY_RATED_CONDITION), "left_anti"),
        ["moment"],
        _similarity_order(),
        k,
    )


def _nearest_unrated_by_spans(
    triggers: DataFrame, edges: DataFrame, rated: DataFrame, k: int
) -> DataFrame:
    """Like ``_nearest_unrated``, but avoid rescanning the neighbour list for each trigger of a hot user-product pair.

    All candidates for a span of moments are among the ``k`` nearest products still unrated at its end and those
    rated during it (at most one per moment). Each span derives this candidate pool from the pool of its parent span.
    """
    key_cols = ["user_id", "product_id"]
    pool = (
        triggers.select(key_cols)
        .distinct()
        .join(edges.withColumnRenamed("similar_id", "candidate_id"), "product_id")
    )
    first_rated = rated.groupBy(
        "user_id", F.col("product_id").alias("candidate_id")
    ).agg(F.expr("bool_or(since IS NULL) AS always"), F.expr("min(since) AS since"))
    pool = pool.join(first_rated, ["user_id", "candidate_id"], "left").filter(
        "always IS NOT TRUE"
    )
    pool = pool.withColumn("span", F.lit(0))
    parent_span_expr = "0"
    for bits in _SPAN_BITS:
        spans = triggers.selectExpr(
            *key_cols,
            f"{parent_span_expr} AS around",
            f"shiftright(moment, {bits}) AS span",
        ).distinct()
        pool = (
            pool.withColumnRenamed("span", "around")
            .join(spans, [*key_cols, "around"])
            .drop("around")
        )
        still_unrated = F.expr(f"since IS NULL OR shiftright(since, {bits}) > span")
        rated_in_span = F.expr(f"shiftright(since, {bits}) = span")
        # A product rated within the span gets its own group, so the top-k never drops it.
        group_cols = [*key_cols, "span", F.when(rated_in_span, F.col("candidate_id"))]
        pool = top_k(
            pool.filter(still_unrated | rated_in_span if bits else still_unrated),
            group_cols,
            _similarity_order(),
            k,
        )
        parent_span_expr = f"shiftright(moment, {bits})"
    return pool.selectExpr(
        "span AS moment", "user_id", "candidate_id", "similarity", "rank"
    )


def _similarity_order() -> list[Column]:
    return [F.desc("similarity"), F.asc("candidate_id")]
