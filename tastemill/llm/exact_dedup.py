"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, 1972), using only DataFrame operations.

Texts are split into blocks, which are sorted so that each run of equal blocks can take the ID of its first row.
Adjacent IDs are then paired and assigned new IDs in the same way, until each document has a single ID. IDs are
assigned by comparing actual values, so different texts can never collide.
"""

from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tastemill.llm.corpus import (
    ascii_lower,
    materialize_and_release_shuffles,
    prepare_texts,
)
from tastemill.session import parallelism

BLOCK_BYTES = 1024
# Blocks with more occurrences than this are salted to reduce skew. Hot keys are capped so they fit in a broadcast.
HOT_KEY_THRESHOLD = 256
_MAX_HOT_KEYS = 100_000
_MAX_LEVELS = 32


def find_exact_duplicates(
    docs: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    crowded_copies: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept)`` per document. The largest ID in each duplicate group is kept.

    Texts are compared in full, ignoring ASCII case. Null and empty texts form one group. Rows are deduplicated by
    ``doc_id``, rows with a null ``doc_id`` are dropped, and extra columns are ignored. Empty input produces an empty
    result.
    """
    content_ids = _compute_content_ids(
        _blocks(prepare_texts(docs), block_bytes, crowded_copies)
    )
    groups = materialize_and_release_shuffles(
        content_ids.groupBy("identity").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
    )
    return content_ids.join(groups, "identity").selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept"
    )


def _blocks(texts: DataFrame, block_bytes: int, crowded_copies: int) -> DataFrame:
    """Split texts into blocks with their index (``place``), block count (``parts``) and hot-key flag (``crowded``)."""
    blocks = (
        texts.select("doc_id", ascii_lower(F.col("text")).cast("binary").alias("bytes"))
        .withColumn(
            "parts",
            F.expr(f"greatest(ceil(length(bytes) / {block_bytes}), 1)").cast("int"),
        )
        .withColumn("place", F.expr("explode(sequence(0, parts - 1))"))
        .selectExpr(
            "doc_id",
            "place",
            "parts",
            f"substring(bytes, place * {block_bytes} + 1, {block_bytes}) AS value",
        )
        .withColumn("hash", F.xxhash64("value"))
    )
    frequent_hashes = (
        blocks.groupBy("hash").count().filter(F.col("count") > crowded_copies)
    )
    hot_keys = materialize_and_release_shuffles(
        frequent_hashes.orderBy(F.desc("count"), "hash").limit(_MAX_HOT_KEYS)
    )
    flagged_blocks = blocks.join(F.broadcast(hot_keys), "hash", "left")
    return flagged_blocks.selectExpr(
        "doc_id", "place", "parts", "value", "count IS NOT NULL AS crowded"
    )


def _compute_content_ids(parts: DataFrame) -> DataFrame:
    """Return ``(doc_id, identity)``, where ``identity`` encodes the final value ID and the level that assigned it."""
    level_results = []
    for level in range(_MAX_LEVELS):
        ids_df, max_parts = _assign_value_ids(parts)
        level_results.append(
            ids_df.filter("parts = 1").selectExpr(
                "doc_id", f"name * {_MAX_LEVELS} + {level} AS identity"
            )
        )
        if max_parts <= 1:
            break
        parts = _pair_adjacent_parts(ids_df.filter("parts > 1"))
    return materialize_and_release_shuffles(
        reduce(DataFrame.unionByName, level_results)
    )


def _pair_adjacent_parts(ids_df: DataFrame) -> DataFrame:
    """Pair adjacent value IDs to form the next level's parts. A pair can only be a hot key if all its parts are."""
    left, right = (
        F.max(F.when(F.col("place") % 2 == parity, F.col("name"))) for parity in (0, 1)
    )
    parent_cols = F.expr("place div 2").alias("place"), F.expr(
        "(parts + 1) div 2"
    ).alias("parts")
    value = F.struct(left.alias("left"), F.coalesce(right, F.lit(-1)).alias("right"))
    return ids_df.groupBy("doc_id", *parent_cols).agg(
        value.alias("value"), F.bool_and("crowded").alias("crowded")
    )


def _assign_value_ids(parts: DataFrame) -> tuple[DataFrame, int]:
    """Replace each distinct ``value`` with a unique integer ID (``name``). Also return the maximum part count."""
    salt = F.when(
        F.col("crowded"),
        F.pmod(F.xxhash64("doc_id", "place"), parallelism(parts.sparkSession)),
    )
    partition_cols = ["value", "salt"]
    observation = Observation()
    ids_df = materialize_and_release_shuffles(
        parts.withColumn("salt", salt)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols)
        .withColumn("slot", F.monotonically_increasing_id())
        .withColumn("name", F.min("slot").over(Window.partitionBy(*partition_cols)))
        .selectExpr(
            "doc_id",
            "place",
            "parts",
            "crowded",
            "name",
            "if(crowded AND slot = name, value, NULL) AS value",
        )
        .observe(
            observation,
            F.expr("coalesce(max(parts), 0) AS most_parts"),
            F.expr("bool_or(crowded) AS any_crowded"),
        )
    )
    if observation.get["any_crowded"]:
        # A hot key gets one ID per salt. Only the first row of each salted group is used to pick the canonical ID.
        canonical_id = F.min("name").over(Window.partitionBy("value")).alias("common")
        hot_df = ids_df.filter("crowded").join(
            ids_df.filter("value IS NOT NULL").select("name", canonical_id), "name"
        )
        ids_df = ids_df.filter("NOT crowded").unionByName(
            hot_df.withColumn("name", F.col("common")).drop("common")
        )
    return ids_df.drop("value"), observation.get["most_parts"]
