"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

Spark blocks the corpus into small cells without losing any similar pair:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Drop shingles that occur in only one document, then documents with too few left to reach the threshold.
3. Apply prefix filtering: a similar pair's rarest common shingle is among the rarest few of both (Xiao et al., 2008).
   For each prefix shingle, pick one of its documents as leader and assign all of them to that leader's block.
4. Split each block into cells of bounded size, replicating the leader to every cell.

Within a cell, edges are found by T-occurrence search with DivideSkip, skipping pairs that are already connected.
Documents still not connected to the leader are unmatched (the ``stray`` column), and a second pass compares them with
the block members that pass the size filter. A very large cluster of near-duplicates therefore costs about one
comparison per document, and no edge that would merge two clusters is missed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.llm.arrays import (
    unpack_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
    splitmix64,
)
from tastemill.llm.corpus import materialize_and_release_shuffles, prepare_texts
from tastemill.llm.divide_skip import InvertedIndex
from tastemill.llm.repeats import Occurrences, find_repeated_occurrences
from tastemill.llm.words import hash_sequences, split_words
from tastemill.operators.graph import component_labels
from tastemill.session import parallelism

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
DOCS_PER_CELL = 512
_SHINGLES_PER_CELL = 1_000_000
# Band resolution: documents in a band differ by at most 1% in size and by 1/16 in their reach-to-size ratio.
_SIZE_STEPS, _REACH_STEPS = 100, 16
_FINGERPRINT_COLS = ["n_shingles", "sum_a", "sum_b"]
_CELL_KEYS = ["leader", "cell", "shift"]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = THRESHOLD_PERCENT,
    cell_documents: int = DOCS_PER_CELL,
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id)`` for each document.

    ``n_shingles`` is the size of the shingle set and ``component_id`` is the smallest id in the connected component.

    A shingle set holds the 64-bit hashes of a document's distinct n-grams of ``shingle_words`` words, after ASCII
    lowercasing. A shorter text yields one shingle, and long texts are not truncated. Two documents share an edge if
    their Jaccard similarity is at least ``percent`` percent (inclusive). Null, empty and blank texts have empty sets
    and no edges. Rows are deduplicated by id, rows with a null id and extra columns are ignored, and empty input
    returns no rows.
    """
    texts = prepare_texts(docs)
    fingerprint_udf = F.arrow_udf(
        lambda batch: _fingerprint_shingle_sets(batch, shingle_words),
        "n_shingles long, sum_a long, sum_b long",
    )
    fingerprints = materialize_and_release_shuffles(
        texts.select("doc_id", fingerprint_udf("text").alias("set")).select(
            "doc_id", "set.*"
        )
    )
    distinct_sets = materialize_and_release_shuffles(
        fingerprints.filter("n_shingles > 0")
        .groupBy(*_FINGERPRINT_COLS)
        .agg(F.min("doc_id").alias("class_id"))
    )

    total_shingles = fingerprints.agg(F.sum("n_shingles")).first()[0] or 0
    shared_shingles = find_repeated_occurrences(
        texts,
        partial(_postings, length=shingle_words),
        ["doc_id", "hash"],
        total_shingles,
        "hash",
    )
    representatives = materialize_and_release_shuffles(shared_shingles).join(
        distinct_sets.selectExpr("class_id AS doc_id", "n_shingles"), "doc_id"
    )
    records = _sort_shingles_by_frequency(
        materialize_and_release_shuffles(
            representatives.filter(f"100 * size(repeated) >= {percent} * n_shingles")
        ),
        percent,
    )
    labels = _cluster_documents(
        records, _find_followers(records, percent), percent, cell_documents
    )

    roots = distinct_sets.join(labels.toDF("class_id", "root"), "class_id", "left")
    clustered = fingerprints.join(roots, _FINGERPRINT_COLS, "left")
    return clustered.selectExpr(
        "doc_id", "n_shingles", "coalesce(root, class_id, doc_id) AS component_id"
    )


def _build_shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each text's distinct shingles, ordered by text."""
    words = split_words(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - length + 1, words.counts > 0)
    text_indices = offsets_to_segment_ids(sizes_to_offsets(counts))
    lengths = np.minimum(words.counts, length)[text_indices]
    hashes = hash_sequences(
        words.hashes(), concat_ranges(words.offsets[:-1], counts), lengths
    )
    dedup_keys = hashes.view(np.uint64) ^ splitmix64(text_indices)
    order = np.argsort(dedup_keys)
    is_first = np.empty(len(hashes), bool)
    is_first[order] = run_start_mask(dedup_keys[order], text_indices[order])
    return text_indices[is_first], hashes[is_first]


def _fingerprint_shingle_sets(texts: pa.Array, length: int) -> pa.Array:
    """Return the size and an order-independent 128-bit fingerprint of each shingle set."""
    text_indices, hashes = _build_shingle_sets(texts, length)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    sums = (
        np.diff(sizes_to_offsets(terms)[offsets])
        for terms in (hashes, splitmix64(hashes).view(np.int64))
    )
    return pa.StructArray.from_arrays([np.diff(offsets), *sums], _FINGERPRINT_COLS)


def _postings(batch: pa.RecordBatch, length: int) -> Occurrences:
    text_indices, hashes = _build_shingle_sets(batch["text"], length)
    return {"doc_id": batch["doc_id"].to_numpy()[text_indices], "hash": hashes}


def _sort_shingles_by_frequency(shared_shingles: DataFrame, percent: int) -> DataFrame:
    """Sort each document's shared shingles rarest first, dropping documents with too few to reach the threshold.

    Returns ``(doc_id, n_shingles, shingles, typicality)``, where ``typicality`` is the mean length of the document's
    posting lists. Among edited copies it is highest for the original.
    """
    postings = shared_shingles.select(
        "doc_id", "n_shingles", F.explode("repeated").alias("shingle")
    )
    doc_freqs = materialize_and_release_shuffles(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
        "shingle"
    ]
    return materialize_and_release_shuffles(
        postings.join(doc_freqs, "shingle")
        .repartition("doc_id")
        .groupBy("doc_id", "n_shingles")
        .agg(
            sorted_shingles.alias("shingles"),
            F.expr("sum(count) / n_shingles AS typicality"),
        )
        .filter(f"100 * size(shingles) >= {percent} * n_shingles")
    )


def _find_followers(records: DataFrame, percent: int) -> DataFrame:
    """Return ``(leader, doc_id, n_shingles, shared, reach)`` for each block member other than the leader.

    A pair can only overlap from its rarest common shingle onward. ``reach`` is the maximum candidate set size for
    which that overlap still meets the threshold.
    """
    prefix = f"slice(shingles, 1, int(size(shingles) - ({percent} * n_shingles + 99) div 100 + 1))"
    prefix_postings = records.selectExpr(
        "doc_id",
        "n_shingles",
        "typicality",
        "size(shingles) AS shared",
        f"posexplode({prefix}) AS (place, shingle)",
    ).withColumn(
        "reach",
        F.expr(f"{100 + percent}L * (shared - place) div {percent} - n_shingles"),
    )

    # The smaller document of a pair must match one at least its own size, and sets the size bound for the larger one.
    by_shingle = prefix_postings.filter("reach >= n_shingles").groupBy("shingle")
    leader_col = F.expr("max_by(doc_id, struct(typicality, doc_id)) AS leader")
    leaders = materialize_and_release_shuffles(
        by_shingle.agg(leader_col, F.min("n_shingles").alias("smallest"))
    )
    joined = prefix_postings.join(leaders, "shingle").filter(
        "reach >= smallest AND doc_id <> leader"
    )
    return materialize_and_release_shuffles(
        joined.groupBy("leader", "doc_id", "n_shingles", "shared").agg(
            F.max("reach").alias("reach")
        )
    )


def _cluster_documents(
    records: DataFrame, followers: DataFrame, percent: int, cell_documents: int
) -> DataFrame:
    """Return ``(node, component_id)`` for each document with at least one edge."""

    def find_edges(assignments: DataFrame) -> DataFrame:
        cell_records = assignments.join(records, "doc_id").repartition(
            parallelism(assignments.sparkSession), *_CELL_KEYS
        )
        return materialize_and_release_shuffles(
            cell_records.groupBy(*_CELL_KEYS).applyInArrow(
                lambda cell: _find_cell_edges(cell, percent), "a long, b long"
            )
        )

    num_cells = F.expr(
        f"ceil(greatest(count(*) / {cell_documents}, sum(shared) / {_SHINGLES_PER_CELL})) AS cells"
    )
    cell_counts = materialize_and_release_shuffles(
        followers.groupBy("leader").agg(num_cells)
    )
    follower_cells = followers.join(cell_counts, "leader").selectExpr(
        "leader", "pmod(xxhash64(doc_id), cells) AS cell", "doc_id"
    )
    members = follower_cells.union(
        cell_counts.selectExpr(
            "leader", "explode(sequence(0L, cells - 1))", "leader AS doc_id"
        )
    )
    labels = component_labels(
        find_edges(
            members.selectExpr("*", "0L AS shift", "doc_id AS label", "false AS guest")
        )
    )

    if cell_counts.filter("cells > 1").isEmpty():
        return labels
    split_blocks = followers.join(
        cell_counts.filter("cells > 1"), "leader", "left_semi"
    )
    for node_col, label_col in (("doc_id", "label"), ("leader", "leader_label")):
        split_blocks = split_blocks.join(
            labels.toDF(node_col, label_col), node_col, "left"
        ).withColumn(label_col, F.coalesce(label_col, node_col))
    split_blocks = materialize_and_release_shuffles(
        split_blocks.withColumn("stray", F.expr("label <> leader_label")).drop(
            "leader_label"
        )
    )
    if split_blocks.filter("stray").isEmpty():
        return labels
    cross_cell_edges = find_edges(
        assign_unmatched_to_cells(split_blocks, cell_documents)
    )
    return (
        labels
        if cross_cell_edges.isEmpty()
        else component_labels(labels.toDF("a", "b").unionByName(cross_cell_edges))
    )


def assign_unmatched_to_cells(followers: DataFrame, cell_documents: int) -> DataFrame:
    """Replicate each unmatched document as a query to every cell holding a follower it could match.

    ``followers`` has ``(leader, doc_id, n_shingles, shared, reach, label, stray)``, where ``stray`` flags unmatched
    documents. Returns ``(leader, cell, shift, doc_id, label, guest)``, where ``guest`` flags queries.

    Two followers can match only if each one's size is within the other's ``reach``. Each block is therefore bucketed
    into bands of similar size and reach, the bands are range-partitioned into new cells, and a query is sent only to
    the cells of compatible bands. Cells with many queries are salted with ``shift`` to bound the size of each group.
    """
    band_keys = ["leader", "reach_step", "size_step"]
    cell_keys = ["leader", "cell"]
    banded = followers.selectExpr(
        "*",
        f"{_REACH_STEPS} * reach div n_shingles AS reach_step",
        f"floor({_SIZE_STEPS} * ln(n_shingles)) AS size_step",
        f"greatest(shared, {_SHINGLES_PER_CELL // cell_documents}) AS room",
    )
    band_aggs = map(
        F.expr,
        (
            "sum(room) AS length",
            "min(n_shingles) AS smallest",
            "max(reach) AS farthest",
        ),
    )
    band_offset = F.sum("length").over(
        Window.partitionBy("leader").orderBy(*band_keys[1:])
    ) - F.col("length")
    bands = materialize_and_release_shuffles(
        banded.groupBy(*band_keys).agg(*band_aggs).withColumn("before", band_offset)
    )

    compatible_bands = (
        banded.filter("stray")
        .join(bands, "leader")
        .filter("smallest <= reach AND n_shingles <= farthest")
    )
    query_cells_expr = f"explode(sequence(before div {_SHINGLES_PER_CELL}, (before + length - 1) div {_SHINGLES_PER_CELL})) AS cell"
    query_cells = materialize_and_release_shuffles(
        compatible_bands.selectExpr(
            "leader", query_cells_expr, "doc_id", "label", "room"
        ).distinct()
    )
    salt_counts = materialize_and_release_shuffles(
        query_cells.groupBy(*cell_keys).agg(
            F.ceil(F.sum("room") / _SHINGLES_PER_CELL).alias("shifts")
        )
    )
    candidate_cell_expr = (
        f"(before + pmod(xxhash64(doc_id), length)) div {_SHINGLES_PER_CELL} AS cell"
    )
    candidate_cells = banded.join(bands, band_keys).selectExpr(
        "leader", candidate_cell_expr, "doc_id", "label"
    )

    def add_salt(assignments: DataFrame, salt_expr: str, is_query: bool) -> DataFrame:
        return assignments.join(salt_counts, cell_keys).selectExpr(
            *cell_keys,
            f"{salt_expr} AS shift",
            "doc_id",
            "label",
            f"{is_query} AS guest",
        )

    queries = add_salt(query_cells, "pmod(xxhash64(doc_id), shifts)", is_query=True)
    return queries.union(
        add_salt(candidate_cells, "explode(sequence(0L, shifts - 1))", is_query=False)
    )


def _find_cell_edges(cell: pa.Table, percent: int) -> pa.Table:
    """Return edges spanning the connected components of a cell. Documents with the same label are already connected.

    If the cell has query rows (``guest``), only those are searched for, and only among the non-query rows. Otherwise
    each document is compared with the ones after it.
    """
    cell = cell.sort_by(
        [("guest", "descending"), ("typicality", "descending"), ("doc_id", "ascending")]
    )
    doc_ids, sizes, labels = (
        cell[name].to_numpy().copy() for name in ("doc_id", "n_shingles", "label")
    )
    num_queries, (offsets, shingles) = pc.sum(cell["guest"]).as_py(), unpack_list_array(
        cell["shingles"]
    )
    index = InvertedIndex(offsets, shingles)
    shared_counts = np.diff(offsets)
    edges = []
    for query in range(num_queries or len(doc_ids) - 1):
        min_overlap = -(-percent * (sizes + sizes[query]) // (100 + percent))
        is_candidate = (labels != labels[query]) & (
            min_overlap <= np.minimum(shared_counts, shared_counts[query])
        )
        is_candidate[: max(num_queries, query)] = False
        if not is_candidate.any():
            continue
        for candidate, overlap in index.search(
            query,
            int(min_overlap[is_candidate].min()),
            np.flatnonzero(is_candidate).tolist(),
        ):
            if overlap >= min_overlap[candidate] and labels[candidate] != labels[query]:
                labels[labels == labels[candidate]] = labels[query]
                edges.append((doc_ids[query], doc_ids[candidate]))
    return pa.table(dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T)))
