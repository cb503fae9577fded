"""Substring deduplication using anchors sampled at the positions of a difference cover.

A difference cover modulo ``v`` has about ``sqrt(v)`` residues, and any two positions can be shifted into it by a common
offset below ``v`` (Burkhardt and Kärkkäinen, 2003). Two equal windows of ``w`` words therefore always share an anchor
of ``w - v + 1`` words, at a covered position in both. Only anchors are hashed across the whole corpus. Repeated anchors
are expanded to their enclosing windows, and only those windows are compared, using 128-bit hashes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.arrays import (
    to_list_array,
    to_string_array,
    unpack_string_array,
    unpack_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tastemill.llm.corpus import materialize_and_release_shuffles, prepare_texts
from tastemill.llm.repeats import Occurrences, find_repeated_occurrences
from tastemill.llm.words import TokenizedTexts, hash_sequences, split_words

WINDOW_WORDS = 35

# Perfect difference covers, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}
_BYTES_PER_WORD = 4


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove repeated passages and return ``(doc_id, text, n_words, n_removed, removed)`` per document.

    A word is removed if it is part of ``window`` consecutive words that also occur elsewhere, in the same document or
    another, so every copy of a passage is removed. Matching is case-sensitive. ``removed`` lists the word ranges
    ``[start, end)``. Whitespace after a removed word is also removed; all other formatting is preserved.

    Null and empty texts have no words. Texts shorter than the window are kept even if identical, and long texts are
    not truncated. Rows are deduplicated by id first, so they do not count as repeats of each other. Rows with a null
    id and extra columns are ignored. Empty input returns no rows.
    """
    texts = prepare_texts(docs)
    period = choose_cover_period(window)
    estimated_words = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) / _BYTES_PER_WORD
    anchors = materialize_and_release_shuffles(
        find_repeated_occurrences(
            texts,
            partial(_find_anchors, period=period, length=window - period + 1),
            ["doc_id", "hash", "position"],
            expected=estimated_words * len(DIFFERENCE_COVERS[period]) / period,
            report="position",
        )
    )
    windows = find_repeated_occurrences(
        texts.join(anchors, "doc_id"),
        partial(_windows_around_anchors, period=period, window=window),
        ["doc_id", "hash", "check", "position"],
        expected=min(
            estimated_words,
            period * (anchors.agg(F.sum(F.size("repeated"))).first()[0] or 0),
        ),
        report="position",
    )
    merge_udf = F.arrow_udf(
        lambda starts: _merge_windows(starts, window),
        "array<struct<start: int, end: int>>",
    )
    passages = materialize_and_release_shuffles(
        windows.select("doc_id", merge_udf("repeated").alias("removed"))
    )

    remove_ranges_udf = F.arrow_udf(
        _remove_word_ranges, "text string, n_words long, n_removed long"
    )
    texts_with_ranges = texts.join(passages, "doc_id", "left").withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    return texts_with_ranges.withColumn(
        "cut", remove_ranges_udf("text", "removed")
    ).select("doc_id", "cut.*", "removed")


def choose_cover_period(window: int) -> int:
    """Return the longest period whose anchors span over a third of the window, to limit coincidental matches."""
    return max(
        period for period in DIFFERENCE_COVERS if 3 * (window - period + 1) > window
    )


def _word_positions(
    words: TokenizedTexts, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's text index, position in that text, and whether ``length`` words fit from that position."""
    text_indices = offsets_to_segment_ids(words.offsets)
    positions = np.arange(len(text_indices)) - words.offsets[text_indices]
    return (
        text_indices,
        positions.astype(np.int32),
        positions + length <= words.counts[text_indices],
    )


def _find_anchors(batch: pa.RecordBatch, period: int, length: int) -> Occurrences:
    words = split_words(batch["text"])
    text_indices, positions, in_bounds = _word_positions(words, length)
    starts = np.flatnonzero(
        in_bounds
        & np.isin(np.arange(period), DIFFERENCE_COVERS[period])[positions % period]
    )
    return {
        "doc_id": batch["doc_id"].to_numpy()[text_indices[starts]],
        "hash": hash_sequences(words.hashes(), starts, length),
        "position": positions[starts],
    }


def _windows_around_anchors(
    batch: pa.RecordBatch, period: int, window: int
) -> Occurrences:
    """Return one occurrence for each window that contains a repeated anchor."""
    words = split_words(batch["text"])
    text_indices, positions, in_bounds = _word_positions(words, window)
    offsets, anchors = unpack_list_array(batch["repeated"])
    is_repeated_anchor = np.zeros(len(text_indices) + period, bool)
    is_repeated_anchor[words.offsets[offsets_to_segment_ids(offsets)] + anchors] = True
    prefix_counts = sizes_to_offsets(is_repeated_anchor)
    starts = np.flatnonzero(
        in_bounds
        & (
            prefix_counts[period : period + len(text_indices)]
            > prefix_counts[: len(text_indices)]
        )
    )
    hashes = words.hashes()
    return {
        "doc_id": batch["doc_id"].to_numpy()[text_indices[starts]],
        "hash": hash_sequences(hashes, starts, window),
        "check": hash_sequences(hashes, starts, window, seed=1),
        "position": positions[starts],
    }


def _merge_windows(starts: pa.Array, window: int) -> pa.Array:
    """Merge each list of window starts into sorted, disjoint word ranges."""
    offsets, positions = unpack_list_array(starts)
    keys = np.sort(offsets_to_segment_ids(offsets) << 32 | positions)
    is_range_start = np.diff(keys, prepend=-window - 1) > window
    first_keys = keys[is_range_start]
    last_keys = keys[np.roll(is_range_start, -1)]
    ranges = pa.StructArray.from_arrays(
        [first_keys.astype(np.int32), last_keys.astype(np.int32) + window],
        ["start", "end"],
    )
    return to_list_array(
        np.searchsorted(first_keys >> 32, np.arange(len(offsets))), ranges
    )


def _remove_word_ranges(texts: pa.Array, removed: pa.Array) -> pa.Array:
    words, (offsets, data) = split_words(texts), unpack_string_array(texts)
    text_indices = offsets_to_segment_ids(
        sizes_to_offsets(removed.value_lengths().to_numpy())
    )
    starts, ends = (
        words.offsets[text_indices] + bound.to_numpy()
        for bound in removed.flatten().flatten()
    )
    byte_lengths = (
        np.minimum(np.append(words.starts, len(data))[ends], offsets[text_indices + 1])
        - words.starts[starts]
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)).astype(np.int64)

    cleaned = to_string_array(
        offsets - sizes_to_offsets(sum_per_text(byte_lengths)),
        np.delete(data, concat_ranges(words.starts[starts], byte_lengths)),
    )
    return pa.StructArray.from_arrays(
        [cleaned, words.counts, sum_per_text(ends - starts)],
        ["text", "n_words", "n_removed"],
    )
