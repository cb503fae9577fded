"""An index for cosine similarity search over sets, with some of their members encoded in a bit mask.

Rows are ``(id, mask, size)``, where ``mask`` is an array of 64-bit words and ``size`` is the size of the full set.
The score of two rows is ``popcount(mask_a & mask_b) / sqrt(size_a * size_b)``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.matrices import to_matrix, values
from tastemill.operators.search.matching import BLOCK_ROWS, Index, build_length_index
from tastemill.operators.search.tiles import PANEL_WIDTH, SCORES_PER_BATCH, ScorePanel


class MaskBlock:
    """A block of masks in word-major order. Pairs with fewer than ``least_common`` bits in common do not match."""

    visits_at_once = SCORES_PER_BATCH // PANEL_WIDTH

    def __init__(self, items: pa.Table, words: int, least_common: int):
        items = items.select(["id", "mask", "size"]).sort_by("id")
        self.ids = values(items["id"])
        self._sizes = values(items["size"])
        self._least_common = least_common
        self._words = np.ascontiguousarray(to_matrix(items["mask"], words, np.uint64).T)

    def panels(
        self, queries: pa.RecordBatch, thresholds: np.ndarray
    ) -> Iterator[ScorePanel]:
        query_words = to_matrix(queries["mask"], len(self._words), np.uint64).T
        query_sizes = values(queries["size"]).astype(float)
        for start in range(0, len(self.ids), PANEL_WIDTH):
            panel_slice = slice(start, start + PANEL_WIDTH)
            overlap = np.zeros((len(queries), len(self.ids[panel_slice])), np.uint16)
            for query_word, item_word in zip(query_words, self._words):
                overlap += np.bitwise_count(
                    query_word[:, None] & item_word[panel_slice]
                )
            scores = overlap / np.sqrt(np.outer(query_sizes, self._sizes[panel_slice]))
            yield ScorePanel(
                np.arange(len(queries)),
                start,
                np.where(overlap >= self._least_common, scores, -np.inf),
            )


def mask_index(
    sets: DataFrame, words: int, least_common: int, k: int, block_rows: int = BLOCK_ROWS
) -> Index:
    """Build a top-``k`` search index over ``(id, mask, size)`` rows. ``words`` is the mask length in 64-bit words."""
    norm = F.expr(
        "sqrt(aggregate(mask, 0, (bits, word) -> bits + bit_count(word)) / size)"
    )
    block_factory = partial(MaskBlock, words=words, least_common=least_common)
    return build_length_index(
        sets, block_factory, lambda df: df.withColumn("length", norm), k, block_rows
    )
