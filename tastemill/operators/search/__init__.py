"""Nearest-neighbour search over model vectors, tag weights and bit masks, without materializing all pairs.

An index partitions the items into blocks of bounded size and stores an upper bound on each block's scores. A
query is routed only to the blocks that could contain a match. Tasks score their block with matrix multiplication
and emit only the matches.
"""

from tastemill.operators.search.masks import mask_index
from tastemill.operators.search.matching import Index, all_matches, best_matches

__all__ = [
    "Index",
    "all_matches",
    "best_matches",
    "mask_index",
]
