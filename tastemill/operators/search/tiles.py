"""Per-task search logic: score the queries routed to a block against its items and select the matches."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple, Protocol, runtime_checkable

import numpy as np
import pyarrow as pa

from tastemill.defaults import SCORE_DECIMALS
from tastemill.operators.matrices import (
    explode_list_column,
    lookup_sorted,
    index_within_run,
    to_ragged_lists,
    find_runs,
    values,
)

# Approximate number of scores that a task holds in memory at a time.
SCORES_PER_BATCH = 1 << 20
PANEL_WIDTH = 4096
_LANES_PER_MATCH = 8
_SCORE_RESOLUTION = 10.0**-SCORE_DECIMALS


class ScorePanel(NamedTuple):
    """Dense score matrix for a subset of queries (ascending row indices) and a contiguous range of a block's items."""

    rows: np.ndarray
    first_item: int
    scores: np.ndarray


class IndexedScorePanel(NamedTuple):
    """Like ``ScorePanel``, but for arbitrary item indices within a block, ordered by item id."""

    rows: np.ndarray
    items: np.ndarray
    scores: np.ndarray


class SparseScores(NamedTuple):
    """Scores in coordinate (COO) format, for queries that can match only a few of a block's items."""

    rows: np.ndarray
    items: np.ndarray
    scores: np.ndarray


class Block(Protocol):
    """A block of items loaded into task memory. Within each panel, ``ids`` are in ascending order."""

    ids: np.ndarray
    visits_at_once: int

    def panels(
        self, visits: pa.RecordBatch, limits: np.ndarray
    ) -> Iterator[ScorePanel | IndexedScorePanel | SparseScores]:
        """Score the queries. Scores guaranteed to be below a query's cutoff in ``limits`` may be omitted."""


@runtime_checkable
class SupportsGrouping(Protocol):
    """A block that scores more efficiently when similar queries are batched together."""

    def groups(self, visits: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield groups of row indices, with each row in exactly one group."""


@dataclass(frozen=True)
class TileSearch:
    """Finds each query's top ``k`` items (all if ``k`` is None) with a score strictly greater than ``above``."""

    open_block: Callable[[pa.Table], Block]
    item: str
    k: int | None
    above: float
    skip_self: bool

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search batches sorted by tile, items before queries. Items are held in memory and queries are streamed."""
        for _, tile_batches in groupby(
            _split_batches_by_tile(batches), key=lambda batch: batch["tile"][0].as_py()
        ):
            block = None
            for is_visit, batch_group in groupby(
                tile_batches, key=lambda batch: batch["is_visit"][0].as_py()
            ):
                if not is_visit:
                    block = self.open_block(pa.Table.from_batches(batch_group))
                elif block:
                    yield from self._search_in_steps(block, batch_group)

    def _search_in_steps(
        self, block: Block, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        batch_size = block.visits_at_once
        id_order = np.argsort(block.ids)
        sorted_ids = block.ids[id_order]
        if self.k is None:
            # Without a top-k limit the search may return every score, so process fewer queries at a time.
            batch_size = min(batch_size, max(1, 4 * SCORES_PER_BATCH // len(block.ids)))
        if isinstance(block, SupportsGrouping):
            batches = (
                batch.take(rows) for batch in batches for rows in block.groups(batch)
            )
        for batch in batches:
            for offset in range(0, len(batch), batch_size):
                visits = batch.slice(offset, batch_size)
                yield self._search(
                    block, visits, *self._barred(sorted_ids, id_order, visits)
                )

    def _search(
        self,
        block: Block,
        visits: pa.RecordBatch,
        excluded_rows: np.ndarray,
        excluded_items: np.ndarray,
    ) -> pa.RecordBatch:
        candidates = _CandidateBuffer(values(visits["floor"]), self.k, self.above)
        excluded_keys = np.sort(excluded_rows * len(block.ids) + excluded_items)
        for panel in block.panels(visits, candidates.limits):
            if isinstance(panel, SparseScores):
                candidates.add_pairs(
                    panel,
                    ~lookup_sorted(
                        excluded_keys, panel.rows * len(block.ids) + panel.items
                    )[1],
                )
                continue
            if isinstance(panel, ScorePanel):
                panel = IndexedScorePanel(
                    panel.rows,
                    panel.first_item + np.arange(panel.scores.shape[1]),
                    panel.scores,
                )
            in_range = slice(
                *np.searchsorted(
                    excluded_items, [panel.items.min(), panel.items.max() + 1]
                )
            )
            row_indices, row_found = lookup_sorted(panel.rows, excluded_rows[in_range])
            item_order = np.argsort(panel.items, kind="stable")
            col_indices, col_found = lookup_sorted(
                panel.items[item_order], excluded_items[in_range][row_found]
            )
            panel.scores[
                row_indices[row_found][col_found], item_order[col_indices[col_found]]
            ] = -np.inf
            candidates.add(panel)
        rows, items, scores = candidates.entries()
        return self._as_lists(values(visits["id"]), rows, block.ids[items], scores)

    def _barred(
        self, sorted_ids: np.ndarray, id_order: np.ndarray, visits: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query row indices and item indices of excluded pairs, sorted by item index.

        ``sorted_ids`` must be in ascending order.
        """
        rows, excluded_ids = explode_list_column(visits["barred"])
        excluded_ids = values(excluded_ids)
        if self.skip_self:
            rows = np.append(rows, np.arange(len(visits)))
            excluded_ids = np.append(excluded_ids, values(visits["id"]))
        positions, found = lookup_sorted(sorted_ids, excluded_ids)
        items = id_order[positions[found]]
        order = np.argsort(items)
        return rows[found][order], items[order]

    def _as_lists(
        self,
        query_ids: np.ndarray,
        rows: np.ndarray,
        item_ids: np.ndarray,
        scores: np.ndarray,
    ) -> pa.RecordBatch:
        order = np.lexsort(
            (item_ids, -scores, rows.astype(np.min_scalar_type(len(query_ids))))
        )
        if self.k is not None:
            order = order[index_within_run(rows[order]) < self.k]
        starts, lengths = find_runs(rows[order])
        entries = pa.StructArray.from_arrays(
            [item_ids[order], scores[order]], [self.item, "score"]
        )
        return pa.record_batch(
            {
                "id": query_ids[rows[order[starts]]],
                "recs": to_ragged_lists(lengths, entries),
            }
        )


class _CandidateBuffer:
    """Buffers candidate matches and tracks ``limits``, the per-query score cutoffs used for pruning.

    Items are bucketed by index. The k-th largest bucket maximum is a cheap lower bound on the k-th best score,
    so the cutoffs rise as panels are added and only slightly more than ``k`` scores per query need sorting.
    """

    def __init__(self, floors: np.ndarray, k: int | None, threshold: float):
        self.limits = np.maximum(
            threshold + 0.4 * _SCORE_RESOLUTION, _rounding_lower_bound(floors)
        )
        self._k, self._above = k, threshold
        self._peaks = np.full((len(floors), _LANES_PER_MATCH * (k or 0)), -np.inf)
        self._found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._found_since_raise = 0

    def add(self, panel: IndexedScorePanel) -> None:
        panel_rows, panel_items, scores = panel
        (height, width), num_buckets = scores.shape, self._peaks.shape[1]
        candidate_mask = scores >= self.limits[panel_rows, None]
        needs_pruning = (
            self._k is not None
            and np.count_nonzero(candidate_mask) > num_buckets * height
        )
        if needs_pruning:
            self._raise_limits(
                panel_rows,
                scores[:, : width - width % num_buckets]
                .reshape(height, -1, num_buckets)
                .max(axis=1),
            )
            candidate_mask = scores >= self.limits[panel_rows, None]
        flat_indices = np.flatnonzero(candidate_mask)
        rows = panel_rows[flat_indices // width]
        items = panel_items[flat_indices % width]
        rounded_scores = scores.ravel()[flat_indices].round(SCORE_DECIMALS)
        keep_mask = (rounded_scores >= self.limits[rows]) & (
            rounded_scores > self._above
        )
        if needs_pruning:
            # Among items tied at the cutoff, only the k smallest ids can reach the top k.
            tied = np.flatnonzero(
                keep_mask & (rounded_scores < self.limits[rows] + _SCORE_RESOLUTION)
            )
            keep_mask[tied[index_within_run(rows[tied]) >= self._k]] = False
        self._keep(rows[keep_mask], items[keep_mask], rounded_scores[keep_mask])

    def add_pairs(self, pairs: SparseScores, allowed_mask: np.ndarray) -> None:
        scores = pairs.scores.round(SCORE_DECIMALS)
        keep_mask = (
            allowed_mask & (scores >= self.limits[pairs.rows]) & (scores > self._above)
        )
        self._keep(pairs.rows[keep_mask], pairs.items[keep_mask], scores[keep_mask])

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query row indices, item indices and rounded scores of the remaining candidates."""
        if self._k is not None:
            self._raise_limits(slice(None), self._peaks)
        rows, items, scores = map(np.concatenate, zip(*self._found))
        keep_mask = scores >= self.limits[rows]
        return rows[keep_mask], items[keep_mask], scores[keep_mask]

    def _keep(self, rows: np.ndarray, items: np.ndarray, scores: np.ndarray) -> None:
        self._found.append((rows, items, scores))
        if self._k is None:
            return
        num_buckets = self._peaks.shape[1]
        np.maximum.at(
            self._peaks.ravel(), rows * num_buckets + items % num_buckets, scores
        )
        self._found_since_raise += len(rows)
        if 4 * self._found_since_raise > self._k * len(self.limits):
            self._raise_limits(slice(None), self._peaks)
            self._found_since_raise = 0

    def _raise_limits(
        self, rows: np.ndarray | slice, bucket_maxima: np.ndarray
    ) -> None:
        kth_largest = np.partition(bucket_maxima, -self._k, axis=1)[:, -self._k]
        self.limits[rows] = np.fmax(
            self.limits[rows], _rounding_lower_bound(kth_largest.round(SCORE_DECIMALS))
        )


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that each contain only items or only visits from a single tile."""
    for batch in batches:
        for start, length in zip(
            *find_runs(
                values(batch["tile"]).astype(np.int64) * 2 + values(batch["is_visit"])
            )
        ):
            yield batch.slice(start, length)


def _rounding_lower_bound(scores: np.ndarray) -> np.ndarray:
    """Return, for each score, a lower bound on all values that round to that score or higher."""
    return scores - 0.6 * _SCORE_RESOLUTION - 1e-14 * np.abs(scores)
