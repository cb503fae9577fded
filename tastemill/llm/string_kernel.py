"""The gap-weighted subsequence kernel (Lodhi et al., 2002) and a support vector machine on Nyström landmarks.

String similarity is based on shared subsequences, whose weights decay with each skipped character. An inserted
character therefore weakens a match instead of breaking it. The kernel is normalised, so self-similarity is 1.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.llm.arrays import concat_ranges, run_offsets, run_start_mask, splitmix64

SUBSEQUENCE_LENGTH = 4
MAX_SKIPS = 2
DECAY = 0.9

_STRINGS_PER_BATCH = 2048
_NEWTON_STEPS = 25


class SparseFeatures(NamedTuple):
    """Sparse unit vectors as (string index, subsequence hash, weight) entries. Their inner products are the kernel."""

    owners: np.ndarray
    keys: np.ndarray
    weights: np.ndarray


def extract_subsequence_features(strings: list[str]) -> SparseFeatures:
    """Extract subsequence features from short strings, padded with start and end markers."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    order = np.argsort(lengths, kind="stable")
    parts = []
    for string_indices in np.split(order, run_offsets(lengths[order])[1:-1]):
        end_padding = "\x03" * max(
            1, SUBSEQUENCE_LENGTH - 1 - lengths[string_indices[0]]
        )
        padded = "".join(
            [f"\x02{strings[index]}{end_padding}" for index in string_indices.tolist()]
        )
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(
            len(string_indices), -1
        )
        rows, keys, weights = _extract_row_subsequences(code_points)
        parts.append((string_indices[rows], keys, weights))
    return SparseFeatures(*map(np.concatenate, zip(*parts)))


def _extract_row_subsequences(
    code_points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and normalised weight of each distinct subsequence in each row.

    Each occurrence is a hash with its skip count in the low bits, so sorting a row groups equal subsequences.
    """
    position_hashes = [
        splitmix64(code_points.astype(np.uint64) << 3 | position) << 4
        for position in range(SUBSEQUENCE_LENGTH)
    ]
    occurrences = []
    max_span = min(SUBSEQUENCE_LENGTH + MAX_SKIPS, code_points.shape[1])
    for offsets in combinations(range(1, max_span), SUBSEQUENCE_LENGTH - 1):
        num_starts = code_points.shape[1] - offsets[-1]
        terms = (
            hashes[:, offset : offset + num_starts]
            for hashes, offset in zip(position_hashes, (0, *offsets))
        )
        occurrences.append(sum(terms, offsets[-1] + 1 - SUBSEQUENCE_LENGTH))
    sorted_hashes = np.sort(np.hstack(occurrences), axis=1)
    keys = (sorted_hashes >> 4).ravel()
    run_starts = run_start_mask(keys)
    run_starts[:: sorted_hashes.shape[1]] = True
    run_starts = np.flatnonzero(run_starts)
    weights = np.add.reduceat(
        (DECAY ** np.arange(16)).take(sorted_hashes.ravel().view(np.int64) & 15),
        run_starts,
    )
    rows = run_starts // sorted_hashes.shape[1]
    return (
        rows,
        keys[run_starts],
        weights / np.sqrt(np.bincount(rows, weights**2))[rows],
    )


def kernel_matrix(strings: list[str], landmarks: list[str]) -> np.ndarray:
    landmark_features = extract_subsequence_features(landmarks)
    landmark_features = SparseFeatures(
        *(
            column[np.argsort(landmark_features.keys, kind="stable")]
            for column in landmark_features
        )
    )
    blocks = []
    for batch_start in range(0, len(strings), 128):
        batch = strings[batch_start : batch_start + 128]
        features = extract_subsequence_features(batch)
        starts = np.searchsorted(landmark_features.keys, features.keys)
        match_counts = (
            np.searchsorted(landmark_features.keys, features.keys, side="right")
            - starts
        )
        matches = concat_ranges(starts, match_counts)
        flat_indices = (
            np.repeat(features.owners * len(landmarks), match_counts)
            + landmark_features.owners[matches]
        )
        products = (
            np.repeat(features.weights, match_counts)
            * landmark_features.weights[matches]
        )
        blocks.append(
            np.bincount(flat_indices, products, len(batch) * len(landmarks)).reshape(
                len(batch), -1
            )
        )
    return np.vstack(blocks)


@dataclass(frozen=True)
class KernelMachine:
    """A weighted sum of landmark kernels, stored as one weight per landmark subsequence."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, strings: list[str]) -> np.ndarray:
        keys = pa.array(self.keys)
        weights = np.append(self.weights, 0)
        margins = np.full(len(strings), self.bias)
        length_order = np.argsort(
            np.fromiter(map(len, strings), np.int16, len(strings)), kind="stable"
        )
        for batch_start in range(0, len(strings), _STRINGS_PER_BATCH):
            batch_indices = length_order[batch_start : batch_start + _STRINGS_PER_BATCH]
            features = extract_subsequence_features(
                [strings[index] for index in batch_indices.tolist()]
            )
            key_indices = pc.index_in(features.keys, keys).fill_null(-1).to_numpy()
            margins[batch_indices] += np.bincount(
                features.owners,
                features.weights * weights[key_indices],
                len(batch_indices),
            )
        return margins


def fit_kernel_machine(
    strings: list[str], labels: np.ndarray, costs: np.ndarray, landmarks: list[str]
) -> KernelMachine:
    """Fit a kernel SVM to strings labelled 1 or -1, within the span of the landmarks."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel_matrix(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    embedded = np.column_stack(
        [kernel_matrix(strings, landmarks) @ whitening, np.ones(len(strings))]
    )
    *coefs, bias = _fit_linear_svm(embedded, labels, costs)

    features = extract_subsequence_features(landmarks)
    keys, key_indices = np.unique(features.keys, return_inverse=True)
    return KernelMachine(
        keys,
        np.bincount(
            key_indices, features.weights * (whitening @ coefs)[features.owners]
        ),
        bias,
    )


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM using Newton steps on the examples that violate the margin (Chapelle, 2007)."""
    active = np.ones(len(features), bool)
    for _ in range(_NEWTON_STEPS):
        scaled = features[active] * np.sqrt(costs[active, None])
        targets = labels[active] * np.sqrt(costs[active])
        weights = np.linalg.solve(
            scaled.T @ scaled + np.eye(features.shape[1]), scaled.T @ targets
        )
        previous_active = active
        active = labels * (features @ weights) < 1
        if np.array_equal(previous_active, active):
            break
    return weights
