"""A hashed maximum-entropy model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

The outputs are the leaves of a tree, so each prediction takes three small softmaxes: class group, class, and position
within the class. Each active feature is hashed with the tree node to select a row of a fixed-size weight table, and
the rows sum to the node's logits. The logits adjust the unigram prior, so an untrained model is a unigram model.
"""

from collections.abc import Iterator

import numpy as np

from tastemill.llm.arrays import splitmix64

BRANCHES, LEVELS = 16, 3
LEAVES = BRANCHES**LEVELS
# Context lags for each feature: bigram, trigram, and two skip-bigrams that skip one and two words.
FEATURES = ((1,), (1, 2), (2,), (3,))

_BATCH_TOKENS = 4096
_CACHE_LINE = 64
_LEARNING_RATE = 0.4
_INITIAL_ACCUMULATOR = 32.0


def hash_context_features(offsets: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Return context hashes with one row per feature and one column per token. Contexts never cross text boundaries."""
    lagged = [leaves.astype(np.uint32)]
    hashes = np.empty((len(FEATURES), len(leaves)), np.uint32)
    for _ in range(max(map(max, FEATURES))):
        lagged.append(np.roll(lagged[-1], 1))
        lagged[-1][offsets[:-1]] = LEAVES
    for feature_index, (feature_hash, lags) in enumerate(zip(hashes, FEATURES)):
        feature_hash[:] = feature_index << 16
        for lag in lags:
            feature_hash += lagged[lag]
            feature_hash *= 0x85EBCA6B
            feature_hash ^= feature_hash >> 15
    return hashes


class MaxEnt:
    """Maximum-entropy model over leaves with unigram ``masses``. Copies ``weights``, of shape ``(2^n, BRANCHES)``."""

    def __init__(self, masses: np.ndarray, weights: np.ndarray):
        self.weights = _aligned_copy(weights)
        self._shift = 32 - (len(weights) - 1).bit_length()
        self._squares = np.full(len(weights), _INITIAL_ACCUMULATOR, np.float32)
        self._priors, self._salts = [], []
        for level in range(LEVELS):
            child_masses = masses.reshape(BRANCHES**level, BRANCHES, -1).sum(axis=2)
            self._priors.append(
                (
                    child_masses
                    / np.maximum(child_masses.sum(axis=1, keepdims=True), 1)
                ).astype(np.float32)
            )
            self._salts.append(
                splitmix64(np.arange(len(child_masses)) * LEVELS + level).astype(
                    np.uint32
                )
            )

    def gains(self, features: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return, per token, the log10 ratio of its leaf's probability in context to its unigram probability."""
        gains = np.zeros(len(leaves))
        for start in range(0, len(leaves), _BATCH_TOKENS):
            batch_slice = slice(start, start + _BATCH_TOKENS)
            for _, target_indices, logits, odds in self._softmaxes(
                features[:, batch_slice], leaves[batch_slice]
            ):
                gains[batch_slice] += logits.ravel()[target_indices] - np.log(
                    np.einsum("tb->t", odds)
                )
        return gains / np.log(10)

    def learn(self, features: np.ndarray, leaves: np.ndarray) -> None:
        """Run one pass of AdaGrad over the tokens in shuffled mini-batches."""
        order = np.random.default_rng(0).permutation(len(leaves))
        # View the weights as complex numbers so each scatter-add updates two columns at once.
        columns = self.weights.view(np.complex64).T
        for start in range(0, len(order), _BATCH_TOKENS):
            batch_indices = order[start : start + _BATCH_TOKENS]
            for rows, target_indices, _, odds in self._softmaxes(
                features.take(batch_indices, axis=1), leaves[batch_indices]
            ):
                gradient = odds / -np.einsum("tb->t", odds)[:, None]
                gradient.ravel()[target_indices] += 1
                np.add.at(
                    self._squares,
                    rows.ravel(),
                    np.tile(np.einsum("tb,tb->t", gradient, gradient), len(rows)),
                )
                learning_rates = (_LEARNING_RATE / np.sqrt(self._squares[rows])).astype(
                    np.complex64
                )
                for column, column_gradient in zip(
                    columns, np.ascontiguousarray(gradient.view(np.complex64).T)
                ):
                    np.add.at(
                        column, rows.ravel(), (learning_rates * column_gradient).ravel()
                    )

    def _softmaxes(
        self, features: np.ndarray, leaves: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the weight row indices, flat target branch indices, logits and unnormalised odds for each level."""
        for level, (priors, salts) in enumerate(zip(self._priors, self._salts)):
            children = (leaves // BRANCHES ** (LEVELS - level - 1)).astype(np.intp)
            nodes = children // BRANCHES
            rows = ((features ^ salts[nodes]) * 0x9E3779B1 >> self._shift).astype(
                np.intp
            )
            logits = self.weights.take(rows[0], axis=0)
            for feature_rows in rows[1:]:
                logits += self.weights.take(feature_rows, axis=0)
            odds = np.exp(logits.clip(-30, 30, out=logits))
            odds *= priors.take(nodes, axis=0)
            yield rows, (
                np.arange(len(leaves)) - nodes
            ) * BRANCHES + children, logits, odds


def _aligned_copy(weights: np.ndarray) -> np.ndarray:
    """Return a cache-aligned copy, so each row occupies one cache line rather than straddling two."""
    buffer = np.empty(weights.nbytes + _CACHE_LINE, np.uint8)
    aligned = (
        buffer[-buffer.ctypes.data % _CACHE_LINE :][: weights.nbytes]
        .view(np.float32)
        .reshape(weights.shape)
    )
    aligned[:] = weights
    return aligned
