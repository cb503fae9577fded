"""Document quality scoring by pairwise ranking (Bradley and Terry, 1952).

A document's strength is a linear function of its text features, and it is preferred to another with probability
``logistic(strength - other strength)``. Pairwise comparisons determine strengths only up to a constant, so the
acceptance threshold is set at a quantile of the strengths across the corpus.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.arrays import (
    to_list_array,
    unpack_string_array,
    unpack_list_array,
    offsets_to_segment_ids,
    run_start_mask,
    sigmoid,
)
from tastemill.llm.corpus import (
    stratified_sample,
    materialize_and_release_shuffles,
    prepare_texts,
)
from tastemill.llm.words import split_words

SAMPLE_PER_LABEL = 10_000
_PAIRS_PER_DOCUMENT = 4
_L2_PENALTY = 1e-4
# Strengths are clipped to +/-_REACH and grouped into bins of width 1/64, which bounds the histogram size.
_STEPS, _REACH = 64, 512

# ASCII character classes whose ratios are features. Other ASCII characters and non-ASCII bytes form two more classes.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".",
    ",;:'\"()-",
    "!?",
)
_WORD_LENGTH_BINS = (3, 5, 9, 17)
_FULL_CONFIDENCE_WORDS = 20


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_fraction: float | None = None,
    sample_per_label: int = SAMPLE_PER_LABEL,
) -> DataFrame:
    """Return ``(doc_id, strength, score, accepted)`` per document. Scores are in [0, 1]; 0.5 or higher is accepted.

    ``labels`` has ``(doc_id, label)``, with 1 for good and 0 for bad. The model is trained on at most
    ``sample_per_label`` documents per label. The lowest-ranked ``reject_fraction`` of documents is rejected; it
    defaults to the fraction of bad documents in the corpus, estimated from the labels and the strength distribution.

    Documents of tied strength are accepted or rejected together. Null, empty and blank texts get a null strength and a
    score of 0, and are rejected in addition to that fraction. Long texts are not truncated. Training requires examples
    of both labels; otherwise every document is accepted with a score of 0.5. Rows are deduplicated by id. Null ids,
    null labels and extra columns are ignored. Empty input returns no rows.
    """
    texts = prepare_texts(docs)
    text_stats_udf = F.arrow_udf(
        _text_stats_batch, "trust double, shares array<double>"
    )
    sample = stratified_sample(texts, labels, sample_per_label).select(
        "doc_id", "label", text_stats_udf("text").alias("text")
    )
    sample = (
        sample.select("doc_id", "label", "text.*")
        .toArrow()
        .filter(pc.field("trust") > 0)
        .sort_by("doc_id")
    )
    is_good = sample["label"].to_numpy() == 1
    if is_good.all() or not is_good.any():
        return texts.selectExpr(
            "doc_id", "0D AS strength", "0.5D AS score", "true AS accepted"
        )

    confidence = sample["trust"].to_numpy()
    ratios = unpack_list_array(sample["shares"])[1].reshape(len(sample), -1)
    baseline = ratios[is_good].mean(axis=0)
    features = _build_features(confidence, ratios, baseline)
    weights = fit_pairwise_ranker(
        *_sample_preference_pairs(features[is_good], features[~is_good])
    )

    @F.arrow_udf("double")
    def predict_strength(batch: pa.Array) -> pa.Array:
        confidence, ratios = compute_text_stats(batch)
        return pa.array(
            (_build_features(confidence, ratios, baseline) * weights).sum(axis=1),
            mask=confidence == 0,
        )

    strengths = materialize_and_release_shuffles(
        texts.select("doc_id", predict_strength("text").alias("strength"))
    )
    bins, counts = _histogram(strengths.filter("strength IS NOT NULL"))
    if reject_fraction is None:
        reject_fraction = np.average(
            _low_quality_probability(bins, features @ weights, is_good), weights=counts
        )
    score = F.zeroifnull(
        1 / (1 + F.exp(_quantile(bins, counts, reject_fraction) - F.col("strength")))
    )
    return strengths.withColumn("score", score).withColumn(
        "accepted", F.col("score") >= 0.5
    )


def compute_text_stats(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's confidence, based on word count, and its character-class, word-length and repeat ratios."""
    offsets, data = unpack_string_array(texts)
    byte_classes = np.where(
        np.arange(256) < 0x80, len(_CHARACTER_CLASSES), len(_CHARACTER_CLASSES) + 1
    ).astype(np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        byte_classes[list(characters.encode())] = class_id

    words = split_words(texts)
    text_indices = offsets_to_segment_ids(words.offsets)
    word_ids = words.distinct()[1].astype(np.int64)
    length_bins = np.searchsorted(
        _WORD_LENGTH_BINS, words.ends - words.starts, side="right"
    )
    bigram_ends = np.flatnonzero(~run_start_mask(text_indices))
    bigram_ids = np.unique(
        word_ids[bigram_ends - 1] << 32 | word_ids[bigram_ends], return_inverse=True
    )[1]

    def count_per_text(
        row_indices: np.ndarray, values: np.ndarray | int = 0, num_bins: int = 1
    ) -> np.ndarray:
        return np.bincount(
            row_indices * num_bins + values, minlength=len(texts) * num_bins
        ).reshape(-1, num_bins)

    def count_duplicates(row_indices: np.ndarray, ids: np.ndarray) -> np.ndarray:
        keys = np.sort(row_indices << 32 | ids)
        return count_per_text(keys[~run_start_mask(keys)] >> 32)

    byte_stats = count_per_text(
        offsets_to_segment_ids(offsets), byte_classes[data], len(_CHARACTER_CLASSES) + 2
    )
    adjacent_repeats = count_per_text(
        text_indices[bigram_ends[word_ids[bigram_ends] == word_ids[bigram_ends - 1]]]
    )
    length_counts = count_per_text(
        text_indices, length_bins, len(_WORD_LENGTH_BINS) + 1
    )
    word_stats = np.hstack(
        [
            length_counts,
            adjacent_repeats,
            count_duplicates(text_indices, word_ids),
            count_duplicates(text_indices[bigram_ends], bigram_ids),
        ]
    )
    ratios = [
        byte_stats / np.maximum(np.diff(offsets), 1)[:, None],
        word_stats / np.maximum(words.counts, 1)[:, None],
    ]
    return np.minimum(words.counts / _FULL_CONFIDENCE_WORDS, 1), np.hstack(
        [*ratios, *map(np.sqrt, ratios)]
    )


def fit_pairwise_ranker(winners: np.ndarray, losers: np.ndarray) -> np.ndarray:
    """Fit weights that minimise the logistic loss on the feature differences between winners and losers."""
    differences = winners - losers
    scale = np.sqrt(np.mean(differences**2, axis=0)) + 0.05
    return (
        _fit_logistic(
            differences / scale,
            np.ones(len(differences)),
            _L2_PENALTY * len(differences),
        )
        / scale
    )


def _text_stats_batch(texts: pa.Array) -> pa.Array:
    confidence, ratios = compute_text_stats(texts)
    ratio_lists = to_list_array(
        np.arange(len(texts) + 1) * ratios.shape[1], ratios.ravel()
    )
    return pa.StructArray.from_arrays([confidence, ratio_lists], ["trust", "shares"])


def _build_features(
    confidence: np.ndarray, ratios: np.ndarray, baseline: np.ndarray
) -> np.ndarray:
    """Centre the ratios on the mean of good documents and downweight short texts, whose ratios are noisy."""
    return confidence[:, None] * (ratios - baseline)


def _sample_preference_pairs(
    positives: np.ndarray, negatives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each document with a few random ones of the other label, keeping the pair count linear in sample size."""
    pair_indices = np.arange(_PAIRS_PER_DOCUMENT * max(len(positives), len(negatives)))
    return (
        positives[pair_indices % len(positives)],
        negatives[np.random.default_rng(0).permutation(pair_indices) % len(negatives)],
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = sigmoid(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, features.T @ (labels - probs) - penalty * weights
        )
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _low_quality_probability(
    strengths: np.ndarray, train_strengths: np.ndarray, is_good: np.ndarray
) -> np.ndarray:
    centre = (train_strengths[is_good].mean() + train_strengths[~is_good].mean()) / 2
    slope, intercept = _fit_logistic(
        np.column_stack([train_strengths - centre, np.ones(len(is_good))]),
        is_good,
        0.01,
    )
    return 1 - sigmoid(slope * (strengths - centre) + intercept)


def _histogram(strengths: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower edges of the non-empty bins in ascending order, and their document counts."""
    bin_start = F.expr(
        f"floor(least(greatest(strength, -{_REACH}), {_REACH}) * {_STEPS}) / {_STEPS} AS step"
    )
    table = strengths.groupBy(bin_start).count().toArrow().sort_by("step")
    return table["step"].to_numpy(), table["count"].to_numpy()


def _quantile(bins: np.ndarray, counts: np.ndarray, fraction: float) -> float:
    """Return the threshold, midway between non-empty bins, whose cumulative fraction is closest to ``fraction``."""
    thresholds = np.concatenate(
        ([bins[0] - 1], (bins[:-1] + 1 / _STEPS + bins[1:]) / 2, [bins[-1] + 1])
    )
    cumulative_counts = np.concatenate(([0], np.cumsum(counts)))
    return float(
        thresholds[
            np.argmin(np.abs(cumulative_counts - fraction * cumulative_counts[-1]))
        ]
    )
