"""Document scoring with a maximum-entropy language model trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words followed by an end token. The most frequent tokens are direct model
outputs. Every other token is hashed by prefix into a class and gets a share of that class's probability proportional
to its count plus one; each class reserves one such share for unseen words.

The vocabulary grows with the corpus, so it stays a DataFrame. Tasks hold only the frequent tokens and the weights,
both bounded in size, and counts for rare words are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.arrays import to_list_array, unpack_string_array, splitmix64
from tastemill.llm.corpus import materialize_and_release_shuffles, prepare_texts
from tastemill.llm.maxent import BRANCHES, LEAVES, MaxEnt, hash_context_features
from tastemill.llm.words import split_words
from tastemill.operators.totals import sum_by_key

TRAINING_ROUNDS = 2
TABLE_BITS = 17
# A token is frequent if it makes up over 1 / MAX_LEXICON_SIZE of all tokens, which keeps the lexicon below this size.
MAX_LEXICON_SIZE = 1 << 20

_END_TOKEN = ""
_MAX_LEXICON_TOKEN_BYTES = 24
_SPELLING_CLASSES = 1024
_SPELLING_PREFIX_BYTES = 3
_NUM_SLICES = 64
_TASKS_PER_MERGE = 512
_SCORE_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, gain double, rare array<string>"
)


@dataclass(frozen=True)
class Lexicon:
    """Frequent tokens and their counts, sorted by descending count."""

    tokens: pa.Array
    counts: np.ndarray

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's leaf index in the model and its count (0 if it is not in the lexicon)."""
        ranks = pc.index_in(tokens, self.tokens).fill_null(-1).to_numpy()
        has_own_leaf = (ranks >= 0) & (ranks < LEAVES - _SPELLING_CLASSES)
        leaves = np.where(
            has_own_leaf, _SPELLING_CLASSES + ranks, _hash_spelling_classes(tokens)
        )
        return leaves.astype(np.int32), np.append(self.counts, 0)[ranks]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` has ``distinct`` rows of ``(token, count)``, whose counts sum to ``total``."""

    vocabulary: DataFrame
    total: int
    distinct: int
    lexicon: Lexicon
    masses: np.ndarray
    weights: np.ndarray


def train_language_model(
    docs: DataFrame,
    rounds: int = TRAINING_ROUNDS,
    table_bits: int = TABLE_BITS,
    most_frequent: int = MAX_LEXICON_SIZE,
) -> LanguageModel:
    """Build the vocabulary, then train for one epoch split into ``rounds`` updates.

    In each round, every task runs gradient descent on its partition from the current weights, and the deltas are
    averaged, weighted by token count (McDonald et al., 2010). The weights therefore depend slightly on partitioning.

    Null and empty texts contain only the end token, and long texts are not truncated. Rows are deduplicated by id, and
    rows with a null id and extra columns are ignored. Empty input yields a model that treats every token as unseen.
    """
    texts = prepare_texts(docs)
    counts = texts.select("text").mapInArrow(_count_tokens, "token string, count long")
    vocabulary = materialize_and_release_shuffles(
        counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    total_tokens, vocab_size = vocabulary.selectExpr(
        "zeroifnull(sum(count))", "count(*)"
    ).first()

    frequent = vocabulary.filter(
        f"count > {total_tokens // most_frequent} AND octet_length(token) <= {_MAX_LEXICON_TOKEN_BYTES}"
    )
    frequent = frequent.toArrow().sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    lexicon = Lexicon(frequent["token"].combine_chunks(), frequent["count"].to_numpy())
    masses = _compute_leaf_masses(vocabulary, lexicon)

    weights = np.zeros((1 << table_bits, BRANCHES), np.float32)
    for round_index in range(rounds):
        round_texts = texts.filter(F.pmod(F.xxhash64("doc_id"), rounds) == round_index)
        weights = weights + _compute_mean_update(round_texts, lexicon, masses, weights)
    return LanguageModel(vocabulary, total_tokens, vocab_size, lexicon, masses, weights)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score, perplexity)`` for each document.

    ``score`` is the text's log10 probability under the model, ``base_score`` is the same under a unigram model with
    add-one smoothing, and ``n_known`` counts the tokens seen in training. Identical texts get identical scores. Null
    and empty texts contain only the end token, and long texts are not truncated. Rows are deduplicated by id, rows
    with a null id and extra columns are ignored, and empty input returns no rows.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.lexicon.tokens, model.lexicon.counts, model.weights)
    )
    masses = model.masses

    @F.arrow_udf(_SCORE_SCHEMA)
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens, counts, weights = model_broadcast.value
        lexicon = Lexicon(tokens, counts)
        maxent = MaxEnt(masses, weights)
        return (_score_batch(texts, lexicon, maxent) for texts in batches)

    scored = materialize_and_release_shuffles(
        prepare_texts(docs)
        .select("doc_id", score_udf("text").alias("scored"))
        .select("doc_id", "scored.*")
    )
    rare_token_scores = (
        scored.select("doc_id", F.explode("rare").alias("token"))
        .join(model.vocabulary, "token")
        .selectExpr(
            "doc_id",
            "0L AS n_tokens",
            "1L AS n_known",
            "log10(count + 1) AS log_counts",
            "0D AS gain",
        )
    )
    doc_totals = sum_by_key(
        scored.drop("rare").unionByName(rare_token_scores), "doc_id"
    )
    base_score = F.col("log_counts") - F.col("n_tokens") * log10(
        model.total + model.distinct + 1
    )
    score = (
        F.col("log_counts") + F.col("gain") - F.col("n_tokens") * log10(masses.sum())
    )
    return doc_totals.select(
        "doc_id",
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the per-text token offsets, the distinct tokens, and each token's index into the distinct tokens."""
    words = split_words(pc.ascii_lower(texts))
    distinct_words, word_indices = words.distinct()
    offsets = words.offsets + np.arange(len(words.offsets))
    return (
        offsets,
        pa.concat_arrays([distinct_words, pa.array([_END_TOKEN])]),
        np.insert(word_indices, words.offsets[1:], len(distinct_words)),
    )


def _hash_spelling_classes(tokens: pa.Array) -> np.ndarray:
    offsets, data = unpack_string_array(tokens)
    data = np.append(data, np.zeros(_SPELLING_PREFIX_BYTES, np.uint8))
    prefixes = np.zeros(len(tokens), np.int64)
    for byte_index in range(_SPELLING_PREFIX_BYTES):
        prefixes = prefixes << 8 | data[offsets[:-1] + byte_index] * (
            byte_index < np.diff(offsets)
        )
    return (splitmix64(prefixes) % _SPELLING_CLASSES).astype(np.int32)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, distinct_tokens, token_indices = _tokenize(batch["text"])
        yield pa.record_batch(
            {"token": distinct_tokens, "count": np.bincount(token_indices)}
        )


def _compute_leaf_masses(vocabulary: DataFrame, lexicon: Lexicon) -> np.ndarray:
    leaf_udf = F.arrow_udf(lambda tokens: pa.array(lexicon.look_up(tokens)[0]), "int")
    seen_masses = (
        vocabulary.groupBy(leaf_udf("token").alias("leaf"))
        .agg(F.expr("sum(count + 1) AS mass"))
        .toArrow()
    )
    unseen_masses = np.arange(LEAVES) < _SPELLING_CLASSES
    return (
        np.bincount(
            seen_masses["leaf"].to_numpy(), seen_masses["mass"].to_numpy(), LEAVES
        )
        + unseen_masses
    )


def _compute_mean_update(
    texts: DataFrame, lexicon: Lexicon, masses: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Average the per-task weight deltas, using tree aggregation over slices so no single node merges them all."""
    model_broadcast = texts.sparkSession.sparkContext.broadcast(
        (lexicon.tokens, lexicon.counts, weights)
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, counts, initial_weights = model_broadcast.value
        local_lexicon = Lexicon(tokens, counts)
        maxent = MaxEnt(masses, initial_weights)
        num_tokens = 0
        for batch in batches:
            offsets, distinct_tokens, token_indices = _tokenize(batch["text"])
            leaves = local_lexicon.look_up(distinct_tokens)[0][token_indices]
            maxent.learn(hash_context_features(offsets, leaves), leaves)
            num_tokens += len(leaves)
        if num_tokens:
            for slice_id, delta in enumerate(
                np.array_split(maxent.weights - initial_weights, _NUM_SLICES)
            ):
                yield _make_slice_batch(slice_id, num_tokens, delta)

    schema = "slice long, tokens long, change binary"
    deltas = texts.select("text").mapInArrow(train_partition, schema)
    merged = (
        deltas.withColumn(
            "merge", F.expr(f"spark_partition_id() div {_TASKS_PER_MERGE}")
        )
        .groupBy("slice", "merge")
        .applyInArrow(_average_slices, schema)
        .groupBy("slice")
        .applyInArrow(_average_slices, schema)
    )
    data = unpack_string_array(
        materialize_and_release_shuffles(merged).toArrow().sort_by("slice")["change"]
    )[1]
    model_broadcast.destroy()
    return (
        data.view(np.float32).reshape(weights.shape)
        if len(data)
        else np.zeros_like(weights)
    )


def _make_slice_batch(
    slice_id: int, num_tokens: int, delta: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "slice": [slice_id],
            "tokens": [num_tokens],
            "change": [delta.astype(np.float32).tobytes()],
        }
    )


def _average_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slice_id, num_tokens, weighted_sum = 0, 0, 0.0
    for row in (row for batch in batches for row in batch.to_pylist()):
        slice_id = row["slice"]
        num_tokens = num_tokens + row["tokens"]
        weighted_sum += row["tokens"] * np.frombuffer(row["change"], np.float32).astype(
            float
        )
    yield _make_slice_batch(slice_id, num_tokens, weighted_sum / num_tokens)


def _score_batch(texts: pa.Array, lexicon: Lexicon, maxent: MaxEnt) -> pa.Array:
    offsets, distinct_tokens, token_indices = _tokenize(texts)
    leaves, counts = lexicon.look_up(distinct_tokens)
    leaves = leaves[token_indices]
    rare_positions = np.flatnonzero((counts == 0)[token_indices])
    rare_offsets = np.searchsorted(rare_positions, offsets)
    columns = {
        "n_tokens": np.diff(offsets),
        "n_known": np.diff(offsets - rare_offsets),
        "log_counts": np.add.reduceat(
            np.log10(counts + 1)[token_indices], offsets[:-1]
        ),
        "gain": np.add.reduceat(
            maxent.gains(hash_context_features(offsets, leaves), leaves), offsets[:-1]
        ),
        "rare": to_list_array(
            rare_offsets, distinct_tokens.take(token_indices[rare_positions])
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
