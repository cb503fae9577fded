"""Toxicity scoring with a subsequence-kernel support vector machine (SVM) trained on labelled sentences.

A sentence is toxic if any of its words is, so training uses multiple-instance learning (Andrews et al., 2002): every
word of a clean sentence must score below the margin, and the cue word of a toxic sentence above it. The kernel is
robust to inserted letters, and letters separated by spaces or punctuation are also scored as one word.

A document's score measures how unlikely its toxic word count would be in a clean text of the same length. Both the
count and the length are deduplicated, so repeating an insult, or any other text, cannot dilute the score.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
    sigmoid,
)
from tastemill.llm.corpus import (
    stratified_sample,
    materialize_and_release_shuffles,
    prepare_texts,
)
from tastemill.llm.string_kernel import KernelMachine, fit_kernel_machine
from tastemill.llm.words import WordCache, split_words

SAMPLE_PER_LABEL = 5_000
MAX_CUES = 1_000
MAX_SENTENCES = 10_000
MAX_CLEAN_WORDS = 200_000
NUM_LANDMARKS = 1024

_MAX_SENTENCE_WORDS = 48
_SPAN_LETTERS = 20
_FRAGMENT_LETTERS = 5
# A fragment is a cue if its occurrences are e^14 times more likely under a 98% toxic rate than under the base rate.
_CUE_PURITY, _CUE_EVIDENCE = 0.98, 14
_TRAINING_ROUNDS = 3
_EXAMPLES_PER_FIT = 1000
_COST, _DISGUISE_COST = 30, 20
# Count words above each of these margin thresholds, since false positives are much rarer at high margins.
_LEVELS, _STEEPNESS = (0, 1, 2, 3), 4
# Baseline log odds for a text with no toxic words.
_CLEAN_LOG_ODDS = -3.5
_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """A trained SVM and its false positive rate on the words of clean sentences at each margin threshold."""

    machine: KernelMachine
    false_alarms: np.ndarray


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score, worst_word)`` for each document, with a toxicity score from 0 to 1.

    Texts and words are never truncated. Ties for the worst word go to the first occurrence. A text that is null, empty
    or has no letters scores 0 and has a null worst word. Rows are deduplicated by id, null ids and extra columns are
    ignored, and empty input returns no rows.
    """

    @F.arrow_udf("score double, worst_word string")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        margin_cache = WordCache(
            lambda words: pa.array(_word_margins(words, model.machine))
        )
        return (
            _score_batch(texts, margin_cache, model.false_alarms) for texts in batches
        )

    scored = prepare_texts(docs).select(
        "doc_id", score_udf(_join_spaced_letters(F.col("text"))).alias("outcome")
    )
    return scored.select("doc_id", "outcome.*")


def label_sentences(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_label: int = SAMPLE_PER_LABEL,
    max_cues: int = MAX_CUES,
) -> DataFrame:
    """Return ``(words, toxic, cue)`` for the sentences of up to ``sample_per_label`` documents per label.

    ``labels`` has ``(doc_id, label)``, with 1 for toxic; null labels are ignored. All sentences of a clean document
    are clean. A sentence of a toxic document is toxic if it contains a cue: a word with a fragment (character n-gram)
    that occurs in many contexts but rarely in clean documents. A toxic sentence yields one row per cue, limited to the
    ``max_cues`` most frequent cues overall. The document's other sentences are ambiguous and are dropped. Individually
    labelled sentences can be passed as documents.
    """
    sentences = materialize_and_release_shuffles(
        _split_sentences(
            stratified_sample(prepare_texts(docs), labels, sample_per_label)
        )
    )
    # Count distinct contexts (adjacent words) so that duplicate documents do not inflate word counts.
    occurrences = sentences.selectExpr(
        "label", "words", "posexplode(words) AS (place, word)"
    ).selectExpr(
        "label",
        "word",
        "xxhash64(get(words, place - 1), 0, get(words, place + 1)) AS context",
    )
    count_exprs = F.expr("count_if(label = 1) AS toxic"), F.expr(
        "count_if(label = 0) AS clean"
    )
    word_counts = materialize_and_release_shuffles(
        occurrences.distinct().groupBy("word").agg(*count_exprs)
    )
    base_rate = word_counts.selectExpr(
        "(zeroifnull(sum(toxic)) + 1) / (zeroifnull(sum(toxic + clean)) + 2)"
    ).first()[0]

    starts_sql = f"sequence(1, greatest(length(word) + 3 - {_FRAGMENT_LETTERS}, 1))"
    fragments = word_counts.selectExpr("*", f"explode({starts_sql}) AS start")
    fragments = fragments.withColumn(
        "fragment", F.expr(f"substring(' ' || word || ' ', start, {_FRAGMENT_LETTERS})")
    )
    evidence = F.sum("toxic") * log(_CUE_PURITY / base_rate) + F.sum("clean") * log(
        (1 - _CUE_PURITY) / (1 - base_rate)
    )
    cue_fragments = (
        fragments.groupBy("fragment")
        .agg(evidence.alias("evidence"))
        .filter(F.col("evidence") > _CUE_EVIDENCE)
    )
    cues = (
        fragments.filter("toxic > clean")
        .join(cue_fragments, "fragment")
        .selectExpr("word AS cue", "toxic")
        .distinct()
    )
    cues = F.broadcast(cues.orderBy(F.desc("toxic"), "cue").limit(max_cues))

    toxic = sentences.filter("label = 1").selectExpr(
        "words", "true AS toxic", "explode(array_distinct(words)) AS cue"
    )
    clean = sentences.filter("label = 0").selectExpr(
        "words", "false AS toxic", "string(NULL) AS cue"
    )
    return clean.unionByName(toxic.join(cues, "cue", "left_semi"))


def train_toxicity(
    sentences: DataFrame,
    num_landmarks: int = NUM_LANDMARKS,
    max_sentences: int = MAX_SENTENCES,
    max_clean_words: int = MAX_CLEAN_WORDS,
) -> ToxicityModel:
    """Train the SVM on up to ``max_sentences`` toxic sentences and the most frequent words of clean sentences.

    Each toxic sentence is represented by its cue, augmented with variants that have one character inserted. Each round
    mines hard negatives from the clean words and picks its landmarks from those and the cues. If either class is
    missing, the model classifies nothing as toxic.
    """
    toxic = (
        sentences.filter("toxic")
        .orderBy(F.xxhash64("words", "cue"))
        .limit(max_sentences)
    )
    cue_counts = Counter(sorted(toxic.select("cue").toArrow()["cue"].to_pylist()))
    clean_vocab = (
        sentences.filter("NOT toxic")
        .select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
    )
    clean_vocab = (
        clean_vocab.orderBy(F.desc("count"), F.xxhash64("word"))
        .limit(max_clean_words)
        .toArrow()
    )
    clean_words = clean_vocab["word"].to_pylist()
    counts = clean_vocab["count"].to_numpy()
    negative_idx = np.flatnonzero([word not in cue_counts for word in clean_words])
    if not cue_counts or not len(negative_idx):
        return ToxicityModel(
            KernelMachine(np.zeros(0, np.uint64), np.zeros(0), -1.0),
            np.ones(len(_LEVELS)),
        )

    cues = [word for word, _ in cue_counts.most_common()]
    obfuscated = [
        f"{cue[:pos]}_{cue[pos:]}" for cue in cues for pos in range(1, len(cue))
    ][:_EXAMPLES_PER_FIT]
    hard_idx = negative_idx[:_EXAMPLES_PER_FIT]
    for _ in range(_TRAINING_ROUNDS):
        hard_negatives = [clean_words[i] for i in hard_idx]
        labels = np.repeat(
            [1.0, -1.0], [len(cues) + len(obfuscated), len(hard_negatives)]
        )
        costs = np.append(
            np.repeat([_COST, _DISGUISE_COST], [len(cues), len(obfuscated)]),
            _COST * counts[hard_idx] ** 0.5,
        )
        landmarks = (cues[: num_landmarks // 2] + hard_negatives)[:num_landmarks]
        svm = fit_kernel_machine(
            cues + obfuscated + hard_negatives, labels, costs, landmarks
        )
        margins = svm.margins(clean_words)
        hard_idx = np.union1d(
            hard_idx,
            negative_idx[
                np.argsort(-margins[negative_idx], kind="stable")[:_EXAMPLES_PER_FIT]
            ],
        )
        hard_idx = hard_idx[np.argsort(-margins[hard_idx], kind="stable")]
    # Good-Turing smoothing (Good, 1953): unseen words are about as frequent as words seen once. Assume their false
    # positive rate is 1 / vocabulary size.
    pseudocount = (np.count_nonzero(counts == counts.min()) + 1) / len(counts)
    return ToxicityModel(
        svm, (counts @ (margins[:, None] > _LEVELS) + pseudocount) / counts.sum()
    )


def _join_spaced_letters(text: Column) -> Column:
    """Replace spaces between single letters with dots so that the letters are tokenized as one word."""
    return F.regexp_replace(text, r" (?=\p{L}(?!\p{L}))(?<=(?<!\S)\p{L} )", ".")


def _split_sentences(sample: DataFrame) -> DataFrame:
    """Split documents into ``(label, words)`` sentence rows, chunking long words and sentences to bound row size."""
    sentence = F.explode(F.split(F.lower("text"), r"[.!?]\s|\n")).alias("sentence")
    words = F.regexp_extract_all(
        "sentence", F.lit(rf"\p{{L}}{{1,{_SPAN_LETTERS}}}"), 0
    ).alias("words")
    return (
        sample.select("label", sentence)
        .select("label", words)
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words), 1), {_MAX_SENTENCE_WORDS})) AS first",
        )
        .filter("first <= size(words)")
        .selectExpr("label", f"slice(words, first, {_MAX_SENTENCE_WORDS}) AS words")
    )


def _extract_spans(word: str) -> list[str]:
    """Return a word's letter runs and their concatenation as kernel inputs, using overlapping windows for long ones."""
    if word.isalpha() and len(word) <= _SPAN_LETTERS:
        return [word]
    runs = _LETTERS.findall(word)
    stride = _SPAN_LETTERS // 2
    candidates = {*runs, "".join(runs)} - {""}
    return [
        run[start : start + _SPAN_LETTERS]
        for run in candidates
        for start in range(0, max(len(run) - stride, 1), stride)
    ]


def _word_margins(words: list[str], svm: KernelMachine) -> np.ndarray:
    spans = list(map(_extract_spans, words))
    max_margins = np.full(len(words), -np.inf)
    np.maximum.at(
        max_margins,
        offsets_to_segment_ids(sizes_to_offsets(list(map(len, spans)))),
        svm.margins(list(chain(*spans))),
    )
    return max_margins


def _deduplicated_lengths(
    text_ids: np.ndarray, word_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return each text's distinct word bigram count plus one, which approximates the word count of ordinary prose."""
    bigram_ends = np.flatnonzero(~run_start_mask(text_ids))
    bigram_ids = np.unique(
        word_ids[bigram_ends - 1].astype(np.int64) << 32 | word_ids[bigram_ends],
        return_inverse=True,
    )[1]
    keys = np.sort(text_ids[bigram_ends] << 32 | bigram_ids)
    return np.bincount(keys[run_start_mask(keys)] >> 32, minlength=num_texts) + 1


def _score_batch(
    texts: pa.Array, margin_cache: WordCache, false_positive_rates: np.ndarray
) -> pa.Array:
    words = split_words(texts)
    vocab, word_ids = words.distinct()
    normalized = pc.ascii_rtrim(pc.utf8_lower(vocab), ".,;:!?").dictionary_encode()
    text_ids = offsets_to_segment_ids(words.offsets)
    word_ids = normalized.indices.to_numpy()[word_ids]
    margins = margin_cache(normalized.dictionary).to_numpy()[word_ids]

    max_margins = np.full(len(texts), -np.inf)
    worst_idx = np.full(len(texts), len(word_ids))
    np.maximum.at(max_margins, text_ids, margins)
    tied_idx = np.flatnonzero(margins == max_margins[text_ids])
    no_letters = np.isinf(max_margins)
    np.minimum.at(worst_idx, text_ids[tied_idx], tied_idx)

    # The worst word contributes a little even below the decision boundary. Words are deduplicated within each text.
    hit_idx = np.append(worst_idx[~no_letters], np.flatnonzero(margins > 0))
    hit_idx = hit_idx[
        np.unique(text_ids[hit_idx] << 32 | word_ids[hit_idx], return_index=True)[1]
    ]
    hits = np.zeros((len(texts), len(_LEVELS)))
    np.add.at(
        hits,
        text_ids[hit_idx],
        sigmoid(_STEEPNESS * (margins[hit_idx, None] - _LEVELS)),
    )
    # Poisson log-likelihood ratio of the observed hits against the false positives expected in clean text this long.
    expected = np.outer(
        _deduplicated_lengths(text_ids, word_ids, len(texts)), false_positive_rates
    )
    clipped_hits = np.maximum(hits, expected)
    log_ratios = (
        clipped_hits * np.log(clipped_hits / expected) - clipped_hits + expected
    )
    scores = np.where(no_letters, 0, sigmoid(_CLEAN_LOG_ODDS + log_ratios.max(axis=1)))
    worst_words = words.strings.take(pa.array(worst_idx, mask=no_letters))
    return pa.StructArray.from_arrays([scores, worst_words], ["score", "worst_word"])
