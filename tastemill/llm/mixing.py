"""Corpus mixing to target weights by iterative proportional fitting, using only DataFrame operations.

Documents are stratified by source, language and topic, with one sampling probability per stratum. The probabilities
are fitted by raking (Deming and Stephan, 1940): they are rescaled along each dimension in turn until the expected
token counts match the targets of all dimensions at once.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tastemill.llm.corpus import (
    WORD_PATTERN,
    materialize_and_release_shuffles,
    prepare_texts,
)

DIMENSIONS = ("topic", "lang", "source")
TOKEN_FRACTION = 0.5
SMOOTHING_EXPONENT = 0.7
UNKNOWN = "unknown"

# Keywords for classifying documents in corpora that have no topic labels.
TOPIC_KEYWORDS = {
    "legal": ("licensed", "Licensed", "License", "Copyright"),
    "technical": ("://", "password", "_key", "token"),
    "contact": ("@", "phone"),
}

Targets = Mapping[str, Mapping[str, float]]


def classify_topic(
    text: Column, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a keyword in the text, or ``general`` if none matches."""
    matches = (
        F.when(reduce(or_, map(text.contains, words)), topic)
        for topic, words in keywords.items()
    )
    return F.coalesce(*matches, F.lit("general"))


def mix_to_targets(
    docs: DataFrame,
    targets: Targets | None = None,
    dimensions: Sequence[str] = DIMENSIONS,
    token_share: float = TOKEN_FRACTION,
    flattening: float = SMOOTHING_EXPONENT,
    tolerance: float = 1e-3,
    max_iterations: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Draw a stratified sample of documents that matches the target mixture weights.

    Returns ``(doc_id, *dimensions, n_tokens, probability, sampled)`` for each document, where tokens are words.

    The token budget is ``token_share`` of all tokens. ``targets`` maps a dimension to the weights of its values, e.g.
    ``{"source": {"books": 3, "web": 1}}``; unlisted values get zero weight. In a dimension without targets, a value's
    weight is its token count raised to the power ``flattening``, which upweights rare values.

    Sampling is without replacement: a value with too few tokens is included in full and stays below its target. If
    targets conflict, the last dimension is matched most closely. Raking stops when an iteration reallocates less than
    ``tolerance`` of the budget, or after ``max_iterations``. The random draw depends only on ``doc_id`` and ``seed``.

    Null dimension values become ``unknown``. Null and empty texts have zero tokens but are still sampled with their
    stratum's probability, and long texts are not truncated. Rows are deduplicated by id, rows with a null id and extra
    columns are ignored, and empty input returns no rows.
    """
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    axis_cols = (
        F.ifnull(F.col(name).cast("string"), F.lit(UNKNOWN)).alias(axis)
        for name, axis in zip(dimensions, axes)
    )
    n_tokens = (
        F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("n_tokens")
    )
    token_counts = materialize_and_release_shuffles(
        prepare_texts(docs, *axis_cols).select("doc_id", *axes, n_tokens)
    )

    strata = materialize_and_release_shuffles(
        token_counts.groupBy(*axes).agg(F.sum("n_tokens").alias("tokens"))
    )
    token_budget = token_share * (strata.agg(F.sum("tokens")).first()[0] or 0)
    fitted = strata.withColumn("probability", F.lit(min(float(token_share), 1.0)))
    for name, axis in zip(dimensions, axes):
        fitted = fitted.join(
            _compute_token_targets(
                strata, axis, (targets or {}).get(name), flattening, token_budget
            ),
            axis,
        )
    fitted = _rake(
        materialize_and_release_shuffles(fitted),
        axes,
        tolerance * token_budget,
        max_iterations,
    )

    uniform_draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(
        1 << 53
    )
    return token_counts.join(fitted, axes).select(
        "doc_id",
        *(F.col(axis).alias(name) for name, axis in zip(dimensions, axes)),
        "n_tokens",
        "probability",
        (uniform_draw < F.col("probability")).alias("sampled"),
    )


def _compute_token_targets(
    strata: DataFrame,
    axis: str,
    weights: Mapping[str, float] | None,
    flattening: float,
    token_budget: float,
) -> DataFrame:
    """Return the target number of sampled tokens for each value of a dimension."""
    if weights:
        weight_map = F.map_from_arrays(
            F.lit(list(map(str, weights))), F.lit(list(map(float, weights.values())))
        )
        weight = F.zeroifnull(F.try_element_at(weight_map, F.col(axis)))
    else:
        weight = F.pow("tokens", flattening)
    marginals = (
        strata.groupBy(axis)
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("weight", weight)
    )
    total_weight = marginals.agg(F.sum("weight")).first()[0] or 1
    return marginals.select(
        axis, (F.col("weight") * (token_budget / total_weight)).alias(f"{axis}_goal")
    )


def _rake(
    strata: DataFrame, axes: Sequence[str], token_tolerance: float, max_iterations: int
) -> DataFrame:
    for _ in range(max_iterations):
        strata = strata.withColumn("before", F.col("probability"))
        observation = Observation()
        for axis in axes:
            factor = F.expr(
                f"coalesce(try_divide(max({axis}_goal), sum(tokens * probability)), 0D) AS factor"
            )
            with_factor = strata.join(strata.groupBy(axis).agg(factor), axis)
            strata = with_factor.withColumn(
                "probability", F.expr("least(probability * factor, 1D)")
            ).drop("factor")
        strata = materialize_and_release_shuffles(
            strata.observe(
                observation,
                F.expr("zeroifnull(sum(tokens * abs(probability - before))) AS moved"),
            )
        )
        if not token_tolerance or observation.get["moved"] <= token_tolerance:
            break
    return strata.select(*axes, "probability")
