"""Prediction accuracy metrics for matrix factorization models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.defaults import STORED_MODEL_RANK
from tastemill.functions.dates import NO_MONTH, year_month
from tastemill.functions.numbers import finite_or_null, is_like, round_score
from tastemill.operators import als
from tastemill.operators.cleaning import (
    complete_events,
    deduplicate_events,
    scored_ratings,
)
from tastemill.plans.model_lists import load_model_factors
from tastemill.sources import tables
from tastemill.sources.scratch import create_small_dataframe
from tastemill.sources.store import Store

_ERROR_PERCENTILES = (5, 25, 50, 75, 95, 99)
# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def predict_events(
    events: DataFrame,
    user_factors: DataFrame,
    product_factors: DataFrame,
    rank: int = STORED_MODEL_RANK,
) -> DataFrame:
    """Return the prediction and residual for each event whose user and product both have a factor vector."""
    actuals = deduplicate_events(
        events.select(
            "event_id", "user_id", "product_id", finite_or_null("score").alias("score")
        )
    )
    return als.with_predictions(actuals, user_factors, product_factors, rank).select(
        *actuals.columns,
        round_score(F.col("prediction")).alias("prediction"),
        round_score(F.col("score") - F.col("prediction")).alias("residual"),
    )


def monthly_error(
    ratings: DataFrame,
    user_factors: DataFrame,
    product_factors: DataFrame,
    rank: int = STORED_MODEL_RANK,
) -> DataFrame:
    """Compute prediction coverage and RMSE per UTC month, plus a grand total row with ``year_month`` 0."""
    predictions = als.with_predictions(
        scored_ratings(ratings), user_factors, product_factors, rank, "left"
    )
    monthly = predictions.groupBy(year_month("ts").alias("year_month")).agg(
        F.expr("count(*) AS taken"),
        F.expr("count(prediction) AS scored"),
        F.expr("sum(pow(score - prediction, 2)) AS squared"),
    )
    # Add a zero-count row so that the grand total is present even when there are no ratings.
    monthly = monthly.union(
        create_small_dataframe(
            ratings.sparkSession, [(NO_MONTH, 0, 0, None)], monthly.schema.toDDL()
        )
    )
    rollup_rows = monthly.withColumn(
        "year_month", F.expr(f"explode(array_distinct(array(year_month, {NO_MONTH})))")
    )
    return rollup_rows.groupBy("year_month").agg(
        F.expr("sum(taken) AS rating_rows"),
        F.expr("sum(scored) AS scored_rows"),
        F.expr("sqrt(try_divide(sum(squared), sum(scored))) AS rmse"),
    )


def error_quantiles(
    ratings: DataFrame,
    user_factors: DataFrame,
    product_factors: DataFrame,
    rank: int = STORED_MODEL_RANK,
    percentiles: Sequence[int] = _ERROR_PERCENTILES,
) -> DataFrame:
    """Estimate absolute error percentiles for likes, dislikes and all ratings.

    Uses mergeable quantile sketches to avoid a full sort.
    """
    predictions = als.with_predictions(
        scored_ratings(ratings), user_factors, product_factors, rank
    )
    segments = F.array(
        F.when(is_like("score"), "like").otherwise("dislike"), F.lit("all")
    )
    errors = predictions.withColumn(
        "error", F.expr("abs(score - prediction)")
    ).withColumn("segment", F.explode(segments))
    quantiles = F.percentile_approx(
        "error", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    summary = errors.groupBy("segment").agg(
        F.count("*").alias("scored_rows"), quantiles.alias("abs_error")
    )
    result = summary.withColumn("percent", F.lit(list(percentiles)))
    result = result.select(
        "segment", "scored_rows", F.inline(F.arrays_zip("percent", "abs_error"))
    )
    return result.select("segment", "percent", "scored_rows", "abs_error")


def backtest(train_ratings: DataFrame, test_events: DataFrame) -> DataFrame:
    """Fit the default ALS model on the ratings and predict later events, with the mean training score as a baseline."""
    model = als.fit(train_ratings)
    baseline = scored_ratings(train_ratings).agg(F.avg("score")).first()[0]
    events = complete_events(test_events).select(
        "event_id", "user_id", "product_id", "score"
    )
    return als.with_predictions(
        events, model.users, model.products, model.rank, "left"
    ).select(
        *events.columns,
        F.expr("NOT (user_known AND product_known) AS is_cold"),
        F.lit(baseline).cast("double").alias("baseline"),
        "prediction",
    )


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict scores for the live events using the exported model."""
    store = Store.over(spark, data_dir)
    return predict_events(store.read(tables.RATING_EVENTS), *load_model_factors(store))


def model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exported model's monthly and overall RMSE on the stored ratings."""
    store = Store.over(spark, data_dir)
    return monthly_error(store.read(tables.RATINGS), *load_model_factors(store))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the exported model's absolute error on the stored ratings."""
    store = Store.over(spark, data_dir)
    return error_quantiles(store.read(tables.RATINGS), *load_model_factors(store))


def als_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an ALS model on the stored ratings and backtest it on the live events."""
    store = Store.over(spark, data_dir)
    return backtest(store.read(tables.RATINGS), store.read(tables.RATING_EVENTS))
