"""Product rating statistics: rating counts, average scores and distinct raters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.dates import NO_MONTH, is_valid_epoch, year_month
from tastemill.operators.cleaning import has_ids, deduplicate_events
from tastemill.operators.positions import with_position
from tastemill.operators.totals import rating_totals, sum_by_key, with_average
from tastemill.sources import tables
from tastemill.sources.merges import add_to_stored_totals
from tastemill.sources.scratch import materialize
from tastemill.sources.store import Store

STATISTICS_TABLES = (
    tables.MONTHLY_COUNTS,
    tables.PRODUCT_COUNTS,
    tables.PRODUCT_AVERAGES,
)
# Each sketch retains 2^12 hashes: exact up to 4,096 raters, with a standard error of 1.6% above that.
_HLL_LG_CONFIG_K = 12


def write_statistics(
    store: Store, time_zone: str = "UTC", run_id: str | None = None
) -> None:
    """Overwrite the monthly counts, all-time counts and average scores using a single scan of the ratings."""
    monthly = materialize(
        _monthly_totals(store.read(tables.RATINGS), time_zone).withColumn(
            "added_count", F.lit(0)
        )
    )
    for table in STATISTICS_TABLES:
        totals = (
            monthly
            if table is tables.MONTHLY_COUNTS
            else sum_by_key(monthly.drop("year_month"), "product_id")
        )
        store.replace(table, with_average(totals), run_id)


def add_to_statistics(
    store: Store, events: DataFrame, batch_id: str, time_zone: str = "UTC"
) -> None:
    """Incrementally update the three statistics tables with a batch of events. Idempotent per ``batch_id``."""
    deltas = _monthly_totals(deduplicate_events(events), time_zone).withColumn(
        "added_count", F.col("rating_count")
    )
    deltas = materialize(deltas)
    for table in STATISTICS_TABLES:
        totals = add_to_stored_totals(store, table, deltas)
        store.upsert(
            table,
            with_average(totals) if "score_sum" in totals.columns else totals,
            f"batch:{batch_id}",
        )


def monthly_statistics(store: Store) -> DataFrame:
    """Read the stored monthly statistics. ``added_count`` counts the ratings added since the last full refresh."""
    columns = ["product_id", "year_month", "rating_count", "added_count", "avg_score"]
    return store.read(tables.MONTHLY_COUNTS).select(columns)


def recently_popular(ratings: DataFrame, time_zone: str) -> DataFrame:
    """Count ratings per local month and product, with a global ``position`` by descending month, then count."""
    counts = _monthly_totals(ratings.filter(is_valid_epoch("ts")), time_zone)
    counts = counts.select("year_month", "product_id", "rating_count")
    return with_position(
        counts, [F.desc("year_month"), F.desc("rating_count"), "product_id"]
    )


def estimate_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Return exact rating counts and approximate distinct raters by product-month, product, month and overall.

    Sketches are built once at the finest grain and unioned to roll up to the coarser grains. A theta sketch
    depends only on the set of users, so row order and duplicates do not affect it.
    """
    grouped = ratings.filter(has_ids() & is_valid_epoch("ts")).groupBy(
        "product_id", year_month("ts").alias("year_month")
    )
    sketches = grouped.agg(
        F.count("*").alias("ratings"),
        F.theta_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("raters"),
    )
    grains = """stack(4, 'product_month', product_id, year_month, 'product', product_id, 0L,
                         'month', 0L, year_month, 'all', 0L, 0L) AS (grain, product_id, year_month)"""
    return (
        sketches.selectExpr(grains, "ratings", "raters")
        .groupBy("grain", "product_id", "year_month")
        .agg(
            F.sum("ratings").alias("rating_count"),
            F.theta_sketch_estimate(
                F.theta_union_agg("raters", _HLL_LG_CONFIG_K)
            ).alias("rater_estimate"),
        )
    )


def _monthly_totals(ratings: DataFrame, time_zone: str) -> DataFrame:
    return rating_totals(ratings, year_month("ts", time_zone).alias("year_month"))


def rating_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the statistics job and return the union of its three tables, labeled by the ``statistic`` column."""
    store = Store.over(spark, data_dir)
    write_statistics(store)
    counts = store.read(tables.PRODUCT_COUNTS).selectExpr(
        "'count' AS statistic", "product_id", "rating_count"
    )
    monthly = monthly_statistics(store).selectExpr(
        "'monthly' AS statistic", "product_id", "year_month", "rating_count"
    )
    averages = store.read(tables.PRODUCT_AVERAGES).selectExpr(
        "'average' AS statistic", "product_id", "avg_score"
    )
    combined = monthly.unionByName(counts, allowMissingColumns=True).unionByName(
        averages, allowMissingColumns=True
    )
    return combined.fillna({"year_month": NO_MONTH})


def incremental_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly statistics after applying the rating events as one incremental batch."""
    store = Store.over(spark, data_dir)
    write_statistics(store)
    add_to_statistics(
        store, store.read(tables.RATING_EVENTS), tables.RATING_EVENTS.name
    )
    return monthly_statistics(store)


def monthly_counts_local_time(
    spark: SparkSession, data_dir: str, time_zone: str = "Asia/Shanghai"
) -> DataFrame:
    """Return the ranking of recently popular products in the shop's time zone."""
    return recently_popular(Store.over(spark, data_dir).read(tables.RATINGS), time_zone)


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure popularity by the approximate number of distinct raters."""
    return estimate_distinct_raters(Store.over(spark, data_dir).read(tables.RATINGS))
