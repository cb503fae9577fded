"""Central definitions of all stored tables."""

from dataclasses import dataclass

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A named table with a fixed schema.

    An upsert replaces all existing rows with a matching ``key``; tables without a key are appended to.
    Files are sorted by ``order`` (a leading minus means descending), so a lookup on the first sort column can skip
    most files using min/max statistics. A ``bucketed`` table is hash-partitioned on that column, so a lookup opens
    only the matching buckets. Reading a missing table raises an error if it is ``required`` and otherwise returns
    no rows.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    format: str = "parquet"
    required: bool = False
    bucketed: bool = False

    @property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return self.fields.names


RECS = "array<struct<product_id: bigint, score: double>>"

_USER_KEY = ("user_id",)
_PRODUCT_KEY = ("product_id",)
_RATING_SCHEMA = "user_id bigint, product_id bigint, score double, ts bigint"
_USER_LIST_SCHEMA = f"user_id bigint, recs {RECS}"
_PRODUCT_LIST_SCHEMA = f"product_id bigint, recs {RECS}"
_SERVED_LIST_SCHEMA = f"list_id bigint, user_id bigint, served_ts bigint, recs {RECS}"
_REJECTED_LINE_SCHEMA = (
    "dataset string, line_id bigint, reason string, body string, source string"
)
_COUNT_FIELDS = "rating_count bigint, added_count bigint"
_SCORE_FIELDS = "scored_count bigint, score_sum double, avg_score double"

# Catalogue and ratings.
PRODUCTS = Table(
    "products",
    "row_id bigint, product_id bigint, product_name string, categories string, image_url string, tags string",
    key=_PRODUCT_KEY,
    order=("product_id", "row_id"),
    required=True,
)
RATINGS = Table(
    "ratings",
    _RATING_SCHEMA,
    order=("user_id", "product_id", "ts"),
    required=True,
    bucketed=True,
)
RATINGS_BY_PRODUCT = Table(
    "ratings_by_product",
    _RATING_SCHEMA,
    order=("product_id", "user_id", "ts"),
    required=True,
    bucketed=True,
)
CURRENT_SCORES = Table(
    "current_scores",
    f"{_RATING_SCHEMA}, event_id bigint",
    key=("user_id", "product_id"),
)

# Ingestion and validation results.
REJECTED_LINES = Table("rejected_lines", _REJECTED_LINE_SCHEMA)
INVALID_LINES = Table("invalid_lines", _REJECTED_LINE_SCHEMA)
VALIDATION_SUMMARY = Table(
    "validation_summary",
    "dataset string, lines_read bigint, accepted bigint, rejected bigint",
)
CATALOG_CHANGES = Table("catalog_changes", "product_id bigint, outcome string")

# Statistics.
PRODUCT_COUNTS = Table(
    "product_counts", f"product_id bigint, {_COUNT_FIELDS}", key=_PRODUCT_KEY
)
PRODUCT_AVERAGES = Table(
    "product_averages", f"product_id bigint, {_SCORE_FIELDS}", key=_PRODUCT_KEY
)
MONTHLY_COUNTS = Table(
    "monthly_counts",
    f"year_month bigint, product_id bigint, {_COUNT_FIELDS}, {_SCORE_FIELDS}",
    key=("year_month", "product_id"),
    order=("-year_month", "-rating_count", "product_id"),
)

# Models and features.
USER_FACTORS = Table(
    "user_factors",
    "user_id bigint, features array<double>",
    key=_USER_KEY,
    required=True,
)
PRODUCT_FACTORS = Table(
    "product_factors",
    "product_id bigint, features array<double>",
    key=_PRODUCT_KEY,
    required=True,
)
REFRESHED_PRODUCT_FACTORS = Table("refreshed_product_factors", PRODUCT_FACTORS.schema)
SAVED_MODEL = Table(
    "saved_model",
    "kind string, id bigint, rating_count bigint, features array<double>, "
    "model_rank int, reg double, iterations int, seed bigint",
    required=True,
)
TUNING_RESULTS = Table(
    "tuning_results",
    "run_id string, model_rank int, reg double, train_rows bigint, test_rows bigint, scored_rows bigint, rmse double",
)
CONTENT_VECTORS = Table(
    "content_vectors", "row_id bigint, product_id bigint, features array<double>"
)

# Recommendation lists.
USER_RECS = Table("user_recs", _USER_LIST_SCHEMA)
NEIGHBOUR_LISTS = Table("neighbour_lists", _PRODUCT_LIST_SCHEMA, required=True)
SORTED_NEIGHBOURS = Table("sorted_neighbours", _PRODUCT_LIST_SCHEMA)
CONTENT_RECS = Table("content_recs", _PRODUCT_LIST_SCHEMA)
STREAM_RECS = Table("stream_recs", _USER_LIST_SCHEMA, key=_USER_KEY, order=_USER_KEY)
SERVED_LISTS = Table("served_lists", _SERVED_LIST_SCHEMA, required=True)
CURRENT_LISTS = Table(
    "current_lists", _SERVED_LIST_SCHEMA, key=_USER_KEY, order=_USER_KEY
)
STOREFRONT_LISTS = Table(
    "storefront_lists",
    "user_id bigint, "
    "products array<struct<product_id: bigint, product_name: string, image_url: string, avg_score: double>>",
    format="json",
)

# Recorded streams.
APP_LOG = Table(
    "app_log", "record_id bigint, arrived_at timestamp, body string", required=True
)
RATING_MESSAGES = Table(
    "rating_messages",
    "message_id bigint, arrived_at timestamp, body string",
    required=True,
)
RATING_EVENTS = Table(
    "rating_events",
    f"event_id bigint, {_RATING_SCHEMA}, arrived_at timestamp",
    required=True,
)

# Per-user state for the streaming recommender.
RECENT_LISTS = Table(
    "recent_lists",
    "list_key string, entries array<string>",
    key=("list_key",),
    order=("list_key",),
    required=True,
    bucketed=True,
)
RECENT_RATINGS = Table(
    "recent_ratings",
    f"event_id bigint, {_RATING_SCHEMA}, recency int",
    key=_USER_KEY,
    order=_USER_KEY,
    bucketed=True,
)
RATED_PRODUCTS = Table(
    "rated_products",
    "user_id bigint, product_id bigint",
    order=("user_id", "product_id"),
    bucketed=True,
)
LAST_MESSAGES = Table(
    "last_messages",
    "user_id bigint, product_id bigint, arrived_at timestamp, message_id bigint",
    key=_USER_KEY,
    order=_USER_KEY,
    bucketed=True,
)

# Outputs of the other streaming jobs.
STREAMED_RATINGS = Table("streamed_ratings", _RATING_SCHEMA, order=("ts",))
RETRAINING_RATINGS = Table("retraining_ratings", _RATING_SCHEMA, order=("ts",))
REJECTED_MESSAGES = Table(
    "rejected_messages", f"{RATING_MESSAGES.schema}, reason string"
)
LIVE_STATISTICS = Table(
    "live_statistics",
    f"product_id bigint, {_COUNT_FIELDS}, {_SCORE_FIELDS}",
    key=_PRODUCT_KEY,
)
HOT_PRODUCTS = Table(
    "hot_products",
    "window_start bigint, rank int, product_id bigint, rating_count bigint",
    key=("window_start",),
)
HEAVY_HITTERS = Table(
    "heavy_hitters",
    "kind string, id bigint, counter bigint, undercount bigint, message_count bigint",
)
LIST_HITS = Table(
    "list_hits",
    "list_id bigint, event_id bigint, user_id bigint, product_id bigint, score double, place int, delay_seconds bigint",
)
HOURLY_MODEL_ERROR = Table(
    "hourly_model_error",
    "hour_start bigint, event_count bigint, unknown_users bigint, unknown_products bigint, scored_count bigint, "
    "squared_error double, rmse double",
    key=("hour_start",),
)
LOG_HEALTH = Table(
    "log_health",
    "hour_start bigint, record_count bigint, unmarked_count bigint, empty_count bigint, valid_count bigint, "
    "malformed_count bigint, late_count bigint",
    key=("hour_start",),
)

BY_NAME = {
    table.name: table for table in list(globals().values()) if isinstance(table, Table)
}
