"""Command-line interface with one subcommand per job. All jobs run against the store given by ``--store``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tastemill.defaults import STORED_MODEL_RANK, TRIGGER_INTERVAL
from tastemill.operators.realtime import VectorSimilarities
from tastemill.plans import (
    archives,
    comparison,
    content,
    deliveries,
    loading,
    model_lists,
    neighbours,
    publishing,
    rebuild,
    refresh,
    reports,
    serving,
    statistics,
    training,
    tuning,
)
from tastemill.queries import get_query_registry
from tastemill.sources import tables
from tastemill.sources.external import Endpoint
from tastemill.sources.store import Store
from tastemill.sources.topics import FileTopic, KafkaTopic, Topic, parse_rating_events
from tastemill.streaming import (
    monitors,
    popularity,
    recommender,
    relay,
    retraining,
    storefront,
    user_state,
)
from tastemill.streaming.runner import AVAILABLE_NOW


def topic(location: str) -> Topic:
    """Parse ``kafka://host:port/name?option=value`` as a Kafka topic, and any other location as a file directory."""
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.strip("/"), dict(parse_qsl(url.query)))
    return FileTopic(location)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _run_query(store: Store, name: str) -> DataFrame:
    """Run a registered read-only query against the store's tables."""
    return get_query_registry()[name](store.spark, store.root)


def _run_sql(store: Store, statement: str) -> DataFrame:
    """Run Spark SQL over all stored tables and the product_report view."""
    reports.register_views(store, *filter(store.exists, tables.BY_NAME.values()))
    return store.spark.sql(statement)


def _import_table(
    store: Store,
    table: str,
    source_format: str,
    options: Sequence = (),
    names: Sequence = (),
) -> None:
    """Overwrite a stored table with rows from an external Spark data source."""
    source_df = Endpoint(source_format, dict(options), dict(names)).read(store.spark)
    if table == tables.RATINGS.name:
        loading.store_ratings(store, source_df)
    else:
        store.replace(tables.BY_NAME[table], source_df)


def _export_table(
    store: Store,
    table: str,
    source_format: str,
    options: Sequence = (),
    names: Sequence = (),
) -> None:
    """Append a stored table's rows to an external Spark data source."""
    Endpoint(source_format, dict(options), dict(names)).add(
        store.read(tables.BY_NAME[table])
    )


def _recommend_from_vectors(
    events: DataFrame,
    store: Store,
    interval: str | None = TRIGGER_INTERVAL,
    rank: int = STORED_MODEL_RANK,
) -> StreamingQuery:
    """Stream user recommendation updates, using cosine similarity of the exported model's product vectors."""
    similarities = VectorSimilarities(store.read(tables.PRODUCT_FACTORS), rank)
    return recommender.start_recommender(events, store, interval, similarities)


# CLI arguments come from each function's signature: required parameters are positional, the rest become options.
COMMANDS: dict[str, Callable] = {
    "validate": loading.validate_files,
    "load": loading.load_files,
    "lookup": loading.ratings_of,
    "rebuild": rebuild.rebuild,
    "merge-catalog": deliveries.merge_catalog,
    "append-ratings": deliveries.append_ratings,
    "current-scores": deliveries.start_current_scores,
    "merge-events": deliveries.merge_events,
    "statistics": statistics.write_statistics,
    "add-statistics": statistics.add_to_statistics,
    "train": training.train_model,
    "export-model": training.export_model,
    "offline": training.recommend_offline,
    "tune": tuning.search_grid,
    "tuned": tuning.tune_and_recommend,
    "warm-start": refresh.warm_start,
    "fold-in": refresh.fold_in,
    "user-lists": model_lists.write_user_lists,
    "similar-products": model_lists.write_similar_products,
    "sort-neighbours": neighbours.write_sorted_neighbours,
    "content-vectors": content.write_content_vectors,
    "content-lists": content.write_content_lists,
    "recent-lists": archives.write_recent_lists,
    "apply-lists": serving.apply_list_writes,
    "storefront": serving.export_lists,
    "compare": comparison.compare,
    "publish": publishing.publish_tables,
    "publish-lists": storefront.start_list_publisher,
    "relay": relay.start_relay,
    "land-ratings": relay.start_rating_store,
    "user-state": user_state.start_user_state,
    "recommend": recommender.start_recommender,
    "recommend-from-vectors": _recommend_from_vectors,
    "recommend-from-stored-history": recommender.start_stored_history_recommender,
    "recommend-and-retrain": retraining.start_refreshing_recommender,
    "live-path": recommender.start_live_path,
    "live-statistics": popularity.start_live_statistics,
    "hot-products": popularity.start_hot_products,
    "heavy-hitters": popularity.start_heavy_hitters,
    "log-health": monitors.start_log_health,
    "model-error": monitors.start_model_error,
    "list-hits": monitors.start_list_hits,
    "query": _run_query,
    "sql": _run_sql,
    "import": _import_table,
    "export": _export_table,
}

# DataFrame parameters are passed as locations on the command line and read with these tables' schemas.
_INPUT_TABLES = {
    "log": tables.APP_LOG,
    "messages": tables.RATING_MESSAGES,
    "events": tables.RATING_EVENTS,
    "served_lists": tables.SERVED_LISTS,
    "writes": tables.SERVED_LISTS,
}

# argparse settings by parameter name. Parameters not listed here keep their defaults.
_ARGUMENTS = {
    **{
        name: {"help": "Parquet files, or for a stream kafka://host:port/topic"}
        for name in _INPUT_TABLES
    },
    **{
        name: {"type": topic, "help": "a folder or kafka://host:port/topic"}
        for name in ("destination", "via")
    },
    **{
        name: {"help": "UTF-8 text, or a .parquet archive of lines"}
        for name in ("product_file", "rating_file")
    },
    **{
        name: {"type": int}
        for name in ("rank", "iterations", "seed", "k", "neighbours", "buckets", "size")
    },
    **{name: {"type": float} for name in ("reg", "threshold")},
    **{
        name: {"type": _parse_key_value, "nargs": "+", "metavar": "KEY=VALUE"}
        for name in ("options", "names")
    },
    **{
        name: {}
        for name in (
            "time_zone",
            "batch_id",
            "interval",
            "retraining_interval",
            "statement",
            "source_format",
        )
    },
    "wanted_id": {"type": int},
    "ranks": {"type": int, "nargs": "+"},
    "regs": {"type": float, "nargs": "+"},
    "strict": {"action": "store_true", "help": "fail on the first malformed line"},
    "run_id": {"help": "rerun with the same id to go on after a stop"},
    "kind": {"choices": ["user", "product"]},
    "table": {"choices": tables.BY_NAME, "metavar": "table"},
    "table_names": {"choices": tables.BY_NAME, "nargs": "+", "metavar": "table_names"},
    "name": {"choices": get_query_registry(), "metavar": "name"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Show or save a DataFrame result; block on streaming queries until they terminate or fail."""
    args = vars(_parser().parse_args(argv))
    command = args.pop("command")
    output = args.pop("output")
    store = Store(
        SparkSession.builder.appName(f"tastemill {command}").getOrCreate(),
        args.pop("store"),
    )
    is_stream = "interval" in args
    for name in args.keys() & _INPUT_TABLES.keys():
        args[name] = _open_input(
            store.spark, args[name], _INPUT_TABLES[name], is_stream
        )
    result = COMMANDS[command](store=store, **args)
    if is_stream:
        _await_all(result if isinstance(result, tuple) else (result,))
    elif isinstance(result, DataFrame) and output:
        result.write.parquet(output)
    elif isinstance(result, DataFrame):
        result.show(50, truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tastemill")
    parser.add_argument("--store", required=True, help="the folder of tables")
    parser.add_argument(
        "--output",
        help="save the resulting rows to this new Parquet folder instead of showing some",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command, job in COMMANDS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            command, help=doc.splitlines()[0], description=doc
        )
        for name, parameter in inspect.signature(job).parameters.items():
            if name in _ARGUMENTS and parameter.default is parameter.empty:
                subparser.add_argument(name, **_ARGUMENTS[name])
            elif name in _ARGUMENTS:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    default=parameter.default,
                    **_ARGUMENTS[name],
                )
            if name == "interval":
                doc = "process the input that is there now, then stop"
                subparser.add_argument(
                    "--catch-up",
                    dest=name,
                    action="store_const",
                    const=AVAILABLE_NOW,
                    help=doc,
                )
    return parser


def _open_input(
    spark: SparkSession, location: str, table: tables.Table, is_stream: bool
) -> DataFrame:
    if not is_stream:
        return spark.read.schema(table.schema).parquet(location)
    source = topic(location)
    if table is tables.RATING_EVENTS and isinstance(source, KafkaTopic):
        return parse_rating_events(source.subscribe(spark, tables.RATING_MESSAGES))
    return source.subscribe(spark, table)


def _await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
