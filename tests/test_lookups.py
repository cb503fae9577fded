"""Tests that I/O for small key lookups and upserts stays bounded regardless of table size."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.json
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from tastemill.plans.deliveries import find_new_rows
from tastemill.sources import lookups, tables
from tastemill.sources.external import FileTables, external_store
from tastemill.sources.folders import HadoopFileSystem
from tastemill.sources.lookups import KeyLookup
from tastemill.sources.scratch import create_small_dataframe
from tastemill.sources.topics import FileTopic
from tastemill.streaming import recommender
from tastemill.streaming.runner import AVAILABLE_NOW
from tests.shops import write_table
from tests.support import (
    Stopped,
    sum_plan_metric,
    session_settings,
    collect_sorted_tuples,
)

KEYED_TABLE = tables.Table(
    "keyed", "id bigint, value bigint", key=("id",), order=("id",), bucketed=True
)


@pytest.fixture
def small_buckets(monkeypatch):
    """Reduce the target bucket size so that a 2000-row range is split into 32 buckets."""
    monkeypatch.setattr(lookups, "BUCKET_BYTES", 1000)


@pytest.mark.parametrize("count", [0, 3, 1500])
def test_lookups_read_snapshots_deltas_and_compacted_deltas(
    spark, store, small_buckets, count
):
    store.replace(KEYED_TABLE, spark.range(2000).selectExpr("id", "0 AS value"))
    for version in range(2, 10):
        store.upsert(
            KEYED_TABLE,
            spark.range(10 - version).selectExpr("id", f"{version} AS value"),
        )
    actual = store.read(KEYED_TABLE, KeyLookup(spark.range(count)))
    assert collect_sorted_tuples(actual) == [
        (n, 9 - n if n < 8 else 0) for n in range(count)
    ]
    assert len({Path(file).parent for file in actual.inputFiles()}) <= 2 * count + 1


def test_multi_key_lookup_skips_most_parquet_pages(spark, store):
    store.replace(KEYED_TABLE, spark.range(400_000).selectExpr("id", "id AS value"))
    actual = store.read(
        KEYED_TABLE,
        KeyLookup(spark.range(600).selectExpr("id % 3 * 190000 + id AS id")),
    )
    assert (
        actual.count() == 600
        and sum_plan_metric(actual, "Scan", "numOutputRows") < 10_000
    )


@pytest.mark.parametrize(
    ("start", "table", "row", "expected"),
    [
        (
            recommender.start_recommender,
            tables.RATING_EVENTS,
            (0, 7, 7, 4.0, 0, None),
            "recent_ratings rated_products",
        ),
        (
            recommender.start_stored_history_recommender,
            tables.RATING_MESSAGES,
            (9, None, "7|7|4|9"),
            "recent_lists ratings",
        ),
    ],
    ids=["own_state", "stored_history"],
)
def test_small_micro_batch_reads_only_matching_buckets(
    spark, store, tmp_path, small_buckets, start, table, row, expected
):
    ids = spark.range(2000)
    ratings = ids.selectExpr(
        "id AS user_id", "id AS product_id", "4D AS score", "0 AS ts"
    )
    neighbours_expr = "array(struct(id + 1, 0.75D), struct(id - 1, 0.75D)) AS recs"
    store.replace(tables.RATINGS, ratings)
    store.replace(
        tables.RECENT_RATINGS, ratings.selectExpr("*", "0 AS event_id", "1 AS recency")
    )
    store.replace(
        tables.RECENT_LISTS,
        ids.selectExpr("'userId:' || id AS list_key", "array(id || ':4') AS entries"),
    )
    store.replace(
        tables.NEIGHBOUR_LISTS, ids.selectExpr("id AS product_id", neighbours_expr)
    )
    write_table(tmp_path / "in", table, [row])
    original_load = DataFrameReader.load
    opened_buckets = set()

    def load_spy(reader, *args, **kwargs):
        df = original_load(reader, *args, **kwargs)
        if spark.sparkContext.getLocalProperty("sql.streaming.queryId"):
            opened_buckets.update(
                Path(file).parent for file in df.inputFiles() if "/of_" in file
            )
        return df

    with patch.object(DataFrameReader, "load", load_spy):
        start(
            FileTopic(tmp_path / "in").subscribe(spark, table), store, AVAILABLE_NOW
        ).awaitTermination()
    assert collect_sorted_tuples(recommender.current_recommendations(store)) == [
        (7, 1, 6, 3.0),
        (7, 2, 8, 3.0),
    ]
    table_names = [
        bucket.parts[-3]
        for bucket in opened_buckets
        if bucket.parts[-3] in tables.BY_NAME
    ]
    assert sorted(table_names) == sorted(expected.split())
    assert 1 <= len(opened_buckets) - len(table_names) <= 3


def test_find_new_rows_does_not_shuffle_unmatched_existing_rows(spark):
    existing = spark.range(50_000).selectExpr(
        "id AS user_id", "id % 7 AS product_id", "4D AS score", "id AS ts"
    )
    outlier_ts_rows = [(1, 1, 4.0, -1), (2, 2, 4.0, 1_702_252_622_000)]
    incoming = existing.filter("user_id % 1000 = 0").union(
        create_small_dataframe(spark, outlier_ts_rows, tables.RATINGS.schema)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        new_rows = find_new_rows(existing, incoming)
        assert (
            collect_sorted_tuples(new_rows) == outlier_ts_rows
            and sum_plan_metric(new_rows, "Exchange", "shuffleRecordsWritten") < 4 * 52
        )


@pytest.mark.parametrize("file_format", ["json", "orc", "parquet"])
def test_republishing_overwrites_without_duplicating_rows(spark, tmp_path, file_format):
    rows = [(1, [(5, 0.75), None]), (1, [(5, 0.75), None]), (2, []), (None, None)]
    table = tables.NEIGHBOUR_LISTS
    neighbour_lists = spark.createDataFrame(rows, tables.NEIGHBOUR_LISTS.schema)
    for published in (neighbour_lists, neighbour_lists, neighbour_lists.limit(0)):
        external = external_store(spark, file_format, {"path": str(tmp_path)})
        with patch.object(
            HadoopFileSystem, "write_text", side_effect=Stopped
        ), pytest.raises(Stopped):
            external.replace(table, neighbour_lists)
        external.replace(table, published)
        assert collect_sorted_tuples(external.read(table)) == collect_sorted_tuples(
            published
        )


def test_upsert_rewrites_one_bucket_and_manifest_readers_see_unique_keys(
    spark, tmp_path, small_buckets
):
    FileTables(spark, tmp_path, "json", {}).replace(
        KEYED_TABLE, spark.range(2000).selectExpr("id", "0L AS value")
    )
    external = FileTables(spark, tmp_path, "json", {}, keep=1)
    initial_parts = external.parts(KEYED_TABLE)
    for value in (1, 2, 3):
        external.upsert(
            KEYED_TABLE, create_small_dataframe(spark, [(7, value)], KEYED_TABLE.schema)
        )
    assert len(set(initial_parts) - set(external.parts(KEYED_TABLE))) == 1

    bucket_dirs = (
        max((tmp_path / "keyed" / "_manifests").glob("0*")).read_text().split()
    )
    files = [
        file
        for bucket_dir in bucket_dirs
        for file in (tmp_path / "keyed" / bucket_dir).glob("*.json")
    ]
    rows = [
        (row["id"], row["value"])
        for file in files
        for row in pyarrow.json.read_json(file).to_pylist()
    ]
    assert sorted(rows) == [(n, 3 * (n == 7)) for n in range(2000)]
    assert all(Path(part).exists() for part in initial_parts)
    assert len(list(tmp_path.glob("keyed/*/of_*"))) == len(initial_parts) + 2


def test_database_store_overwrites_or_upserts_by_key(spark):
    external = external_store(spark, "mongodb", {"database": "shop"})
    df = create_small_dataframe(spark, [], KEYED_TABLE.schema)
    with patch.object(DataFrameWriter, "save") as mock_save:
        external.replace(KEYED_TABLE, df)
        external.upsert(KEYED_TABLE, df)
    target_options = {"format": "mongodb", "database": "shop", "collection": "keyed"}
    assert [call.kwargs for call in mock_save.call_args_list] == [
        {"mode": "overwrite", **target_options},
        {"mode": "append", "idFieldList": "id", **target_options},
    ]
