"""Test the store's atomic, idempotent writes and efficient key lookups."""

from pathlib import Path

import pytest

from tastemill.sources import tables
from tastemill.sources.external import Endpoint
from tastemill.sources.lookups import KeyLookup
from tastemill.sources.scratch import (
    materialize,
    scratch_scope,
    get_checkpoint_root,
    create_small_dataframe,
)
from tastemill.sources.store import MissingTableError, Store
from tastemill.sources.tables import Table
from tests.shops import write_table
from tests.support import (
    Stopped,
    get_query_plan,
    stop_before_write,
    collect_sorted_tuples,
)

KEYED_TABLE = Table("keyed", "id bigint, value int", key=("id",))
LOG_TABLE = Table("log", KEYED_TABLE.schema)


@pytest.fixture
def rows(spark):
    return lambda *records: create_small_dataframe(
        spark, list(records), KEYED_TABLE.schema
    )


def test_missing_table_reads_as_empty_unless_required(store):
    assert store.read(tables.STREAMED_RATINGS).columns == [
        "user_id",
        "product_id",
        "score",
        "ts",
    ]
    assert store.read(tables.STREAMED_RATINGS).count() == 0
    with pytest.raises(MissingTableError, match="has no table ratings"):
        store.read(tables.RATINGS)


def test_missing_data_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store.over(spark, tmp_path / "nowhere")


def test_replace_preserves_snapshot_for_existing_readers(store, rows):
    store.replace(LOG_TABLE, rows((1, 1), (2, 2)))
    snapshot = store.read(LOG_TABLE)
    store.replace(LOG_TABLE, snapshot.filter("id = 2"))
    assert collect_sorted_tuples(snapshot) == [(1, 1), (2, 2)]
    assert collect_sorted_tuples(store.read(LOG_TABLE)) == [(2, 2)]


def test_interrupted_write_is_not_visible_and_retries_are_idempotent(store, rows):
    store.replace(LOG_TABLE, rows((1, 1)))
    with stop_before_write(1), pytest.raises(Stopped):
        store.append(LOG_TABLE, rows((2, 2)), "monday")
    assert collect_sorted_tuples(store.read(LOG_TABLE)) == [(1, 1)]
    store.append(LOG_TABLE, rows((2, 2)), "monday")
    store.append(LOG_TABLE, rows((2, 2)), "monday")
    assert collect_sorted_tuples(store.read(LOG_TABLE)) == [(1, 1), (2, 2)]


def test_upsert_replaces_all_rows_for_matching_keys_only(store, rows):
    store.replace(KEYED_TABLE, rows((1, 1), (1, 2), (2, 1), (None, 1)))
    store.upsert(KEYED_TABLE, rows((1, 3), (3, 1)))
    store.upsert(KEYED_TABLE, rows((3, 2), (3, 3)))
    assert collect_sorted_tuples(store.read(KEYED_TABLE)) == [
        (None, 1),
        (1, 3),
        (2, 1),
        (3, 2),
        (3, 3),
    ]


def test_rejects_append_to_keyed_table_and_upsert_to_unkeyed_table(store, rows):
    with pytest.raises(ValueError):
        store.append(KEYED_TABLE, rows())
    with pytest.raises(ValueError):
        store.upsert(LOG_TABLE, rows())


def test_incremental_writes_are_compacted(store, rows):
    store.replace(KEYED_TABLE, rows((-1, 0)))
    for n in range(2, 19):
        store.upsert(KEYED_TABLE, rows((n % 5, n)))
        store.append(LOG_TABLE, rows((0, n // 2)))
        assert collect_sorted_tuples(store.last_appended(LOG_TABLE)) == [(0, n // 2)]
    assert collect_sorted_tuples(store.read(KEYED_TABLE)) == [
        (-1, 0),
        (0, 15),
        (1, 16),
        (2, 17),
        (3, 18),
        (4, 14),
    ]
    assert collect_sorted_tuples(store.read(LOG_TABLE)) == [
        (0, n // 2) for n in range(2, 19)
    ]
    assert (
        len({Path(file).parent for file in store.read(KEYED_TABLE).inputFiles()}) == 5
    )


def test_pruning_removes_only_own_superseded_writes(spark, store, rows):
    Store(spark, store.root).replace(LOG_TABLE, rows((0, 0)))
    for n in range(1, 6):
        store.replace(LOG_TABLE, rows((n, 0)))
    store.prune(keep=2)
    assert [
        int(path.name[:9]) for path in sorted(Path(store.root, "log").glob("0*"))
    ] == [1, 4, 5, 6]
    assert [int(Path(path).name[:9]) for path in store.superseded(LOG_TABLE)] == [
        1,
        4,
        5,
    ]
    assert collect_sorted_tuples(store.read(LOG_TABLE)) == [(5, 0)]


def test_overlay_store_does_not_write_to_base_directory(spark, tmp_path, rows):
    base_dir = tmp_path / "odd [name] {here}"
    write_table(base_dir, KEYED_TABLE, [(1, 1), (2, 2)])
    store = Store.over(spark, base_dir)
    store.upsert(KEYED_TABLE, rows((2, 3)))
    assert collect_sorted_tuples(store.read(KEYED_TABLE)) == [(1, 1), (2, 3)]
    assert [path.name for path in base_dir.iterdir()] == ["keyed.parquet"]


@pytest.mark.parametrize("count", [0, 3, 1500])
def test_lookup_handles_small_and_large_key_sets(spark, store, count):
    store.replace(KEYED_TABLE, spark.range(2000).selectExpr("id", "0 AS value"))
    store.upsert(KEYED_TABLE, spark.range(2).selectExpr("id", "1 AS value"))
    result = store.read(KEYED_TABLE, KeyLookup(spark.range(count)))
    assert collect_sorted_tuples(result) == [(n, int(n < 2)) for n in range(count)]
    assert ("In(id, [0,1,2])" in get_query_plan(result)) == (count == 3)


def test_scratch_tables_use_checkpoint_root_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            get_checkpoint_root(spark).removeprefix("file:")
        )
    assert not file.exists()


@pytest.mark.parametrize("source_format", ["json", "orc"])
def test_round_trip_through_external_data_source(spark, store, tmp_path, source_format):
    recs = spark.createDataFrame(
        [(2**40, [(5, 0.75), (6, 0.5)]), (2, [])], tables.USER_RECS.schema
    )
    endpoint = Endpoint(
        source_format, {"path": str(tmp_path / "out")}, {"user_id": "userId"}
    )
    store.replace(tables.USER_RECS, recs)
    endpoint.add(store.read(tables.USER_RECS))
    store.replace(tables.STREAM_RECS, endpoint.read(spark))
    assert "userId" in spark.read.load(str(tmp_path / "out"), source_format).columns
    assert collect_sorted_tuples(
        store.read(tables.STREAM_RECS)
    ) == collect_sorted_tuples(recs)
