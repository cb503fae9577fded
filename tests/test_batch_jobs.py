"""Tests for batch job writes to the store, including idempotency and recovery. The malformed lines are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tastemill.plans import (
    deliveries,
    deliveries_sql,
    loading,
    rebuild,
    reports,
    serving,
    statistics,
    statistics_sql,
)
from tastemill.sources import tables
from tastemill.sources.scratch import create_small_dataframe
from tastemill.sources.store import Store
from tests.support import (
    Stopped,
    assert_matches_sql,
    session_settings,
    stop_before_write,
    collect_sorted_tuples,
)

PRODUCT_TEXT = """id^name
1^old lamp^10^X^1.jpg^home^lamp
1^lamp^10^X^1.jpg^home^lamp|red
2^book^20^Y^2.jpg^books^book
"""
RATING_TEXT = "1,10,5.0,1546300800\n2,10,3.0,1548950400\n1,10,4.0,1548979200\n2,20,2.5,1548979200\n2,20,five,0\n"


@pytest.fixture
def files(tmp_path):
    paths = tmp_path / "products.txt", tmp_path / "ratings.txt"
    for path, text in zip(paths, (PRODUCT_TEXT, RATING_TEXT)):
        path.write_text(text)
    return tuple(map(str, paths))


def test_load_is_idempotent(store, files):
    for _ in range(2):
        loading.load_files(store, *files)
        product_names = store.read(tables.PRODUCTS).select("row_id", "product_name")
        assert collect_sorted_tuples(product_names) == [
            (2, "old lamp"),
            (3, "lamp"),
            (4, "book"),
        ]
        assert store.read(tables.RATINGS).count() == 4
        assert collect_sorted_tuples(
            store.read(tables.RATINGS)
        ) == collect_sorted_tuples(store.read(tables.RATINGS_BY_PRODUCT))
        assert collect_sorted_tuples(store.read(tables.REJECTED_LINES)) == [
            ("products", 1, "too_few_fields", "id^name", files[0]),
            ("ratings", 5, "bad_score", "2,20,five,0", files[1]),
        ]


def test_text_files_and_parquet_archives_load_same_rows(
    spark, store, shop_dir, tmp_path
):
    text_paths = []
    for archive in map(Path, loading.get_input_file_paths(shop_dir)):
        text_paths.append(tmp_path / f"{archive.stem}.txt")
        bodies = pq.read_table(archive).sort_by("line_id")["body"].to_pylist()
        text_paths[-1].write_text(
            "".join(f"{body}\n" for body in bodies), encoding="utf-8"
        )
    archive_store = Store(spark, tmp_path / "other")
    loading.load_files(archive_store, *loading.get_input_file_paths(shop_dir))
    loading.load_files(store, *text_paths)
    for table in (tables.PRODUCTS, tables.RATINGS, tables.REJECTED_LINES):
        assert collect_sorted_tuples(
            store.read(table).drop("source")
        ) == collect_sorted_tuples(archive_store.read(table).drop("source"))


def test_strict_load_fails_before_overwriting_tables(store, files):
    with pytest.raises(loading.MalformedLineError, match="line 1 of the products file"):
        loading.load_files(store, *files, strict=True)
    assert store.version(tables.PRODUCTS) == store.version(tables.RATINGS) == 0


def test_validation_counts_lines_without_loading(store, files):
    assert collect_sorted_tuples(loading.validate_files(store, *files)) == [
        ("products", 4, 3, 1),
        ("ratings", 5, 4, 1),
    ]
    assert store.version(tables.PRODUCTS) == store.version(tables.RATINGS) == 0


@pytest.mark.parametrize("kind", ["user", "product"])
def test_ratings_are_clustered_by_key_and_hot_keys_are_split(spark, store, kind):
    id_exprs = (
        "if(id % 3 = 0, 0, id % 701) AS user_id",
        "if(id % 3 = 0, 0, id % 503) AS product_id",
    )
    ratings = spark.range(30_000, numPartitions=8).selectExpr(
        *id_exprs, "3D AS score", "0L AS ts"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        loading.store_ratings(store, ratings)
    actual = loading.ratings_of(store, kind, 250)
    ids_per_file = [
        pq.read_table(file.removeprefix("file://"))[f"{kind}_id"].to_numpy()
        for file in actual.inputFiles()
    ]
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(
        ratings.filter(f"{kind}_id = 250")
    )
    assert sum(ids.min() <= 250 <= ids.max() for ids in ids_per_file) <= 2
    assert max(map(len, ids_per_file)) < 7000


def test_statistics_use_requested_time_zone(store, files):
    loading.load_files(store, *files)
    for time_zone, counts in {"UTC": (1, 1, 2), "Asia/Shanghai": (2, 1, 1)}.items():
        statistics.write_statistics(store, time_zone)
        stored_rows = (
            store.read(tables.MONTHLY_COUNTS)
            .select("year_month", "product_id", "rating_count")
            .collect()
        )
        assert list(map(tuple, stored_rows)) == list(
            zip((201902, 201902, 201901), (10, 20, 10), counts)
        )
    assert collect_sorted_tuples(
        store.read(tables.PRODUCT_AVERAGES).select("product_id", "avg_score")
    ) == [(10, 4.0), (20, 2.5)]


def test_statistics_update_is_resumable_and_idempotent(spark, odd_shop_dir):
    store = Store.over(spark, odd_shop_dir)
    recomputed_store = Store.over(spark, odd_shop_dir)
    events = store.read(tables.RATING_EVENTS)
    statistics.write_statistics(store)
    with stop_before_write(2), pytest.raises(Stopped):
        statistics.add_to_statistics(store, events, "monday")
    statistics.add_to_statistics(store, events, "monday")
    statistics.add_to_statistics(store, events, "monday")

    monthly_stats = statistics.monthly_statistics(store)
    assert_matches_sql(
        monthly_stats, statistics_sql.UPDATED_MONTHLY_STATISTICS, odd_shop_dir
    )
    recomputed_store.append(tables.RATINGS, events.distinct())
    statistics.write_statistics(recomputed_store)
    for table in (tables.PRODUCT_COUNTS, tables.PRODUCT_AVERAGES):
        assert collect_sorted_tuples(
            store.read(table).drop("added_count")
        ) == collect_sorted_tuples(recomputed_store.read(table).drop("added_count"))


def test_catalog_merge_is_resumable_and_idempotent(spark, small_shop_dir):
    store, (product_file, _) = Store.over(
        spark, small_shop_dir
    ), loading.get_input_file_paths(small_shop_dir)
    original_rows = collect_sorted_tuples(store.read(tables.PRODUCTS))
    with stop_before_write(3), pytest.raises(Stopped):
        deliveries.merge_catalog(store, product_file)
    assert collect_sorted_tuples(store.read(tables.PRODUCTS)) == original_rows
    deliveries.merge_catalog(store, product_file)
    merged_rows = collect_sorted_tuples(store.read(tables.PRODUCTS))
    deliveries.merge_catalog(store, product_file)
    assert (
        collect_sorted_tuples(store.read(tables.PRODUCTS))
        == merged_rows
        != original_rows
    )
    assert len({row[0] for row in merged_rows}) == len(merged_rows)
    assert collect_sorted_tuples(
        store.read(tables.CATALOG_CHANGES).select("outcome").distinct()
    ) == [("unchanged",)]
    assert (
        store.read(tables.REJECTED_LINES).count()
        == store.read(tables.REJECTED_LINES).distinct().count()
        > 0
    )


def test_ratings_are_appended_to_both_tables_exactly_once(store, files, tmp_path):
    loading.load_files(store, *files)
    incremental_file = tmp_path / "more.txt"
    incremental_file.write_text("1,10,5,1546300800\n3,10,1.0,7\n3,10,1e0,7\nnonsense\n")
    with stop_before_write(3), pytest.raises(Stopped):
        deliveries.append_ratings(store, incremental_file, "monday")
    deliveries.append_ratings(store, incremental_file, "monday")
    deliveries.append_ratings(store, incremental_file)
    assert store.read(tables.REJECTED_LINES).filter("body = 'nonsense'").count() == 1
    assert store.read(tables.RATINGS).count() == 5
    assert collect_sorted_tuples(store.read(tables.RATINGS)) == collect_sorted_tuples(
        store.read(tables.RATINGS_BY_PRODUCT)
    )


def test_event_merge_handles_out_of_order_and_overlapping_batches(spark, odd_shop_dir):
    store = Store.over(spark, odd_shop_dir)
    events = store.read(tables.RATING_EVENTS)
    deliveries.start_current_scores(store)
    for batch_filter in ("event_id > 500", "event_id <= 500", "event_id <= 800"):
        deliveries.merge_events(store, events.filter(batch_filter))
    scores = store.read(tables.CURRENT_SCORES).drop("event_id")
    assert_matches_sql(
        scores,
        f"SELECT * EXCLUDE origin FROM ({deliveries_sql.CURRENT_SCORES})",
        odd_shop_dir,
    )


def test_list_upsert_ignores_stale_writes_and_accepts_empty_lists(spark, store):
    def apply_writes(*writes):
        serving.apply_list_writes(
            store,
            create_small_dataframe(spark, list(writes), tables.SERVED_LISTS.schema),
        )

    apply_writes(
        (1, 7, 100, [(1, 1.0)]), (2, 8, 100, [(2, 1.0)]), (3, 9, 100, [(3, 1.0)])
    )
    apply_writes((4, 7, 99, [(4, 1.0)]), (5, 8, 100, []))
    apply_writes((2, 8, 100, [(2, 1.0)]))
    current_lists = store.read(tables.CURRENT_LISTS).select(
        "user_id", "recs.product_id"
    )
    assert collect_sorted_tuples(current_lists) == [(7, [1]), (8, []), (9, [3])]


def test_stored_tables_are_queryable_as_sql_views(store, files):
    loading.load_files(store, *files)
    reports.register_views(store, tables.REJECTED_LINES)
    views = ("products", "ratings", "product_report", "rejected_lines")
    assert [
        store.spark.sql(f"SELECT count(*) FROM {view}").first()[0] for view in views
    ] == [3, 4, 4, 2]


def test_resumed_rebuild_skips_completed_stages(store, files):
    for write_number in (6, 5):
        with stop_before_write(write_number), pytest.raises(Stopped):
            rebuild.rebuild(store, *files, run_id="night")
    rebuild.rebuild(store, *files, run_id="night")
    table_versions = {
        table.name: store.version(table)
        for table in tables.BY_NAME.values()
        if store.version(table)
    }
    assert len(table_versions) == 11 and set(table_versions.values()) == {1}
    assert [
        len(list(Path(store.root, name).glob("0*")))
        for name in ("ratings", "saved_model")
    ] == [1, 1]
