"""Helpers shared by the tests."""

import os
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tastemill.sources.folders import HadoopFileSystem

_TEST_JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_write(number: int) -> Iterator[None]:
    """Fail write ``number`` and all later writes after the data is on disk but before it is committed.

    Writes are counted from 1 across all stores.
    """
    write_counter = count(1)
    original_touch = HadoopFileSystem.touch

    def failing_touch(fs: HadoopFileSystem, path: str) -> None:
        if next(write_counter) >= number:
            raise Stopped
        original_touch(fs, path)

    with patch.object(HadoopFileSystem, "touch", failing_touch):
        yield


def local_session() -> SparkSession:
    """Get or create a local session. Its time zone is deliberately not UTC, since results must not depend on it."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _TEST_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` over the physical plan nodes whose names start with ``node_prefix``."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        total += (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_prefix)
            else 0
        )
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def sql_to_pandas(query: str, data_dir: str) -> pd.DataFrame:
    return run_sql(query, data_dir).to_pandas()


def spark_to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding differences."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in sort_fields:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=1.1e-9,
                err_msg=field.name,
            )
        elif not left.equals(right):
            row_index = next(
                n for n, (a, b) in enumerate(zip(left, right)) if a.as_py() != b.as_py()
            )
            raise AssertionError(
                f"{actual.slice(row_index, 1).to_pylist()} != {expected.slice(row_index, 1).to_pylist()}"
            )


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that ``df`` matches the result of a DuckDB query and return the row count."""
    actual = df.toArrow()
    assert_same_rows(actual, run_sql(query, data_dir))
    return actual.num_rows
