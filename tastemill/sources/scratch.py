"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates its lineage, protects it from executor loss and gives the optimizer its actual
size, so that downstream joins broadcast it only if it really is small.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.sources.folders import HadoopFileSystem

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[str, str] = {}
_run_folders_lock = threading.Lock()
_active_scratch_area: ContextVar["ScratchArea | None"] = ContextVar(
    "scratch_area", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tastemill-"))
    return sc.getCheckpointDir()


def new_run_path(spark: SparkSession) -> str:
    """Return a unique path in this run's checkpoint subdirectory, which is deleted when the run ends."""
    checkpoint_root = get_checkpoint_root(spark)
    with _run_folders_lock:
        if checkpoint_root not in _run_folders:
            run_dir = f"{checkpoint_root}/tastemill-{uuid.uuid4().hex}"
            HadoopFileSystem(spark, checkpoint_root).make_temporary(run_dir)
            _run_folders[checkpoint_root] = run_dir
    return f"{_run_folders[checkpoint_root]}/{uuid.uuid4().hex}"


class ScratchArea:
    """A directory of scratch tables that can be deleted before the run ends. Tables are read through ``spark``."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = new_run_path(spark)

    @contextmanager
    def in_use(self) -> Iterator[None]:
        """Make this the current thread's active scratch area for the duration of the block."""
        token = _active_scratch_area.set(self)
        try:
            yield
        finally:
            _active_scratch_area.reset(token)

    def clear(self) -> None:
        """Delete the tables written so far, invalidating any DataFrames that read them."""
        HadoopFileSystem(self.spark, self.folder).remove(self.folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so that long-running jobs do not accumulate them."""
    area = ScratchArea(spark)
    try:
        with area.in_use():
            yield
    finally:
        area.clear()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path for a scratch table, inside the active scratch area if there is one."""
    area = _active_scratch_area.get()
    return f"{area.folder}/{uuid.uuid4().hex}" if area else new_run_path(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once, write it to a scratch table and return a scan of that table."""
    area = _active_scratch_area.get()
    path = scratch_path(df.sparkSession)
    df.write.parquet(path)
    return (
        (area.spark if area else df.sparkSession).read.schema(df.schema).parquet(path)
    )


def materialize_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and immediately clean up its shuffle files, which are never read again."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete shuffle files as each write completes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def create_small_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a small list. The optimizer knows its size and can decide whether to broadcast it."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
