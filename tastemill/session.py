"""Spark session configuration required by the jobs, and helpers for sizing parallelism."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

# Parquet checks up to this many IN-list values individually. The predicates are nested, so a much higher
# threshold would overflow the stack.
IN_FILTER_PUSHDOWN_THRESHOLD = 256

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SQL_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(IN_FILTER_PUSHDOWN_THRESHOLD),
    # The JVM does not JIT-compile larger methods (e.g. a long dot product), so Spark should split them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streams never drop late rows, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_MAX_TASKS = 50_000
_UNKNOWN_SIZE = 2**63 - 1
# Spark's minimum file split is twice this size, so fewer bytes per core leave over half of the cores idle.
_BYTES_PER_CORE = 2 << 20


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's SQL settings without overriding any already set on the session."""
    settings = dict(_SQL_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        settings[_SHUFFLE_PARTITIONS] = str(spark.sparkContext.defaultParallelism)
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def parallelism(spark: SparkSession) -> int:
    """Return the larger of the cluster's default parallelism and the configured number of shuffle partitions."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(_SHUFFLE_PARTITIONS, None) or 0),
    )


def task_count(spark: SparkSession, work_units: float) -> int:
    """Return a task count of one per work unit, capped at ``_MAX_TASKS`` but never below ``parallelism``."""
    return max(parallelism(spark), min(ceil(work_units), _MAX_TASKS))


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables from plan statistics, skipping unknown sizes. Runs no job."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame across all cores if it is too small for Spark to split.

    Use before expensive per-row work. Larger DataFrames are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        df.repartition(num_cores)
        if estimated_bytes < num_cores * _BYTES_PER_CORE
        else df
    )
