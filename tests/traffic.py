"""Helpers for measuring the shuffle data a job writes to executor disks."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.support import session_settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    """Return the shuffle data files currently on disk for a local Spark session."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir.getPath()).glob("*/shuffle_*.data")
    }


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], DataFrame]) -> int:
    """Run a job and return its shuffle write bytes, with automatic broadcasts disabled to simulate large tables."""

    def get_total_shuffle_bytes() -> int:
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    with session_settings(spark, NO_BROADCASTS):
        job().write.format("noop").mode("overwrite").save()
    return get_total_shuffle_bytes() - bytes_before
