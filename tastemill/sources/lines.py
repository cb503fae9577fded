"""Read input files as numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators.positions import number_rows_across_runs
from tastemill.session import repartition_if_small


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines at ``path`` as ``(line_id, body)``.

    The path is a UTF-8 text file, or a directory or glob of such files. Lines are numbered from 1 in file name
    order. A path ending in ``.parquet`` is read as an archive of lines that are already numbered.
    """
    path = str(path)
    if path.rstrip("/").endswith(".parquet"):
        return repartition_if_small(
            spark.read.schema("line_id bigint, body string").parquet(path)
        )
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("body"),
    )
    return repartition_if_small(
        number_rows_across_runs(lines, ["file", "split"], "line_id").select(
            "line_id", "body"
        )
    )
