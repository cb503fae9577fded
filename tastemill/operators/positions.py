"""Global row numbering without shuffling the table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.session import parallelism
from tastemill.sources.scratch import materialize, create_small_dataframe

_COPIES_PER_TASK = 100_000


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` must define a total order.

    The sort range-partitions on all ordering columns, so a skewed value in the first column spans many tasks.
    """
    sorted_df = df.orderBy(*order_by).withColumn("_range", F.spark_partition_id())
    return number_rows_across_runs(sorted_df, ["_range"], output_col).drop("_range")


def number_rows_across_runs(
    df: DataFrame, run_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add row numbers starting at 1 across ordered runs, such as file splits or sorted partitions.

    ``run_cols`` identify and order the runs. Only run statistics reach the driver: one row per split or task.
    """
    indexed_df = materialize(df.withColumn("_slot", F.monotonically_increasing_id()))
    offsets, preceding_rows = [], 0
    for *key, first_id, size in sorted(
        indexed_df.groupBy(*run_cols).agg(F.min("_slot"), F.count("*")).collect()
    ):
        offsets.append((*key, preceding_rows + 1 - first_id))
        preceding_rows += size
    schema = f"{indexed_df.select(*run_cols).schema.toDDL()}, _shift bigint"
    joined_df = indexed_df.join(
        create_small_dataframe(indexed_df.sparkSession, offsets, schema), list(run_cols)
    )
    return joined_df.select(
        *df.columns, (F.col("_slot") + F.col("_shift")).alias(output_col)
    )


def replicate_rows(
    df: DataFrame, count_col: str, output_col: str, chunk_size: int = _COPIES_PER_TASK
) -> DataFrame:
    """Replicate each row ``count_col`` times (at least once), numbering the copies from 1 in ``output_col``.

    Counts above ``chunk_size`` are split across tasks.
    """
    small_df = df.filter(f"`{count_col}` <= {chunk_size}").selectExpr(
        "*", f"1L AS `{output_col}`"
    )
    large_df = df.filter(f"`{count_col}` > {chunk_size}").withColumn(
        output_col, F.expr(f"explode(sequence(1L, `{count_col}`, {chunk_size}))")
    )
    chunks = small_df.union(
        large_df.repartition(parallelism(df.sparkSession), *large_df.columns)
    )
    return chunks.withColumn(
        output_col,
        F.explode(
            F.sequence(
                output_col, F.least(F.col(output_col) + (chunk_size - 1), count_col)
            )
        ),
    )
