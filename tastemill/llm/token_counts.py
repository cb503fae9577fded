"""Count tokens per document in flat token files, where documents are delimited only by a separator id.

Files are split into blocks that are read independently, so one large file parallelises as well as many small ones.
Each block yields its separator positions. The number of preceding documents and the end position of the last one
come from a prefix scan over one summary row per block.
"""

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemill.llm.corpus import materialize_and_release_shuffles
from tastemill.session import configure, task_count

BLOCK_TOKENS = 1 << 22
_BLOCKS_PER_TASK = 16
_BLOCKS_PER_SCAN_GROUP = 4096


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    token_dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``(file, doc_index, start, n_tokens, terminated)`` for each document in the files at or under ``path``.

    Each file is an array of NumPy type ``token_dtype``, on a file system where PyArrow supports range reads (a shared
    mount, HDFS, S3 or GCS). ``doc_index`` and the token offset ``start`` are zero-based within each file, and
    ``n_tokens`` excludes the separator. A document may span any number of blocks. Consecutive separators produce an
    empty document, and duplicates are counted separately. Tokens after a file's last separator form a document with
    ``terminated`` set to false. Empty files and directories produce no rows; a file that ends mid-token raises an error.
    """
    bytes_per_token = np.dtype(token_dtype).itemsize
    listing = (
        configure(spark)
        .read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    token_count_sql = f"if(length % {bytes_per_token} = 0, length div {bytes_per_token}, raise_error(path || ' ends inside a token'))"
    files = listing.filter("length > 0").selectExpr(
        "path AS file", f"{token_count_sql} AS tokens"
    )
    blocks = files.selectExpr(
        "*", f"explode(sequence(0L, (tokens - 1) div {block_tokens})) AS block"
    )

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, row in enumerate(batch.to_pylist()):
                start = row["block"] * block_tokens
                token_ids = _read_tokens(
                    row["file"],
                    start,
                    min(block_tokens, row["tokens"] - start),
                    token_dtype,
                )
                ends = start + np.flatnonzero(token_ids == separator)
                if (
                    start + len(token_ids) == row["tokens"]
                    and token_ids[-1] != separator
                ):
                    ends = np.append(ends, row["tokens"])
                yield batch.slice(row_index, 1).append_column(
                    "ends", pa.array([ends], pa.list_(pa.int64()))
                )

    repartitioned = blocks.repartition(
        task_count(spark, blocks.count() / _BLOCKS_PER_TASK)
    )
    scanned = materialize_and_release_shuffles(
        repartitioned.mapInArrow(
            find_document_ends, "file string, tokens long, block long, ends array<long>"
        )
    )
    summaries = scanned.selectExpr(
        "file", "block", "size(ends) AS docs", "try_element_at(ends, -1) AS last_end"
    )
    return (
        scanned.join(_prefix_scan(summaries), ["file", "block"])
        .selectExpr("*", "posexplode(ends) AS (place, end)")
        .withColumn(
            "start", F.expr("coalesce(get(ends, place - 1), end_before, -1) + 1")
        )
        .selectExpr(
            "file",
            "docs_before + place AS doc_index",
            "start",
            "end - start AS n_tokens",
            "end < tokens AS terminated",
        )
    )


def _read_tokens(uri: str, start: int, count: int, token_dtype: str) -> np.ndarray:
    bytes_per_token = np.dtype(token_dtype).itemsize
    filesystem, path = FileSystem.from_uri(
        quote(uri, safe="/:@").replace("s3a://", "s3://", 1)
    )
    with filesystem.open_input_file(path) as source:
        return np.frombuffer(
            source.read_at(count * bytes_per_token, start * bytes_per_token),
            token_dtype,
        )


def _prefix_scan(summaries: DataFrame) -> DataFrame:
    """Return ``(file, block, docs_before, end_before)`` using a two-level scan, within and across block groups."""
    blocks = summaries.withColumn(
        "stretch", F.expr(f"block div {_BLOCKS_PER_SCAN_GROUP}")
    )
    group_window = (
        Window.partitionBy("file")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = (
        Window.partitionBy("file", "stretch")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    doc_count = F.sum("docs")
    last_end = F.max("last_end")
    group_offsets = (
        blocks.groupBy("file", "stretch")
        .agg(doc_count.alias("docs"), last_end.alias("last_end"))
        .select(
            "file",
            "stretch",
            doc_count.over(group_window).alias("carried_docs"),
            last_end.over(group_window).alias("carried_end"),
        )
    )
    return blocks.join(group_offsets, ["file", "stretch"]).select(
        "file",
        "block",
        (
            F.zeroifnull("carried_docs") + F.zeroifnull(doc_count.over(block_window))
        ).alias("docs_before"),
        F.coalesce(last_end.over(block_window), "carried_end").alias("end_before"),
    )
