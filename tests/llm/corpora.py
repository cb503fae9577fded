"""Small test corpora. All text is synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Intermediate and output column names used by the operators.
_CONFLICTING_COLUMN_NAMES = "count hash name value label score row start ids shard topic axis_0 repeated kept n_tokens sampled".split()


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWER)


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def generate_text(
    seed: int, length: int, syllables: str = "ka lo mi ne su ra te vo"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(length)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS: Rows = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "oNE"),
    (6, "Ärger İ K　x \x00 😀"),
    (7, "ärger İ k　X \x00 😀"),
    (8, "ÄRGER İ K　X \x00 😀"),
    (9, generate_text(1, 80)),
    (9, generate_text(1, 80)),
    (10, generate_text(2, 50)),
    (10, "a lesser text under the same id"),
    (10, None),
    (None, generate_text(1, 80)),
    (None, None),
    (11, generate_text(3, 40_000)),
    (12, generate_text(3, 40_000) + " tail"),
    (13, "x" * 100_000),
    (14, "again " * 200),
    (-(2**63), generate_text(4, 60)),
    (2**63 - 1, generate_text(4, 60)),
]


def standing(rows: Rows) -> dict[int, str]:
    """Deduplicate by non-null ``doc_id``, keeping the lexicographically greatest text. Null text counts as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a multi-partition corpus with partly null metadata and extra columns that test for name collisions."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    df = spark.createDataFrame(pa.table(columns)).selectExpr(
        "*",
        "get(array('en', 'de'), int(pmod(doc_id, 3))) AS lang",
        "get(array('web', 'web', 'books'), int(pmod(doc_id, 4))) AS source",
        "bigint(length(text)) AS n_chars",
    )
    return df.withColumns(
        {
            name: F.create_map(F.lit("clash"), F.lit(1))
            for name in _CONFLICTING_COLUMN_NAMES
        }
    ).repartition(3)


def labels(spark: SparkSession, rows: list[tuple[int | None, int | None]]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, label int")


def index_by_doc_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
