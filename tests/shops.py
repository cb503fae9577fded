"""Builders for two small test datasets: one with edge-case rows and one with empty tables.

All text here is synthetic, including the malformed lines and log records.
"""

import random
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tastemill.defaults import RATING_MARKER, STORED_MODEL_RANK
from tastemill.sources import tables
from tastemill.sources.tables import Table

PRODUCT_LINES = Table("product_lines", "line_id bigint, body string")
RATING_LINES = Table("rating_lines", PRODUCT_LINES.schema)
INPUT_TABLES = (
    PRODUCT_LINES,
    RATING_LINES,
    tables.PRODUCTS,
    tables.RATINGS,
    tables.APP_LOG,
    tables.RATING_MESSAGES,
    tables.RATING_EVENTS,
    tables.RECENT_LISTS,
    tables.NEIGHBOUR_LISTS,
    tables.SERVED_LISTS,
    tables.PRODUCT_FACTORS,
    tables.USER_FACTORS,
)

SMALLEST, LARGEST = -(2**63), 2**63 - 1
NOW = 1_706_140_800
USERS = [7, 0, -3, 2**32 + 7, SMALLEST, LARGEST, LARGEST - 1, *range(100, 125)]
PRODUCTS = [5, 0, -1, 2**32 + 5, SMALLEST, LARGEST, LARGEST - 1, *range(100, 160)]
EDGE_CASE_SCORES = [None, nan, inf, -inf, -1.0, 0.0, -0.0, 3.0, 10.0]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    -86_400,
    NOW * 1000,
    253_402_300_799,
    253_402_300_800,
    SMALLEST,
    LARGEST,
    1_706_716_800,
]
EDGE_CASE_FIELDS = [
    "",
    " 4",
    "4 ",
    "+04",
    "-0",
    "1e999",
    "NaN",
    "4.",
    ".5e1",
    "1d",
    "0x1p1",
    "٤",
    "4\n",
    '"4"',
    str(2**63),
]
TAGS = [
    "Mouse",
    "mouse",
    "usb",
    "书",
    "书　架",
    "café",
    "café",
    "🎁",
    "a b",
    "c\td\x0be",
    "",
    " ",
    "ＺＯＰ",
    "sale",
]


def write_table(
    directory: Path, table: Table, rows: list[tuple], file_name: str | None = None
) -> None:
    schema = to_arrow_schema(table.fields)
    directory.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(arrow_table, directory / (file_name or f"{table.name}.parquet"))


def write_input_tables(
    directory: Path, rows_by_table: Mapping[Table, list[tuple]]
) -> str:
    """Write all input tables as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table in INPUT_TABLES:
        write_table(directory, table, rows_by_table.get(table, []))
    return str(directory)


class EdgeCaseRowGenerator:
    """Generate skewed random rows with edge cases in every column.

    One hot user and one hot product each account for about a third of the rows.
    """

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[Table, list[tuple]]:
        ratings = [self.rating() for _ in range(500)]
        events = [(n * 3 - 90, *self.rating(), self.arrival()) for n in range(400)]
        duplicate_rating_lines = [",".join(map(str, rating)) for rating in ratings[:40]]
        messages = [self.rating_text("|") for _ in range(250)]
        keys = [f"userId:{user}" for user in (*USERS, "+7", "07", "-0", "")] + [
            "userid:7",
            "x",
        ]
        return {
            PRODUCT_LINES: list(
                enumerate(
                    [self.product_line() for _ in range(90)] + ["", " \t", "id^name"],
                    -5,
                )
            ),
            RATING_LINES: list(
                enumerate(
                    [self.rating_text(",") for _ in range(300)]
                    + duplicate_rating_lines * 2
                )
            ),
            tables.PRODUCTS: [self.catalog_row(row_id) for row_id in range(-3, 90)],
            tables.RATINGS: ratings + ratings[:60],
            tables.APP_LOG: [
                (n, self.arrival(), self.log_record()) for n in range(350)
            ],
            tables.RATING_MESSAGES: [
                (n, self.arrival(), body)
                for n, body in enumerate([*messages, *messages[:30], None])
            ],
            tables.RATING_EVENTS: events + events[:50],
            tables.RECENT_LISTS: [
                (key, [self.recent_entry() for _ in range(self.random.randrange(35))])
                for key in keys
            ],
            tables.NEIGHBOUR_LISTS: [
                (self.product(), self.recs(30)) for _ in range(100)
            ],
            tables.SERVED_LISTS: [
                (n, self.user(), self.time(), self.recs(26)) for n in range(150)
            ],
            tables.PRODUCT_FACTORS: [
                (product, self.vector()) for product in PRODUCTS[:-5]
            ],
            tables.USER_FACTORS: [(user, self.vector()) for user in USERS[:-8]],
        }

    def mostly(self, default, alternatives, alternative_probability=0.12):
        return (
            self.random.choice(alternatives)
            if self.random.random() < alternative_probability
            else default
        )

    def skewed(self, ids):
        return self.mostly(
            self.mostly(self.random.choice(ids), ids[:1], 1 / 3), [None], 0.03
        )

    def user(self):
        return self.skewed(USERS)

    def product(self):
        return self.skewed(PRODUCTS)

    def score(self):
        return self.mostly(self.random.randint(1, 10) / 2, EDGE_CASE_SCORES)

    def time(self):
        return self.mostly(
            NOW + self.random.randrange(10) * 21_600 + self.random.randint(-1, 1),
            EDGE_CASE_TIMESTAMPS,
        )

    def arrival(self):
        start = self.mostly(
            datetime.fromtimestamp(NOW, UTC),
            [datetime(1969, 12, 31, 22, tzinfo=UTC)],
            0.03,
        )
        return start + timedelta(
            minutes=30 * self.random.randrange(8),
            milliseconds=self.random.randint(-1, 1),
        )

    def rating(self):
        return self.user(), self.product(), self.score(), self.time()

    def text_fields(self, values):
        fields = [self.mostly(str(value), EDGE_CASE_FIELDS, 0.06) for value in values]
        return self.mostly(
            fields, [fields[:-1], [*fields, ""], [*fields, "x", "y"], []]
        )

    def rating_text(self, separator):
        return separator.join(self.text_fields(self.rating()))

    def recent_entry(self):
        return self.mostly(
            ":".join(self.text_fields([self.product(), self.score()])), [None], 0.05
        )

    def log_record(self):
        record = f"INFO {RATING_MARKER} {self.rating_text('|')}"
        malformed = [
            None,
            "",
            "INFO idle",
            record.lower(),
            f"x {RATING_MARKER}\t",
            f"{record}\n{RATING_MARKER}1|2|3|4",
        ]
        return self.mostly(
            record,
            [*malformed, f"{RATING_MARKER}{record}", f"{record}\n\tat a.b(C:1)"],
            0.3,
        )

    def tags(self):
        return "|".join(
            ["everywhere", *self.random.choices(TAGS, k=self.random.randrange(5))]
        )

    def catalog_row(self, row_id):
        categories = ",".join(
            self.random.choices(["1", " 1", "2\t", "", "01", "　2"], k=3)
        )
        texts = [
            self.random.choice(["lamp", "Lamp", ""]),
            categories,
            "a.jpg",
            self.tags(),
        ]
        return (
            row_id,
            self.product(),
            *(self.mostly(text, [None, "", "| |"], 0.08) for text in texts),
        )

    def product_line(self):
        product = self.mostly(self.product(), range(900, 920), 0.3)
        return "^".join(
            self.text_fields(
                [product, ' "lamp"　', "1,2", "X1", "a.jpg\x00", "home", self.tags()]
            )
        )

    def recs(self, length_bound):
        def generate_entry():
            similarity = self.mostly(
                self.random.randint(11, 20) / 20, [None, nan, inf, 0.6, 1.5, -0.7]
            )
            return self.mostly(
                {"product_id": self.product(), "score": similarity}, [None], 0.04
            )

        return self.mostly(
            [generate_entry() for _ in range(self.random.randrange(length_bound))],
            [None, []],
        )

    def vector(self):
        cluster_rng = random.Random(self.random.randrange(3))
        centroid = [
            round(cluster_rng.gauss(0, 0.3), 3) for _ in range(STORED_MODEL_RANK)
        ]
        vector = [round(value + self.random.gauss(0, 0.22), 3) for value in centroid]
        edge_cases = [
            [0.0] * len(centroid),
            centroid,
            [2 * value for value in centroid],
            centroid[:3],
            [],
            [*centroid, 1.0],
        ]
        return self.mostly(
            vector,
            edge_cases + [[invalid, *centroid[1:]] for invalid in (nan, inf, None)],
            0.3,
        )
