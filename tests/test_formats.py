"""Tests for text format parsing. All lines, messages and log records here are synthetic."""

import math
import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastemill.functions.text import (
    parse_category_ids,
    tokenize_tags,
    parse_integer,
    parse_score,
    trimmed,
)
from tastemill.sources.formats import (
    accepted,
    log_payload,
    parse_product_lines,
    parse_rating_lines,
    parse_recent_entries,
)
from tastemill.sources.lines import read_lines
from tastemill.sources.scratch import create_small_dataframe
from tastemill.sources.topics import from_kafka_records, to_kafka_records
from tests.support import session_settings, collect_sorted_tuples

PADDING = "".join(map(chr, range(0x21)))


def evaluate(spark, expression, texts):
    df = create_small_dataframe(spark, [(text,) for text in texts], "body string")
    return [row[0] for row in df.select(expression).collect()]


def reference_parse_integer(text):
    return (
        int(text)
        if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def reference_parse_score(text):
    text = text.strip(PADDING)
    well_formed = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    )
    return float(text) if well_formed and math.isfinite(float(text)) else None


int64_boundary_strings = st.integers(2**63 - 2, 2**63 + 2).flatmap(
    lambda n: st.sampled_from([f"{n}", f"-{n}", f"+000{n}"])
)
number_like_strings = (
    st.text("0123456789+-.eEdfx \t\n\x00\x7f　٣", max_size=7)
    | int64_boundary_strings
    | st.floats().map(str)
)


@settings(max_examples=25, deadline=None, database=None)
@given(st.lists(number_like_strings, min_size=40, max_size=200))
def test_parsing_and_trimming_match_reference_implementations(spark, texts):
    body = F.col("body")
    actual = evaluate(
        spark, F.struct(parse_integer(body), parse_score(body), trimmed(body)), texts
    )
    assert list(map(tuple, actual)) == [
        (
            reference_parse_integer(text),
            reference_parse_score(text),
            text.strip(PADDING),
        )
        for text in texts
    ]


def test_tokenizes_tags_and_parses_category_ids(spark):
    assert evaluate(
        spark, tokenize_tags("body"), ["USB|| Big\tMouse|书　架|usb", None]
    ) == [
        ["usb", "big", "mouse", "书　架", "usb"],
        [],
    ]
    assert evaluate(spark, parse_category_ids("body"), ["1, 2,,1 ,01"]) == [
        ["1", "2", "01"]
    ]


def test_product_parser_preserves_quotes_and_commas(spark):
    lines = [
        "1^ 无线鼠标, green ^10,20^X1^a,b.jpg^office|mice^Mouse|USB",
        '2^"A ""quoted"" title"^30^X2^2.jpg^books^^extra',
    ]
    parsed = parse_product_lines(
        create_small_dataframe(spark, [(line,) for line in lines], "body string")
    )
    assert collect_sorted_tuples(accepted(parsed)) == [
        (1, "无线鼠标, green", "10,20", "a,b.jpg", "Mouse|USB"),
        (2, '"A ""quoted"" title"', "30", "2.jpg", ""),
    ]


@pytest.mark.parametrize(
    ("line", "reason"),
    [
        ("1,2, 4.5 ,4102444800,extra", None),
        (" \t", "blank"),
        (None, "blank"),
        ("1;2;3;4", "too_few_fields"),
        ("1, 2,x,x", "bad_id"),
        ("1,2,NaN,x", "bad_score"),
        ("1,2,3,", "bad_time"),
    ],
)
def test_rating_parser_reports_first_validation_error(spark, line, reason):
    assert (
        parse_rating_lines(create_small_dataframe(spark, [(line,)], "body string"))
        .first()
        .reason
        == reason
    )


def test_extracts_log_payloads(spark):
    payloads = {
        "INFO PRODUCT_RATING_PREFIX: 7|1|5.0|100": "7|1|5.0|100",
        "INFO product_rating_prefix:7|1|5.0|100": None,
        "PRODUCT_RATING_PREFIX:7|2|3.0|101 PRODUCT_RATING_PREFIX:x": "7|2|3.0|101",
        "INFO PRODUCT_RATING_PREFIX:": "",
        "PRODUCT_RATING_PREFIX:7|x\n\tat line\n": "7|x\n\tat line",
        None: None,
    }
    assert evaluate(spark, log_payload("body"), payloads) == list(payloads.values())


def test_recent_entries_preserve_list_positions(spark):
    recent_lists = [
        ("userId:7", [" 12 : 4.5", None, "x:1", "12:3:note"]),
        ("userId:07", ["1:1"]),
        ("session:7", ["1:1"]),
    ]
    entries = parse_recent_entries(
        create_small_dataframe(
            spark, recent_lists, "list_key string, entries array<string>"
        )
    )
    assert collect_sorted_tuples(entries.drop("list_key")) == [
        (7, 1, 12, 4.5),
        (7, 4, 12, 3.0),
    ]


def test_text_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    lines = [f"行 {n}" if n % 50 else "" for n in range(1, 3001)]
    (tmp_path / "a.txt").write_bytes("\r\n".join([*lines[:700], ""]).encode())
    (tmp_path / "b.txt").write_bytes("\n".join([*lines[700:], ""]).encode())
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert collect_sorted_tuples(read_lines(spark, tmp_path)) == list(
            enumerate(lines, 1)
        )


def test_kafka_message_id_is_stable_on_resend_and_does_not_collide(spark):
    messages = create_small_dataframe(
        spark,
        [(2 * 65536 + 3, "7", "7|书")],
        "message_id bigint, message_key string, body string",
    )
    sent = to_kafka_records(messages)
    delivered = sent.withColumns(
        {
            "value": F.encode("value", "UTF-8"),
            "partition": F.lit(3),
            "offset": F.lit(2).cast("bigint"),
        }
    ).withColumn("timestamp", F.lit(datetime(2024, 1, 1)))
    headerless = delivered.withColumn(
        "headers", F.lit(None).cast(delivered.schema["headers"].dataType)
    )
    assert sent.first().key == "7"
    resent = delivered.withColumn("offset", F.lit(9).cast("bigint"))
    original, duplicate, external = (
        from_kafka_records(records).first()
        for records in (delivered, resent, headerless)
    )
    assert original.message_id == duplicate.message_id != external.message_id
    assert original.body == external.body == "7|书"
