from pathlib import Path

import numpy as np
import pytest

from tastemill.llm.token_counts import count_tokens

SEPARATOR = 7


def brute_force(file_name, token_ids):
    start, doc_index = 0, 0
    for position, token in enumerate(token_ids):
        if token == SEPARATOR:
            yield file_name, doc_index, start, position - start, True
            start, doc_index = position + 1, doc_index + 1
    if start < len(token_ids):
        yield file_name, doc_index, start, len(token_ids) - start, False


@pytest.mark.parametrize(("token_type", "block_tokens"), [("<u2", 2), (">u4", 1000)])
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, token_type, block_tokens
):
    files = {
        "random.bin": np.random.default_rng(0).integers(0, 12, 300).tolist(),
        "long document.bin": [
            1,
            SEPARATOR,
            *[256 * SEPARATOR] * 9000,
            SEPARATOR,
            2,
            SEPARATOR,
        ],
        "separators.bin": [SEPARATOR] * 5,
        "unterminated.bin": [1, 2, 3, 4],
        "equal.bin": [1, 2, SEPARATOR] * 3 + [1],
        "empty.bin": [],
    }
    for file_name, token_ids in files.items():
        np.array(token_ids, token_type).tofile(tmp_path / file_name)
    actual = count_tokens(
        spark, str(tmp_path), SEPARATOR, token_type, block_tokens
    ).collect()
    expected = [
        row
        for file_name, token_ids in files.items()
        for row in brute_force(file_name, token_ids)
    ]
    assert sorted((Path(row.file).name, *row[1:]) for row in actual) == sorted(expected)


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), SEPARATOR).collect() == []


def test_truncated_token_raises_error(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"\x01\x00\x07")
    with pytest.raises(Exception, match="ends inside a token"):
        count_tokens(spark, str(tmp_path), SEPARATOR)
