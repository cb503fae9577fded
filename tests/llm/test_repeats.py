from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tastemill.llm import repeats


@pytest.mark.parametrize("fan_out", [4, repeats.FAN_OUT], ids=["three hops", "one hop"])
def test_returns_only_occurrences_matching_on_both_hash_halves(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(repeats, "BUCKET_OCCURRENCES", 100)
    monkeypatch.setattr(repeats, "FAN_OUT", fan_out)
    rng = np.random.default_rng(0)
    positions = np.arange(3000, dtype=np.int32)
    hashes = rng.integers(-700, 700, 3000) * (positions % 3 > 0)
    check_hashes = rng.integers(0, 3, 3000)
    table = pa.table(
        {
            "doc_id": rng.integers(0, 200, 3000),
            "hash": hashes,
            "check": check_hashes,
            "position": positions,
        }
    )

    def extract_occurrences(batch):
        return {name: batch[name].to_numpy() for name in batch.column_names}

    df = spark.createDataFrame(table).repartition(5)
    actual = repeats.find_repeated_occurrences(
        df, extract_occurrences, table.column_names, 3000, "position"
    ).collect()
    counts = Counter(zip(hashes, check_hashes))
    expected = [
        (row["doc_id"], row["position"])
        for row in table.to_pylist()
        if counts[row["hash"], row["check"]] > 1
    ]
    assert sorted(
        (doc_id, pos) for doc_id, doc_positions in actual for pos in doc_positions
    ) == sorted(expected)
    assert len(actual) == len(dict(actual))
