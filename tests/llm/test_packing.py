from collections import Counter, defaultdict
from math import log
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tastemill.llm.packing import Bm25Index, encoder_for, pack_documents
from tastemill.llm.queries import END_ID, resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, standing
from tests.support import collect_sorted_tuples

TRICKY_ROWS = [
    (
        20,
        "it 's it's. <|endoftext|>. e \u0301 e\u0301. İ. ΟΔΟΣ 12 3.5\u0085 \u00a0 \x1c a.b,c... so!. \x01 end",
    ),
    (21, "\u3000"),
    (22, ". starts with a stop"),
]


def assert_round_trip(pieces, rows, tokenizer_path, window):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    ids = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(ids[piece.doc_id])
            and len(piece.ids) == 4 * piece.length > 0
        )
        ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids == {
        i: [*tokenizer.encode(t, add_special_tokens=False).ids, END_ID]
        for i, t in standing(rows).items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[
            piece.sequence_id
        ] and piece.doc_tokens == len(ids[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
    assert all(
        size == window or (size < window and size.bit_count() == 1)
        for size in sequence_lengths.values()
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_unpadded_sequences(spark, name):
    rows = EDGE_CASE_ROWS + TRICKY_ROWS
    tokenizer_path = str(Path(resolve_tokenizer_path()).with_name(name))
    pieces = pack_documents(
        documents(spark, rows), tokenizer_path, END_ID, window=300, shard_tokens=20_000
    ).collect()
    assert_round_trip(pieces, rows, tokenizer_path, 300)


@pytest.mark.parametrize("rows", [[(1, None)], []], ids=["only an end", "empty"])
def test_handles_null_text_and_empty_input(spark, rows):
    pieces = pack_documents(
        documents(spark, rows), resolve_tokenizer_path(), END_ID
    ).collect()
    assert_round_trip(pieces, rows, resolve_tokenizer_path(), 4096)


def test_packs_related_documents_together_regardless_of_partitioning(spark):
    topics = ["ka lo mi ne", "zu bry fex qui", "tho wag pud jel"]
    docs = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 25, topics[doc_id % 3]))
            for doc_id in range(300)
        ],
    )
    first, second = (
        pack_documents(df, resolve_tokenizer_path(), END_ID, window=256)
        for df in (docs, docs.coalesce(1))
    )
    topics_by_sequence = defaultdict(set)
    for piece in first.collect():
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 3)
    assert (
        np.mean([len(topic_ids) == 1 for topic_ids in topics_by_sequence.values()])
        > 0.9
    )
    assert collect_sorted_tuples(first) == collect_sorted_tuples(second)


def test_index_scores_match_bm25_formula():
    rng = np.random.default_rng(0)
    chunks = [
        rng.integers(1, 5, rng.integers(1, 30)).astype(np.uint16) for _ in range(20)
    ]
    term_freqs = [Counter(zip([0, *chunk], chunk)) for chunk in chunks]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    mean_length = np.mean(list(map(len, chunks)))

    def score_term(term, tf):
        idf = log(1 + (20 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        return (
            idf
            * tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / mean_length))
        )

    index = Bm25Index(np.cumsum([0, *map(len, chunks)]), np.concatenate(chunks))
    expected = [
        sum(score_term(term, tf) for term in term_freqs[0]) for tf in term_freqs[1:]
    ]
    np.testing.assert_allclose(index.scores(0)[1:], expected, rtol=1e-5)


def test_encoder_is_cached_per_tokenizer():
    text = "one more, and one more."
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        tokenizer_path = Path(resolve_tokenizer_path()).with_name(name)
        first, second = (
            encoder_for(tokenizer_path.read_text(encoding="utf-8"), np.dtype("<u2"))
            for _ in range(2)
        )
        expected = [
            *Tokenizer.from_file(str(tokenizer_path))
            .encode(text, add_special_tokens=False)
            .ids,
            END_ID,
        ]
        assert first is second
        assert [
            encoder.encode(pa.array([text]), END_ID)[1].tolist()
            for encoder in (first, second)
        ] == [expected] * 2
