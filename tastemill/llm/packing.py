"""Sequence packing that places lexically related documents in the same context window.

Documents are tokenized, split into chunks of at most one window and partitioned into shards of bounded size,
co-locating chunks with the same MinHash. Each shard builds a BM25 index of its chunks. A sequence starts from a seed
chunk and is filled with its nearest unused neighbours; the one that overflows is split, and its remainder seeds the
next sequence.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastemill.llm.arrays import (
    to_string_array,
    unpack_string_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from tastemill.llm.corpus import materialize_and_release_shuffles, prepare_texts
from tastemill.llm.words import WordCache, split_words
from tastemill.session import task_count

SEQUENCE_LENGTH = 4096
SHARD_TOKENS = 1_500_000

_NUM_SIGNATURES = 1 << 16
_QUERY_TERMS = 32
_NUM_NEIGHBOURS = 16
# Standard BM25 parameters for term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75
# Number of words concatenated per tokenizer call, and the rare delimiter that follows each word.
_WORDS_PER_CALL, _MARK = 128, "\x01"
_CHUNK_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, signature int, ids binary"
)
_PIECE_SCHEMA = "sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    window: int = SEQUENCE_LENGTH,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Pack documents into training sequences.

    Returns ``(sequence_id, offset, doc_id, start, length, doc_tokens, ids)`` for each piece of each sequence.

    A document is encoded as its token ids followed by ``eos_id``, and each token belongs to exactly one piece. ``ids``
    holds a piece's token ids as little-endian uint32. ``tokenizer_file`` is a ``tokenizers`` library file that only
    the driver needs to read. Every sequence fills the window, except that a shard's remaining tokens form sequences
    with power-of-two lengths, so no padding is needed.

    Null and empty texts encode to just ``eos_id``, and long texts span multiple sequences. Ties between neighbours are
    broken by id, so the result does not depend on partitioning. Rows are deduplicated by id, rows with a null id and
    extra columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(eos_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_type = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
    tokenizer_broadcast = spark.sparkContext.broadcast(definition)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or encoder_for(tokenizer_broadcast.value, id_type)
            yield _chunks(
                batch["doc_id"].to_numpy(),
                *encoder.encode(batch["text"], eos_id),
                window,
            )

    chunks = materialize_and_release_shuffles(
        prepare_texts(docs).mapInArrow(tokenize_and_chunk, _CHUNK_SCHEMA)
    )
    sharded = _assign_shards(chunks, shard_tokens)
    return sharded.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, id_type, window), _PIECE_SCHEMA
    )


class BatchEncoder:
    """Encodes batches of texts as token ids. If the tokenizer drops whitespace, each distinct word is encoded once."""

    def __init__(self, definition: str, id_type: np.dtype):
        self._tokenizer = Tokenizer.from_str(definition)
        self._id_type = id_type
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        encoded_text, *encoded_words = self._encode(
            [f"One  two,\nthree. {_MARK}", "One", "two", ",", "three", ".", _MARK]
        )
        self._mark = encoded_words[-1]
        self._cache = (
            WordCache(self._encode_words)
            if encoded_text == list(chain(*encoded_words)) and len(self._mark) == 1
            else None
        )

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and token ids of the texts, with ``eos_id`` appended to each text."""
        if self._cache:
            words = split_words(_separate_punctuation(texts))
            distinct_words, word_indices = words.distinct()
            word_offsets, data = unpack_string_array(
                pa.array(self._cache(distinct_words), pa.binary()).take(word_indices)
            )
            offsets = word_offsets[words.offsets] // self._id_type.itemsize
            ids = data.view(self._id_type)
        else:
            encoded = self._encode(texts.to_pylist())
            offsets = sizes_to_offsets(list(map(len, encoded)))
            ids = np.fromiter(chain(*encoded), self._id_type)
        return offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], eos_id)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_words(self, words: list[str]) -> pa.Array:
        parts = [pa.array([], pa.binary())]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids = np.array(
                self._encode([f" {_MARK} ".join([*batch, ""])])[0], self._id_type
            )
            delimiter_positions = np.flatnonzero(ids == self._mark)
            if len(delimiter_positions) == len(batch):
                offsets = sizes_to_offsets(np.diff(delimiter_positions, prepend=-1) - 1)
                parts.append(
                    to_string_array(
                        offsets, np.delete(ids, delimiter_positions), pa.binary()
                    )
                )
            else:
                parts.append(
                    pa.array(
                        [
                            np.array(encoded_word, self._id_type).tobytes()
                            for encoded_word in self._encode(batch)
                        ]
                    )
                )
        return pa.concat_arrays(parts)


@lru_cache(maxsize=1)
def encoder_for(definition: str, id_type: np.dtype) -> BatchEncoder:
    """Return an encoder cached per worker, so the tokenizer is loaded and common words are encoded only once."""
    return BatchEncoder(definition, id_type)


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each full stop or comma that follows ``a-z``, which leaves far fewer distinct words."""
    offsets, data = unpack_string_array(texts)
    punct_positions = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    punct_positions = punct_positions[
        (data[punct_positions - 1] >= ord("a"))
        & (data[punct_positions - 1] <= ord("z"))
    ]
    return to_string_array(
        offsets + np.searchsorted(punct_positions, offsets),
        np.insert(data, punct_positions, ord(" ")),
    )


class Bm25Index:
    """A BM25 inverted index over the chunks of ``ids`` delimited by ``offsets``. Terms are token bigrams."""

    def __init__(self, offsets: np.ndarray, ids: np.ndarray):
        self._count = len(offsets) - 1
        lengths = np.diff(offsets)
        keys = np.sort(
            _hash_bigrams(offsets, ids).astype(np.int64) << 31
            | offsets_to_segment_ids(offsets)
        )
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        term_freqs = np.diff(runs).astype(np.float32)
        self._chunks = (keys & 0x7FFFFFFF).astype(np.min_scalar_type(self._count))
        self._lists = run_offsets(keys >> 31)

        doc_freqs = np.diff(self._lists)
        idf = np.log1p((self._count - doc_freqs + 0.5) / (doc_freqs + 0.5)) * (
            doc_freqs > 1
        )
        length_norm = (_K1 * (1 - _B + _B * lengths / lengths.mean())).astype(
            np.float32
        )
        saturated_tf = term_freqs * (_K1 + 1) / (term_freqs + length_norm[self._chunks])
        self._weights = np.repeat(idf.astype(np.float32), doc_freqs) * saturated_tf
        self._by_chunk = np.argsort(self._chunks, kind="stable")
        self._chunk_offsets = sizes_to_offsets(
            np.bincount(self._chunks, minlength=self._count)
        )

    def scores(self, seed: int) -> np.ndarray:
        """Score every chunk against a query of the highest-weighted terms the seed chunk shares with other chunks."""
        seed_postings = self._by_chunk[
            self._chunk_offsets[seed] : self._chunk_offsets[seed + 1]
        ]
        if len(seed_postings) > _QUERY_TERMS:
            weights = self._weights[seed_postings]
            min_weight = np.partition(weights, -_QUERY_TERMS)[-_QUERY_TERMS]
            seed_postings = np.concatenate(
                [
                    seed_postings[weights > min_weight],
                    seed_postings[weights == min_weight],
                ]
            )[:_QUERY_TERMS]
        terms = np.searchsorted(self._lists, seed_postings, side="right") - 1
        postings = concat_ranges(
            self._lists[terms], self._lists[terms + 1] - self._lists[terms]
        )
        return np.bincount(self._chunks[postings], self._weights[postings], self._count)


def _hash_bigrams(offsets: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each token paired with the previous token in its chunk."""
    previous = np.roll(ids, 1).astype(np.uint32)
    previous[offsets[:-1]] = 0
    return (previous * 0x9E3779B1 + ids + 1) * 0x85EBCA6B


def _chunks(
    doc_ids: np.ndarray, offsets: np.ndarray, ids: np.ndarray, window: int
) -> pa.RecordBatch:
    chunk_counts = -(-np.diff(offsets) // window)
    doc_indices = offsets_to_segment_ids(sizes_to_offsets(chunk_counts))
    starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * window
    chunk_offsets = np.append(offsets[doc_indices] + starts, len(ids))
    columns = {
        "doc_id": doc_ids[doc_indices],
        "start": starts,
        "length": np.diff(chunk_offsets),
        "doc_tokens": np.diff(offsets)[doc_indices],
        "signature": (
            np.minimum.reduceat(_hash_bigrams(chunk_offsets, ids), chunk_offsets[:-1])
            % _NUM_SIGNATURES
        ).astype(np.int32),
        "ids": to_string_array(chunk_offsets, ids, pa.binary()),
    }
    return pa.record_batch(columns)


def _assign_shards(chunks: DataFrame, shard_tokens: int) -> DataFrame:
    """Range-partition chunks into shards by cumulative token count, in signature order.

    Each chunk is hashed to a position in its signature's range, so a skewed signature is spread evenly over shards.
    """
    totals = (
        chunks.groupBy("signature")
        .agg(F.sum("length").alias("tokens"))
        .toArrow()
        .sort_by("signature")
    )
    token_offsets = sizes_to_offsets(totals["tokens"].to_numpy())
    signature_ranges = chunks.sparkSession.createDataFrame(
        totals.append_column("before", pa.array(token_offsets[:-1]))
    )
    shard = F.expr(
        f"(before + pmod(xxhash64(doc_id, start), tokens)) div {shard_tokens} AS shard"
    )
    sharded = chunks.join(F.broadcast(signature_ranges), "signature").select(
        shard, "doc_id", "start", "doc_tokens", "ids"
    )
    return sharded.repartition(
        task_count(chunks.sparkSession, token_offsets[-1] / shard_tokens / 8), "shard"
    )


def _fill_windows(
    index: Bm25Index, lengths: np.ndarray, window: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Greedily pack chunks, yielding ``(sequence, offset, chunk, start in the chunk, length)`` for each piece."""
    remaining = lengths.copy()
    longest_first = iter(np.argsort(-lengths, kind="stable").tolist())
    num_full_windows, remainder = divmod(int(lengths.sum()), window)
    sizes = [window] * num_full_windows + [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]
    chunk = next(longest_first)
    for sequence, size in enumerate(sizes):
        while not remaining[chunk]:
            chunk = next(longest_first)
        seed, capacity, neighbours = chunk, size, None
        while True:
            piece_length = min(int(remaining[chunk]), capacity)
            yield sequence, size - capacity, chunk, lengths[chunk] - remaining[
                chunk
            ], piece_length
            remaining[chunk] -= piece_length
            if not (capacity := capacity - piece_length):
                break
            if neighbours is None:
                unused = np.flatnonzero(remaining)
                neighbours = unused[
                    np.argsort(-index.scores(seed)[unused], kind="stable")
                ].tolist()
            # Among the nearest neighbours, prefer one that fits without being split.
            fitting_ranks = (
                rank
                for rank, neighbour in enumerate(neighbours[:_NUM_NEIGHBOURS])
                if remaining[neighbour] <= capacity
            )
            chunk = neighbours.pop(next(fitting_ranks, 0))


def _pack_shard(shard: pa.Table, id_type: np.dtype, window: int) -> pa.Table:
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    offsets, data = unpack_string_array(shard["ids"])
    offsets = offsets // id_type.itemsize
    ids = data.view(id_type)
    pieces = np.array(
        list(_fill_windows(Bm25Index(offsets, ids), np.diff(offsets), window)), np.int64
    )
    sequences, piece_offsets, chunks, starts, lengths = pieces.T
    packed_ids = ids[concat_ranges(offsets[chunks] + starts, lengths)]
    columns = {
        "sequence_id": shard["shard"][0].as_py() << 32 | sequences,
        "offset": piece_offsets,
        "doc_id": shard["doc_id"].take(chunks),
        "start": shard["start"].to_numpy()[chunks] + starts,
        "length": lengths,
        "doc_tokens": shard["doc_tokens"].take(chunks),
        "ids": to_string_array(
            sizes_to_offsets(lengths), packed_ids.astype("<u4"), pa.binary()
        ),
    }
    return pa.table(columns)
