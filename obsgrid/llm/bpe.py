"""Byte-level BPE encoding and decoding with a given vocabulary.

Instead of encoding words one at a time, each task deduplicates the words in its partition and applies the
merges to all of them at once, in rank order. An inverted index maps each token pair to its positions, so a
merge visits only its own occurrences and reindexes only the pairs that they form with their neighbours.
No shuffle is needed.
"""

import base64
import heapq
from array import array
from collections import defaultdict
from collections.abc import Sequence
from itertools import count, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, size

from obsgrid.llm import arrays
from obsgrid.llm.frames import valid_utf8_text, with_temp_column, with_result_columns

# Pre-tokenization pattern of the common 50,000-token vocabularies. Merges never cross its word boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MERGE_BATCH_BYTES = 10 << 20
_INDEX_BATCH_SIZE = 1 << 18
_DECODE_BATCH_TOKENS = 1 << 20


class Vocabulary(NamedTuple):
    """A BPE vocabulary: `tokens` indexed by rank, the sorted `pairs` of ranks, and each pair's `merged` rank."""

    pattern: str
    tokens: pa.Array
    byte_ranks: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray


def load_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Load a `.tiktoken` file, in which each line holds a Base64-encoded token and its rank."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    return build_vocabulary(
        [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pattern
    )


def build_vocabulary(
    tokens: Sequence[bytes | None], pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Build a vocabulary from tokens in rank (training) order. None marks an unused rank."""
    ranks = {token: rank for rank, token in enumerate(tokens) if token}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    merges = sorted(
        (ranks[token[:split]] * len(tokens) + ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    )
    pairs, merged = np.array(merges, np.int64).reshape(-1, 2).T
    byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    token_array = pa.array(tokens, pa.binary())
    return Vocabulary(
        pattern, token_array, byte_ranks, pairs.copy(), merged.astype(np.int32)
    )


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize `text`, adding the columns `token_ids` and `n_tokens`.

    Special tokens are not supported: text that looks like one is encoded as ordinary text. Null or empty text
    yields no tokens. Invalid UTF-8 is replaced with U+FFFD. Identical texts get identical ids, and no other
    column is read.
    """

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encode_in_batches(texts, vocabulary)

    df, ids = with_temp_column(docs, encode(valid_utf8_text()))
    return with_result_columns(
        df, docs, {"token_ids": ids, "n_tokens": size(ids).cast("long")}
    )


def decode_token_ids(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Returns null if the array is null or has a null or unknown id."""

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode_in_batches(ids, vocabulary)

    return decode(token_ids)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the columns of `encode_documents`, plus `decoded`, the token ids decoded back to bytes.

    Null text decodes to empty bytes. Selecting both the ids and `decode_token_ids` of them gives the same
    result, but Spark then runs the encoder twice.
    """

    @arrow_udf("ids array<int>, decoded binary")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _encode_in_batches(texts, vocabulary)
        return pa.StructArray.from_arrays(
            [ids, _decode_in_batches(ids, vocabulary)], ["ids", "decoded"]
        )

    df, output = with_temp_column(docs, encode_and_decode(valid_utf8_text()))
    ids = output["ids"]
    results = {
        "token_ids": ids,
        "n_tokens": size(ids).cast("long"),
        "decoded": output["decoded"],
    }
    return with_result_columns(df, docs, results)


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return the token ids of each text in an Arrow array."""
    words, word_indices, text_offsets = _dictionary_encode_words(
        texts, vocabulary.pattern
    )
    arrays.release_memory()
    encoded_words = _apply_merges(words, vocabulary).take(word_indices)
    return arrays.list_column(
        encoded_words.values, encoded_words.offsets.to_numpy()[text_offsets]
    )


def _encode_in_batches(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    batches = arrays.slice_texts(texts, _MERGE_BATCH_BYTES)
    ids = pa.concat_arrays(
        [encode_texts(texts[batch], vocabulary) for batch in batches]
    )
    arrays.release_memory()
    return ids


def _decode_in_batches(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    batches = arrays.slice_by_size(
        pc.list_value_length(ids).fill_null(0).to_numpy(), _DECODE_BATCH_TOKENS
    )
    return pa.concat_arrays(
        [_decode(ids[batch], vocabulary.tokens) for batch in batches]
    )


def _dictionary_encode_words(
    texts: pa.Array, pattern: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, each occurrence's dictionary index, and each text's offset into those indices."""
    split = regex.compile(pattern).findall
    word_to_index = defaultdict(count().__next__)
    word_indices, offsets = array("i"), [0]
    for text in texts:
        word_indices.fromlist(
            list(map(word_to_index.__getitem__, split(text.as_py(), concurrent=False)))
        )
        offsets.append(len(word_indices))
    return (
        pa.array(list(word_to_index), pa.binary()),
        np.asarray(word_indices),
        np.array(offsets),
    )


class _PairIndex:
    """Inverted index from merge rank to the start positions of the token pairs that merge to that rank."""

    def __init__(
        self, tokens: np.ndarray, next_pos: np.ndarray, vocabulary: Vocabulary
    ) -> None:
        self._tokens = tokens
        self._following = next_pos
        self._vocabulary = vocabulary
        self._merged = np.append(vocabulary.merged, np.int32(-1))
        self._rank_at = np.full(len(tokens), -1, np.int32)
        self._places: dict[int, list[np.ndarray]] = {}
        self.pending: list[int] = []

    def forget(self, positions: np.ndarray) -> None:
        """Invalidate the pairs that start at these positions."""
        self._rank_at[positions] = -1

    def update(self, positions: np.ndarray) -> None:
        """Index the pairs that now start at these positions, superseding any previous entries."""
        left = self._tokens.take(positions)
        right = self._tokens.take(self._following.take(positions))
        pairs = left.astype(np.int64) * len(self._vocabulary.tokens) + right
        order = pairs.argsort()
        positions = positions.take(order)
        pairs = pairs.take(order)
        run_offsets = arrays.runs(pairs)
        merge_indices = arrays.find(
            self._vocabulary.pairs, pairs.take(run_offsets[:-1])
        )
        ranks = self._merged.take(merge_indices)
        self._rank_at[positions] = ranks.repeat(run_offsets[1:] - run_offsets[:-1])
        for rank, (start, stop) in zip(
            ranks.tolist(), pairwise(run_offsets.tolist()), strict=True
        ):
            if rank < 0:
                continue
            if rank not in self._places:
                self._places[rank] = []
                heapq.heappush(self.pending, rank)
            self._places[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest pending rank and its still-valid positions, in ascending order."""
        rank = heapq.heappop(self.pending)
        positions = np.concatenate(self._places.pop(rank))
        positions = np.sort(positions[self._rank_at.take(positions) == rank])
        self.forget(positions)
        return rank, positions


def _apply_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return the token ids of each word. A word's tokens form a doubly linked list over its byte positions."""
    data, offsets = arrays.flatten_binary(words)
    tokens = vocabulary.byte_ranks[data]
    prev_pos, next_pos = (
        np.arange(step, len(data) + step, dtype=np.int32) for step in (-1, 1)
    )
    prev_pos[offsets[:-1]] = next_pos[offsets[1:] - 1] = -1

    # A word that is itself a token needs no merges.
    word_ranks = pc.index_in(words, vocabulary.tokens).fill_null(-1).to_numpy()
    in_single_token_word = np.repeat(word_ranks >= 0, np.diff(offsets))
    tokens[in_single_token_word] = next_pos[in_single_token_word] = -1
    tokens[offsets[:-1][word_ranks >= 0]] = word_ranks[word_ranks >= 0]

    index = _PairIndex(tokens, next_pos, vocabulary)
    for start in range(0, len(data), _INDEX_BATCH_SIZE):
        has_next = next_pos[start : start + _INDEX_BATCH_SIZE] >= 0
        index.update(start + np.flatnonzero(has_next).astype(np.int32))
    while index.pending:
        rank, left_pos = index.pop()
        if not len(left_pos):
            continue
        right_pos = next_pos.take(left_pos)
        if (overlaps := right_pos[:-1] == left_pos[1:]).any():
            # Pairs overlap in a run like "aaaa", so merge every other pair, starting from the left.
            indices = np.arange(len(left_pos))
            run_starts = np.maximum.accumulate(
                np.where(np.append(False, overlaps), 0, indices)
            )
            left_pos, right_pos = (
                pos[(indices - run_starts) % 2 == 0] for pos in (left_pos, right_pos)
            )
        successors = next_pos.take(right_pos)
        tokens[left_pos], next_pos[left_pos], tokens[right_pos] = rank, successors, -1
        with_successor = left_pos[successors >= 0]
        prev_pos[successors[successors >= 0]] = with_successor
        predecessors = prev_pos.take(left_pos)
        predecessors[1:][predecessors[1:] == left_pos[:-1]] = -1
        index.forget(right_pos)
        index.update(np.concatenate([with_successor, predecessors[predecessors >= 0]]))
    remaining = np.flatnonzero(tokens >= 0)
    return arrays.list_column(tokens[remaining], np.searchsorted(remaining, offsets))


def _decode(token_ids: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = token_ids.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    token_bytes = tokens.take(pc.if_else(in_range, ids, None))
    offsets = arrays.sizes_to_offsets(
        pc.list_value_length(token_ids).fill_null(0).to_numpy()
    )
    return pc.if_else(
        token_ids.is_valid(),
        pc.binary_join(arrays.list_column(token_bytes, offsets), b""),
        None,
    )
