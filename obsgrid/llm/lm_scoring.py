"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two bigram models are trained: a target model on the in-domain documents and a background model on all
documents. They share the same vocabulary, order and smoothing, so the difference of their losses measures
a document's similarity to the target rather than how easy it is to predict.

The vocabulary and counts grow with the corpus, so they stay distributed. Documents are encoded in blocks,
each with a local vocabulary. Each block sends its words and local counts to the shards that own them; each
shard aggregates the counts and responds with the words' global ids and totals. Bigrams of these ids are
then counted in the same way. A frequent word or bigram therefore costs one entry per block, and when there
are many blocks, `relays` pre-aggregates these entries in intermediate stages.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
)

from obsgrid.llm import arrays, relays
from obsgrid.llm.frames import checkpoint_and_free_shuffles, valid_utf8_text
from obsgrid.llm.tokens import split_tokens

# Ends each text and is the context for its first word. It cannot occur in a text and is always in the vocabulary.
_BOUNDARY_TOKEN = b""
# The id shared by all out-of-vocabulary words.
_UNKNOWN_ID = 0
_MODELS = ("target", "background")

_WORD_FIELDS = "words binary, lengths binary"
_DOCUMENT_FIELDS = "doc_ids array<long>, in_target array<boolean>, sizes array<long>"
_BLOCK_SCHEMA = f"{_DOCUMENT_FIELDS}, tokens binary, places binary, {_WORD_FIELDS}"
_COUNT_FIELDS = "block long, shard long, target binary, background binary"
_WORD_REQUEST_SCHEMA = f"{_COUNT_FIELDS}, {_WORD_FIELDS}"
_TOTAL_COLUMNS = (
    "known",
    "target_tokens",
    "target_unknown",
    "background_tokens",
    "background_unknown",
)
_WORD_RESPONSE_SCHEMA = ", ".join(
    [_COUNT_FIELDS, "ids binary", *(f"{name} long" for name in _TOTAL_COLUMNS)]
)
_BIGRAM_REQUEST_SCHEMA = f"{_COUNT_FIELDS}, firsts binary, seconds binary"
_SCORE_SCHEMA = "doc_id long, in_target boolean, n_tokens long, target_entropy double, background_entropy double"


class _DecodedBlock(NamedTuple):
    """A decoded block with each token's local vocabulary index, target flag and index of the bigram it ends."""

    tokens: np.ndarray
    in_target: np.ndarray
    bigram_of: np.ndarray
    # Global id of each word in the block's vocabulary.
    ids: np.ndarray
    # First and second word ids of the distinct bigrams, sorted by shard.
    firsts: np.ndarray
    seconds: np.ndarray
    shards: np.ndarray


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    min_count: int = 2,
    bigram_weight: float = 0.5,
    block_bytes: int = 4 << 20,
    max_fan: int = 1_024,
) -> DataFrame:
    """Return `doc_id`, `in_target`, `n_tokens`, both entropies and their difference for each input row.

    `target_entropy` and `background_entropy` are mean losses in bits per token. `score` is the first minus
    the second; lower means more similar to the target. Tokens are lower-case words, runs of punctuation and
    one end-of-text token. The shared vocabulary has no size limit and contains every token that occurs at
    least `min_count` times in the target texts; all others map to a single unknown token.

    Each model interpolates the bigram's relative frequency, weighted by `bigram_weight`, with the add-one
    smoothed unigram probability, and backs off to the unigram for an unseen context. Counts are
    leave-one-out: the token being scored is excluded, so that a target document does not benefit from being
    in the training data.

    A null or empty text has only the end-of-text token. Null `in_target` is treated as false. Without target
    rows, every word is unknown and the target model is uniform. Duplicate rows are each counted, ids may be
    null, and other columns are ignored. `block_bytes` sets the work per task and `max_fan` is the
    approximate maximum number of rows per group; neither affects the result.
    """
    target_flag = coalesce(in_target, lit(False)).alias("in_target")
    input_df = docs.select(col("doc_id").cast("long"), target_flag, valid_utf8_text())
    blocks = input_df.mapInArrow(partial(_encode_blocks, block_bytes), _BLOCK_SCHEMA)
    blocks = checkpoint_and_free_shuffles(
        blocks.withColumn("block", monotonically_increasing_id())
    )

    n_blocks, word_bytes = blocks.agg(count("*"), F.sum(length("words"))).first()
    n_word_shards = 1 + (word_bytes or 0) // block_bytes
    word_route = relays.plan_route(n_blocks, n_word_shards, max_fan)
    word_counts_df, corpus_totals = _count_words(
        blocks, min_count, n_word_shards, word_route
    )
    n_bigram_shards = 1 + corpus_totals["background_tokens"] * 3 // block_bytes
    bigram_route = relays.plan_route(n_blocks, n_bigram_shards, max_fan)

    def aggregate_shards(shards: GroupedData) -> DataFrame:
        return shards.applyInArrow(
            lambda requests: _aggregate_bigram_counts(requests, n_bigram_shards),
            _COUNT_FIELDS,
        )

    def build_requests(encoded_block: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_bigram_requests(
            encoded_block.to_batches()[0], responses, n_bigram_shards, bigram_route.span
        )

    def score_documents(encoded_block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(
            encoded_block.to_batches()[0],
            responses,
            corpus_totals,
            n_bigram_shards,
            bigram_weight,
        )

    blocks = relays.repartition_and_group(blocks.drop("words", "lengths"), "block")
    ids_by_block = relays.repartition_and_group(
        word_counts_df.select("block", "shard", "ids"), "block"
    )
    requests = blocks.cogroup(ids_by_block).applyInArrow(
        build_requests, _BIGRAM_REQUEST_SCHEMA
    )
    bigram_counts_df = relays.route_requests(
        requests,
        _MODELS,
        partial(_bigram_keys, n_bigram_shards),
        bigram_route,
        aggregate_shards,
    )
    counts_df = word_counts_df.unionByName(bigram_counts_df, allowMissingColumns=True)
    scored_df = blocks.cogroup(
        relays.repartition_and_group(counts_df, "block")
    ).applyInArrow(score_documents, _SCORE_SCHEMA)
    return scored_df.withColumn(
        "score", col("target_entropy") - col("background_entropy")
    )


def _encode_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenise and dictionary-encode documents, yielding one row per block.

    The vocabulary is sorted by hash, which also sorts it by shard for any shard count. Tokens are stored as
    frequency ranks, which pack compactly; `places` maps each rank to its vocabulary index.
    """
    for batch in arrays.rebatch_by_text_size(batches, block_bytes):
        raw_tokens, offsets = split_tokens(batch["text"], marks=True)
        encoded = raw_tokens.dictionary_encode()
        words = pa.concat_arrays([encoded.dictionary, pa.array([_BOUNDARY_TOKEN])])
        tokens = np.insert(encoded.indices.to_numpy(), offsets[1:], len(words) - 1)
        hash_order = np.argsort(_hash_words(words))
        frequency_order = np.argsort(-np.bincount(tokens))
        yield pa.record_batch(
            {
                "doc_ids": arrays.list_column(batch["doc_id"]),
                "in_target": arrays.list_column(batch["in_target"]),
                "sizes": arrays.list_column(np.diff(offsets) + 1),
                "tokens": arrays.pack(_invert_permutation(frequency_order)[tokens]),
                "places": arrays.pack(_invert_permutation(hash_order)[frequency_order]),
                **_pack_words(words.take(hash_order), np.array([0, len(words)])),
            }
        )


def _hash_words(words: pa.Array) -> np.ndarray:
    """Return a 32-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh32_intdigest, words.to_numpy(zero_copy_only=False)), np.int64
    )


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


def _pack_words(words: pa.Array, offsets: np.ndarray) -> dict[str, pa.Array]:
    data, byte_offsets = arrays.flatten_binary(words)
    lengths = arrays.pack(np.diff(byte_offsets), offsets)
    return {
        "words": arrays.binary_column(data, byte_offsets[offsets]),
        "lengths": lengths,
    }


def _unpack_words(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    lengths, offsets = arrays.unpack(batch["lengths"])
    return (
        arrays.binary_column(
            arrays.flatten_binary(batch["words"])[0], arrays.sizes_to_offsets(lengths)
        ),
        offsets,
    )


def _unpack_tokens(encoded_block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    target_flags, sizes = (
        arrays.flatten_lists(encoded_block[name])[0] for name in ("in_target", "sizes")
    )
    rank_to_index, ranks = (
        arrays.unpack(encoded_block[name])[0] for name in ("places", "tokens")
    )
    return rank_to_index[ranks], np.repeat(target_flags, sizes)


def _counts_by_shard(
    encoded_block: pa.RecordBatch,
    key_indices: np.ndarray,
    in_target: np.ndarray,
    shards: np.ndarray,
) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Count each key's occurrences in a block, returning columns with one row per shard and the row offsets."""
    offsets = arrays.runs(shards)
    columns = {
        "block": pa.repeat(encoded_block["block"][0], len(offsets) - 1),
        "shard": pa.array(shards[offsets[:-1]]),
        "target": arrays.pack(
            np.bincount(key_indices[in_target], minlength=len(shards)), offsets
        ),
        "background": arrays.pack(np.bincount(key_indices), offsets),
    }
    return columns, offsets


def _count_words(
    blocks: DataFrame, min_count: int, n_shards: int, route: relays.ShuffleRoute
) -> tuple[DataFrame, dict[str, int]]:
    """Count words across blocks, returning the shard responses and the corpus totals.

    The totals are the vocabulary size (`known`) and each model's total and unknown token counts.
    """
    corpus_totals = {}

    def aggregate_shards(shards: GroupedData) -> DataFrame:
        responses_df = shards.applyInArrow(
            lambda shard_requests: _aggregate_word_counts(
                shard_requests, min_count, n_shards
            ),
            _WORD_RESPONSE_SCHEMA,
        )
        responses_df = checkpoint_and_free_shuffles(responses_df)
        corpus_totals.update(
            responses_df.agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))
            .fillna(0)
            .first()
            .asDict()
        )
        return responses_df.drop(*_TOTAL_COLUMNS)

    requests = blocks.mapInArrow(
        partial(_build_word_requests, n_shards, route.span), _WORD_REQUEST_SCHEMA
    )
    return (
        relays.route_requests(
            requests, _MODELS, partial(_word_keys, n_shards), route, aggregate_shards
        ),
        corpus_totals,
    )


def _build_word_requests(
    n_shards: int, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for encoded_block in arrays.iter_single_rows(batches):
        words = _unpack_words(encoded_block)[0]
        counts, offsets = _counts_by_shard(
            encoded_block,
            *_unpack_tokens(encoded_block),
            _word_shards(words, n_shards) // span,
        )
        yield pa.record_batch(counts | _pack_words(words, offsets))


def _word_shards(words: pa.Array, n_shards: int) -> np.ndarray:
    return _hash_words(words) * n_shards >> 32


def _word_keys(n_shards: int, requests: pa.Table) -> relays.RequestKeys:
    encoded = _unpack_words(pa.concat_batches(requests.to_batches()))[
        0
    ].dictionary_encode()

    def pack_keys(order: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
        return _pack_words(encoded.dictionary.take(order), offsets)

    return relays.RequestKeys(
        encoded.indices.to_numpy(),
        _word_shards(encoded.dictionary, n_shards),
        pack_keys,
    )


def _aggregate_word_counts(
    requests: pa.Table, min_count: int, n_shards: int
) -> pa.Table:
    """Return each word's id and counts (zero if out of vocabulary). The first row also holds the shard totals."""
    requested_words, offsets = _unpack_words(pa.concat_batches(requests.to_batches()))
    encoded = requested_words.dictionary_encode()
    words = encoded.dictionary
    key_indices = encoded.indices.to_numpy()
    counts_by_model = {
        model: relays.total(requests, model, key_indices) for model in _MODELS
    }
    is_boundary = pc.equal(words, _BOUNDARY_TOKEN).to_numpy(zero_copy_only=False)
    in_vocab = (counts_by_model["target"] >= max(min_count, 1)) | is_boundary

    # Frequent words get small ids. Break ties by word so that the ids do not depend on request order.
    vocab = pa.table({"rarity": -counts_by_model["background"], "word": words}).filter(
        in_vocab
    )
    order = pc.sort_indices(vocab, [("rarity", "ascending"), ("word", "ascending")])
    ids = np.full(len(words), _UNKNOWN_ID)
    ranks = _invert_permutation(order.to_numpy().astype(np.int64))
    ids[in_vocab] = _UNKNOWN_ID + 1 + ranks * n_shards + requests["shard"][0].as_py()

    responses = requests.select(["block", "shard"])
    shard_totals = {"known": len(ranks)}
    for model, counts in counts_by_model.items():
        responses = responses.append_column(
            model, arrays.pack((counts * in_vocab)[key_indices], offsets)
        )
        shard_totals |= {
            f"{model}_tokens": counts.sum(),
            f"{model}_unknown": counts[~in_vocab].sum(),
        }
    responses = responses.append_column("ids", arrays.pack(ids[key_indices], offsets))
    for name in _TOTAL_COLUMNS:
        responses = responses.append_column(
            name, pa.array(np.pad([shard_totals[name]], (0, len(responses) - 1)))
        )
    return responses


def _decode_block(
    encoded_block: pa.RecordBatch, word_responses: pa.Table, n_shards: int
) -> _DecodedBlock:
    (tokens, in_target), ids = _unpack_tokens(encoded_block), relays.unpack_responses(
        word_responses, "ids"
    )
    unique_ids, word_codes = np.unique(ids, return_inverse=True)
    token_codes = word_codes[tokens]
    bigrams, bigram_indices = np.unique(
        np.roll(token_codes, 1) * len(unique_ids) + token_codes, return_inverse=True
    )
    first_ids, second_ids = (
        unique_ids[codes] for codes in np.divmod(bigrams, len(unique_ids))
    )
    shards = _bigram_shards(first_ids, second_ids, n_shards)
    order = np.argsort(shards.astype(np.min_scalar_type(n_shards)), kind="stable")
    bigram_indices = _invert_permutation(order)[bigram_indices]
    return _DecodedBlock(
        tokens,
        in_target,
        bigram_indices,
        ids,
        first_ids[order],
        second_ids[order],
        shards[order],
    )


def _build_bigram_requests(
    encoded_block: pa.RecordBatch, word_responses: pa.Table, n_shards: int, span: int
) -> pa.Table:
    block = _decode_block(encoded_block, word_responses, n_shards)
    counts, offsets = _counts_by_shard(
        encoded_block, block.bigram_of, block.in_target, block.shards // span
    )
    first_ids, second_ids = (
        arrays.pack(ids, offsets) for ids in (block.firsts, block.seconds)
    )
    return pa.table(counts | {"firsts": first_ids, "seconds": second_ids})


def _bigram_shards(
    first_ids: np.ndarray, second_ids: np.ndarray, n_shards: int
) -> np.ndarray:
    return (
        arrays.hash_to_bits(arrays.hash_to_bits(first_ids, 40) + second_ids, 40)
        % n_shards
    )


def _bigram_keys(n_shards: int, requests: pa.Table) -> relays.RequestKeys:
    first_ids, second_ids = (
        arrays.unpack(requests[name].combine_chunks())[0]
        for name in ("firsts", "seconds")
    )
    # Re-index the first ids within the shard so that a pair fits in 64 bits; the vocabulary size squared may not.
    encoded = pa.array(first_ids).dictionary_encode()
    base = second_ids.max() + 1
    pairs, key_indices = np.unique(
        encoded.indices.to_numpy().astype(np.int64) * base + second_ids,
        return_inverse=True,
    )
    key_columns = {
        "firsts": encoded.dictionary.to_numpy()[pairs // base],
        "seconds": pairs % base,
    }

    def pack_keys(order: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
        return {
            name: arrays.pack(ids[order], offsets) for name, ids in key_columns.items()
        }

    return relays.RequestKeys(
        key_indices, _bigram_shards(*key_columns.values(), n_shards), pack_keys
    )


def _aggregate_bigram_counts(requests: pa.Table, n_shards: int) -> pa.Table:
    key_indices = _bigram_keys(n_shards, requests).same
    offsets = arrays.unpack(requests["target"].combine_chunks())[1]
    counts_by_model = {
        model: arrays.pack(
            relays.total(requests, model, key_indices)[key_indices], offsets
        )
        for model in _MODELS
    }
    return pa.table(
        {"block": requests["block"], "shard": requests["shard"], **counts_by_model}
    )


def _score_block(
    encoded_block: pa.RecordBatch,
    responses: pa.Table,
    corpus_totals: dict[str, int],
    n_shards: int,
    bigram_weight: float,
) -> pa.Table:
    word_responses = responses.filter(responses["ids"].is_valid())
    bigram_responses = responses.filter(responses["ids"].is_null())
    block = _decode_block(encoded_block, word_responses, n_shards)
    sizes = arrays.flatten_lists(encoded_block["sizes"])[0]

    def compute_entropies(model: str, held_out: np.ndarray | int) -> np.ndarray:
        word_counts = np.where(
            block.ids == _UNKNOWN_ID,
            corpus_totals[f"{model}_unknown"],
            relays.unpack_responses(word_responses, model),
        )
        bigram_counts = (
            relays.unpack_responses(bigram_responses, model)[block.bigram_of] - held_out
        )
        context_counts = word_counts[np.roll(block.tokens, 1)] - held_out
        unigram_probs = (word_counts[block.tokens] - held_out + 1) / (
            corpus_totals[f"{model}_tokens"] - held_out + corpus_totals["known"] + 1
        )
        interpolated_probs = (
            bigram_weight * bigram_counts / np.maximum(context_counts, 1)
            + (1 - bigram_weight) * unigram_probs
        )
        losses = -np.log2(
            np.where(context_counts > 0, interpolated_probs, unigram_probs)
        )
        return arrays.row_sums(losses, arrays.sizes_to_offsets(sizes)) / sizes

    return pa.table(
        {
            "doc_id": encoded_block["doc_ids"].flatten(),
            "in_target": encoded_block["in_target"].flatten(),
            "n_tokens": sizes,
            "target_entropy": compute_entropies("target", block.in_target),
            "background_entropy": compute_entropies("background", 1),
        }
    )
