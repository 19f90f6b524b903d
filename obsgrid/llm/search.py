"""Exact top-k BM25 search over a sharded inverted index.

Each task indexes the documents that it reads, so building the index requires no shuffle. Queries are grouped
into batches, and each batch is run against each shard using block-max WAND. All shards score with the global
document count, mean length and document frequencies, so merging their results gives the exact top k of the
corpus.

A small sample of shards is searched first. Each query's k-th score in that sample is its initial threshold on
the remaining shards, so they prune more and return only the documents that can still enter the top k.

Terms are lower-case words, identified by a 64-bit hash.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from obsgrid.llm import arrays
from obsgrid.llm.block_max_wand import PostingBlock, search_top_k
from obsgrid.llm.frames import checkpoint_and_free_shuffles, valid_utf8_text
from obsgrid.llm.tokens import split_tokens

_SPLIT_BYTES = 1 << 20
_BLOCK_WORDS = 1 << 20
_IMPACT_UNIT = 2.0**-30

# A block's packed `lists` column holds the delta-encoded indices of its terms in the shard's `terms`.
_SHARD_SCHEMA = """n_docs long, n_words long, terms array<long>, doc_counts array<int>, blocks array<struct<
    doc_ids: array<long>, lengths: array<long>, lists: binary, sizes: binary, places: binary, counts: binary
>>"""
_QUERY_BATCH_SCHEMA = (
    "queries array<long>, query_terms array<long>, asked array<binary>"
)
_HIT_SCHEMA = "batch long, slot int, query_id long, doc_id long, score double"


class _ScoringParams(NamedTuple):
    k: int
    k1: float
    b: float
    n_docs: int
    mean_length: float


def build_index(
    docs: DataFrame, shard_bytes: int = 32 << 20, block_docs: int = 1024
) -> DataFrame:
    """Build an inverted index of `text`, with one row per shard of about `shard_bytes` of text.

    The index is an ordinary table that can be written and read back, and the union of two indexes is the
    index of both corpora. A null or empty text counts as a document but matches no query. Rows with a null
    `doc_id` are dropped, duplicate rows are indexed once per occurrence, and other columns are ignored.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches, shard_bytes):
            yield _index_shard(batch, block_docs)

    valid_docs = docs.select(col("doc_id").cast("long"), valid_utf8_text()).dropna()
    return checkpoint_and_free_shuffles(
        valid_docs.mapInArrow(index_partition, _SHARD_SCHEMA)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    batch_bytes: int = 12 << 20,
) -> DataFrame:
    """Return `query_id`, `rank`, `doc_id` and `score` for the top `k` documents of each query.

    `queries` has an integer `query_id` and a `text`, in which each distinct term counts once. A term that
    occurs in `df` of N documents contributes `ln(1 + (N - df + 0.5) / (df + 0.5))` times
    `tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean length))`, rounded up to a multiple of 2**-30.

    Ties are broken by ascending `doc_id`. Only documents that share a term with the query match, so a null
    or empty query returns no rows. Duplicate queries are run once; different texts with the same id,
    including null, are ranked separately. Shard, block and batch sizes do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    n_shards, n_docs, n_words = index.agg(
        count("*"), F.sum("n_docs"), F.sum("n_words")
    ).first()
    scoring = _ScoringParams(
        k, k1, b, n_docs or 0, n_words / n_docs if n_words else 1.0
    )
    batches = _with_doc_frequencies(_batch_queries(queries, batch_bytes), index)
    n_batches = max(1, batches.count())

    # Sample about sqrt(n_shards) shards, so that they return about as many hits as the remaining shards do.
    n_sampled = max(1, math.isqrt(n_shards))
    is_sampled = xxhash64("n_words", col("blocks")[0]["doc_ids"]) % n_sampled == 0
    sampled_shards = checkpoint_and_free_shuffles(
        index.filter(is_sampled).repartition(n_sampled)
    )
    unbounded_batches = batches.withColumn(
        "floors", lit(None).cast("array<struct<slot: int, score: double>>")
    )
    sample_hits = checkpoint_and_free_shuffles(
        _rank_top_k(_find_shard_hits(sampled_shards, unbounded_batches, scoring), k)
    )
    threshold_list = collect_list(struct("slot", "score")).alias("floors")
    thresholds = (
        sample_hits.filter(col("rank") == k).groupBy("batch").agg(threshold_list)
    )
    bounded_batches = checkpoint_and_free_shuffles(
        batches.join(thresholds, "batch", "left").repartition(n_batches)
    )
    hits = sample_hits.drop("rank").union(
        _find_shard_hits(index.filter(~is_sampled), bounded_batches, scoring)
    )
    return _rank_top_k(hits, k).select("query_id", "rank", "doc_id", "score")


def _find_shard_hits(
    shards: DataFrame, batches: DataFrame, scoring: _ScoringParams
) -> DataFrame:
    """Return each shard's top documents per query, keyed by the query's `batch` and its `slot` in that batch."""
    # One task per pair of partitions reads both from storage, so neither side is copied or broadcast.
    pairs = shards.select("terms", "blocks").hint("shuffle_replicate_nl").join(batches)
    return pairs.mapInArrow(partial(_search_shards, scoring), _HIT_SCHEMA)


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("batch", "slot").orderBy(desc("score"), "doc_id")
    )
    return hits.withColumn("rank", rank).filter(col("rank") <= k)


def _batch_queries(queries: DataFrame, batch_bytes: int) -> DataFrame:
    """Return one row per batch: its `queries`, sorted `query_terms` and per-query term indices (`asked`)."""
    distinct_queries = checkpoint_and_free_shuffles(
        queries.select(col("query_id").cast("long"), valid_utf8_text()).distinct()
    )
    (total_bytes,) = distinct_queries.agg(
        F.sum(octet_length("text") + arrays.ROW_BYTES)
    ).first()

    def build_query_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches, 2 * batch_bytes):
            texts = batch["text"]
            segments = [
                _build_postings(texts[text_slice])
                for text_slice in arrays.slice_texts(texts, _SPLIT_BYTES)
            ]
            terms = _distinct_terms(segments)
            packed_term_ids = []
            for segment in segments:
                term_ids = np.repeat(
                    np.searchsorted(terms, segment.terms), segment.sizes
                )
                offsets = arrays.sizes_to_offsets(
                    np.bincount(segment.places, minlength=len(segment.lengths))
                )
                packed_term_ids.append(
                    arrays.pack(
                        term_ids[np.argsort(segment.places, kind="stable")], offsets
                    )
                )
            columns = [batch["query_id"], terms, pa.concat_arrays(packed_term_ids)]
            yield pa.record_batch(
                list(map(arrays.list_column, columns)),
                ["queries", "query_terms", "asked"],
            )

    query_batches = distinct_queries.repartition(
        1 + (total_bytes or 0) // batch_bytes
    ).mapInArrow(build_query_batches, _QUERY_BATCH_SCHEMA)
    return checkpoint_and_free_shuffles(
        query_batches.withColumn("batch", monotonically_increasing_id())
    )


def _with_doc_frequencies(batches: DataFrame, index: DataFrame) -> DataFrame:
    """Add `query_doc_counts`, the document frequency across all shards of each of a batch's terms."""
    shard_freqs = index.select(inline(arrays_zip("terms", "doc_counts"))).toDF(
        "term", "docs"
    )
    global_freqs = shard_freqs.groupBy("term").agg(F.sum("docs").alias("docs"))
    query_terms = batches.select("batch", explode("query_terms").alias("term"))
    query_freqs = query_terms.join(
        global_freqs.hint("shuffle_hash"), "term", "left"
    ).fillna(0, "docs")
    freqs_in_term_order = sort_array(collect_list(struct("term", "docs")))["docs"]
    batch_freqs = query_freqs.groupBy("batch").agg(
        freqs_in_term_order.alias("query_doc_counts")
    )
    return checkpoint_and_free_shuffles(
        batches.join(batch_freqs, "batch").repartition(max(1, batches.count()))
    )


class _Postings(NamedTuple):
    """Sorted `terms`, their posting list `sizes`, and each posting's text index and term frequency."""

    terms: np.ndarray
    sizes: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


def _build_postings(texts: pa.Array) -> _Postings:
    words, offsets = split_tokens(texts, marks=False)
    words = words.dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    terms, term_ids = np.unique(hashes.view(np.int64), return_inverse=True)
    keys = term_ids[words.indices.to_numpy()] * len(texts) + arrays.row_indices(offsets)
    keys, counts = np.unique(keys, return_counts=True)
    posting_term_ids, doc_indices = np.divmod(keys, len(texts))
    doc_indices = doc_indices.astype(np.int32)
    counts = counts.astype(np.int32)
    return _Postings(
        terms, np.bincount(posting_term_ids), doc_indices, counts, np.diff(offsets)
    )


def _most_frequent_word_hashes(found: _Postings) -> np.ndarray:
    """Return a 20-bit hash of the most frequent word in each text."""
    max_keys = np.zeros(len(found.lengths), np.int64)
    count_hash_keys = found.counts.astype(np.int64) << 20 | np.repeat(
        arrays.hash_to_bits(found.terms, 20), found.sizes
    )
    np.maximum.at(max_keys, found.places, count_hash_keys)
    return max_keys & (1 << 20) - 1


def _arrange_blocks(
    lengths: np.ndarray, top_word_hashes: np.ndarray, block_docs: int
) -> list[np.ndarray]:
    """Return the row indices of each block, with the blocks in search order.

    Texts with the same most frequent word and a similar length share a block, which keeps its maximum scores
    low. Blocks of long texts come first, since they match the most terms and so raise the thresholds early.
    """
    _, group_ids, group_sizes = np.unique(
        top_word_hashes, return_inverse=True, return_counts=True
    )
    order = np.lexsort([-lengths, group_ids, -group_sizes[group_ids]])
    weights = np.maximum(lengths[order], _BLOCK_WORDS // block_docs)
    blocks = [
        order[block_slice]
        for block_slice in arrays.slice_by_size(weights, _BLOCK_WORDS)
    ]
    return sorted(blocks, key=lambda rows: -lengths[rows].mean())


def _distinct_terms(segments: list[_Postings]) -> np.ndarray:
    terms = np.sort(np.concatenate([segment.terms for segment in segments]))
    return terms[arrays.runs(terms)[:-1]]


def _index_shard(batch: pa.RecordBatch, block_docs: int) -> pa.RecordBatch:
    """Tokenise the texts once, a slice at a time, and partition their postings into blocks."""
    slices = list(arrays.slice_texts(batch["text"], _SPLIT_BYTES))
    segments = [_build_postings(batch["text"][text_slice]) for text_slice in slices]
    arrays.release_memory()
    terms = _distinct_terms(segments)
    lengths = np.concatenate([segment.lengths for segment in segments])
    layout = _arrange_blocks(
        lengths,
        np.concatenate(list(map(_most_frequent_word_hashes, segments))),
        block_docs,
    )
    term_ids = [
        np.repeat(np.searchsorted(terms, segment.terms).astype(np.int32), segment.sizes)
        for segment in segments
    ]
    term_ids = np.concatenate(term_ids)
    counts = np.concatenate([segment.counts for segment in segments])
    doc_indices = np.concatenate(
        [
            segment.places + text_slice.start
            for segment, text_slice in zip(segments, slices, strict=True)
        ]
    )
    del segments

    doc_block_ids = np.zeros(len(batch), np.min_scalar_type(len(layout)))
    doc_positions = np.zeros(len(batch), np.int64)
    for block_id, rows in enumerate(layout):
        doc_block_ids[rows], doc_positions[rows] = block_id, np.arange(len(rows))
    posting_block_ids = doc_block_ids[doc_indices]
    block_ends = np.bincount(posting_block_ids, minlength=len(layout)).cumsum()
    postings_by_block = np.split(
        np.argsort(posting_block_ids, kind="stable"), block_ends[:-1]
    )
    blocks = []
    for rows, postings in zip(layout, postings_by_block, strict=True):
        postings = postings[np.argsort(term_ids[postings], kind="stable")]
        offsets = arrays.runs(term_ids[postings])
        blocks.append(
            {
                "doc_ids": arrays.list_column(batch["doc_id"].take(rows)),
                "lengths": arrays.list_column(lengths[rows]),
                "lists": arrays.pack(
                    np.diff(term_ids[postings[offsets[:-1]]], prepend=0)
                ),
                "sizes": arrays.pack(np.diff(offsets)),
                "places": arrays.pack(doc_positions[doc_indices[postings]]),
                "counts": arrays.pack(counts[postings]),
            }
        )
    return pa.record_batch(
        {
            "n_docs": [len(batch)],
            "n_words": [int(lengths.sum())],
            "terms": arrays.list_column(terms),
            "doc_counts": arrays.list_column(np.bincount(term_ids).astype(np.int32)),
            "blocks": arrays.list_column(
                pa.concat_batches(map(pa.record_batch, blocks)).to_struct_array()
            ),
        }
    )


def _score_blocks(
    pair: pa.RecordBatch, scoring: _ScoringParams
) -> Iterator[PostingBlock]:
    """Yield a shard's blocks, filtered to the terms of a query batch and scored with the global statistics."""
    shard_terms, query_terms, doc_counts = (
        arrays.flatten_lists(pair[name])[0]
        for name in ("terms", "query_terms", "query_doc_counts")
    )
    query_term_ids = arrays.find(query_terms, shard_terms)
    idf = np.log1p((scoring.n_docs - doc_counts + 0.5) / (doc_counts + 0.5))
    for block in arrays.iter_single_rows(
        [pa.RecordBatch.from_struct_array(pair["blocks"].flatten())]
    ):
        doc_ids, lengths = (
            arrays.flatten_lists(block[name])[0] for name in ("doc_ids", "lengths")
        )
        term_deltas, sizes, doc_indices, counts = (
            arrays.unpack(block[name])[0]
            for name in ("lists", "sizes", "places", "counts")
        )
        terms = query_term_ids[np.cumsum(term_deltas)]
        matched = np.flatnonzero(terms >= 0)
        postings = arrays.concat_ranges(
            arrays.sizes_to_offsets(sizes)[matched], sizes[matched]
        )
        terms = terms[matched]
        sizes = sizes[matched]
        doc_indices = doc_indices[postings]
        counts = counts[postings]
        length_norm = scoring.k1 * (
            1 - scoring.b + scoring.b * lengths / scoring.mean_length
        )
        impacts = (
            np.repeat(idf[terms], sizes)
            * counts
            * (scoring.k1 + 1)
            / (counts + length_norm[doc_indices])
        )
        yield PostingBlock(
            doc_ids,
            terms,
            arrays.sizes_to_offsets(sizes),
            doc_indices,
            np.ceil(impacts / _IMPACT_UNIT),
        )


def _search_shards(
    scoring: _ScoringParams, pairs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pair in arrays.iter_single_rows(pairs):
        query_ids = pair["queries"].flatten()
        kth_scores = pair["floors"].flatten()
        thresholds = np.zeros(len(query_ids))
        thresholds[kth_scores.field("slot").to_numpy()] = (
            kth_scores.field("score").to_numpy() / _IMPACT_UNIT
        )
        terms_and_offsets = arrays.unpack(pair["asked"].flatten())
        hits = search_top_k(
            _score_blocks(pair, scoring), *terms_and_offsets, scoring.k, thresholds
        )
        is_hit = hits.scores > 0
        query_indices = np.nonzero(is_hit)[0].astype(np.int32)
        yield pa.record_batch(
            {
                "batch": pa.repeat(pair["batch"][0], len(query_indices)),
                "slot": query_indices,
                "query_id": query_ids.take(query_indices),
                "doc_id": hits.doc_ids[is_hit],
                "score": hits.scores[is_hit] * _IMPACT_UNIT,
            }
        )
