import math
from collections import Counter

import numpy as np
import pytest
import regex

from obsgrid.llm.block_max_wand import PostingBlock, search_top_k
from obsgrid.llm.search import build_index, search
from tests.compare import assert_rows
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    add_colliding_columns,
)


def count_words(text):
    return Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def reference_search(rows, queries, k):
    docs = [(doc_id, count_words(text)) for doc_id, text in rows if doc_id is not None]
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)
    mean_length = sum(term_freqs.total() for _, term_freqs in docs) / len(docs)

    def bm25_score(query_terms, term_freqs):
        length_norm = 1.2 * (0.25 + 0.75 * term_freqs.total() / mean_length)
        term_stats = (
            (doc_freqs[term], term_freqs[term])
            for term in query_terms.keys() & term_freqs.keys()
        )
        term_scores = (
            math.log((len(docs) + 1) / (df + 0.5)) * tf * 2.2 / (tf + length_norm)
            for df, tf in term_stats
        )
        return math.fsum(term_scores)

    for query_id, text in set(queries):
        query_terms = count_words(text)
        ranked = sorted(
            (-bm25_score(query_terms, term_freqs), doc_id)
            for doc_id, term_freqs in docs
        )
        yield from (
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1)
            if neg_score
        )


def to_queries_df(docs_df):
    return docs_df.withColumnRenamed("doc_id", "query_id")


@pytest.mark.parametrize(
    ("k", "size", "block_docs"), [(10, 1 << 24, 512), (3, 9_000, 8)]
)
def test_results_match_reference(spark, chance, k, size, block_docs):
    texts = [
        generate_text(chance, chance.choice([2, 20, 150]), lang)
        for lang in [*SYLLABLES] * 50
    ]
    rows = make_edge_case_rows(
        [*texts, *texts[5:7] * 15, generate_text(chance, 20_000)]
    )
    queries = rows[:12] + rows[-14:] + [(500, "th"), (501, "unheard")]
    index_df = build_index(
        add_colliding_columns(documents(spark, rows), "terms"), size, block_docs
    )
    queries_df = add_colliding_columns(to_queries_df(documents(spark, queries)), "rank")
    result_df = search(index_df, queries_df, k, batch_bytes=4 * size)
    assert_rows(result_df, reference_search(rows, queries, k), tolerance=1e-5)


def test_skips_blocks_that_cannot_beat_threshold():
    def make_block(first_id, impact):
        doc_indices = np.arange(8)
        return PostingBlock(
            doc_indices + first_id,
            np.array([0]),
            np.array([0, 8]),
            doc_indices,
            np.full(8, impact),
        )

    hits = search_top_k(
        [make_block(50, 9.0), make_block(20, 8.0), make_block(30, 9.0)],
        np.array([0]),
        np.array([0, 1]),
        k=2,
    )
    assert hits.doc_ids.tolist() == [[30, 31]] and hits.fully_scored == 16


def test_threshold_from_other_shards_prunes_blocks_but_keeps_ties():
    terms, doc_indices = np.array([0]), np.arange(4)
    low_block, tied_block = (
        PostingBlock(
            doc_indices + n,
            terms,
            np.array([0, 4]),
            doc_indices,
            doc_indices + float(n),
        )
        for n in (1, 6)
    )
    hits = search_top_k(
        [low_block, tied_block], terms, np.array([0, 1]), k=3, floors=np.array([9.0])
    )
    assert hits.doc_ids[hits.scores > 0].tolist() == [9]
    assert (hits.roughly_scored, hits.fully_scored) == (4, 1)


def test_ranking_is_exact_beyond_float32_precision():
    n_terms, n_docs = 300, 64
    impacts = 2.0**33 + np.random.default_rng(4).integers(0, 2000, (3, n_terms, n_docs))
    terms = np.arange(n_terms)
    doc_indices = np.tile(np.arange(n_docs), n_terms)
    doc_ids = np.arange(n_docs)
    offsets = np.arange(n_terms + 1) * n_docs
    blocks = [
        PostingBlock(
            doc_ids + n * n_docs, terms, offsets, doc_indices, impacts[n].ravel()
        )
        for n in range(3)
    ]
    scores = impacts.sum(axis=1).ravel()
    top_ids = np.argsort(-scores, kind="stable")[:5]
    for min_score in (0, scores[top_ids[-1]]):
        hits = search_top_k(
            blocks, terms, np.array([0, n_terms]), k=5, floors=np.array([min_score])
        )
        assert (
            hits.doc_ids[0].tolist() == top_ids.tolist()
            and hits.scores[0].tolist() == scores[top_ids].tolist()
        )


def test_empty_documents_or_queries_return_no_rows(spark, no_docs):
    docs_df = documents(spark, [(1, "word")])
    assert search(build_index(no_docs), to_queries_df(docs_df)).collect() == []
    assert search(build_index(docs_df), to_queries_df(no_docs)).collect() == []


def test_shards_without_tokens_are_indexed_and_match_nothing(spark):
    tokenless_df = documents(spark, [(1, None), (2, ""), (3, "?!")])
    index_df = build_index(tokenless_df)
    assert index_df.groupBy().sum("n_docs", "n_words").first() == (3, 0)
    assert (
        search(
            index_df, to_queries_df(documents(spark, [(1, "word"), (2, None)]))
        ).collect()
        == []
    )
