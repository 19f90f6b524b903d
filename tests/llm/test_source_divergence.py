import re
from collections import Counter

from pyspark.sql.functions import col

from obsgrid.llm import queries, source_divergence
from obsgrid.llm.source_divergence import audit_sources
from obsgrid.llm.term_counts import count_terms
from tests import brute_force as brute
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_colliding_columns,
)


def tokenize(text: str | None) -> list[str]:
    return [
        term.decode()
        for term in re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
    ]


def reference_audit(
    rows: list[tuple], min_documents: int, top_terms: int
) -> list[tuple]:
    def compute_distribution(docs, vocab):
        counts = Counter(
            term for _, text, *_ in docs for term in tokenize(text) if term in vocab
        )
        return counts, {
            t: 1 + 10**9 * (counts[t] + 5) // (counts.total() + 5 * len(vocab))
            for t in vocab
        }

    results = []
    for lang, docs in brute.group(rows, lambda row: row[2] or "").items():
        doc_freqs = Counter(
            term for _, text, *_ in docs for term in set(tokenize(text))
        )
        vocab = {term for term, count in doc_freqs.items() if count >= min_documents}
        _, baseline = compute_distribution(docs, vocab)
        by_source = brute.group(docs, lambda row: row[3] or "")
        distributions = {
            source: compute_distribution(source_docs, vocab)
            for source, source_docs in by_source.items()
        }
        for source, (counts, p) in distributions.items():
            distances = {
                other: sum(abs(p[t] - q[t]) for t in vocab)
                for other, (_, q) in distributions.items()
                if other != source
            }
            excess_probs = {
                term: p[term] - baseline[term]
                for term in counts
                if p[term] > baseline[term]
            }
            for part, values, limit in (
                ("pair", distances, None),
                ("term", excess_probs, top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                results += [
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return results


def test_document_frequency_counts_each_document_once_across_chunks(spark):
    texts = [
        "the The, (THE) the-the the",
        "the end the",
        "x" * 3_000 + " a_b1c" * 50_000,
        *EDGE_CASE_TEXTS,
    ] * 3
    counts_df = count_terms(
        documents(spark, [(1, text, None) for text in texts], "lang"), ["lang"], 300
    )
    doc_freqs = Counter(term for text in texts for term in set(tokenize(text)))
    term_freqs = Counter(term for text in texts for term in tokenize(text))
    totals_df = counts_df.groupBy("group.lang", "term").sum("documents", "occurrences")
    assert_rows(
        totals_df,
        [("", term, doc_freqs[term], term_freqs[term]) for term in term_freqs],
    )
    assert counts_df.filter("term = 'the'").count() > 1


def test_audit_matches_reference_on_edge_cases_across_blocks_and_tiles(spark, chance):
    sources = ["hot"] * 6 + [None, "", "é", "～", "🌦", 'q"\\']
    langs = ["en", "de"] * 60
    rows = [
        (n, generate_text(chance, 25, lang), lang, chance.choice(sources))
        for n, lang in enumerate(langs)
    ]
    rows += [
        (None, text, lang, "odd")
        for text in EDGE_CASE_TEXTS
        for lang in (None, "", "", "en")
    ] + rows[:3]
    rows += [
        (1, None, "en", "mute"),
        (2, "rare", "xx", "a"),
        (3, "words", "xx", "b"),
        (4, "one", "yy", "a"),
    ]
    rows += [(5, "～ 🌦 tie", "zz", "a")] * 3 + [
        (6, "other", "zz", source) for source in "bcd"
    ]
    docs_df = add_colliding_columns(
        documents(spark, rows, "lang", "source"), "term", "value", "group", "chunk"
    )
    audit_df = audit_sources(
        docs_df, min_documents=3, top_terms=7, block_bytes=2_000, tile=(40, 3)
    )
    assert_rows(audit_df, reference_audit(rows, 3, 7))


def test_empty_input_returns_no_rows(no_docs):
    assert audit_sources(no_docs.withColumn("source", col("lang"))).collect() == []


def test_smoothed_probability_is_exact_beyond_int64_range(spark):
    count, total = 7 * 10**14 + 1, 3 * 10**15
    counts_df = spark.createDataFrame(
        [(count, total, 11)], "count long, total long, terms long"
    )
    probability = counts_df.select(
        source_divergence._smoothed_probability(col("count"), "total", 5)
    ).first()[0]
    assert probability == 1 + 10**9 * (count + 5) // (total + 55)


def test_query_matches_sql(spark, sample_dir):
    result_df = queries.source_divergence(spark, sample_dir)
    assert_matches_sql(result_df, queries.SOURCE_DIVERGENCE_SQL, sample_dir)
