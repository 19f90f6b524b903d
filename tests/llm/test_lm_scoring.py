import math
from collections import Counter
from functools import reduce

import pytest
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from obsgrid.llm import queries
from obsgrid.llm.lm_scoring import cross_entropy_difference
from obsgrid.sources.tables import load_table
from tests.compare import assert_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_colliding_columns,
)


def reference_lm_scores(rows, min_count=2):
    def tokenize(text):
        return regex.findall(
            r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s\x1c-\x1f]+", (text or "").lower()
        )

    token_counts = Counter(
        token for _, text, role in rows if role == "target" for token in tokenize(text)
    )
    vocabulary = {token for token, count in token_counts.items() if count >= min_count}

    def get_bigrams(text):
        tokens = [
            "<end>",
            *(
                token if token in vocabulary else "<unknown>"
                for token in tokenize(text)
            ),
            "<end>",
        ]
        return list(zip(tokens, tokens[1:], strict=False))

    def fit_model(texts):
        bigram_counts = Counter(
            bigram for text in texts for bigram in get_bigrams(text)
        )
        unigram_counts = Counter(token for _, token in bigram_counts.elements())
        total = bigram_counts.total()

        def log_loss(prev_token, token, leave_one_out):
            prob = (unigram_counts[token] - leave_one_out + 1) / (
                total - leave_one_out + len(vocabulary) + 2
            )
            if unigram_counts[prev_token] > leave_one_out:
                prob = (
                    prob
                    + (bigram_counts[prev_token, token] - leave_one_out)
                    / (unigram_counts[prev_token] - leave_one_out)
                ) / 2
            return -math.log2(prob)

        return lambda text, leave_one_out: sum(
            log_loss(*bigram, leave_one_out) for bigram in get_bigrams(text)
        ) / len(get_bigrams(text))

    target_model = fit_model(text for _, text, role in rows if role == "target")
    background_model = fit_model(text for _, text, _ in rows)
    for doc_id, text, role in rows:
        entropies = target_model(text, role == "target"), background_model(text, True)
        yield doc_id, role == "target", len(get_bigrams(text)), *entropies, entropies[
            0
        ] - entropies[1]


@pytest.mark.parametrize(
    ("roles", "min_count", "block_bytes"),
    [
        (["target", "other", None], 2, 1 << 22),
        (["target", "other"], 2, 3_000),
        (["target", "other"], 40, 3_000),
        ([None], 2, 1 << 22),
    ],
)
def test_scores_match_reference(spark, chance, roles, min_count, block_bytes):
    texts = [
        generate_text(chance, num_words, lang) + ", so."
        for num_words in (3, 40, 300, 5_000)
        for lang in ("en", "de", "en")
    ]
    rows = [
        (*row, roles[i % len(roles)])
        for i, row in enumerate(make_edge_case_rows(texts))
    ]
    docs_df = add_colliding_columns(
        documents(spark, rows, "role"), "score", "in_target"
    )
    scored_df = cross_entropy_difference(
        docs_df, col("role") == "target", min_count, block_bytes=block_bytes
    )
    assert_rows(scored_df, reference_lm_scores(rows, min_count))


def test_tree_aggregation_bounds_group_sizes_and_preserves_scores(
    spark, chance, monkeypatch
):
    rows = [
        (doc_id, f"the {generate_text(chance, 150)}", ["target", "other"][doc_id % 2])
        for doc_id in range(100)
    ]
    docs_df = documents(spark, rows, "role")
    shuffle_stats = []
    original_repartition = type(docs_df).repartition

    def spy_repartition(df, num_partitions, *keys):
        shuffle_stats.append(
            df.groupBy(*keys).count().agg(F.max("count"), F.sum("count"))
        )
        return original_repartition(df, num_partitions, *keys)

    monkeypatch.setattr(type(docs_df), "repartition", spy_repartition)
    # Each text gets its own block, so 100 blocks need three aggregation levels at a fan-in of five.
    scored_df = cross_entropy_difference(
        docs_df, col("role") == "target", block_bytes=700, max_fan=5
    )
    assert_rows(scored_df, reference_lm_scores(rows))
    shuffle_sizes = reduce(DataFrame.union, shuffle_stats).collect()
    assert len(shuffle_sizes) == 13 and all(
        max_group_size <= 12 and total_rows <= 1_000
        for max_group_size, total_rows in shuffle_sizes
    )


def test_large_vocabulary_is_not_truncated(spark):
    # Synthetic words: 270,000 that occur twice in the target corpus, and two that are out of vocabulary.
    texts = [
        " ".join(f"w{n}" for n in range(start, start + 9_000))
        for start in range(0, 270_000, 9_000)
    ]
    rows = [(doc_id, text, "target") for doc_id, text in enumerate(texts * 2)]
    rows += [(-1, "w7 w8", "other"), (-2, "x7 x8", "other")]
    scored_df = cross_entropy_difference(
        documents(spark, rows, "role"), col("role") == "target"
    )
    target_entropies = dict(scored_df.select("doc_id", "target_entropy").collect())
    assert target_entropies[-1] < target_entropies[-2]
    assert_rows(scored_df, reference_lm_scores(rows))


def test_blank_texts_are_scored_on_boundary_tokens(spark):
    rows = [(1, None, "target"), (2, "", "other"), (3, " \n", None)]
    scored_df = cross_entropy_difference(
        documents(spark, rows, "role"), col("role") == "target"
    )
    assert_rows(scored_df, reference_lm_scores(rows))


def test_empty_input_returns_no_rows(no_docs):
    assert cross_entropy_difference(no_docs, lit(True)).collect() == []


def test_low_quality_documents_have_higher_cross_entropy_difference(spark, sample_dir):
    scored_df = queries.lm_scoring(spark, sample_dir).join(
        load_table(spark, sample_dir, "labels"), "doc_id"
    )
    mean_scores = dict(scored_df.groupBy("quality").avg("score").collect())
    assert mean_scores[0] > mean_scores[1] + 0.3
