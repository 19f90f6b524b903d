import zlib
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import avg

from obsgrid.llm import queries
from obsgrid.llm.quality_classifier import (
    fit_linear_svm,
    fit_quality,
    log_count_ratios,
    score_quality,
)
from obsgrid.sources.tables import load_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    check_and_collect_rows,
    add_colliding_columns,
)


def spam(rng, n_words):
    """Generate synthetic spam: uppercase words separated by symbols."""
    return generate_text(rng, n_words).upper().replace(" ", "!!! $$$ ")


def make_labels_df(spark, rows):
    return add_colliding_columns(spark.createDataFrame(rows, "doc_id long, label int"))


@pytest.fixture
def examples(spark, chance):
    rows = [
        (n, generate_text(chance, 40) if n % 2 else spam(chance, 40)) for n in range(80)
    ]
    labels = [(n, n % 2) for n in range(82)] + [(None, 1), (3, None), (5, 7), (1, 1)]
    docs_df = documents(spark, [*rows, rows[0], (80, None), (None, "x")])
    return add_colliding_columns(docs_df, "label"), make_labels_df(spark, labels)


def test_log_count_ratios_use_smoothed_frequencies():
    features = [np.array([0, 1]), np.array([0]), np.array([1])]
    ratios = log_count_ratios(features, np.array([True, True, False]), 3)
    assert ratios == pytest.approx(
        [np.log((3 / 5) / (1 / 3)), np.log((2 / 5) / (2 / 3)), 0]
    )


@pytest.mark.parametrize(("cost", "weight"), [(10.0, 1.0), (0.25, 0.25)])
def test_svm_converges_to_known_optimum(cost, weight):
    features = [np.array([0]), np.array([1])]
    is_positive = np.array([True, False])
    weights, bias = fit_linear_svm(
        features, is_positive, np.array([3.0, 2.0]), cost, tolerance=1e-9
    )
    assert [*weights, bias] == pytest.approx([weight, -weight, 0], abs=1e-6)


def reference_margins(indicators: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Compute each row's SVM margin by projected gradient ascent on the full dual problem.

    The first `len(is_positive)` rows are the labelled training set.
    """
    train = indicators[: len(is_positive)]
    indicators, train = indicators[:, train.any(axis=0)], train[:, train.any(axis=0)]
    pos_counts, neg_counts = (
        1 + train[mask].sum(axis=0) for mask in (is_positive, ~is_positive)
    )
    rows = indicators * np.log(
        pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum())
    )
    rows = np.column_stack(
        [rows / np.linalg.norm(rows, axis=1, keepdims=True), np.ones(len(rows))]
    )
    signed_rows = rows[: len(is_positive)] * np.where(is_positive, 1, -1)[:, None]
    gram_matrix = signed_rows @ signed_rows.T
    duals = np.zeros(len(is_positive))
    step_size = 1 / np.linalg.norm(gram_matrix, 2)
    for _ in range(20_000):
        duals = (duals + step_size * (1 - gram_matrix @ duals)).clip(0, 1)
    return rows @ (duals @ signed_rows)


def test_margins_match_dense_solver(spark, chance):
    # The classes overlap so that examples fall both inside and outside the margin.
    doc_tokens = [
        [f"w{chance.randrange(6) + 2 * (n % 2)}" for _ in range(5)] for n in range(90)
    ]
    features = [{*tokens, *pairwise(tokens)} for tokens in doc_tokens]
    indicators = np.array(
        [
            [feature in ngrams for feature in set().union(*features)]
            for ngrams in features
        ]
    )
    expected = reference_margins(indicators, np.arange(70) % 2 == 1)

    feature_indices = list(map(np.flatnonzero, indicators[:70]))
    is_positive = np.arange(70) % 2 == 1
    ratios = log_count_ratios(feature_indices, is_positive, indicators.shape[1])
    weights, bias = fit_linear_svm(
        feature_indices, is_positive, ratios, 1.0, tolerance=1e-9, max_passes=5_000
    )
    rows = indicators * ratios
    assert rows @ weights / np.linalg.norm(rows, axis=1) + bias == pytest.approx(
        expected, abs=1e-3
    )

    docs_df = documents(spark, enumerate(map(" ".join, doc_tokens)))
    model = fit_quality(docs_df, make_labels_df(spark, [(n, n % 2) for n in range(70)]))
    scores = np.array(
        [row.score for row in score_quality(docs_df, model).orderBy("doc_id").collect()]
    )
    # In production the solver stops once no margin is off by more than 0.1.
    assert np.log(scores / (1 - scores)) / np.log(19) == pytest.approx(
        expected, abs=0.15
    )


def test_scores_unseen_and_edge_case_texts(spark, chance, examples, no_docs):
    model = fit_quality(*examples)
    rows = [
        (1, generate_text(chance, 30)),
        (1, generate_text(chance, 500) * 900),
        (0, spam(chance, 30)),
    ]
    docs_df = add_colliding_columns(
        documents(spark, [*rows * 2, *((None, text) for text in EDGE_CASE_TEXTS)]),
        "score",
    )
    scored = check_and_collect_rows(
        score_quality(docs_df, model).drop("text"), "doc_id", "score", "predicted"
    )
    assert all(
        0 < score < 1 and predicted == (score >= 0.5) for _, score, predicted in scored
    )
    assert sorted(row[::2] for row in set(scored) if row[0] is not None) == [
        (0, 0),
        (1, 1),
        (1, 1),
    ]
    assert score_quality(no_docs, model).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(examples):
    docs_df, labels_df = examples
    limits = {"sample_rows": 30, "sample_features": 500}
    model_a, model_b = (
        fit_quality(docs_df.repartition(n), labels_df, **limits) for n in (1, 5)
    )
    assert (
        np.array_equal(model_a.weights, model_b.weights)
        and 0 < np.count_nonzero(model_a.ratios) <= 500
    )


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(1, 0)], 0, 0.2)]
)
def test_handles_fewer_than_two_classes(spark, labels, low, high):
    docs_df = documents(spark, [(1, "some text"), (2, "other words")])
    scored_df = score_quality(
        docs_df, fit_quality(docs_df, make_labels_df(spark, labels))
    )
    assert all(low <= row.score <= high for row in scored_df.collect())


def test_predicts_held_out_labels_for_both_classes(spark, sample_dir):
    labels_df = load_table(spark, sample_dir, "labels")
    result_df = queries.quality_classifier(spark, sample_dir).join(labels_df, "doc_id")
    positive_rates = dict(
        result_df.filter("held_out").groupBy("quality").agg(avg("predicted")).collect()
    )
    assert positive_rates[0] < 0.1 and positive_rates[1] > 0.97
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1)
        for row in result_df.collect()
    )
