"""A quality classifier: a support vector machine on naive Bayes features (Wang and Manning, 2012).

Features are binary unigram and bigram indicators, hashed into a fixed number of buckets. Each feature is
scaled by its log-count ratio between good and bad texts, and the vector is L2-normalised. A linear model
with hinge loss is fitted on these vectors by dual coordinate descent (Hsieh et al., 2008).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, exp, lit, size, xxhash64

from obsgrid.llm import arrays
from obsgrid.llm.frames import valid_utf8_text, with_temp_column, with_result_columns
from obsgrid.llm.tokens import hash_tokens
from obsgrid.session import checkpoint

_BATCH_BYTES = 2 << 20
# Scale scores so that a text on the SVM margin gets odds of 19 to 1.
_LOG_ODDS_AT_MARGIN = float(np.log(19))


class QualityModel(NamedTuple):
    """The log-count ratio and weight of each hashed feature, and the intercept."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    sample_features: int = 1 << 24,
    feature_bits: int = 20,
    cost: float = 1.0,
) -> QualityModel:
    """Train on the documents whose `doc_id` has a `label` of 1 (good) or 0 (bad) in `labels`.

    The model is fitted on untruncated texts, sampled by a hash of the id. The sample is capped at
    `sample_rows` texts and `sample_features` features in total, at four bytes per feature. `cost` is the
    penalty on the hinge loss.

    Null ids and other labels, including null, are ignored. Duplicate rows count once; an id with both labels
    counts for both. With no examples every score is 0.5, and with a single class that class is predicted.
    """
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .select("doc_id", col("label").cast("int"))
        .distinct()
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = (
        valid_labels.withColumn("draw", xxhash64("doc_id", "label"))
        .orderBy("draw")
        .limit(sample_rows)
    )

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches, _BATCH_BYTES):
            indices, offsets = _extract_features(batch["text"], feature_bits)
            features = arrays.list_column(indices.astype(np.int32), offsets)
            yield batch.drop_columns("text").append_column("features", features)

    sample = docs.select("doc_id", valid_utf8_text()).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = sample.select(xxhash64("draw", "text").alias("draw"), "label", "text")
    sample = sample.mapInArrow(featurise, "draw long, label int, features array<int>")
    sample = checkpoint(sample.dropDuplicates(["draw"]))
    sample_keys, sizes = (
        sample.select("draw", size("features"))
        .orderBy("draw")
        .limit(sample_rows)
        .toArrow()
    )
    selected_keys = sample_keys.to_numpy()[
        np.cumsum(sizes.to_numpy(), dtype=np.int64) <= sample_features
    ]
    within_budget = (
        col("draw") <= int(selected_keys[-1]) if len(selected_keys) else lit(False)
    )
    examples = sample.filter(within_budget).toArrow()

    order = np.argsort(examples["draw"].to_numpy())
    features = [row.values.to_numpy() for row in examples["features"]]
    features, is_positive = [features[row] for row in order], examples[
        "label"
    ].to_numpy()[order] == 1
    ratios = log_count_ratios(features, is_positive, 1 << feature_bits)
    weights, bias = fit_linear_svm(features, is_positive, ratios, cost)
    return QualityModel(ratios.astype(np.float32), weights.astype(np.float32), bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, a sigmoid of the SVM margin, and `predicted`: 1 if the score is at least 0.5, else 0.

    Only `text` is read, so identical texts get identical scores. A text that is null, empty or has no known
    features is scored by the intercept alone. No shuffle is required.
    """

    @arrow_udf("double")
    def margin_udf(texts: pa.Array) -> pa.Array:
        slices = arrays.slice_texts(texts, _BATCH_BYTES)
        return pa.array(
            np.concatenate(
                [_compute_margins(texts[text_slice], model) for text_slice in slices]
            )
        )

    # Mark the UDF as nondeterministic so that a filter on the score does not make Spark evaluate it twice.
    margin = margin_udf.asNondeterministic()(valid_utf8_text())
    scored_docs, score = with_temp_column(
        docs, 1 / (1 + exp(-_LOG_ODDS_AT_MARGIN * margin))
    )
    return with_result_columns(
        scored_docs, docs, {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def log_count_ratios(
    features: list[np.ndarray], is_positive: np.ndarray, n_features: int
) -> np.ndarray:
    """Return each feature's add-one smoothed log frequency ratio of good to bad texts, or 0 if unseen."""
    counts = np.ones((2, n_features))
    for indices, label in zip(features, is_positive, strict=True):
        counts[int(label), indices] += 1
    seen = counts.sum(axis=0) > 2
    negative_freqs, positive_freqs = counts[:, seen] / counts[:, seen].sum(
        axis=1, keepdims=True
    )
    ratios = np.zeros(n_features)
    ratios[seen] = np.log(positive_freqs / negative_freqs)
    return ratios


def fit_linear_svm(
    features: list[np.ndarray],
    is_positive: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    tolerance: float = 0.1,
    max_passes: int = 50,
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept minimising half their squared L2 norm plus `cost` times hinge loss.

    Each step solves exactly for the dual variable of one example. Training stops early once every variable
    updated in a pass has an absolute gradient below `tolerance`.
    """
    weights, bias = np.zeros(len(ratios)), 0.0
    norms = [float(np.sqrt(np.square(ratios[indices]).sum())) for indices in features]
    duals = [0.0] * len(features)
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        max_gradient = 0.0
        for row in rng.permutation(len(features)).tolist():
            indices, sign = features[row].astype(np.intp), (
                1.0 if is_positive[row] else -1.0
            )
            vector = ratios[indices] / (norms[row] or 1)
            gradient = sign * (float((weights[indices] * vector).sum()) + bias) - 1
            dual = min(max(duals[row] - gradient / (2 if norms[row] else 1), 0.0), cost)
            if step := sign * (dual - duals[row]):
                weights[indices] += step * vector
                bias += step
                duals[row], max_gradient = dual, max(max_gradient, abs(gradient))
        if max_gradient < tolerance:
            break
    return weights, bias


def _extract_features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed unigram and bigram indices, and the per-text offsets."""
    tokens, offsets = hash_tokens(texts, marks=True)
    row_keys = arrays.row_indices(offsets) << bits
    unigrams = row_keys | arrays.hash_to_bits(tokens, bits)
    bigrams = (
        row_keys[1:] | arrays.hash_to_bits(arrays.rolling_hashes(tokens, 2), bits)
    )[row_keys[1:] == row_keys[:-1]]
    keys = np.sort(np.concatenate([unigrams, bigrams]))
    keys = keys[arrays.runs(keys)[:-1]]
    return keys & (1 << bits) - 1, np.searchsorted(
        keys, np.arange(len(offsets)) << bits
    )


def _compute_margins(texts: pa.Array, model: QualityModel) -> np.ndarray:
    indices, offsets = _extract_features(texts, len(model.ratios).bit_length() - 1)
    values = model.ratios[indices].astype(np.float64)
    norms = np.sqrt(arrays.row_sums(values * values, offsets))
    dot_products = arrays.row_sums(values * model.weights[indices], offsets)
    return dot_products / np.where(norms > 0, norms, 1) + model.bias
