"""Product quantisation (Jégou et al., 2011) of embeddings to one byte per subvector, using integer arithmetic.

Input rows have a `vec_id` and an `embedding`. Each component x is quantised to floor(scale * x), and each vector
is split into `parts` contiguous subvectors of equal length. A subvector is encoded as the nearest centroid in its
own codebook, found with a GNAT index. All sums are integers, so codes do not depend on partitioning.

Rows whose vector is null or has a null or non-finite component are dropped. Vectors, including empty ones, are
zero-padded to the longest length, rounded up to a multiple of `parts`. Rows are not deduplicated.
"""

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, forall, when

from obsgrid.llm import arrays
from obsgrid.llm.frames import with_temp_column, with_result_columns
from obsgrid.llm.gnat import Gnat

_COMPONENTS_PER_BATCH = 1 << 20


class Codebooks(NamedTuple):
    """Integer centroids (`entries`) of shape (parts, codebook size, subvector length), in units of `1 / scale`."""

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Return a digest of the centroids, used to check whether two sets of codes are comparable."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 16,
    size: int = 64,
    iterations: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Fit codebooks of up to `size` centroids on all rows using k-means (Lloyd's algorithm).

    Centroids are initialised from the rows with the smallest ids, with null ids last and ties broken by vector.
    Each iteration replaces a centroid with the floored mean of its assigned subvectors; empty clusters keep
    their centroid. Only per-centroid partial sums are shuffled. Empty input produces empty codebooks.
    """
    if not 0 < size <= 256:
        raise ValueError(f"a byte cannot tell {size} entries apart")
    valid_df = _filter_finite_vectors(vectors).select("vec_id", _embedding_column())
    seeds = (
        valid_df.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(size)
        .toArrow()["embedding"]
    )
    sub_dim = max(
        1, -(-(valid_df.agg(F.max(F.size("embedding"))).first()[0] or 0) // parts)
    )
    codebooks = Codebooks(
        _to_subvectors(seeds.combine_chunks(), parts, sub_dim, scale), scale
    )
    for _ in range(iterations if len(seeds) else 0):
        codebooks = _update_centroids(valid_df.select("embedding"), codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add a binary `code` (one centroid index per subvector) and its `error` (sum of squared integer distances).

    Ties resolve to the lower index. No shuffle is needed. To avoid incorrect codes, the job fails if a vector
    is longer than the codebooks allow or its distances overflow 64 bits.
    """
    trees = [Gnat(centroids) for centroids in codebooks.entries]

    @arrow_udf("code binary, error long")
    def encode(embeddings: pa.Array) -> pa.Array:
        matches = [
            list(map(Gnat.nearest, trees, chunk))
            for chunk in _iter_subvector_batches(embeddings, codebooks)
        ]
        codes = np.concatenate(
            [
                np.column_stack([part.entry for part in batch]).ravel()
                for batch in matches
            ]
        )
        sq_distances = np.concatenate(
            [np.column_stack([part.squared for part in batch]) for batch in matches]
        )
        if sq_distances.sum(axis=1, dtype=float).max() >= 2**63:
            raise ValueError(
                f"an error does not fit 64 bits at a scale of {codebooks.scale}"
            )
        codes = arrays.binary_column(
            codes.astype(np.uint8), np.arange(len(sq_distances) + 1) * len(trees)
        )
        return pa.StructArray.from_arrays(
            [codes, sq_distances.sum(axis=1)], ["code", "error"]
        )

    # Mark the UDF nondeterministic so that a downstream filter does not make Spark evaluate it twice.
    df, encoded = with_temp_column(
        _filter_finite_vectors(vectors),
        encode.asNondeterministic()(_embedding_column()),
    )
    return with_result_columns(
        df, vectors, {"code": encoded["code"], "error": encoded["error"]}
    )


def decode_vector(code: Column, codebooks: Codebooks) -> Column:
    """Reconstruct a vector from its code using quantisation bin midpoints. Return null for a null code."""

    @arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        indexes, offsets = arrays.flatten_binary(codes.fill_null(b""))
        centroids = codebooks.entries[
            np.arange(len(indexes)) % len(codebooks.entries), indexes
        ]
        return arrays.list_column(
            (centroids.ravel() + 0.5) / codebooks.scale,
            offsets * codebooks.entries.shape[2],
        )

    return when(code.isNotNull(), decode(code))


def _update_centroids(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    parts, size, sub_dim = codebooks.entries.shape
    trees = [Gnat(centroids) for centroids in codebooks.entries]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # For each centroid, store the component sums of its assigned subvectors followed by their count.
        totals = np.zeros((parts, size, sub_dim + 1), np.int64)
        for chunk in (
            chunk
            for batch in batches
            for chunk in _iter_subvector_batches(batch["embedding"], codebooks)
        ):
            for tree, points, part_totals in zip(trees, chunk, totals, strict=True):
                nearest = tree.nearest(points).entry
                for dim in range(sub_dim):
                    np.add.at(part_totals[:, dim], nearest, points[:, dim])
                part_totals[:, sub_dim] += np.bincount(nearest, minlength=size)
        nonzero_idx = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_idx, "tally": totals.ravel()[nonzero_idx]}
        )

    summed = (
        vectors.mapInArrow(compute_partial_sums, "cell long, tally long")
        .groupBy("cell")
        .sum("tally")
        .toArrow()
    )
    totals = np.zeros((parts, size, sub_dim + 1), np.int64)
    np.put(totals, *(column.to_numpy() for column in summed.columns))
    sums = totals[..., :sub_dim]
    counts = totals[..., sub_dim:]
    return codebooks._replace(
        entries=np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries)
    )


def _filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(
        forall("embedding", lambda component: F.abs(component) < math.inf)
    )


def _embedding_column() -> Column:
    return col("embedding").cast("array<double>").alias("embedding")


def _iter_subvector_batches(
    embeddings: pa.Array, codebooks: Codebooks
) -> Iterator[np.ndarray]:
    parts, size, sub_dim = codebooks.entries.shape
    if not size:
        raise ValueError("these codebooks were fitted on no vectors")
    batch_size = max(1, _COMPONENTS_PER_BATCH // (parts * sub_dim))
    for start in range(0, len(embeddings), batch_size):
        yield _to_subvectors(
            embeddings.slice(start, batch_size), parts, sub_dim, codebooks.scale
        )


def _to_subvectors(
    embeddings: pa.Array, parts: int, sub_dim: int, scale: int
) -> np.ndarray:
    """Quantise and zero-pad embeddings into an integer array of shape (parts, rows, sub_dim)."""
    values, offsets = arrays.flatten_lists(embeddings)
    values = np.floor(values * scale)
    lengths = np.diff(offsets)
    padded_dim = parts * sub_dim
    if lengths.max(initial=0) > padded_dim:
        raise ValueError(
            f"a vector has {lengths.max()} components, but the codebooks only {padded_dim}"
        )
    if np.abs(values).max(initial=0) >= math.sqrt(2**61 / sub_dim):
        raise ValueError(
            f"a component is too large to be coded exactly at a scale of {scale}"
        )
    padded = np.zeros((len(lengths), padded_dim), np.int64)
    padded[np.arange(padded_dim) < lengths[:, None]] = values
    return np.ascontiguousarray(
        padded.reshape(len(lengths), parts, sub_dim).swapaxes(0, 1)
    )
