import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from obsgrid.llm import queries
from obsgrid.llm.gnat import Gnat
from obsgrid.llm.vector_codes import decode_vector, encode_vectors, fit_codebooks
from tests.compare import assert_matches_sql
from tests.llm.corpus import sort_rows, check_and_collect_rows, add_colliding_columns

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
INVALID_EMBEDDINGS = [
    None,
    [None] * 32,
    *([1.0] * 31 + [value] for value in (None, math.nan, math.inf, -math.inf)),
]


def make_embeddings_table(rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=False)) for row in rows], SCHEMA
    )


def reference_product_quantization(
    vectors: list[list[int]], n_subspaces: int, codebook_size: int
) -> tuple[list, list[tuple[bytes, int]]]:
    """Run two brute-force k-means iterations and return the codebooks and each vector's code and error."""

    def find_nearest(subvector, codebook):
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), n)
            for n, centroid in enumerate(codebook)
        )

    subspace_dim = len(vectors[0]) // n_subspaces
    codebooks = []
    assignments = []
    for start in range(0, n_subspaces * subspace_dim, subspace_dim):
        subvectors = [vector[start : start + subspace_dim] for vector in vectors]
        codebook = subvectors[:codebook_size]
        for _ in range(2):
            clusters = [
                [
                    subvector
                    for subvector in subvectors
                    if find_nearest(subvector, codebook)[1] == n
                ]
                for n in range(len(codebook))
            ]
            codebook = [
                [sum(coords) // len(coords) for coords in zip(*cluster)] or centroid
                for cluster, centroid in zip(clusters, codebook)
            ]
        codebooks.append(codebook)
        assignments.append(
            [find_nearest(subvector, codebook) for subvector in subvectors]
        )
    return codebooks, [
        (bytes(n for _, n in row), sum(error for error, _ in row))
        for row in zip(*assignments)
    ]


@pytest.mark.parametrize("degree", [2, 3, 8])
@pytest.mark.parametrize(
    ("width", "spread", "step"), [(1, 40, 1), (2, 4, 1), (4, 2, 3), (3, 5, 10**8 + 7)]
)
def test_gnat_matches_brute_force_search(degree, width, spread, step):
    # A small lattice produces many ties. At large coordinates, floating-point square roots
    # cannot distinguish nearly equal distances.
    rng = np.random.default_rng(degree)
    centroids, points = (
        rng.integers(-spread, spread, (size, width)) * step for size in (64, 3_000)
    )
    points[::2] += rng.integers(-1, 2, points[::2].shape)
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    result = Gnat(centroids, degree).nearest(points)
    assert np.array_equal(result.entry, squared_distances.argmin(axis=1))
    assert np.array_equal(result.squared, squared_distances.min(axis=1))


def test_gnat_prunes_most_distance_computations():
    rng = np.random.default_rng(0)
    centroids, points = (
        rng.normal(0, 32, (size, 4)).astype(np.int64) for size in (64, 5_000)
    )
    assert Gnat(centroids).nearest(points).measured < 0.45 * len(centroids) * len(
        points
    )


@pytest.mark.parametrize("size", [5, 200])
def test_codes_match_reference_on_edge_cases(spark, chance, size):
    valid_rows = [
        (n, [chance.randint(-300, 300) / 1_024 for _ in range(7)])
        for n in range(-3, 60)
    ]
    valid_rows += [
        valid_rows[0],
        valid_rows[0],
        (-2, [0.5] * 7),
        (None, [-0.0, 0.25]),
        (70, []),
    ]
    vectors_df = spark.createDataFrame(
        make_embeddings_table(
            valid_rows + [(-9, vector) for vector in INVALID_EMBEDDINGS]
        )
    ).repartition(3)
    vectors_df = add_colliding_columns(vectors_df, "Code", "cell")
    valid_rows.sort(key=lambda row: (row[0] is None, row))
    int_vectors = [
        [math.floor(256 * x) for x in vector] + [0] * (8 - len(vector))
        for _, vector in valid_rows
    ]
    expected_centroids, encodings = reference_product_quantization(int_vectors, 4, size)
    codebooks = fit_codebooks(vectors_df, parts=4, size=size)
    assert codebooks.entries.tolist() == expected_centroids
    expected = sort_rows(
        (vec_id, *encoding)
        for (vec_id, _), encoding in zip(valid_rows, encodings, strict=True)
    )
    assert (
        check_and_collect_rows(
            encode_vectors(vectors_df, codebooks), "vec_id", "code", "error"
        )
        == expected
    )


def test_reconstruction_error_matches_reported_error(spark, chance):
    rows = [(n, [chance.gauss(0, 0.1) for _ in range(4_096)]) for n in range(12)]
    vectors_df = spark.createDataFrame(make_embeddings_table(rows))
    codebooks = fit_codebooks(vectors_df, size=8)
    encoded_df = encode_vectors(vectors_df, codebooks).withColumn(
        "decoded", decode_vector(col("code"), codebooks)
    )
    for row in encoded_df.collect():
        residuals = np.floor(np.array(row.embedding) * 256) - np.floor(
            np.array(row.decoded) * 256
        )
        assert (residuals**2).sum() == row.error
    assert (
        encoded_df.select(decode_vector(lit(None).cast("binary"), codebooks)).first()[0]
        is None
    )
    with pytest.raises(ValueError, match="too large to be coded exactly"):
        fit_codebooks(spark.createDataFrame(make_embeddings_table([(1, [1e30])])))


@pytest.mark.parametrize("usable", [0, 100])
def test_query_matches_sql_on_edge_cases(spark, chance, tmp_path, usable):
    vectors = INVALID_EMBEDDINGS + [
        [chance.randint(-2, 2) / 200 for _ in range(32)] for _ in range(usable)
    ]
    rows = [
        (n, vector, chance.choice([None, 1, 2]))
        for n, vector in enumerate(vectors + vectors[:9])
    ]
    pq.write_table(make_embeddings_table(rows), tmp_path / "embeddings.parquet")
    data_dir = str(tmp_path)
    assert_matches_sql(
        queries.vector_compression(spark, data_dir),
        queries.VECTOR_COMPRESSION_SQL,
        data_dir,
    )


def test_query_matches_sql(spark, sample_dir):
    result_df = queries.vector_compression(spark, sample_dir)
    assert_matches_sql(result_df, queries.VECTOR_COMPRESSION_SQL, sample_dir)
