"""Near-duplicate detection by SimHash (Charikar, 2002) and covering LSH (Pagh, 2016).

A covering family is a set of bit masks such that, for any `radius` bit positions, at least one mask clears
them all. Two fingerprints within that Hamming distance are equal under this mask and collide in its hash
table, so there are no false negatives.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    posexplode,
    struct,
    when,
)

from obsgrid.llm import arrays
from obsgrid.llm.frames import (
    left_join_as_struct,
    doc_key,
    checkpoint_and_free_shuffles,
    text_or_empty,
    with_temp_column,
    with_result_columns,
)
from obsgrid.operators.components import find_component_roots

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_ROWS_PER_BATCH = 50_000


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, skew_threshold: int = 1000
) -> DataFrame:
    """Add the 64-bit `fingerprint` and `component_id`, the minimum id in the row's connected component.

    Fingerprints are linked if their Hamming distance is at most `radius`; see `fingerprint` for how they are
    computed. Texts without words, including null ones, have fingerprint 0 and are linked like any other.
    Duplicate rows belong to the same component. Rows with a null id still link other rows, but
    `component_id` is null only if every id in the component is null.

    Fingerprints are deduplicated before the search. Buckets larger than `skew_threshold` are split across
    more tasks; this does not affect the result.
    """
    members, representatives = _find_components(
        docs, shingle_words, radius, skew_threshold
    )
    assignments = (
        members.distinct()
        .join(representatives, "root")
        .select("doc_key", "fingerprint", "first.doc_id")
    )
    joined, assignment = left_join_as_struct(docs, doc_key(), assignments)
    return with_result_columns(
        joined,
        docs,
        {
            "fingerprint": assignment["fingerprint"],
            "component_id": assignment["doc_id"],
        },
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, skew_threshold: int = 1000
) -> DataFrame:
    """Keep exactly one row, with the minimum id, from each component of `group_near_duplicates`.

    If different texts share that id, the one with the smallest hash is kept; of duplicate rows, one is kept.
    Null and empty texts share a component with all other texts without words. Long texts are not truncated.
    """
    _, representatives = _find_components(docs, shingle_words, radius, skew_threshold)
    keyed_docs, key = with_temp_column(docs, doc_key())
    retained_docs = keyed_docs.join(
        representatives.hint("shuffle_hash"),
        key == representatives["first"],
        "left_semi",
    )
    retained_docs, row_number = with_temp_column(
        retained_docs, F.row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return with_result_columns(retained_docs.filter(row_number == 1), docs, {})


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash: a signed integer with the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A shingle is `shingle_words`
    consecutive words joined by spaces, or all words if there are fewer. Repeated shingles count each time.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted, strict=False)), repeat(_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed 64-bit masks such that any `radius` bits outside `base_mask` are all cleared by some mask.

    Each position is assigned a non-zero vector of `radius + 1` bits, and the mask for a vector v sets the
    positions whose vector has an odd dot product with v. For any `radius` vectors, some v is orthogonal to all.
    """
    vectors = range(1, 2 ** (radius + 1))
    free_positions = [
        position for position in range(64) if not base_mask >> position & 1
    ]
    masks = []
    for vector in vectors:
        set_positions = (
            p
            for n, p in enumerate(free_positions)
            if (vectors[n % len(vectors)] & vector).bit_count() % 2
        )
        masks.append(
            base_mask | sum(-(1 << p) if p == 63 else 1 << p for p in set_positions)
        )
    return masks


def link_fingerprints(
    fingerprints: DataFrame, radius: int = 4, skew_threshold: int = 1000
) -> DataFrame:
    """Return edges between distinct `fingerprint` values with the same components as all pairs within `radius`.

    Each bucket yields a spanning forest rather than all of its pairs. A skewed bucket is split by a second
    covering family on the bits that its mask clears. That leaves about a quarter of the bits unconstrained,
    so no bucket holds much more than 2**16 fingerprints, however large a cluster of near duplicates is.
    """
    if not 0 <= radius <= 7:
        raise ValueError(
            "radius must be 0 to 7: the number of tables doubles with each bit"
        )
    masks = covering_masks(radius)
    bucket = col("fingerprint").bitwiseAND(col("mask")).alias("bucket")
    entries = fingerprints.select(
        "fingerprint", posexplode(_long_array_literal(masks)).alias("table", "mask")
    )
    entries = entries.select("fingerprint", "table", bucket)
    bucket_sizes = checkpoint_and_free_shuffles(
        entries.groupBy("table", "bucket").count().filter(col("count") > 1)
    )
    candidates = entries.join(bucket_sizes.hint("shuffle_hash"), ["table", "bucket"])

    refined_masks = array(
        *(_long_array_literal(covering_masks(radius, mask)) for mask in masks)
    )[col("table")]
    original_masks = array(_long_array_literal(masks)[col("table")])
    selected_masks = when(col("count") > skew_threshold, refined_masks).otherwise(
        original_masks
    )
    bucketed = candidates.select(
        "fingerprint", explode(selected_masks).alias("mask")
    ).select("*", bucket)

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in arrays.rebatch_by_group(
            batches, ["mask", "bucket"], _ROWS_PER_BATCH
        ):
            forest = _spanning_forest(batch["fingerprint"].to_numpy(), offsets, radius)
            yield pa.record_batch(list(forest), ["one", "other"])

    partitioned = bucketed.repartition("mask", "bucket").sortWithinPartitions(
        "mask", "bucket"
    )
    return partitioned.mapInArrow(build_edges, "one long, other long")


def _find_components(
    docs: DataFrame, shingle_words: int, radius: int, skew_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key, fingerprint and component `root`, and each root's representative key (`first`)."""

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprints = checkpoint_and_free_shuffles(
        docs.select(
            doc_key(),
            fingerprint_udf(text_or_empty().cast("binary")).alias("fingerprint"),
        )
    )
    edges = link_fingerprints(
        checkpoint_and_free_shuffles(fingerprints.select("fingerprint").distinct()),
        radius,
        skew_threshold,
    )
    roots = find_component_roots(edges).toDF("fingerprint", "root")
    members = fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    members = checkpoint_and_free_shuffles(members)
    nulls_last = struct(col("doc_key.doc_id").isNull(), "doc_key")
    return members, checkpoint_and_free_shuffles(
        members.groupBy("root").agg(F.min(nulls_last)["doc_key"].alias("first"))
    )


def _spanning_forest(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root fingerprint to the minimum of its component within these buckets."""
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    bits = fingerprints.view(np.uint64)
    bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
    rows, gap = np.arange(len(fingerprints)), 1
    while len(rows := rows[rows + gap < bucket_ends[rows]]):
        matched_rows = rows[np.bitwise_count(bits[rows] ^ bits[rows + gap]) <= radius]
        src = nodes[matched_rows]
        dst = nodes[matched_rows + gap]
        while (roots_differ := roots[src] != roots[dst]).any():
            src = roots[src[roots_differ]]
            dst = roots[dst[roots_differ]]
            roots[np.maximum(src, dst)] = np.minimum(src, dst)
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
        gap += 1
    is_non_root = distinct != distinct[roots]
    return distinct[is_non_root], distinct[roots[is_non_root]]


def _long_array_literal(values: list[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")
