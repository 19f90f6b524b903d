"""Exact substring deduplication: remove long byte strings that repeat in a corpus (Lee et al., 2022).

A window is a substring of the minimum length that counts as a duplicate. Equal windows are adjacent in a
suffix array, so no global array is needed as long as equal windows are partitioned into the same one:

1. A window's anchor is its minimizer: the substring, a quarter of the window long, with the smallest hash.
   Equal windows have equal anchors. Consecutive windows that share an anchor form a segment.
2. Segments whose anchor occurs only once contain no duplicates and are dropped. This prunes most of a corpus.
3. Identical segments are deduplicated to one representative, which is flagged as having copies.
4. The segments of each anchor are sorted in one suffix array, where adjacent entries reveal repeated windows.
5. A skewed anchor (one with many segments) is split across several arrays. Each array deduplicates its own
   windows, and the distinct windows are then compared across arrays.

Steps 3 and 5 compare 128 bits of hash; the suffix arrays compare raw bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from obsgrid.llm import arrays
from obsgrid.llm.frames import (
    DOC_KEY_FIELD,
    left_join_as_struct,
    doc_key,
    checkpoint_and_free_shuffles,
    text_or_empty,
    with_temp_column,
    with_result_columns,
)
from obsgrid.llm.suffix_array import build_suffix_arrays
from obsgrid.session import get_default_task_count

_SCAN_BYTES = 1 << 17
_BATCH_BYTES = 8 << 20
_SYMBOLS_PER_BATCH = 1 << 20

# In both schemas, a row covers `windows` consecutive windows beginning at `start`. `seen` flags keys already
# known to repeat. Only one row per task batch and key gets `salt` 0, which co-locates it with its counterparts
# from other batches; the remaining rows are salted so that a hot key does not cause skew.
_SEGMENT_SCHEMA = f"{DOC_KEY_FIELD}, start int, windows int, anchor long, digest long, seen boolean, salt int"
_WINDOW_SCHEMA = f"{DOC_KEY_FIELD}, start int, windows int, high long, low long, seen boolean, salt int"


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, array_segments: int = 8
) -> DataFrame:
    """Add `spans` (the removed byte ranges), `kept` (the remaining bytes), `n_bytes` and `n_removed`.

    A byte of the UTF-8 text is removed if it falls within a substring of length `min_bytes` that also occurs
    at another position, in the same document or another. Every occurrence is removed, including the first.
    Substrings never cross document boundaries, may overlap, and are matched against the original input. Spans
    are maximal, with a zero-based `start` and an exclusive `stop`. They may split a multi-byte character, so
    `kept` is binary.

    Nothing is removed from null, empty or short texts. Duplicate rows count as repeats, and ids may be null.
    `array_segments` is the approximate number of segments per suffix array; it does not affect the result.
    """
    spans = find_repeated_spans(docs, min_bytes, array_segments)
    sorted_spans = sort_array(collect_list(struct("start", "stop")))
    spans_by_doc = spans.groupBy("doc_key").agg(sorted_spans.alias("spans"))
    df, matched = left_join_as_struct(
        docs, doc_key(), spans_by_doc.hint("shuffle_hash")
    )
    df, text_bytes = with_temp_column(df, text_or_empty().cast("binary"))
    removed_spans = coalesce(matched["spans"], array())
    kept_parts = zip_with(
        array_prepend(removed_spans["stop"], 0),
        array_append(removed_spans["start"], length(text_bytes)),
        lambda start, stop: substring(text_bytes, start + 1, stop - start).cast(
            "string"
        ),
    )
    result_columns = {
        "spans": removed_spans,
        "kept": array_join(kept_parts, "").cast("binary"),
        "n_bytes": length(text_bytes).cast("long"),
        "n_removed": aggregate(
            removed_spans, lit(0), lambda acc, span: acc + span["stop"] - span["start"]
        ).cast("long"),
    }
    return with_result_columns(df, docs, result_columns)


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, array_segments: int = 8
) -> DataFrame:
    """Return the byte ranges that `remove_repeated_substrings` removes, as `doc_key`, `start` and `stop`."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    location_cols = ["doc_key", "start", "windows"]
    texts = docs.select(doc_key(), text_or_empty().cast("binary").alias("text"))
    segments = texts.mapInArrow(
        partial(_split_into_segments, min_bytes), _SEGMENT_SCHEMA
    )
    segments = checkpoint_and_free_shuffles(
        _filter_repeated(segments, "anchor").select(*location_cols, "anchor", "digest")
    )

    distinct_segments = segments.groupBy("anchor", "digest").agg(
        (count("*") > 1).alias("copied"), F.min(struct(*location_cols)).alias("first")
    )
    distinct_segments = checkpoint_and_free_shuffles(
        distinct_segments.select("anchor", "digest", "copied", "first.*")
    )
    duplicate_segments = segments.join(
        distinct_segments.filter("copied").hint("shuffle_hash"),
        ["anchor", "digest"],
        "left_semi",
    )

    candidate_windows = _partition_segments(
        distinct_segments, texts, min_bytes, array_segments
    ).mapInArrow(partial(_match_windows, min_bytes), _WINDOW_SCHEMA)
    duplicate_windows = _filter_repeated(candidate_windows, "high", "low")
    duplicates = checkpoint_and_free_shuffles(
        duplicate_windows.select(location_cols)
    ).unionByName(duplicate_segments.select(location_cols))
    stop = col("start") + col("windows") + (min_bytes - 1)
    return checkpoint_and_free_shuffles(
        _merged(duplicates.select("doc_key", "start", stop.alias("stop")))
    )


def _filter_repeated(df: DataFrame, *key_cols: str) -> DataFrame:
    key_count = count("*").over(Window.partitionBy(*key_cols, "salt"))
    return df.withColumn("meeting", key_count).filter(
        col("seen") | (col("meeting") > 1)
    )


def _partition_segments(
    distinct_segments: DataFrame, texts: DataFrame, min_bytes: int, array_segments: int
) -> DataFrame:
    """Attach each distinct segment's bytes, then repartition and sort by `anchor` and `part`.

    Each (`anchor`, `part`) pair identifies one suffix array. Anchors whose segments all have copies are
    skipped, because all of their windows are already known to repeat.
    """
    n_parts = ceil(count("*") / array_segments).alias("parts")
    anchors = distinct_segments.groupBy("anchor").agg(
        n_parts, bool_and("copied").alias("decided")
    )
    unresolved = distinct_segments.join(
        checkpoint_and_free_shuffles(anchors.filter(~col("decided"))).hint(
            "shuffle_hash"
        ),
        "anchor",
    )
    segment_struct = struct("anchor", "digest", "parts", "copied", "start", "windows")
    segments_by_doc = unresolved.groupBy("doc_key").agg(
        collect_list(segment_struct).alias("requests")
    )

    def attach_bytes(segment):
        data = substring(
            "text", segment["start"] + 1, segment["windows"] + (min_bytes - 1)
        )
        return segment.withField("data", data).withField(
            "part", pmod(segment["digest"], segment["parts"])
        )

    enriched = texts.join(segments_by_doc.hint("shuffle_hash"), "doc_key")
    enriched = enriched.select("doc_key", inline(transform("requests", attach_bytes)))
    partitioned = enriched.repartition(
        get_default_task_count(texts.sparkSession), "anchor", "part"
    )
    return partitioned.sortWithinPartitions("anchor", "part")


def _merged(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans within each document."""
    doc_window = Window.partitionBy("doc_key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_stop, lit(True))
    )
    numbered = flagged.withColumn("span", count_if("opens").over(doc_window))
    bounds = F.min("start").alias("start"), F.max("stop").alias("stop")
    return numbered.groupBy("doc_key", "span").agg(*bounds).drop("span")


def _split_into_segments(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_text_size(batches, _BATCH_BYTES):
        data, offsets = arrays.flatten_binary(batch["text"])
        anchor_runs = [
            _find_anchor_runs(data, chunk_offsets, min_bytes)
            for chunk_offsets in _iter_chunk_offsets(offsets, min_bytes)
        ]
        starts, window_counts, anchors = map(
            np.concatenate, zip(*anchor_runs, strict=True)
        )
        _, anchor_ids, anchor_counts = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        # In periodic text the same anchor recurs every few bytes, so merge those consecutive runs.
        run_offsets = arrays.runs(
            doc_indices, anchors, (starts - offsets[doc_indices]) // min_bytes
        )
        run_starts = run_offsets[:-1]
        window_counts = arrays.row_sums(window_counts, run_offsets)
        starts = starts[run_starts]
        anchors = anchors[run_starts]
        doc_indices = doc_indices[run_starts]
        doc_keys = batch["doc_key"].take(doc_indices)
        yield pa.record_batch(
            {
                "doc_key": doc_keys,
                "start": (starts - offsets[doc_indices]).astype(np.int32),
                "windows": window_counts.astype(np.int32),
                "anchor": anchors,
                "digest": _hash_byte_ranges(
                    data, starts, starts + window_counts + (min_bytes - 1)
                )[0],
                "seen": anchor_counts[anchor_ids[run_starts]] > 1,
                "salt": _compute_salts(
                    doc_keys, np.unique(anchors, return_index=True)[1]
                ),
            }
        )


def _iter_chunk_offsets(offsets: np.ndarray, min_bytes: int) -> Iterator[np.ndarray]:
    """Yield the offsets of a few texts at a time, splitting long texts so each window is in exactly one chunk."""
    for row_slice in arrays.slice_by_size(np.diff(offsets), _SCAN_BYTES):
        byte_start = offsets[row_slice.start]
        byte_stop = offsets[row_slice.stop]
        if byte_stop - byte_start <= _SCAN_BYTES:
            yield offsets[row_slice.start : row_slice.stop + 1]
        else:
            for start in range(byte_start, byte_stop, _SCAN_BYTES):
                yield np.array(
                    [start, min(start + _SCAN_BYTES + min_bytes - 1, byte_stop)]
                )


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and anchor hash of each run of windows that share an anchor position."""
    anchor_bytes = max(1, min_bytes // 4)
    hashes = arrays.rolling_hashes(data[offsets[0] : offsets[-1]], anchor_bytes)
    minimizers = arrays.hash_to_bits(hashes, 31)
    minimizers <<= 32
    minimizers |= np.arange(len(hashes))
    n_candidates = min_bytes - anchor_bytes + 1
    n_covered = 1
    while step := min(n_covered, n_candidates - n_covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step

    range_starts = offsets[:-1] - offsets[0]
    range_stops = offsets[1:] - offsets[0] - (min_bytes - 1)
    has_windows = range_starts < range_stops
    boundaries = np.unique(
        np.concatenate(
            [
                arrays.runs(minimizers),
                range_starts[has_windows],
                range_stops[has_windows],
            ]
        )
    )
    starts = boundaries[:-1]
    in_bounds = starts < range_stops[np.searchsorted(range_starts, starts, "right") - 1]
    anchors = hashes[minimizers[starts[in_bounds]] & 0xFFFFFFFF].view(np.int64)
    return starts[in_bounds] + offsets[0], np.diff(boundaries)[in_bounds], anchors


def _match_windows(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that repeat within a suffix array, plus each distinct window of a split anchor."""
    batch_size = max(1, _SYMBOLS_PER_BATCH // (2 * min_bytes))
    for batch, group_offsets in arrays.rebatch_by_group(
        batches, ["anchor", "part"], batch_size
    ):
        data, offsets = arrays.flatten_binary(batch["data"])
        starts, segment_indices = _sort_windows(data, offsets, group_offsets, min_bytes)
        equal_runs = _find_equal_window_runs(data, starts, min_bytes)
        occurrences = arrays.row_sums(
            1 + batch["copied"].to_numpy(zero_copy_only=False)[segment_indices],
            equal_runs,
        )

        duplicate_starts = np.sort(
            starts[np.repeat(occurrences > 1, np.diff(equal_runs))]
        )
        duplicate_segments = np.searchsorted(offsets, duplicate_starts, "right") - 1
        duplicate_runs = arrays.runs(
            duplicate_segments, duplicate_starts - np.arange(len(duplicate_starts))
        )
        is_split = batch["parts"].to_numpy()[segment_indices[equal_runs[:-1]]] > 1
        distinct_starts = starts[equal_runs[:-1][is_split]]

        positions = np.concatenate(
            [distinct_starts, duplicate_starts[duplicate_runs[:-1]]]
        )
        row_indices = np.searchsorted(offsets, positions, "right") - 1
        high, low = _hash_byte_ranges(data, positions, positions + min_bytes)
        digest_order = np.lexsort(
            [low[: len(distinct_starts)], high[: len(distinct_starts)]]
        )
        digest_runs = arrays.runs(high[digest_order], low[digest_order])
        seen = np.append(
            occurrences[is_split] > 1, np.ones(len(duplicate_runs) - 1, bool)
        )
        seen[digest_order] |= np.repeat(np.diff(digest_runs) > 1, np.diff(digest_runs))
        doc_keys = batch["doc_key"].take(row_indices)
        yield pa.record_batch(
            {
                "doc_key": doc_keys,
                "start": (
                    batch["start"].to_numpy()[row_indices]
                    + positions
                    - offsets[row_indices]
                ).astype(np.int32),
                "windows": np.append(
                    np.ones(len(distinct_starts)), np.diff(duplicate_runs)
                ).astype(np.int32),
                "high": high,
                "low": low,
                "seen": seen,
                "salt": _compute_salts(doc_keys, digest_order[digest_runs[:-1]]),
            }
        )


def _sort_windows(
    data: np.ndarray, offsets: np.ndarray, group_offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and segment index of each window, in suffix array order within each group of segments."""
    group_byte_offsets = offsets[group_offsets]
    symbols = np.insert(data.astype(np.int16) + 1, group_byte_offsets[1:], 0)
    string_offsets = group_byte_offsets + np.arange(len(group_byte_offsets))
    suffix_array = build_suffix_arrays(symbols, string_offsets)
    starts = (suffix_array - arrays.row_indices(string_offsets))[
        symbols[suffix_array] != 0
    ]
    segment_indices = arrays.row_indices(offsets)[starts]
    in_bounds = starts + min_bytes <= offsets[segment_indices + 1]
    return starts[in_bounds], segment_indices[in_bounds]


def _find_equal_window_runs(
    data: np.ndarray, starts: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return the offsets that delimit runs of equal windows."""
    windows = sliding_window_view(data, min_bytes)
    is_boundary = np.ones(len(starts) + 1, bool)
    block_size = max(1, _SYMBOLS_PER_BATCH // min_bytes)
    for block_start in range(0, len(starts), block_size):
        block = windows[starts[block_start : block_start + block_size + 1]]
        is_boundary[block_start + 1 : block_start + len(block)] = (
            block[1:] != block[:-1]
        ).any(axis=1)
    return np.flatnonzero(is_boundary)


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the 128-bit hash of each byte range as two 64-bit halves."""
    substrings = map(
        data.tobytes().__getitem__, map(slice, starts.tolist(), stops.tolist())
    )
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, substrings)), np.int64)
        .reshape(-1, 2)
        .T.copy()
    )


def _compute_salts(
    doc_keys: pa.StructArray, unsalted_indices: np.ndarray
) -> np.ndarray:
    salts = (
        arrays.hash_to_bits(
            doc_keys.field("text_hash").to_numpy() + np.arange(len(doc_keys)), 15
        )
        + 1
    )
    salts[unsalted_indices] = 0
    return salts.astype(np.int32)
