"""Benchmark contamination detection using greedy string tiling (Wise, 1993).

A tile is a contiguous run of words shared by a benchmark item and a document. The longest is marked first, then
the longest among the unmarked words, and so on. Tiles may appear in any order, so an item is detected even if
its sentences were reordered or interleaved with other text. Matching ignores case and punctuation.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    transform,
    xxhash64,
)

from obsgrid.llm import arrays
from obsgrid.llm.frames import (
    left_join_as_struct,
    doc_key,
    valid_utf8_text,
    with_temp_column,
    with_result_columns,
)
from obsgrid.llm.tokens import hash_tokens
from obsgrid.session import checkpoint

_BATCH_BYTES = 2 << 20
_PART_BYTES = 16 << 20
_JOIN_BATCH_SIZE = 1 << 21
_PREFILTER_BITS = 22
_TILE_TYPE = pa.struct(dict.fromkeys(["item_start", "doc_start", "words"], pa.int64()))
_OVERLAP_TYPE = pa.struct(
    {"item_id": pa.int64(), "coverage": pa.float64(), "tiles": pa.list_(_TILE_TYPE)}
)
_OVERLAPS_SCHEMA = (
    "array<struct<item_id: long, coverage: double, "
    "tiles: array<struct<item_start: long, doc_start: long, words: long>>>>"
)

# (start in the item, start in the document, length), all measured in words.
Tile = tuple[int, int, int]


class _MatchThresholds(NamedTuple):
    min_tile: int
    min_coverage: float
    min_words: int
    shortest_item: int


class _ItemIndex(NamedTuple):
    """Benchmark items as hashed words, with an inverted index from each seed (`tile`-word n-gram) to its items."""

    tile: int
    ids: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    seeds: np.ndarray
    holders: np.ndarray
    holder_offsets: np.ndarray


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile: int = 4,
    min_coverage: float = 0.5,
    part_bytes: int = _PART_BYTES,
    min_words: int = 8,
    shortest_item: int = 3,
) -> DataFrame:
    """Add a `contaminated` flag, the number of matching items (`n_items`), and the best match to each document.

    `item_id` and `coverage` describe the item with the highest coverage, with ties going to the smallest id;
    they are null and 0 for a clean document. Null or empty text is clean, as is any text if the benchmark is
    empty. Duplicate rows get identical results, and ids may be null. See `find_overlaps` for the parameters.

    The first benchmark partition is matched map-side. Only matches from additional partitions need a join.
    """

    def to_sort_key(overlap: Column) -> Column:
        return struct(
            (-overlap["coverage"]).alias("lack"), overlap["item_id"].alias("item_id")
        )

    thresholds = _MatchThresholds(min_tile, min_coverage, min_words, shortest_item)
    first_part, *other_parts = _parts(benchmark, part_bytes)
    df, overlaps = with_temp_column(docs, _overlaps_column(first_part, thresholds))
    matches = transform(overlaps, to_sort_key)
    if other_parts:
        overlaps_df = _compute_overlaps(docs, other_parts, thresholds)
        matches_df = overlaps_df.groupBy("doc_key").agg(
            collect_set(to_sort_key(col("overlap"))).alias("found")
        )
        df, joined = left_join_as_struct(df, doc_key(), matches_df.hint("shuffle_hash"))
        matches = concat(matches, coalesce(joined["found"], array()))
    best_match = array_min(matches)
    results = {
        "contaminated": F.size(matches) > 0,
        "coverage": coalesce(-best_match["lack"], lit(0.0)),
        "item_id": best_match["item_id"],
        "n_items": F.size(array_distinct(matches["item_id"])).cast("long"),
    }
    return with_result_columns(df, docs, results)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile: int = 4,
    min_coverage: float = 0.5,
    part_bytes: int = _PART_BYTES,
    min_words: int = 8,
    shortest_item: int = 3,
) -> DataFrame:
    """Return `doc_key`, `item_id`, `coverage` and `tiles` for each matching pair of document row and item.

    `benchmark` has an integer `item_id` and a `text` column. Coverage is the fraction of the item's words in
    tiles of at least `min_tile` words, and must reach `min_coverage`. The tiles must also total `min_words`
    words, or all of a shorter item, so that a common opening phrase is not enough. An item shorter than
    `min_tile` must match in full. Items with fewer than `shortest_item` words, including null ones, never
    match. Duplicate items count once.

    Every n-gram of `min_tile` words is a seed. The items' seeds are sent to the tasks and joined map-side with
    the documents' seeds, so the corpus is not shuffled. A benchmark larger than `part_bytes` is split into
    partitions of about that size, each of which needs its own pass over the corpus.
    """
    thresholds = _MatchThresholds(min_tile, min_coverage, min_words, shortest_item)
    overlaps_df = _compute_overlaps(docs, _parts(benchmark, part_bytes), thresholds)
    return overlaps_df.select("doc_key", "overlap.*")


def greedy_string_tiling(
    item: np.ndarray, doc: np.ndarray, min_tile: int
) -> list[Tile]:
    """Return the tiles shared by an item and a document, longest first.

    Ties go to the earliest match in the item, then to the earliest in the document. The longest remaining
    match is found by binary search on its length, with one Karp-Rabin pass per length tried.
    """
    item_marked = np.zeros(len(item), bool)
    doc_marked = np.zeros(len(doc), bool)

    def find_first_match(length: int) -> Tile | None:
        item_starts, item_hashes = _hash_unmarked_windows(item, item_marked, length)
        doc_starts, doc_hashes = _hash_unmarked_windows(doc, doc_marked, length)
        is_shared = arrays.find(np.sort(doc_hashes), item_hashes) >= 0
        for item_start, item_hash in zip(
            item_starts[is_shared], item_hashes[is_shared], strict=True
        ):
            for doc_start in doc_starts[doc_hashes == item_hash]:
                if np.array_equal(
                    item[item_start : item_start + length],
                    doc[doc_start : doc_start + length],
                ):
                    return int(item_start), int(doc_start), length
        return None

    tiles, longest = [], len(doc)
    while (longest := min(longest, int((~item_marked).sum()))) >= min_tile:
        best, low, high, length = None, min_tile, longest, longest
        while low <= high:
            if match := find_first_match(length):
                best, low = match, length + 1
            else:
                high = length - 1
            length = (low + high) // 2
        if not best:
            break
        item_start, doc_start, longest = best
        item_marked[item_start : item_start + longest] = doc_marked[
            doc_start : doc_start + longest
        ] = True
        tiles.append(best)
    return tiles


def _hash_unmarked_windows(
    words: np.ndarray, marked: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    marked_prefix_sums = arrays.sizes_to_offsets(marked)
    starts = np.flatnonzero(marked_prefix_sums[length:] == marked_prefix_sums[:-length])
    return starts, arrays.rolling_hashes(words, length)[starts]


def _filter_windows_within_texts(
    starts: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Drop windows that cross a text boundary, returning the remaining starts and their text indices."""
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + length <= offsets[rows + 1]
    return starts[in_bounds], rows[in_bounds]


def _index_items(items: pa.Table, thresholds: _MatchThresholds) -> list[_ItemIndex]:
    """Build one index per seed length: `min_tile`, and the length of each item shorter than that."""
    words, offsets = hash_tokens(items["text"].combine_chunks(), marks=False)
    lengths = np.diff(offsets)
    ids = items["item_id"].combine_chunks()
    indexes = []
    seed_lens = np.minimum(lengths, thresholds.min_tile) * (
        lengths >= thresholds.shortest_item
    )
    for seed_len in np.unique(seed_lens[seed_lens > 0]).tolist():
        hashes = arrays.rolling_hashes(words, seed_len)
        starts, item_rows = _filter_windows_within_texts(
            np.argsort(hashes), offsets, seed_len
        )
        starts = starts[seed_lens[item_rows] == seed_len]
        item_rows = item_rows[seed_lens[item_rows] == seed_len]
        run_offsets = arrays.runs(hashes[starts])
        indexes.append(
            _ItemIndex(
                seed_len,
                ids,
                words,
                offsets,
                hashes[starts[run_offsets[:-1]]],
                item_rows,
                run_offsets,
            )
        )
    return indexes


def _find_candidate_pairs(
    words: np.ndarray,
    offsets: np.ndarray,
    index: _ItemIndex,
    min_tile: int,
    min_coverage: float,
) -> Iterator[tuple[int, int]]:
    """Yield the (document, item) pairs that share enough seeds to possibly reach `min_coverage`."""
    hashes = arrays.rolling_hashes(words, min_tile)
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[arrays.hash_to_bits(index.seeds, _PREFILTER_BITS)] = True
    candidate_starts = np.flatnonzero(
        prefilter[arrays.hash_to_bits(hashes, _PREFILTER_BITS)]
    )
    starts, docs = _filter_windows_within_texts(candidate_starts, offsets, min_tile)
    seeds = arrays.find(index.seeds, hashes[starts])
    docs, seeds = np.divmod(
        np.unique((docs * len(index.seeds) + seeds)[seeds >= 0]), len(index.seeds)
    )
    fan_out = index.holder_offsets[seeds + 1] - index.holder_offsets[seeds]
    doc_offsets = arrays.runs(docs)
    for batch in arrays.slice_by_size(
        arrays.row_sums(fan_out, doc_offsets), _JOIN_BATCH_SIZE
    ):
        hits = slice(doc_offsets[batch.start], doc_offsets[batch.stop])
        item_rows = index.holders[
            arrays.concat_ranges(index.holder_offsets[seeds[hits]], fan_out[hits])
        ]
        pair_keys = np.repeat(docs[hits], fan_out[hits]) * len(index.ids) + item_rows
        pairs, n_shared = np.unique(pair_keys, return_counts=True)
        doc, item = np.divmod(pairs, len(index.ids))
        is_candidate = (
            n_shared * min_tile / (index.offsets[item + 1] - index.offsets[item])
            >= min_coverage
        )
        yield from zip(
            doc[is_candidate].tolist(), item[is_candidate].tolist(), strict=True
        )


def _make_tiler(doc: np.ndarray, min_tile: int) -> Callable[[np.ndarray], list[Tile]]:
    """Return a function that tiles an item against only the spans its seeds match, however long `doc` is."""
    hashes = arrays.rolling_hashes(doc, min_tile)
    order = np.argsort(hashes)
    hashes = hashes[order]

    def tile_item(item: np.ndarray) -> list[Tile]:
        seeds = np.unique(arrays.rolling_hashes(item, min_tile))
        starts, stops = (
            np.searchsorted(hashes, seeds, side) for side in ("left", "right")
        )
        positions = np.unique(
            order[arrays.concat_ranges(starts, stops - starts), None]
            + np.arange(min_tile)
        )
        # Insert a sentinel 0, which matches no word, so that tiles cannot span a gap.
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        excerpt, positions = np.insert(doc[positions], gaps, 0), np.insert(
            positions, gaps, 0
        )
        return [
            (start, int(positions[i]), n)
            for start, i, n in greedy_string_tiling(item, excerpt, min_tile)
        ]

    return tile_item


def _find_text_overlaps(
    texts: pa.Array, indexes: list[_ItemIndex], thresholds: _MatchThresholds
) -> pa.Array:
    """Return the list of benchmark overlaps for each text."""
    words, offsets = hash_tokens(texts, marks=False)
    overlaps = [[] for _ in range(len(texts))]
    for index in indexes:
        candidates = _find_candidate_pairs(
            words, offsets, index, index.tile, thresholds.min_coverage
        )
        for doc, pairs in groupby(candidates, itemgetter(0)):
            tile_item = _make_tiler(words[offsets[doc] : offsets[doc + 1]], index.tile)
            for _, item in pairs:
                item_words = index.words[index.offsets[item] : index.offsets[item + 1]]
                tiles, length = tile_item(item_words), len(item_words)
                covered = sum(size for *_, size in tiles)
                if covered / length >= thresholds.min_coverage and covered >= min(
                    thresholds.min_words, length
                ):
                    overlaps[doc].append(
                        (index.ids[item].as_py(), covered / length, tiles)
                    )
    return pa.array(overlaps, pa.list_(_OVERLAP_TYPE))


def _parts(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into one or more DataFrames of about `part_bytes` each."""
    items = checkpoint(
        benchmark.select(col("item_id").cast("long"), valid_utf8_text()).distinct()
    )
    (total_bytes,) = items.agg(F.sum(octet_length("text") + 16)).first()
    n_parts = 1 + (total_bytes or 0) // part_bytes
    part_id = pmod(xxhash64("item_id", "text"), lit(n_parts))
    return [items.filter(part_id == part) for part in range(n_parts)]


def _overlaps_column(part: DataFrame, thresholds: _MatchThresholds) -> Column:
    """Return a column of the overlaps between a row's `text` and the items in one benchmark partition."""
    if thresholds.min_tile < 1 or not 0 < thresholds.min_coverage <= 1:
        raise ValueError(
            "min_tile must be positive, and min_coverage above 0 and at most 1"
        )
    indexes = _index_items(part.toArrow(), thresholds)

    @arrow_udf(_OVERLAPS_SCHEMA)
    def overlaps(texts: pa.Array) -> pa.Array:
        batches = arrays.slice_texts(texts, _BATCH_BYTES)
        return pa.concat_arrays(
            [
                _find_text_overlaps(texts[batch], indexes, thresholds)
                for batch in batches
            ]
        )

    # Mark the UDF nondeterministic so that a filter on its result does not make Spark evaluate it twice.
    return overlaps.asNondeterministic()(valid_utf8_text())


def _compute_overlaps(
    docs: DataFrame, parts: list[DataFrame], thresholds: _MatchThresholds
) -> DataFrame:
    """Return (`doc_key`, `overlap`) rows, computed per benchmark partition to hold one index in memory at a time."""

    def compute_part_overlaps(part: DataFrame) -> DataFrame:
        overlaps_df = docs.select(
            doc_key(), _overlaps_column(part, thresholds).alias("overlaps")
        )
        return checkpoint(
            overlaps_df.select("doc_key", explode("overlaps").alias("overlap"))
        )

    return reduce(DataFrame.union, map(compute_part_overlaps, parts))
