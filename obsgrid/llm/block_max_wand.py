"""Block-max WAND (Ding and Suel, 2011) over one shard, vectorized across a batch of queries.

Each query tracks its current top-k documents. Its threshold is the k-th best score, or a lower bound already
reached by other shards. All posting lists share the same block boundaries, and the cursors of all queries
advance through the blocks together:

1. A query skips a block if the sum of its terms' block maxima is below its threshold.
2. Otherwise it scores its short lists. A document is a pivot if this partial score, plus the block maxima of
   the long lists, reaches the threshold.
3. Only queries with a pivot score the long lists, in single precision and with a margin for rounding error.
4. Documents that may still reach the threshold are scored exactly. Those that reach it enter the top k and
   raise the threshold.

Impacts are integers stored as doubles, so exact sums do not depend on summation order: rounding never
invalidates a bound, and identical documents tie in every shard.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from obsgrid.llm import arrays

# A list is long if it matches at least this fraction of a block's (document, active query) pairs.
# Above that, it is cheaper to score it for all queries at once, as a row of a matrix product.
_LONG_LIST_FRACTION = 1 / 500
# A long list must also contain at least 1 in this many documents, which bounds the matrix by the block size.
_MAX_ROW_SPARSITY = 32
_TERMS_PER_BATCH = 1 << 16
_QUERIES_PER_BATCH = 256


class PostingBlock(NamedTuple):
    """The posting lists of `terms` for one block of documents, as indices into `doc_ids` and their impacts."""

    doc_ids: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray
    places: np.ndarray
    impacts: np.ndarray


class TopHits:
    """The top-`k` `scores` and `doc_ids` of each query. A score of 0 marks an empty slot."""

    def __init__(self, floors: np.ndarray, k: int) -> None:
        self._floors = np.maximum(floors, 1)
        self.scores = np.zeros((len(floors), k))
        self.doc_ids = np.zeros((len(floors), k), np.int64)
        self.roughly_scored = self.fully_scored = 0

    def thresholds(self, queries: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the minimum score needed to enter each query's top k. Ties go to the smaller document id."""
        return np.maximum(self.scores[queries, -1], self._floors[queries])

    def offer(
        self, queries: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a matrix of exact scores, with a row per query and a column per document, into the top k."""
        self.fully_scored += scores.size
        k = self.scores.shape[1]
        thresholds = self.thresholds(queries)
        qualifying = np.flatnonzero(scores.max(axis=1, initial=0) >= thresholds)
        queries = queries[qualifying]
        scores = scores[qualifying]
        thresholds = thresholds[qualifying]
        if scores.shape[1] > k:
            thresholds = np.maximum(thresholds, np.partition(scores, -k)[:, -k])
        rows, columns = np.divmod(
            np.flatnonzero(scores >= thresholds[:, None]), len(doc_ids)
        )
        all_scores = np.append(self.scores[queries], scores[rows, columns])
        all_ids = np.append(self.doc_ids[queries], doc_ids[columns])
        all_rows = np.append(np.repeat(np.arange(len(queries)), k), rows)
        order = np.lexsort([all_ids, -all_scores, all_rows])
        top_k = order[arrays.runs(all_rows[order])[:-1, None] + np.arange(k)]
        self.scores[queries], self.doc_ids[queries] = all_scores[top_k], all_ids[top_k]


def search_top_k(
    blocks: Iterable[PostingBlock],
    terms: np.ndarray,
    offsets: np.ndarray,
    k: int,
    floors: np.ndarray | None = None,
) -> TopHits:
    """Return each query's top-k documents that score at least its floor.

    A query's terms must be distinct and use the same term ids as the blocks.
    """
    hits = TopHits(np.zeros(len(offsets) - 1) if floors is None else floors, k)
    query_freqs = np.bincount(terms)
    query_sizes = np.diff(offsets)
    for block in blocks:
        # List 0 is an empty sentinel for all terms missing from the block.
        term_to_list = np.zeros(len(query_freqs), np.int64)
        term_to_list[block.terms] = np.arange(1, len(block.terms) + 1)
        list_ids = term_to_list[terms]
        maxima = np.append(0, np.maximum.reduceat(block.impacts, block.offsets[:-1]))
        is_active = arrays.row_sums(maxima[list_ids], offsets) >= hits.thresholds()
        active = np.flatnonzero(is_active)
        list_ids = list_ids[np.repeat(is_active, query_sizes)]
        sizes = query_sizes[active]
        active_offsets = arrays.sizes_to_offsets(query_sizes[active])
        lists = _Lists(block, maxima, query_freqs[block.terms] / max(1, len(active)))
        for batch in arrays.slice_by_size(
            np.maximum(sizes, _TERMS_PER_BATCH // _QUERIES_PER_BATCH), _TERMS_PER_BATCH
        ):
            batch_list_ids = list_ids[
                active_offsets[batch.start] : active_offsets[batch.stop]
            ]
            _search_block(hits, active[batch], lists, batch_list_ids, sizes[batch])
    return hits


def _search_block(
    hits: TopHits,
    queries: np.ndarray,
    lists: "_Lists",
    list_ids: np.ndarray,
    query_sizes: np.ndarray,
) -> None:
    """Run steps 2 to 4 on one block for a batch of queries, whose terms map to the posting lists `list_ids`."""
    k = hits.scores.shape[1]
    thresholds = hits.thresholds(queries)
    partial_scores = lists.read_short(list_ids, query_sizes)
    long_upper_bounds = arrays.row_sums(
        lists.long_maxima[list_ids], arrays.sizes_to_offsets(query_sizes)
    )
    has_pivot = partial_scores.max(axis=1) + long_upper_bounds >= thresholds
    rows = np.flatnonzero(has_pivot)
    long_mask = lists.long_wanted(
        list_ids[np.repeat(has_pivot, query_sizes)], query_sizes[rows]
    )
    approx_scores = long_mask @ lists.rough_impacts
    approx_scores += partial_scores[rows].astype(np.float32)
    hits.roughly_scored += approx_scores.size

    candidates = np.flatnonzero(
        approx_scores.max(axis=1) >= thresholds[rows] * lists.margin
    )
    if not len(candidates):
        return
    rows = rows[candidates]
    long_mask = long_mask[candidates]
    approx_scores = approx_scores[candidates]
    thresholds = thresholds[rows]
    if approx_scores.shape[1] > k:
        thresholds = np.maximum(
            thresholds,
            np.partition(approx_scores, -k)[:, -k].astype(np.float64) * lists.margin,
        )
    columns = np.flatnonzero(
        (approx_scores >= (thresholds * lists.margin)[:, None]).any(axis=0)
    )
    exact_scores = (
        long_mask @ lists.long_impacts[columns].T
        + partial_scores[np.ix_(rows, columns)]
    )
    hits.offer(queries[rows], lists.doc_ids[columns], exact_scores)


class _Lists:
    """A block's posting lists: short ones as sparse postings, long ones in a dense matrix whose list 0 is empty.

    `margin` bounds the rounding error: the approximate and exact scores are each at least `margin` times the other.
    """

    def __init__(
        self, block: PostingBlock, maxima: np.ndarray, query_fractions: np.ndarray
    ) -> None:
        self.doc_ids = block.doc_ids
        self._impacts = block.impacts
        self._places = block.places.astype(np.min_scalar_type(len(block.doc_ids)))
        self._starts = np.append(0, block.offsets[:-1])
        sizes = np.diff(block.offsets, prepend=0)
        pair_fractions = sizes * np.append(0, query_fractions) / len(block.doc_ids)
        is_long = (pair_fractions >= _LONG_LIST_FRACTION) & (
            sizes >= len(block.doc_ids) / _MAX_ROW_SPARSITY
        )
        self._short_sizes = sizes * ~is_long
        self._long_numbers = np.cumsum(is_long) * is_long
        self.long_maxima = maxima * is_long
        postings = arrays.concat_ranges(self._starts[is_long], sizes[is_long])
        columns = np.repeat(self._long_numbers[is_long], sizes[is_long])
        self.long_impacts = np.zeros(
            (len(block.doc_ids), 1 + np.count_nonzero(is_long))
        )
        self.long_impacts[block.places[postings], columns] = block.impacts[postings]
        self.rough_impacts = self.long_impacts.astype(np.float32).T
        self.margin = max(
            0.0, 1 - (len(self.rough_impacts) + 2) * float(np.finfo(np.float32).eps)
        )

    def read_short(self, list_ids: np.ndarray, query_sizes: np.ndarray) -> np.ndarray:
        """Return the partial scores from the short lists, with a row per query and a column per document."""
        n_queries = len(query_sizes)
        n_docs = len(self.doc_ids)
        sizes = self._short_sizes[list_ids]
        postings_per_query = arrays.row_sums(
            sizes, arrays.sizes_to_offsets(query_sizes)
        )
        short = np.flatnonzero(sizes > 0)
        postings = arrays.concat_ranges(self._starts[list_ids[short]], sizes[short])
        flat_indices = np.repeat(np.arange(n_queries) * n_docs, postings_per_query)
        flat_indices += self._places[postings]
        return np.bincount(
            flat_indices, self._impacts[postings], n_queries * n_docs
        ).reshape(-1, n_docs)

    def long_wanted(self, list_ids: np.ndarray, query_sizes: np.ndarray) -> np.ndarray:
        """Return an indicator matrix with a row per query and a 1 for each long list that the query uses."""
        mask = np.zeros((len(query_sizes), len(self.rough_impacts)), np.float32)
        flat_indices = np.repeat(
            np.arange(len(query_sizes)) * len(self.rough_impacts), query_sizes
        )
        flat_indices += self._long_numbers[list_ids]
        mask.reshape(-1)[flat_indices] = 1
        return mask
