"""Exact batch nearest-neighbour search using a geometric near-neighbour access tree (GNAT; Brin, 1995).

Each node picks a few widely separated entries as split points and assigns every other entry to the subtree of
the nearest one. For each pair of split point and subtree, it stores the range of distances between them. By the
triangle inequality, a query point's distance to one split point then bounds its distance to every subtree.

Squared distances are exact integers, and they alone determine the nearest entry. The square roots used in the
bounds are rounded outwards, and a subtree is pruned only if it is strictly farther than the best entry so far,
so tied entries are never pruned.
"""

from typing import NamedTuple

import numpy as np

# Safety factors, well above the combined rounding error of integer conversion, square root and subtraction.
_DOWN, _UP = 1 - 2.0**-40, 1 + 2.0**-40


class Node(NamedTuple):
    """A tree node. `least[i, j]` and `most[i, j]` bound the distances from split point i to subtree j.

    The bounds also cover subtree j's own split point.
    """

    splits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    children: list["Node | None"]


class NearestNeighbours(NamedTuple):
    """Each point's nearest `entry` and `squared` distance, plus the number of distances computed (`measured`)."""

    entry: np.ndarray
    squared: np.ndarray
    measured: int


class Gnat:
    """A GNAT index over the rows of an integer matrix, with up to `degree` split points per node."""

    def __init__(self, entries: np.ndarray, degree: int = 8) -> None:
        self.entries, self.degree = entries, degree
        # Deduplicate the entries: ties go to the lowest index, so only the first copy can be returned.
        self.root = self._build(
            np.sort(np.unique(entries, axis=0, return_index=True)[1])
        )

    def nearest(self, points: np.ndarray) -> NearestNeighbours:
        """Return each point's nearest entry by squared Euclidean distance. Ties go to the lowest index."""
        result = NearestNeighbours(
            np.zeros(len(points), np.int64),
            np.full(len(points), np.iinfo(np.int64).max),
            0,
        )
        return result._replace(
            measured=self._search(self.root, points, np.arange(len(points)), result)
        )

    def _build(self, members: np.ndarray) -> Node | None:
        if not len(members):
            return None
        split_positions, sq_dists = [0], []
        for _ in range(min(self.degree, len(members))):
            sq_dists.append(
                _squared_distances(
                    self.entries[members], self.entries[members[split_positions[-1]]]
                )
            )
            split_positions.append(np.min(sq_dists, axis=0).argmax())
        splits = members[split_positions[:-1]]
        assignments = np.argmin(sq_dists, axis=0)
        distances = np.sqrt(sq_dists)
        subtrees = [assignments == i for i in range(len(splits))]
        return Node(
            splits,
            np.column_stack([distances[:, subtree].min(axis=1) for subtree in subtrees])
            * _DOWN,
            np.column_stack([distances[:, subtree].max(axis=1) for subtree in subtrees])
            * _UP,
            [
                self._build(np.setdiff1d(members[subtree], splits))
                for subtree in subtrees
            ],
        )

    def _search(
        self,
        node: Node,
        points: np.ndarray,
        rows: np.ndarray,
        result: NearestNeighbours,
    ) -> int:
        """Update `result` in place for these rows, and return the number of distances computed."""
        if not len(rows):
            return 0
        queries = points.take(rows, axis=0)
        best_entry = result.entry[rows]
        best_sq = result.squared[rows]
        lower_bounds = np.zeros((len(rows), len(node.splits)))
        n_distances = 0
        for i, split in enumerate(node.splits):
            active = np.flatnonzero(lower_bounds[:, i] <= np.sqrt(best_sq) * _UP)
            if not len(active):
                continue
            n_distances += len(active)
            sq_dists = _squared_distances(
                queries.take(active, axis=0), self.entries[split]
            )
            prev_sq = best_sq[active]
            improved = np.flatnonzero(
                (sq_dists < prev_sq)
                | (sq_dists == prev_sq) & (split < best_entry[active])
            )
            best_entry[active[improved]], best_sq[active[improved]] = (
                split,
                sq_dists[improved],
            )
            distance = np.sqrt(sq_dists)[:, None]
            bounds = np.maximum(
                distance * _DOWN - node.most[i], node.least[i] - distance * _UP
            )
            lower_bounds[active] = np.maximum(
                lower_bounds.take(active, axis=0), bounds, out=bounds
            )
        result.entry[rows], result.squared[rows] = best_entry, best_sq

        # Search each point's most promising subtree first, since the result prunes most of the others.
        first_child = lower_bounds.argmin(axis=1)
        for is_first_pass in (True, False):
            for i, child in enumerate(node.children):
                if child is not None:
                    pending = np.flatnonzero((first_child == i) == is_first_pass)
                    pending = pending[
                        lower_bounds[pending, i]
                        <= np.sqrt(result.squared[rows[pending]]) * _UP
                    ]
                    n_distances += self._search(child, points, rows[pending], result)
        return n_distances


def _squared_distances(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    diffs = points - entry
    return np.einsum("ij,ij->i", diffs, diffs)
