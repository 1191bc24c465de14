"""Cover trees of unit vectors, with a dual-tree traversal that finds all similar pairs.

See Beygelzimer et al., "Cover Trees for Nearest Neighbor" (2006). Each level covers the points
with balls of half the radius of the level above, and a centre stays a centre on all lower levels.
Points are stored in tree order, so each node is a contiguous range that starts with its centre.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from secondbite.llm.buffers import (
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)

# Distances derived from inner products are accurate to about 1e-7. Bounds are padded by this
# tolerance and smaller nodes are split into single points, so rounding never affects pruning.
DISTANCE_TOLERANCE = 1e-6

_BLOCK_SIZE = 128


class TreeLevel(NamedTuple):
    """Node offsets and covering radii for one level. A single-point node has radius 0."""

    offsets: np.ndarray
    radii: np.ndarray


class CoverTree(NamedTuple):
    """Points in tree order, their original input indices, and the levels from the root down."""

    points: np.ndarray
    order: np.ndarray
    levels: list[TreeLevel]

    @classmethod
    def build(cls, points: np.ndarray) -> "CoverTree":
        """Build a tree from one or more unit vectors, skipping levels where no node splits."""
        indices = np.arange(len(points))
        order = indices
        offsets = np.array([0, len(points)])
        scale = 2.0
        levels = []
        while True:
            centre_indices = offsets[offsets_to_segment_ids(offsets)]
            distances = np.linalg.norm(points - points[centre_indices], axis=1)
            radii = np.maximum.reduceat(distances, offsets[:-1])
            levels.append(
                TreeLevel(
                    offsets,
                    np.where(np.diff(offsets) > 1, radii + DISTANCE_TOLERANCE, 0),
                )
            )
            if len(radii) == len(points):
                return cls(points, order, levels)

            scale /= 2
            while scale >= max(radii.max(), DISTANCE_TOLERANCE):
                scale /= 2
            if scale < DISTANCE_TOLERANCE:
                centre_indices = indices
            else:
                for start, end in zip(
                    offsets[:-1][radii > scale], offsets[1:][radii > scale]
                ):
                    centre_indices[start:end] = start + _assign_cover_centres(
                        points[start:end], scale
                    )
            sort_order = np.lexsort((centre_indices != indices, centre_indices))
            points = points[sort_order]
            order = order[sort_order]
            offsets = find_run_offsets(centre_indices[sort_order])

    def level(self, depth: int) -> TreeLevel:
        """Return the level at ``depth``. Below the last level, every point is its own child."""
        return self.levels[min(depth, len(self.levels) - 1)]

    def children(self, depth: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of ``nodes`` and the number of children per node."""
        parent_offsets = self.level(depth).offsets
        child_offsets = self.level(depth + 1).offsets
        first_child = np.searchsorted(child_offsets, parent_offsets[nodes])
        counts = np.searchsorted(child_offsets, parent_offsets[nodes + 1]) - first_child
        return concat_ranges(first_child, counts), counts


def cosine_to_euclidean(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return max(0.0, 2 - 2 * cosine) ** 0.5


def find_similar_ranges(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple]:
    """Yield blocks of (left starts, left ends, right starts, right ends), indexed in tree order.

    Every point in a left range has a similarity of at least ``min_cosine`` to every point in its
    right range, and each such pair appears in exactly one pair of ranges. Both trees are traversed
    together. Recursion stops at a node pair when its radii show that all or none of its point
    pairs meet the threshold.
    """
    max_distance = cosine_to_euclidean(min_cosine)

    def visit(
        depth: int, rows: np.ndarray, columns: np.ndarray, is_candidate: np.ndarray
    ) -> Iterator:
        left_level = left.level(depth)
        right_level = right.level(depth)
        cosines = (
            left.points[left_level.offsets[rows]]
            @ right.points[right_level.offsets[columns]].T
        )
        distances = np.sqrt(np.maximum(2 - 2 * cosines, 0))
        radii = left_level.radii[rows, None] + right_level.radii[columns]
        is_match = is_candidate & np.where(
            radii > 0, distances + radii <= max_distance, cosines >= min_cosine
        )
        if is_match.any():
            row, column = np.nonzero(is_match)
            a, b = rows[row], columns[column]
            yield left_level.offsets[a], left_level.offsets[a + 1], right_level.offsets[
                b
            ], right_level.offsets[b + 1]

        is_candidate = (
            is_candidate & ~is_match & (radii > 0) & (distances - radii <= max_distance)
        )
        del cosines, distances, radii
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows, row_counts = left.children(depth, rows[row_mask])
        columns, column_counts = right.children(depth, columns[column_mask])
        expanded_mask = np.repeat(is_candidate[:, column_mask], column_counts, axis=1)
        parents = np.repeat(np.flatnonzero(row_mask), row_counts)
        for start in range(0, len(rows), _BLOCK_SIZE):
            block = slice(start, start + _BLOCK_SIZE)
            yield from visit(
                depth + 1, rows[block], columns, expanded_mask[parents[block]]
            )

    root = np.zeros(1, np.int64)
    return visit(0, root, root, np.ones((1, 1), bool))


def _assign_cover_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to a centre within ``radius``.

    Centres are more than ``radius`` apart, and point 0 is always a centre.
    """
    min_cosine = 1 - radius**2 / 2
    assignments = np.full(len(points), -1)
    while len(uncovered := np.flatnonzero(assignments < 0)):
        block = uncovered[:_BLOCK_SIZE]
        covers = np.triu(points[block] @ points[block].T >= min_cosine, 1)
        is_centre = np.ones(len(block), bool)
        for i in np.flatnonzero(covers.any(axis=1)):
            if is_centre[i]:
                is_centre &= ~covers[i]
        centres = block[is_centre]
        cosines = points[uncovered] @ points[centres].T
        is_covered = cosines.max(axis=1) >= min_cosine
        assignments[uncovered[is_covered]] = centres[cosines[is_covered].argmax(axis=1)]
        assignments[centres] = centres
    return assignments
