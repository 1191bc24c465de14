"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Nodes are numbered by descending level, so layer l holds nodes 0 to n_l - 1 and node 0 is the
entry point. A layer is one flat array with a fixed number of neighbours per node, padded with -1.
Points lie on the unit sphere, where a larger inner product means a smaller distance. Insertions
and searches are batched, with one array operation per step.
"""

from typing import NamedTuple

import numpy as np

from secondbite.llm.buffers import offsets_to_segment_ids, find_run_offsets

_BATCH_SIZE = 256
_EXPANDED_PER_STEP = 4


class Graph(NamedTuple):
    """The indexed points and each layer's adjacency array, bottom layer first."""

    points: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam_width: int) -> "Graph":
        """Build the graph. Points must be in random order, since position determines their level.

        Each layer holds 1 / ``degree`` of the nodes in the layer below. A new node gets ``degree``
        neighbours from the top ``beam_width`` candidates, and may have up to ``2 * degree`` in the
        bottom layer.
        """
        layers = [np.full((len(points), 2 * degree), -1, np.int32)]
        while len(layers[-1]) >= 2 * degree:
            layers.append(np.full((len(layers[-1]) // degree, degree), -1, np.int32))
        graph, num_inserted = cls(points, layers), 1
        for level in reversed(range(len(layers))):
            while num_inserted < len(layers[level]):
                end = min(
                    num_inserted + _BATCH_SIZE, 2 * num_inserted, len(layers[level])
                )
                graph._insert(np.arange(num_inserted, end), level, degree, beam_width)
                num_inserted = end
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the approximate top ``beam_width`` nodes by inner product for each query.

        Results are unordered and padded with -1.
        """
        candidates = np.zeros((len(queries), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            candidates = self._walk(
                level, queries, candidates, 1 if level else beam_width
            )
        return candidates

    def _insert(
        self, new_nodes: np.ndarray, top_level: int, degree: int, beam_width: int
    ) -> None:
        points = self.points[new_nodes]
        # Compare nodes within the batch directly, since they are not yet reachable in the graph.
        batch_neighbours = new_nodes[
            np.argsort(-points @ points.T, axis=1)[:, : degree + 1]
        ]
        candidates = np.zeros((len(new_nodes), 1), np.int32)
        for level in reversed(range(len(self.layers))):
            candidates = self._walk(
                level, points, candidates, 1 if level > top_level else beam_width
            )
            if level <= top_level:
                neighbours = self._diverse(
                    new_nodes, np.hstack([candidates, batch_neighbours]), degree
                )
                self.layers[level][new_nodes, : neighbours.shape[1]] = neighbours
                self._link_back(self.layers[level], new_nodes, neighbours)

    def _walk(
        self, level: int, queries: np.ndarray, nodes: np.ndarray, beam_width: int
    ) -> np.ndarray:
        """Search one layer best-first from ``nodes`` until the top ``beam_width`` are expanded."""
        layer = self.layers[level]
        rows = np.arange(len(queries))[:, None]
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = visited[rows, nodes] = True
        scores = self._scores(queries, nodes)
        frontier = scores.copy()
        while (frontier > -np.inf).any():
            discovered = []
            for _ in range(min(beam_width, _EXPANDED_PER_STEP)):
                best = frontier.argmax(axis=1, keepdims=True)
                neighbours = np.where(
                    frontier[rows, best] > -np.inf, layer[nodes[rows, best][:, 0]], -1
                )
                frontier[rows, best] = -np.inf
                discovered.append(np.where(visited[rows, neighbours], -1, neighbours))
                visited[rows, neighbours] = True
            neighbours = _trim_padding(np.hstack(discovered))
            neighbour_scores = self._scores(queries, neighbours)
            nodes = np.hstack([nodes, neighbours])
            scores = np.hstack([scores, neighbour_scores])
            frontier = np.hstack([frontier, neighbour_scores])
            if nodes.shape[1] > beam_width:
                top_k = np.argpartition(-scores, beam_width - 1, axis=1)[:, :beam_width]
                nodes = nodes[rows, top_k]
                scores = scores[rows, top_k]
                frontier = frontier[rows, top_k]
        return nodes

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        inner_products = (self.points.take(nodes, axis=0) @ queries[:, :, None])[
            :, :, 0
        ]
        return np.where(nodes >= 0, inner_products, -np.inf)

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours using the HNSW diversity heuristic.

        Prefer candidates closer to the node than to any selected neighbour, then fill the
        remaining slots with the nearest of the rest.
        """
        rows = np.arange(len(nodes))[:, None]
        candidates = np.sort(
            np.where(candidates == nodes[:, None], -1, candidates), axis=1
        )
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
        candidates = _trim_padding(candidates)
        scores = self._scores(self.points[nodes], candidates)
        order = np.argsort(-scores, axis=1)
        candidates = candidates[rows, order]
        scores = scores[rows, order]

        points = self.points.take(candidates, axis=0)
        # Points that are equal within rounding error prune each other, but no other candidates.
        tolerance = 8 * np.finfo(scores.dtype).eps
        thresholds = np.minimum(scores + tolerance, 1 - tolerance)
        dominates = points @ points.transpose(0, 2, 1) > thresholds[:, None, :]
        is_pruned = candidates < 0
        for i in range(candidates.shape[1] - 1):
            is_selected = ~is_pruned[:, i, None]
            is_pruned[:, i + 1 :] |= is_selected & dominates[:, i, i + 1 :]
        return candidates[
            rows, np.argsort(is_pruned, axis=1, kind="stable")[:, :max_neighbours]
        ]

    def _link_back(
        self, layer: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges by reselecting each neighbour's edges from existing and new nodes."""
        sources, slots = np.nonzero(neighbours >= 0)
        order = np.argsort(neighbours[sources, slots], kind="stable")
        sources, targets = new_nodes[sources[order]], neighbours[sources, slots][order]
        group_offsets = find_run_offsets(targets)
        group_ids = offsets_to_segment_ids(group_offsets)
        group_sizes = np.diff(group_offsets)
        candidates = np.full((len(group_sizes), group_sizes.max()), -1, np.int32)
        candidates[group_ids, np.arange(len(group_ids)) - group_offsets[group_ids]] = (
            sources
        )

        # Batch nodes with similar candidate counts to reduce padding.
        size_order = np.argsort(group_sizes)
        for block in np.split(
            size_order, range(_BATCH_SIZE, len(size_order), _BATCH_SIZE)
        ):
            nodes = targets[group_offsets[block]]
            selected = self._diverse(
                nodes, np.hstack([layer[nodes], candidates[block]]), layer.shape[1]
            )
            layer[nodes, : selected.shape[1]] = selected


def augment_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Scale all vectors by a common factor and append a coordinate that gives each unit norm.

    This preserves the inner product ranking for a query whose extra coordinate is 0, reducing
    maximum inner product search to nearest neighbour search (Bachrach et al., 2014).
    """
    scaled = vectors / np.abs(vectors).max()
    squared_norms = np.square(scaled).sum(axis=1, keepdims=True)
    augmented = np.hstack([scaled, np.sqrt(squared_norms.max() - squared_norms)])
    # If one norm is far larger, the other vectors cluster at the pole, too close for float32.
    dtype = (
        np.float32
        if np.median(squared_norms) > 0.01 * squared_norms.max()
        else np.float64
    )
    return (augmented / np.sqrt(squared_norms.max())).astype(dtype)


def _trim_padding(nodes: np.ndarray) -> np.ndarray:
    """Sort each row in descending order and drop the columns that contain only padding."""
    return -np.sort(-nodes, axis=1)[:, : np.count_nonzero(nodes >= 0, axis=1).max()]
