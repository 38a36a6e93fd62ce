"""A hierarchical navigable small-world (HNSW) index over the vectors of one shard.

Implements Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
hierarchical navigable small world graphs" (2018). Search is vectorized across queries, so each
step takes a few array operations, and nodes are inserted in batches.

Nodes are numbered in random order, and each layer contains a prefix of them. A layer is therefore
a plain adjacency array with one row of neighbours per node, and node 0 is the entry point.
"""

import numpy as np

from cabgrid.llm.arrays import index_in_run

NO_NODE = -1
BATCH = 256


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _top_k_by_distance(
    k: int, distances: np.ndarray, *arrays: np.ndarray
) -> list[np.ndarray]:
    order = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return [np.take_along_axis(array, order, axis=1) for array in (distances, *arrays)]


class SmallWorld:
    """An HNSW index: vectors and `NO_NODE`-padded adjacency arrays, base layer first."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "SmallWorld":
        """Build the index, linking each vector to up to `degree` of its `beam` nearest candidates.

        Reverse edges can bring a node's total to `2 * degree` neighbours.
        """
        sizes = [len(vectors)]
        while sizes[-1] > degree:
            sizes.append(sizes[-1] // degree)
        graph = cls(vectors, [])
        layer = np.full((1, 2 * degree), NO_NODE, np.int32)
        for size in reversed(sizes):
            num_inserted = len(layer)
            layer = np.pad(
                layer, ((0, size - num_inserted), (0, 0)), constant_values=NO_NODE
            )
            graph.layers.insert(0, layer)
            for start in range(num_inserted, size, BATCH):
                graph._insert(np.arange(start, min(start + BATCH, size)), degree, beam)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return squared distances and nodes of each query's top `beam` matches, nearest first."""
        entry_points = np.zeros(len(queries), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points = self._walk(layer, queries, entry_points, 1)[1][:, 0]
        return self._walk(self.layers[0], queries, entry_points, beam)

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam search one layer, expanding the nearest unexpanded node until none remain."""
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        distances = np.full(nodes.shape, np.inf)
        nodes[:, 0], distances[:, 0] = entry_points, _squared_norms(
            self.vectors[entry_points] - queries
        )
        unexpanded = nodes != NO_NODE
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = visited[np.arange(len(queries)), entry_points] = True
        while len(rows := unexpanded.any(axis=1).nonzero()[0]):
            nearest = unexpanded[rows].argmax(axis=1)
            unexpanded[rows, nearest] = False
            neighbours = layer[nodes[rows, nearest]]
            is_new = ~visited[rows[:, None], neighbours]
            visited[rows[:, None], neighbours] = True
            differences = self.vectors[neighbours[is_new]]
            differences -= queries[np.repeat(rows, is_new.sum(axis=1))]
            neighbour_distances = np.full(neighbours.shape, np.inf)
            neighbour_distances[is_new] = _squared_norms(differences)
            distances[rows], nodes[rows], unexpanded[rows] = _top_k_by_distance(
                beam,
                np.hstack([distances[rows], neighbour_distances]),
                np.hstack([nodes[rows], neighbours]),
                np.hstack([unexpanded[rows], is_new]),
            )
        return distances, nodes

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select up to `k` neighbours per node, each closer to it than to any already selected."""
        offsets = self.vectors[candidates] - self.vectors[nodes, None]
        distances = np.where(candidates == NO_NODE, np.inf, _squared_norms(offsets))
        prune_mask = distances[:, :, None] < 2 * offsets @ offsets.transpose(0, 2, 1)
        selected = np.full((len(nodes), k), NO_NODE, np.int32)
        rows = np.arange(len(nodes))
        for slot in range(k):
            nearest = distances.argmin(axis=1)
            has_candidate = np.isfinite(distances[rows, nearest])
            selected[has_candidate, slot] = candidates[rows, nearest][has_candidate]
            distances[prune_mask[rows, nearest]] = distances[rows, nearest] = np.inf
        return selected

    def _insert(self, nodes: np.ndarray, degree: int, beam: int) -> None:
        points = self.vectors[nodes]
        distances, neighbours = self.search(points, beam)
        # Earlier nodes in the batch are not in the graph yet, so compute their distances directly.
        squared_norms = _squared_norms(points)
        pairwise_distances = (
            squared_norms[:, None] + squared_norms - 2 * points @ points.T
        )
        is_earlier = np.tri(len(nodes), k=-1, dtype=bool)
        _, candidates = _top_k_by_distance(
            beam,
            np.hstack([distances, np.where(is_earlier, pairwise_distances, np.inf)]),
            np.hstack([neighbours, np.where(is_earlier, nodes, NO_NODE)]),
        )
        selected = self.layers[0][nodes, :degree] = self._diverse(
            nodes, candidates, degree
        )
        slots, rows = (selected.T != NO_NODE).nonzero()
        self._link_back(selected[rows, slots], nodes[rows], degree)

    def _link_back(
        self, targets: np.ndarray, new_nodes: np.ndarray, degree: int
    ) -> None:
        """Add reverse edges to each target's first `degree` new nodes, pruning on overflow."""
        layer, max_degree = self.layers[0], 2 * degree
        order = np.argsort(targets, kind="stable")
        ranks = index_in_run(targets[order])
        order = order[ranks < degree]
        ranks = ranks[ranks < degree]
        nodes, rows = np.unique(targets[order], return_inverse=True)
        adjacency = np.pad(layer[nodes], ((0, 0), (0, degree)), constant_values=NO_NODE)
        adjacency[rows, (adjacency != NO_NODE).sum(axis=1)[rows] + ranks] = new_nodes[
            order
        ]
        overflowing = (adjacency[:, max_degree] != NO_NODE).nonzero()[0]
        for start in range(0, len(overflowing), BATCH):
            batch = overflowing[start : start + BATCH]
            adjacency[batch, :max_degree] = self._diverse(
                nodes[batch], adjacency[batch], max_degree
            )
        layer[nodes] = adjacency[:, :max_degree]
