"""A hierarchical navigable small-world (HNSW) graph over the unit vectors of one shard.

The structure follows Malkov and Yashunin, "Efficient and robust approximate nearest neighbor
search using hierarchical navigable small world graphs", 2018. Inserts and queries are processed
in blocks, so that each traversal step is vectorized.
"""

import numpy as np

from footfall.llm.arrays import concat_ranges, run_offsets

# A new node gets up to this many neighbours, and reverse edges may bring it to twice this many.
# This is also the size ratio between a layer and the one above it.
MAX_DEGREE = 16
BLOCK_SIZE = 512
_BUILD_BEAM, _DESCENT_BEAM = 32, 2
_NO_NEIGHBOUR = -1


class HnswGraph:
    """Layered adjacency lists (``neighbours``) over ``vectors``, which must be in random order.

    Each layer contains a prefix of the vectors, and the bottom (last) layer contains all of them.
    """

    def __init__(self, vectors: np.ndarray, neighbours: np.ndarray | None = None):
        self.vectors = vectors.astype(np.float32)
        layer_sizes = [len(vectors)]
        while layer_sizes[0] > 1:
            layer_sizes.insert(0, -(-layer_sizes[0] // MAX_DEGREE))
        needs_build = neighbours is None
        if needs_build:
            neighbours = np.full(
                sum(layer_sizes) * 2 * MAX_DEGREE, _NO_NEIGHBOUR, np.int32
            )
        self.neighbours = neighbours
        self.layers = np.split(
            neighbours.reshape(-1, 2 * MAX_DEGREE), np.cumsum(layer_sizes)[:-1]
        )
        if needs_build:
            for depth in range(1, len(layer_sizes)):
                self._fill_layer(depth)

    def search(
        self,
        queries: np.ndarray,
        beam_width: int,
        depth: int = -1,
        clusters: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``beam_width`` approximate nearest neighbours per query, and their cosines.

        Unfilled slots have a cosine of ``-inf``. ``clusters`` optionally maps each node to the
        representative of its near-duplicate cluster. A search enters each cluster only once, as
        its members would otherwise fill any beam and keep the search from moving on.
        """
        queries = queries.astype(np.float32)
        cluster_ids = np.append(
            np.arange(len(self.vectors)) if clusters is None else clusters,
            _NO_NEIGHBOUR,
        )
        nodes = np.zeros((len(queries), 1), np.int32)
        cosines = queries @ self.vectors[:1].T
        for layer in self.layers[1:depth]:
            nodes, cosines = self._walk(
                layer, cluster_ids, queries, nodes, cosines, _DESCENT_BEAM
            )
        beam_width = max(beam_width, _DESCENT_BEAM)
        return self._walk(
            self.layers[depth], cluster_ids, queries, nodes, cosines, beam_width
        )

    def _walk(
        self, layer, cluster_ids, queries, nodes, cosines, beam_width
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search on one layer, expanding the best unexpanded node until none remain."""
        padding = ((0, 0), (0, beam_width - nodes.shape[1]))
        nodes = np.pad(nodes, padding, constant_values=_NO_NEIGHBOUR)
        cosines = np.pad(cosines, padding, constant_values=-np.inf)
        unexpanded = cosines.copy()
        active = np.arange(len(queries))
        is_visited = np.zeros((len(queries), len(cluster_ids)), bool)
        is_visited[:, _NO_NEIGHBOUR] = is_visited[
            active[:, None], cluster_ids[nodes]
        ] = True
        while True:
            best = unexpanded[active].argmax(axis=1)
            has_unexpanded = unexpanded[active, best] > -np.inf
            active = active[has_unexpanded]
            best = best[has_unexpanded]
            if not len(active):
                return np.where(cosines > -np.inf, nodes, _NO_NEIGHBOUR), cosines
            unexpanded[active, best] = -np.inf
            neighbours = layer[nodes[active, best]]
            neighbour_cosines = self._cosines(queries[active], neighbours)
            visited_idx = active[:, None], cluster_ids[neighbours]
            neighbour_cosines[is_visited[visited_idx]] = -np.inf
            is_visited[visited_idx] = True
            merged = np.hstack([cosines[active], neighbour_cosines])
            top_idx = np.argpartition(merged, -beam_width, axis=1)[:, -beam_width:]
            top_idx += merged.shape[1] * np.arange(len(active))[:, None]
            cosines[active] = merged.take(top_idx)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(top_idx)
            unexpanded[active] = np.hstack(
                [unexpanded[active], neighbour_cosines]
            ).take(top_idx)

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        dot_products = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == _NO_NEIGHBOUR, -np.inf, dot_products)

    def _fill_layer(self, depth: int) -> None:
        """Copy the layer above, then insert the remaining nodes in blocks of increasing size."""
        layer = self.layers[depth]
        n_inserted = len(self.layers[depth - 1])
        layer[:n_inserted] = self.layers[depth - 1]
        while n_inserted < len(layer):
            block = np.arange(
                n_inserted, min(n_inserted + min(n_inserted, BLOCK_SIZE), len(layer))
            )
            graph_candidates, _ = self.search(self.vectors[block], _BUILD_BEAM, depth)
            block_cosines = self.vectors[block] @ self.vectors[block].T
            np.fill_diagonal(block_cosines, -np.inf)
            block_candidates = block[
                np.argsort(-block_cosines, axis=1)[:, : min(MAX_DEGREE, len(block) - 1)]
            ]
            selected = self._diverse(
                block, np.hstack([graph_candidates, block_candidates]), MAX_DEGREE
            )
            layer[block, :MAX_DEGREE] = selected
            self._link_back(layer, np.repeat(block, MAX_DEGREE), selected.ravel())
            n_inserted += len(block)

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges from targets to sources, pruning adjacency lists that overflow."""
        is_missing = (targets != _NO_NEIGHBOUR) & (
            layer[targets] != sources[:, None]
        ).all(axis=1)
        sources = sources[is_missing]
        targets = targets[is_missing]
        cosines = np.einsum("ij,ij->i", self.vectors[sources], self.vectors[targets])
        order = np.lexsort([-cosines, targets])
        offsets = run_offsets(targets[order])
        nodes = targets[order[offsets[:-1]]]
        counts = np.minimum(np.diff(offsets), MAX_DEGREE)
        candidates = np.full((len(nodes), MAX_DEGREE), _NO_NEIGHBOUR, np.int32)
        candidates[np.arange(MAX_DEGREE) < counts[:, None]] = sources[
            order[concat_ranges(offsets[:-1], counts)]
        ]
        adjacency = -np.sort(-np.hstack([layer[nodes], candidates]), axis=1)
        layer[nodes] = adjacency[:, : 2 * MAX_DEGREE]
        overflowing = np.flatnonzero(adjacency[:, 2 * MAX_DEGREE] != _NO_NEIGHBOUR)
        for start in range(0, len(overflowing), BLOCK_SIZE):
            block = overflowing[start : start + BLOCK_SIZE]
            layer[nodes[block]] = self._diverse(
                nodes[block], adjacency[block], 2 * MAX_DEGREE
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select each node's nearest candidates, skipping those closer to one already selected.

        This heuristic preserves edges out of a tight cluster, which similarity alone would drop.
        """
        cosines = self._cosines(self.vectors[nodes], candidates)
        order = np.argsort(-cosines, axis=1)
        candidates, cosines = (
            np.take_along_axis(array, order, 1) for array in (candidates, cosines)
        )
        candidate_vectors = self.vectors.take(candidates, axis=0)
        is_diverse = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1).copy()
            <= cosines[:, None, :]
        )
        is_selected = candidates != _NO_NEIGHBOUR
        for rank in range(candidates.shape[1] - 1):
            remaining = slice(rank + 1, None)
            is_selected[:, remaining] &= (
                is_diverse[:, rank, remaining] | ~is_selected[:, rank, None]
            )
        selected_first = np.argsort(~is_selected, axis=1, kind="stable")[
            :, :max_neighbours
        ]
        return np.take_along_axis(
            np.where(is_selected, candidates, _NO_NEIGHBOUR), selected_first, 1
        )

    def close_links(self, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the endpoints of bottom-layer edges with cosine similarity >= ``min_cosine``."""
        layer = self.layers[-1]
        blocks = [
            slice(start, start + BLOCK_SIZE)
            for start in range(0, len(layer), BLOCK_SIZE)
        ]
        cosines = np.vstack(
            [self._cosines(self.vectors[block], layer[block]) for block in blocks]
        )
        nodes, slots = np.nonzero(cosines >= min_cosine)
        return nodes, layer[nodes, slots]
