"""A hierarchical navigable small-world (HNSW) index over one shard of unit vectors (Malkov and Yashunin, 2018).

Inserts and searches are batched so they can be vectorized. The vectors must be in random order, which lets each layer
simply hold the first 1 / ``DEGREE`` of the layer below.
"""

from functools import cached_property

import numpy as np

from cartlake.llm.arrays import sizes_to_offsets, concat_ranges, is_run_start

DEGREE = 16
QUERY_BATCH_SIZE = 256

_BUILD_BEAM_WIDTH = 32
_INSERT_BATCH_SIZE = 256
_UNVISITED_SCORE = np.float32(-2)


def _layer_sizes(num_nodes: int) -> list[int]:
    sizes = [num_nodes]
    while sizes[-1] >= 2 * DEGREE:
        sizes.append(sizes[-1] // DEGREE)
    return sizes


def _top_k(
    nodes: np.ndarray, cosines: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-cosines, axis=1)[:, :k]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(cosines, order, 1)


class Graph:
    """An HNSW graph. ``links`` stacks the layers' adjacency lists, bottom first. Unused slots hold self-loops."""

    def __init__(self, vectors: np.ndarray, links: np.ndarray):
        self.vectors = vectors.astype(np.float32)
        self.links = links.reshape(-1, 2 * DEGREE)
        self._layers = np.split(
            self.links, sizes_to_offsets(_layer_sizes(len(vectors)))[1:-1]
        )

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        """Build the index, inserting vectors in batches no larger than the current graph."""
        self_loops = np.concatenate(
            [np.arange(size, dtype=np.int32) for size in _layer_sizes(len(vectors))]
        )
        graph = cls(vectors, np.repeat(self_loops, 2 * DEGREE))
        num_inserted = 1
        while num_inserted < len(vectors):
            end = min(
                num_inserted + min(num_inserted, _INSERT_BATCH_SIZE), len(vectors)
            )
            graph._insert(np.arange(num_inserted, end))
            num_inserted = end
        # A ring through the bottom layer makes every node reachable, so a wide enough beam is exact.
        graph._layers[0][:, -1] = np.roll(np.arange(len(vectors)), -1)
        return graph

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute each query's cosine similarity to its row of nodes, in chunks that fit in the CPU cache."""
        cosines = np.empty((*nodes.shape, 1), np.float32)
        for start in range(0, len(queries), 32):
            chunk = slice(start, start + 32)
            np.matmul(
                self.vectors.take(nodes[chunk], axis=0),
                queries[chunk, :, None],
                out=cosines[chunk],
            )
        return cosines[:, :, 0]

    def _insert(self, batch: np.ndarray) -> None:
        entry_points = np.zeros(len(batch), np.int64)
        for layer in reversed(self._layers):
            new_nodes = batch[batch < len(layer)]
            nodes, cosines = self._search_layer(
                layer,
                self.vectors[batch],
                entry_points,
                _BUILD_BEAM_WIDTH if len(new_nodes) else 1,
            )
            entry_points = nodes[:, 0]
            if len(new_nodes):
                batch_cosines = self.vectors[new_nodes] @ self.vectors[new_nodes].T
                batch_cosines[np.triu_indices(len(new_nodes))] = _UNVISITED_SCORE
                nodes = np.hstack(
                    [
                        nodes[: len(new_nodes)],
                        np.broadcast_to(new_nodes, batch_cosines.shape),
                    ]
                )
                self._connect(
                    layer,
                    new_nodes,
                    *_top_k(
                        nodes,
                        np.hstack([cosines[: len(new_nodes)], batch_cosines]),
                        _BUILD_BEAM_WIDTH,
                    ),
                )

    def _connect(
        self,
        layer: np.ndarray,
        new_nodes: np.ndarray,
        nodes: np.ndarray,
        cosines: np.ndarray,
    ) -> None:
        neighbors = layer[new_nodes, :DEGREE] = self._select(
            new_nodes, nodes, cosines, DEGREE
        )
        rows, slots = np.nonzero(neighbors != new_nodes[:, None])
        order = np.argsort(neighbors[rows, slots], kind="stable")
        sources = new_nodes[rows][order]
        targets = neighbors[rows, slots][order]
        is_first = is_run_start(targets)
        base_nodes = targets[is_first]
        base_idx = np.cumsum(is_first) - 1
        edge_rank = np.arange(len(targets)) - np.flatnonzero(is_first)[base_idx]
        candidates = np.hstack(
            [
                layer[base_nodes],
                np.repeat(
                    base_nodes[:, None], min(edge_rank.max() + 1, DEGREE), axis=1
                ),
            ]
        )
        candidates[base_idx, 2 * DEGREE + edge_rank % DEGREE] = sources

        scores = self._cosines(self.vectors[base_nodes], candidates)
        candidates, scores = _top_k(
            candidates,
            np.where(candidates == base_nodes[:, None], _UNVISITED_SCORE, scores),
            candidates.shape[1],
        )
        layer[base_nodes] = candidates[:, : 2 * DEGREE]
        overflows = scores[:, 2 * DEGREE] > _UNVISITED_SCORE
        layer[base_nodes[overflows]] = self._select(
            base_nodes[overflows], candidates[overflows], scores[overflows], 2 * DEGREE
        )

    def _select(
        self, base_nodes: np.ndarray, nodes: np.ndarray, cosines: np.ndarray, k: int
    ) -> np.ndarray:
        """Select candidates that are closer to their base node than to any neighbor already selected.

        Candidates must be sorted nearest first. The heuristic preserves edges that lead out of a dense cluster. Up to
        half of the slots are then backfilled with the nearest pruned candidates, so that a cluster isn't connected
        only through its center.
        """
        candidate_vectors = self.vectors[nodes]
        pairwise_cosines = candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
        is_diverse = cosines > _UNVISITED_SCORE
        for rank in range(nodes.shape[1] - 1):
            is_dominated = (
                pairwise_cosines[:, rank, rank + 1 :] >= cosines[:, rank + 1 :]
            )
            is_diverse[:, rank + 1 :] &= ~(is_dominated & is_diverse[:, rank, None])
        order = np.argsort(~is_diverse, axis=1, kind="stable")[:, :k]
        nodes, cosines, is_diverse = (
            np.take_along_axis(values, order, 1)
            for values in (nodes, cosines, is_diverse)
        )
        is_selected = is_diverse | (
            (cosines > _UNVISITED_SCORE) & (np.arange(k) < k // 2)
        )
        return np.where(is_selected, nodes, base_nodes[:, None])

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
        threshold: float = np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``beam_width`` nodes and their cosine similarities, nearest first.

        Once a query's best match reaches ``threshold``, its search continues with a quarter of the beam width.
        """
        nodes = np.repeat(entry_points[:, None], beam_width, axis=1)
        cosines = np.full((len(queries), beam_width), _UNVISITED_SCORE)
        cosines[:, 0] = np.einsum("ij,ij->i", queries, self.vectors[entry_points])
        is_visited = np.zeros((len(queries), len(layer)), bool)
        is_pending = cosines > _UNVISITED_SCORE
        is_visited[np.arange(len(queries)), entry_points] = True
        while len(active := np.flatnonzero(is_pending.any(axis=1))):
            row_offsets, candidates = active[:, None] * len(layer), []
            # Wide beams expand several nodes per sort; otherwise the cost would be quadratic in the beam width.
            for slots in np.argsort(~is_pending[active], axis=1, kind="stable")[
                :, : 1 + beam_width // 8
            ].T:
                neighbors = layer[nodes[active, slots]]
                is_pending[active, slots] = False
                flat_idx = row_offsets + neighbors
                is_new = ~is_visited.take(flat_idx)
                is_visited.ravel()[flat_idx] = True
                candidates.append(
                    (
                        neighbors,
                        np.where(
                            is_new,
                            self._cosines(queries[active], neighbors),
                            _UNVISITED_SCORE,
                        ),
                        is_new,
                    )
                )
            beam = nodes[active], cosines[active], is_pending[active]
            neighbors, scores, is_new = (
                np.hstack(part) for part in zip(beam, *candidates, strict=True)
            )
            top_idx = (
                np.argsort(-scores, axis=1)[:, :beam_width]
                + np.arange(len(active))[:, None] * scores.shape[1]
            )
            nodes[active], cosines[active], is_pending[active] = (
                neighbors.take(top_idx),
                scores.take(top_idx),
                is_new.take(top_idx),
            )
            is_pending[cosines[:, 0] >= threshold, 1 + beam_width // 4 :] = False
        return nodes, cosines

    @cached_property
    def _both_ways(self) -> tuple[np.ndarray, np.ndarray]:
        """The bottom layer's forward and reverse edges in CSR form: targets sorted by source, and source offsets."""
        num_nodes = len(self.vectors)
        targets = self._layers[0].ravel().astype(np.int64)
        sources = np.repeat(np.arange(num_nodes), 2 * DEGREE)
        edges = np.sort(
            np.concatenate(
                [sources * num_nodes + targets, targets * num_nodes + sources]
            )
        )
        return edges % num_nodes, np.searchsorted(
            edges, np.arange(num_nodes + 1) * num_nodes
        )

    @cached_property
    def _nearest_cosines(self) -> np.ndarray:
        """Each node's highest cosine similarity to a bottom-layer neighbor, over incoming and outgoing edges."""
        neighbors = self._layers[0]
        cosines = np.where(
            neighbors == np.arange(len(neighbors))[:, None],
            _UNVISITED_SCORE,
            self._cosines(self.vectors, neighbors),
        )
        max_cosines = cosines.max(axis=1)
        np.maximum.at(max_cosines, neighbors.ravel(), cosines.ravel())
        return max_cosines

    def within(
        self, queries: np.ndarray, threshold: float, beam_width: int
    ) -> np.ndarray:
        """Return a query-by-node mask of the nodes found with a cosine similarity of at least ``threshold``.

        The range search descends the layers, runs a beam search on the bottom one, and then expands breadth-first from
        every match, so the beam width doesn't limit the number of results. The expansion also follows reverse edges,
        because nodes on the boundary of a dense cluster have few incoming edges.
        """
        queries, entry_points = queries.astype(np.float32), np.zeros(
            len(queries), np.int64
        )
        targets, offsets = self._both_ways
        for layer in reversed(self._layers[1:]):
            entry_points = self._search_layer(layer, queries, entry_points, 1)[0][:, 0]
        nodes, cosines = self._search_layer(
            self._layers[0], queries, entry_points, beam_width, threshold
        )
        is_match = np.zeros((len(queries), len(self.vectors)), bool)
        matched_rows = np.flatnonzero(cosines[:, 0] >= threshold)
        is_match[matched_rows, nodes[matched_rows, 0]] = True
        # Two matches are at most twice the threshold angle apart, so skip expanding a node with no neighbor that close.
        can_expand = (
            self._nearest_cosines[nodes[:, 0]] >= 2 * threshold * abs(threshold) - 1
        )
        can_expand |= (cosines[:, 1:] >= threshold).any(axis=1)
        for row in matched_rows[can_expand[matched_rows]]:
            frontier = nodes[row][cosines[row] >= threshold]
            is_visited = np.zeros(len(self.vectors), bool)
            while len(frontier):
                is_match[row, frontier] = is_visited[frontier] = True
                is_neighbor = np.zeros(len(self.vectors), bool)
                is_neighbor[
                    targets[
                        concat_ranges(
                            offsets[frontier], offsets[frontier + 1] - offsets[frontier]
                        )
                    ]
                ] = True
                unvisited = np.flatnonzero(is_neighbor & ~is_visited)
                is_visited[unvisited] = True
                frontier = unvisited[
                    self.vectors[unvisited] @ queries[row] >= threshold
                ]
        return is_match
