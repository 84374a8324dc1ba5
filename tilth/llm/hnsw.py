"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over the unit vectors of one shard.

Nodes are numbered from the top layer down, so each layer holds a prefix of the node ids and node 0 is the entry point.
Neighbour lists have a fixed width and are stored in one flat array. Searches and insertions are batched so that each
step is a single vectorized operation.

Distances are squared Euclidean, in single precision. They rank unit vectors the same way as cosine distance and,
unlike a dot product, retain enough precision to distinguish near-duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tilth.llm.arrays import rank_in_run

NO_NODE = -1

_MAX_BATCH = 256
_BATCH_COMPONENTS = 1 << 15
# Nodes in the same batch cannot link to each other, so limit each batch to a fraction of the current graph size.
_BATCH_DIVISOR = 8
# Limits the fraction of the beam that is expanded in one search step.
_STEP_DIVISOR = 16
_CACHED_COMPONENTS = 1 << 16

# A beam entry is a packed int64 that sorts by distance: the distance bits, the node id and an unexpanded flag.
_UNEXPANDED_FLAG = 1
_EMPTY_BEAM_ENTRY = np.int64(np.float32(np.inf).view(np.int32)) << 32 | 0xFFFFFFFE


@dataclass(frozen=True)
class HnswGraph:
    """The node vectors and per-layer neighbour lists of an HNSW graph.

    Attributes:
        vectors: One unit vector per node, in single precision.
        layer_sizes: The number of nodes in each layer, from the bottom up.
        neighbours: The neighbour lists of all layers, from the bottom up, each padded with ``NO_NODE``.
    """

    vectors: np.ndarray
    layer_sizes: list[int]
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam: int) -> HnswGraph:
        """Build a graph from one or more vectors, which must be shuffled because their order determines their layers.

        Each new node selects up to ``links`` neighbours from its ``beam`` nearest candidates, and reverse links can
        raise its degree to ``2 * links``. Each layer is ``links`` times smaller than the layer below.
        """
        sizes = [len(vectors)]
        while sizes[-1] > 2 * links:
            sizes.append(sizes[-1] // links)
        graph = cls(
            vectors.astype(np.float32),
            sizes,
            np.full(sum(sizes) * 2 * links, NO_NODE, dtype=np.int32),
        )
        inserted = 1
        for level in reversed(range(len(sizes))):
            while inserted < sizes[level]:
                stop = min(
                    sizes[level],
                    inserted + min(graph.batch, inserted // _BATCH_DIVISOR + 1),
                )
                graph._insert(
                    np.arange(inserted, stop), level, links, min(beam, inserted)
                )
                inserted = stop
        return graph

    @property
    def batch(self) -> int:
        """The number of searches to run per batch."""
        return int(np.clip(_BATCH_COMPONENTS // self.vectors.shape[1], 1, _MAX_BATCH))

    def layer(self, level: int) -> np.ndarray:
        """Return a view of one layer's neighbour lists, with one row per node."""
        start = sum(self.layer_sizes[:level])
        return self.neighbours.reshape(sum(self.layer_sizes), -1)[
            start : start + self.layer_sizes[level]
        ]

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam`` nearest nodes found for each unit query vector and their distances, nearest first.

        If fewer are found, the results are padded with ``NO_NODE`` at infinite distance.
        """
        queries, entry_points = queries.astype(np.float32), np.zeros(
            len(queries), dtype=np.int32
        )
        for level in reversed(range(1, len(self.layer_sizes))):
            entry_points = self._search_layer(level, queries, entry_points, 1)[0][:, 0]
        return self._search_layer(0, queries, entry_points, beam)

    def _insert(self, nodes: np.ndarray, top_level: int, links: int, beam: int) -> None:
        entry_points = np.zeros(len(nodes), dtype=np.int32)
        for level in reversed(range(len(self.layer_sizes))):
            nearest, _ = self._search_layer(
                level,
                self.vectors[nodes],
                entry_points,
                beam if level <= top_level else 1,
            )
            entry_points = nearest[:, 0]
            if level <= top_level:
                selected = self._diverse(nodes, nearest, links)
                self.layer(level)[nodes, :links] = selected
                rows, columns = np.nonzero(selected != NO_NODE)
                self._link_back(self.layer(level), selected[rows, columns], nodes[rows])

    def _search_layer(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search, expanding the nearest unexpanded nodes of each beam until none remain."""
        layer = self.layer(level)
        rows = np.arange(len(queries))
        beams = np.full((len(rows), beam), _EMPTY_BEAM_ENTRY)
        beams[:, 0] = _encode_beam_entries(
            entry_points, self._distances(queries, rows, entry_points)
        )
        # Each key encodes a (query, node) pair. Node ids are offset by 1 so padding also has a key, marked as visited.
        node_bits = len(layer).bit_length()
        base_keys = (rows << node_bits) + 1
        visited = np.zeros(len(rows) << node_bits, dtype=bool)
        visited[base_keys + entry_points] = visited[base_keys + NO_NODE] = True

        while len(frontier := np.flatnonzero(beams & _UNEXPANDED_FLAG != 0)):
            query_idx, slot = np.divmod(
                frontier[rank_in_run(frontier // beam) <= beam // _STEP_DIVISOR], beam
            )
            beams[query_idx, slot] ^= _UNEXPANDED_FLAG
            keys = (
                layer.take(_decode_node_ids(beams[query_idx, slot]), axis=0)
                + base_keys[query_idx, None]
            ).ravel()
            keys = np.sort(keys.compress(~visited.take(keys)))
            keys = keys.compress(np.diff(keys, prepend=0) != 0)
            visited[keys] = True

            query_idx = keys >> node_bits
            nodes = keys - base_keys.take(query_idx)
            candidates = _encode_beam_entries(
                nodes, self._distances(queries, query_idx, nodes)
            )
            closer_idx = np.flatnonzero(candidates < beams[:, -1].take(query_idx))
            beams = _merge_beams(beams, query_idx[closer_idx], candidates[closer_idx])
        return np.where(beams == _EMPTY_BEAM_ENTRY, NO_NODE, _decode_node_ids(beams)), (
            beams >> 32
        ).astype(np.int32).view(np.float32)

    def _distances(
        self, points: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Compute the squared distance from each of ``points[rows]`` to its node, in chunks that fit the CPU cache."""
        distances = np.empty(len(nodes), dtype=np.float32)
        chunk_size = _CACHED_COMPONENTS // points.shape[1] + 1
        for start in range(0, len(nodes), chunk_size):
            chunk = slice(start, start + chunk_size)
            deltas = self.vectors.take(nodes[chunk], axis=0)
            deltas -= points.take(rows[chunk], axis=0)
            distances[chunk] = _squared_norms(deltas)
        return distances

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbours nearest first, pruning candidates closer to a selected neighbour than to the node itself.

        This heuristic spreads links across directions, which keeps dense clusters connected to the rest of the graph.
        """
        deltas = self.vectors.take(candidates, axis=0)
        rows = np.arange(len(nodes))
        deltas -= self.vectors[nodes, None]
        distances = np.where(candidates == NO_NODE, np.inf, _squared_norms(deltas))
        selected = np.full((len(rows), count), NO_NODE, dtype=np.int32)
        for slot in range(min(count, candidates.shape[1])):
            nearest = distances.argmin(axis=1)
            min_distances = distances[rows, nearest]
            selected[:, slot] = np.where(
                min_distances < np.inf, candidates[rows, nearest], NO_NODE
            )
            is_closer_to_selected = (deltas @ deltas[rows, nearest, :, None])[
                ..., 0
            ] > min_distances[:, None] / 2
            distances[is_closer_to_selected] = distances[rows, nearest] = np.inf
        return selected

    def _link_back(
        self, layer: np.ndarray, nodes: np.ndarray, new_nodes: np.ndarray
    ) -> None:
        """Add reverse links from ``nodes`` to ``new_nodes``, and prune any neighbour lists that overflow."""
        max_degree = layer.shape[1]
        order = np.lexsort((self._distances(self.vectors, nodes, new_nodes), nodes))
        order = order[rank_in_run(nodes[order]) < max_degree]
        affected_nodes, rows = np.unique(nodes[order], return_inverse=True)
        adjacency = np.pad(
            layer[affected_nodes], ((0, 0), (0, max_degree)), constant_values=NO_NODE
        )
        adjacency[
            rows, (adjacency != NO_NODE).sum(axis=1)[rows] + rank_in_run(rows)
        ] = new_nodes[order]
        layer[affected_nodes] = adjacency[:, :max_degree]

        overflow_rows = np.flatnonzero(adjacency[:, max_degree] != NO_NODE)
        for start in range(0, len(overflow_rows), self.batch):
            batch_rows = overflow_rows[start : start + self.batch]
            candidates = adjacency[batch_rows][
                :, (adjacency[batch_rows] != NO_NODE).any(axis=0)
            ]
            layer[affected_nodes[batch_rows]] = self._diverse(
                affected_nodes[batch_rows], candidates, max_degree
            )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", vectors, vectors)


def _encode_beam_entries(nodes: np.ndarray, distances: np.ndarray) -> np.ndarray:
    return (
        distances.view(np.int32).astype(np.int64) << 32 | nodes << 1 | _UNEXPANDED_FLAG
    )


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1


def _merge_beams(
    beams: np.ndarray, rows: np.ndarray, new_entries: np.ndarray
) -> np.ndarray:
    """Merge new entries into their beams, keeping the nearest. ``rows`` must be sorted in ascending order."""
    ranks, width = rank_in_run(rows), beams.shape[1]
    merged = np.full((len(beams), width + ranks.max(initial=0) + 1), _EMPTY_BEAM_ENTRY)
    merged[:, :width], merged[rows, width + ranks] = beams, new_entries
    merged.sort(axis=1)
    return merged[:, :width]
