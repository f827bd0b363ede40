"""Batched construction and search of a directed proximity graph over one shard of unit vectors.

Construction follows Vamana (Subramanya et al., "DiskANN", 2019): starting from random edges, a greedy search finds
candidate neighbours for each vector, and robust pruning keeps a directionally diverse subset.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from traitmill.llm.arrays import concat_ranges, run_bounds

NO_NODE = -1

_BATCH_SIZE = 256
_NUM_ENTRY_POINTS = 16

# Each beam entry bit-packs a distance, a node id and an "expanded" flag, so a single sort keeps the beam ordered.
_EMPTY_SLOT = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction parameters: ``degree`` edges per node, ``beam`` search width and number of ``passes``.

    An edge is pruned if a selected neighbour is ``relaxation`` (Vamana's alpha) times closer to the edge's target than
    the source node is.
    """

    degree: int = 32
    beam: int = 48
    relaxation: float = 1.2
    passes: int = 2


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build adjacency lists padded with ``NO_NODE``. A ring through all nodes guarantees that each is reachable."""
    nodes = np.arange(len(vectors))
    offsets = (
        1 + np.random.default_rng(0).permutation(len(nodes) - 1)[: settings.degree]
    )
    graph = (nodes[:, None] + offsets) % len(nodes)
    batches = np.array_split(nodes, -(-len(nodes) // _BATCH_SIZE))

    def prune(candidates: np.ndarray) -> np.ndarray:
        return np.vstack(
            [
                robust_prune(vectors, batch, candidates[batch], settings)
                for batch in batches
            ]
        )

    for _ in range(settings.passes):
        graph = prune(
            np.hstack([graph, beam_search(vectors, graph, vectors, settings.beam)])
        )
        graph = prune(
            np.hstack([graph, _reverse_neighbours(graph, 2 * settings.degree)])
        )
    successors = np.roll(nodes, -1)[:, None]
    return np.hstack(
        [
            graph,
            np.where(
                (graph == successors).any(axis=1, keepdims=True), NO_NODE, successors
            ),
        ]
    )


def beam_search(
    vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the ``beam_width`` nearest nodes found for each query, sorted by distance and padded with ``NO_NODE``."""
    batches = np.array_split(queries, -(-len(queries) // _BATCH_SIZE))
    return np.vstack(
        [_search_batch(vectors, graph, batch, beam_width) for batch in batches]
    )


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's edges from ``candidates`` in a strict pass, then fill remaining slots in a relaxed pass."""
    candidates = np.sort(candidates, axis=1)
    eligible = (candidates != NO_NODE) & (candidates != nodes[:, None])
    eligible[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
    distances = np.where(
        eligible, _cosine_distances(vectors, candidates, vectors[nodes]), np.inf
    )
    order = np.argsort(distances, axis=1, kind="stable")[
        :, : eligible.sum(axis=1).max()
    ]
    candidates, distances, eligible = (
        np.take_along_axis(arr, order, axis=1)
        for arr in (candidates, distances, eligible)
    )

    candidate_vectors = vectors[candidates]
    pairwise_distances = np.maximum(
        1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1), 1e-7
    )
    distances = np.maximum(distances, 1e-7)
    occlusion = np.zeros_like(distances)
    edges = np.full((len(nodes), settings.degree), NO_NODE)
    degrees = np.zeros(len(nodes), int)
    # For unit vectors, cosine distance is half the squared Euclidean distance, so the relaxation factor is squared.
    for threshold in (1.0, settings.relaxation**2):
        for rank in range(candidates.shape[1]):
            rows = np.flatnonzero(
                eligible[:, rank]
                & (occlusion[:, rank] < threshold)
                & (degrees < settings.degree)
            )
            edges[rows, degrees[rows]], eligible[rows, rank] = (
                candidates[rows, rank],
                False,
            )
            degrees[rows] += 1
            remaining = slice(rank + 1, None)
            ratios = (
                distances[rows, remaining] / pairwise_distances[rows, rank, remaining]
            )
            occlusion[rows, remaining] = np.maximum(occlusion[rows, remaining], ratios)
    return edges


def _search_batch(
    vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
    visited = np.zeros((len(queries), len(vectors) + 1), bool)
    visited[:, NO_NODE] = True
    active = np.arange(len(queries))
    entry_points = np.unique(
        np.linspace(0, len(vectors) - 1, _NUM_ENTRY_POINTS).astype(int)
    )
    frontier = np.tile(entry_points, (len(queries), 1))
    while len(active):
        distances = _cosine_distances(vectors, frontier, queries[active])
        new_entries = distances.view(np.uint32).astype(np.uint64) << 32 | (
            frontier << 1
        ).astype(np.uint32)
        new_entries[visited[active[:, None], frontier]] = _EMPTY_SLOT
        visited[active[:, None], frontier] = True
        beams[active] = top_entries = np.sort(
            np.hstack([beams[active], new_entries]), axis=1
        )[:, :beam_width]

        next_slot = (top_entries & 1).argmin(axis=1)
        has_unexpanded = beams[active, next_slot] & 1 == 0
        active = active[has_unexpanded]
        next_slot = next_slot[has_unexpanded]
        frontier = graph[_decode_node_ids(beams[active, next_slot])]
        beams[active, next_slot] |= 1
    return _decode_node_ids(beams)


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def _cosine_distances(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return the cosine distance from each query to every node in the corresponding row of ``nodes``."""
    return np.maximum(
        1 - (vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0], 0
    )


def _reverse_neighbours(graph: np.ndarray, max_neighbours: int) -> np.ndarray:
    """Return up to ``max_neighbours`` in-neighbours per node, ordered by the node's rank in their adjacency lists."""
    ranks, sources = np.nonzero(graph.T != NO_NODE)
    targets = graph[sources, ranks]
    order = np.argsort(targets, kind="stable")
    sources, targets = sources[order], targets[order]
    columns = concat_ranges(0, np.diff(run_bounds(targets)))
    within_limit = columns < max_neighbours
    incoming = np.full((len(graph), max_neighbours), NO_NODE)
    incoming[targets[within_limit], columns[within_limit]] = sources[within_limit]
    return incoming
