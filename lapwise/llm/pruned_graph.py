"""Proximity graph for one shard of a nearest-neighbour index, built and searched within a task.

Based on Subramanya et al., "DiskANN: fast accurate billion-point nearest neighbor search on a
single node", 2019. Vectors must have unit length. ``edges`` is an adjacency list with one row of
out-neighbours per node, padded with ``NO_NODE``. Searches are batched and vectorized with NumPy.
"""

import numpy as np

NO_NODE = -1
BATCH_SIZE = 256
# Searches start from the first nodes, which are a random sample. With a single entry point, every
# search could get stuck in a dense cluster around it.
N_ENTRY_POINTS = 32


def build_graph(
    vectors: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build the graph in batches, finding candidate neighbours by beam search and pruning them.

    Each node has ``degree // 2`` extra slots for back edges and is pruned again if it overflows.
    A final edge from each node to the next guarantees that every node is reachable.
    """
    n_nodes = len(vectors)
    edges = np.full((n_nodes, degree + degree // 2), NO_NODE, np.int32)
    inserted = 1
    while inserted < n_nodes:
        nodes = np.arange(
            inserted, min(n_nodes, inserted + min(BATCH_SIZE, inserted // 4 + 1))
        )
        neighbours = beam_search(vectors[:inserted], edges, vectors[nodes], beam_width)
        edges[nodes, :degree] = robust_prune(vectors, nodes, neighbours, degree, alpha)
        targets, merged = _with_back_edges(edges, nodes)
        edges[targets] = merged[:, : edges.shape[1]]
        out_degrees = (merged != NO_NODE).sum(axis=1)
        overflow_rows = np.argsort(-out_degrees, kind="stable")[
            : (out_degrees > edges.shape[1]).sum()
        ]
        for start in range(0, len(overflow_rows), BATCH_SIZE // 2):
            rows = overflow_rows[start : start + BATCH_SIZE // 2]
            candidates = merged[rows, : out_degrees[rows[0]]]
            edges[targets[rows]] = NO_NODE
            edges[targets[rows], :degree] = robust_prune(
                vectors, targets[rows], candidates, degree, alpha
            )
        inserted += len(nodes)
    return np.column_stack([edges, np.roll(np.arange(n_nodes, dtype=np.int32), -1)])


def beam_search(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Return the ``width`` nearest nodes found for each query, unordered.

    Each search expands the nearest unexpanded node in its beam until none remain.
    """
    results = np.full((len(queries), width), NO_NODE, np.int32)
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, NO_NODE] = True
    active = np.arange(len(queries))
    beam, beam_scores = results.copy(), np.full(results.shape, -np.inf, np.float32)
    frontier = beam_scores.copy()
    candidates = np.tile(
        np.arange(min(N_ENTRY_POINTS, len(vectors)), dtype=np.int32), (len(queries), 1)
    )
    while len(active):
        unseen = ~seen[active[:, None], candidates]
        query_ids = np.repeat(active, unseen.sum(axis=1))
        nodes = candidates[unseen]
        seen[query_ids, nodes] = True
        scores = np.full(candidates.shape, -np.inf, np.float32)
        scores[unseen] = np.einsum(
            "ij,ij->i", vectors.take(nodes, 0), queries.take(query_ids, 0)
        )

        all_scores = np.hstack([beam_scores, scores])
        rows = np.arange(len(active))
        top_k = (
            all_scores.argpartition(-width, axis=1)[:, -width:]
            + rows[:, None] * all_scores.shape[1]
        )
        beam_scores = all_scores.take(top_k)
        beam = np.hstack([beam, np.where(unseen, candidates, NO_NODE)]).take(top_k)
        frontier = np.hstack([frontier, scores]).take(top_k)

        nearest = frontier.argmax(axis=1)
        has_next = frontier[rows, nearest] > -np.inf
        frontier[rows, nearest] = -np.inf
        results[active[~has_next]] = beam[~has_next]
        candidates = edges[beam[rows, nearest][has_next]]
        active, beam, beam_scores, frontier = (
            arr[has_next] for arr in (active, beam, beam_scores, frontier)
        )
    return results


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours per node from its candidates, in diverse directions.

    The first pass visits candidates nearest first and skips any that is closer to a selected
    neighbour than to the node. The second fills the remaining slots with candidates for which no
    selected neighbour is ``alpha`` times closer. The strict pass runs first so that a dense
    cluster cannot displace the long-range edges.
    """
    points = vectors.take(candidates, axis=0)
    distances = 1 - np.einsum("nd,ncd->nc", vectors[nodes], points)
    distances[candidates == NO_NODE] = np.inf
    rows = np.arange(len(nodes))[:, None]
    order = distances.argsort(axis=1, kind="stable")
    candidates, distances, points = (
        arr[rows, order] for arr in (candidates, distances, points)
    )
    pairwise_distances = np.maximum(1 - points @ points.transpose(0, 2, 1), 1e-12)

    # Cosine distance is half the squared Euclidean distance, so distance ratios are squared.
    occlusion = np.where(candidates == NO_NODE, np.inf, 0).astype(np.float32)
    selected = np.full((len(nodes), degree), NO_NODE, np.int32)
    n_selected = np.zeros(len(nodes), np.int64)
    for threshold in (1, alpha**2):
        for col in range(candidates.shape[1]):
            eligible = np.flatnonzero(
                (occlusion[:, col] < threshold) & (n_selected < degree)
            )
            selected[eligible, n_selected[eligible]] = candidates[eligible, col]
            n_selected[eligible] += 1
            ratios = distances[eligible, col:] / pairwise_distances[eligible, col, col:]
            occlusion[eligible, col:] = np.maximum(occlusion[eligible, col:], ratios)
            occlusion[eligible, col] = np.inf
    return selected


def _with_back_edges(
    edges: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the out-neighbours of ``nodes`` and their adjacency rows with back edges appended."""
    rows, cols = np.nonzero(edges[nodes] != NO_NODE)
    order = np.argsort(edges[nodes[rows], cols], kind="stable")
    sources = nodes[rows[order]]
    destinations = edges[nodes[rows], cols][order]
    targets, starts, inverse = np.unique(
        destinations, return_index=True, return_inverse=True
    )
    out_degrees = (edges[targets] != NO_NODE).sum(axis=1)
    slots = np.arange(len(sources)) + (out_degrees - starts)[inverse]
    padding = max(0, slots.max() + 1 - edges.shape[1])
    merged = np.pad(edges[targets], ((0, 0), (0, padding)), constant_values=NO_NODE)
    merged[inverse, slots] = sources
    return targets, merged
