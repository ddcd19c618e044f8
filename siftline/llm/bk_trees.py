"""Vectorized construction and search of multiple BK-trees over 64-bit fingerprints."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from siftline.llm.arrays import expand_ranges, slices_by_size

BITS = 64

_EDGES_PER_NODE = BITS + 1
_VISITS_PER_BATCH = 200_000


class Forest(NamedTuple):
    """Multiple BK-trees stored in flat arrays, so that an entire shard fits in one row.

    The tree with id ``names[t]`` is rooted at node ``roots[t]``. Each edge is labelled with the
    Hamming distance between parent and child: ``edges`` holds the sorted keys
    ``parent * 65 + distance``, and ``children`` holds the corresponding child nodes.
    """

    names: np.ndarray
    roots: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def grow(cls, tree_ids: np.ndarray, fingerprints: np.ndarray) -> "Forest":
        """Build a forest, inserting ``fingerprints[i]`` into tree ``tree_ids[i]`` as node ``i``."""
        names, roots, tree_indices = np.unique(
            tree_ids, return_index=True, return_inverse=True
        )
        pending = np.arange(len(tree_ids))
        parents = roots[tree_indices]
        edges, children = [pending[:0]], [pending[:0]]
        while (needs_insert := pending != parents).any():
            pending = pending[needs_insert]
            parents = parents[needs_insert]
            distance = hamming_distance(fingerprints[pending], fingerprints[parents])
            candidate_edges = parents * _EDGES_PER_NODE + distance
            new_edges, first_indices, edge_indices = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(pending[first_indices])
            parents = children[-1][edge_indices]
        edges = np.concatenate(edges)
        children = np.concatenate(children)
        order = np.argsort(edges)
        return cls(names, roots, fingerprints, edges[order], children[order])

    def search(
        self, tree_ids: np.ndarray, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe indices, node indices) for matches within ``radius``.

        ``probes[i]`` is searched in tree ``tree_ids[i]``. At a node with Hamming distance ``d``,
        the triangle inequality prunes all edges outside ``d - radius`` to ``d + radius``.
        """
        probe_indices = np.flatnonzero(np.isin(tree_ids, self.names))
        stack = [
            (
                probe_indices,
                self.roots[np.searchsorted(self.names, tree_ids[probe_indices])],
            )
        ]
        while stack:
            probe_indices, nodes = stack.pop()
            distance = hamming_distance(probes[probe_indices], self.fingerprints[nodes])
            yield probe_indices[distance <= radius], nodes[distance <= radius]
            base = nodes * _EDGES_PER_NODE
            start = np.searchsorted(self.edges, base + np.maximum(distance - radius, 0))
            stop = np.searchsorted(
                self.edges, base + np.minimum(distance + radius, BITS), "right"
            )
            for batch in slices_by_size(stop - start, _VISITS_PER_BATCH):
                range_indices, edge_indices = expand_ranges(
                    start[batch], stop[batch] - start[batch]
                )
                if len(edge_indices):
                    stack.append(
                        (
                            probe_indices[batch][range_indices],
                            self.children[edge_indices],
                        )
                    )


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between 64-bit fingerprints."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
