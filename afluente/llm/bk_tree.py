"""Burkhard-Keller trees over 64-bit fingerprints, built and searched one level at a time.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a query at
distance ``d`` from a node can have matches within ``radius`` only in the subtrees keyed ``d - radius`` to
``d + radius``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from afluente.llm.batches import concat_ranges

_N_DISTANCES = 65


class BKForest(NamedTuple):
    """One BK-tree per bucket. Nodes are sorted by bucket, and a bucket's first node is its root."""

    buckets: np.ndarray
    values: np.ndarray
    # Sorted edge keys (``parent * _N_DISTANCES + distance``) and the child node of each edge.
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, buckets: np.ndarray, values: np.ndarray) -> BKForest:
        order = np.lexsort((values, buckets))
        buckets, values = buckets[order], values[order]
        parent_edges = np.full(len(values), -1)
        parents = np.searchsorted(buckets, buckets)
        pending = np.flatnonzero(parents != np.arange(len(values)))
        parents = parents[pending]
        while len(pending):
            # Insert the first node for each edge key; it becomes the parent of the others with that key.
            edge_keys = parents * _N_DISTANCES + hamming_distance(
                values[pending], values[parents]
            )
            edges, first_indices, edge_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parent_edges[pending[first_indices]] = edges
            parents = pending[first_indices][edge_indices]
            pending, parents = pending[parents != pending], parents[parents != pending]
        children = np.argsort(parent_edges)[np.count_nonzero(parent_edges < 0) :]
        return cls(buckets, values, parent_edges[children], children)

    def search(
        self, buckets: np.ndarray, values: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of query and node pairs that share a bucket and differ in at most ``radius`` bits."""
        queries = np.flatnonzero(np.isin(buckets, self.buckets))
        nodes = np.searchsorted(self.buckets, buckets[queries])
        matched_queries = [queries[:0]]
        matched_nodes = [nodes[:0]]
        while len(queries):
            distance = hamming_distance(values[queries], self.values[nodes])
            matched_queries.append(queries[distance <= radius])
            matched_nodes.append(nodes[distance <= radius])
            starts = np.searchsorted(
                self.edges, nodes * _N_DISTANCES + np.maximum(distance - radius, 0)
            )
            ends = np.searchsorted(
                self.edges,
                nodes * _N_DISTANCES + np.minimum(distance + radius + 1, _N_DISTANCES),
            )
            queries = np.repeat(queries, ends - starts)
            nodes = self.children[concat_ranges(starts, ends - starts)]
        return np.concatenate(matched_queries), np.concatenate(matched_nodes)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits in each pair of elements."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
