"""A Huffman tree over a vocabulary, for hierarchical softmax (Morin and Bengio, 2005)."""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

BRANCHING_FACTOR = 16


class SubwordTree(NamedTuple):
    """A tree with one leaf per token id, at depth ``depths[id]``. Frequent tokens are closer to the root.

    ``edges[level, id]`` is the edge on the token's path at that level, encoded as ``node * BRANCHING_FACTOR + branch``.
    ``log_shares[node, branch]`` is the natural logarithm of the branch's share of the node's weight.
    """

    edges: np.ndarray
    depths: np.ndarray
    log_shares: np.ndarray


def build_huffman_tree(weights: np.ndarray) -> SubwordTree:
    """Build the tree that minimizes weighted mean depth. Requires positive weights for at least two token ids."""
    # Pad the deepest node with zero-weight leaves so that all other nodes are full.
    padded_weights = np.append(
        weights, np.zeros(-(len(weights) - 1) % (BRANCHING_FACTOR - 1))
    )
    num_leaves = len(padded_weights)
    num_internal_nodes = (len(padded_weights) - 1) // (BRANCHING_FACTOR - 1)
    min_heap = sorted(zip(padded_weights.tolist(), range(num_leaves)))
    parent_edges = np.full(num_leaves + num_internal_nodes, -1)
    branch_probs = np.zeros((num_internal_nodes, BRANCHING_FACTOR))
    for node in range(num_internal_nodes):
        child_weights, children = zip(
            *(heapq.heappop(min_heap) for _ in range(BRANCHING_FACTOR))
        )
        parent_edges[list(children)] = node * BRANCHING_FACTOR + np.arange(
            BRANCHING_FACTOR
        )
        branch_probs[node] = np.divide(child_weights, sum(child_weights))
        heapq.heappush(min_heap, (sum(child_weights), num_leaves + node))

    bottom_up_edges = []
    edges = parent_edges[: len(weights)]
    while (edges >= 0).any():
        bottom_up_edges.append(edges)
        edges = np.where(
            edges < 0, -1, parent_edges[num_leaves + edges // BRANCHING_FACTOR]
        )
    depths = (np.array(bottom_up_edges) >= 0).sum(axis=0)
    top_down_edges = np.take_along_axis(
        np.array(bottom_up_edges),
        depths - 1 - np.arange(len(bottom_up_edges))[:, None],
        axis=0,
    )
    with np.errstate(divide="ignore"):
        return SubwordTree(
            top_down_edges,
            depths.astype(np.int8),
            np.log(branch_probs).astype(np.float32),
        )
