"""A sparse suffix tree over a selected set of suffixes, built top-down."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from obsforge.llm.arrays import (
    run_start_mask,
    lengths_to_segment_ids,
    run_starts_and_lengths,
)

ROOT = 0


@dataclass(frozen=True)
class SuffixTree:
    """A compacted trie of suffixes. Internal nodes are numbered, and the leaves are the suffixes.

    The path to an internal node is a repeated substring that either branches at that node or has
    reached the tree's maximum depth.
    """

    node_parent: np.ndarray
    node_depth: np.ndarray
    leaf_parent: np.ndarray

    @classmethod
    def build(
        cls, symbols: np.ndarray, suffixes: np.ndarray, max_depth: int
    ) -> SuffixTree:
        """Build the tree for the suffixes starting at `suffixes`, each at least `max_depth` long.

        All nodes of a level are expanded at once: their suffixes are grouped by the next symbol,
        and each group of two or more gets a child node at its longest common prefix.
        """
        parents, depths = np.array([ROOT]), np.array([0])
        leaf_parent = np.full(len(suffixes), ROOT)
        active = np.arange(len(suffixes))
        while len(active):
            nodes = leaf_parent[active]
            edge_keys = nodes << 32 | symbols[suffixes[active] + depths[nodes]]
            order = np.argsort(edge_keys)
            is_group_start = run_start_mask(edge_keys[order])
            shares_edge = ~(is_group_start & np.append(is_group_start[1:], True))
            active = active[order[shares_edge]]
            group_starts, sizes = run_starts_and_lengths(is_group_start[shares_edge])
            if not len(group_starts):
                break
            paths = sliding_window_view(symbols, max_depth)[suffixes[active]]
            children = len(depths) + lengths_to_segment_ids(sizes)
            parents = np.append(parents, leaf_parent[active[group_starts]])
            depths = np.append(depths, _common_prefix_lengths(paths, group_starts))
            leaf_parent[active] = children
            active = active[depths[children] < max_depth]
        return cls(parents, depths, leaf_parent)

    def leaves_below(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes that share their first `depth` symbols with another suffix.

        Also returns each one's highest ancestor that is at least `depth` deep. Two suffixes have
        the same such ancestor if and only if their first `depth` symbols are equal.
        """
        ancestors = np.arange(len(self.node_depth))
        while (
            can_ascend := self.node_depth[self.node_parent[ancestors]] >= depth
        ).any():
            ancestors[can_ascend] = self.node_parent[ancestors[can_ascend]]
        leaves = np.flatnonzero(self.node_depth[self.leaf_parent] >= depth)
        return leaves, ancestors[self.leaf_parent[leaves]]


def _common_prefix_lengths(paths: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each group of rows."""
    is_mismatch = np.ones((len(paths), paths.shape[1] + 1), bool)
    np.not_equal(paths[1:], paths[:-1], out=is_mismatch[1:, :-1])
    is_mismatch[group_starts, :-1] = False
    return np.minimum.reduceat(is_mismatch.argmax(axis=1), group_starts)
