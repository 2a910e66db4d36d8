"""An ordered set backed by an AVL tree, with O(log n) operations."""

from __future__ import annotations

from typing import Any, NamedTuple


class _Node(NamedTuple):
    left: _Node | None
    key: Any
    right: _Node | None
    height: int


class BalancedTree:
    def __init__(self):
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key) -> None:
        self._root = _insert(self._root, key)

    def remove(self, key) -> None:
        """Remove `key`, which must be present in the tree."""
        self._root = _delete(self._root, key)

    def at_least(self, bound):
        """Return the smallest key greater than or equal to `bound`, or None if there is none."""
        node, ceiling = self._root, None
        while node:
            node, ceiling = (
                (node.right, ceiling) if node.key < bound else (node.left, node.key)
            )
        return ceiling

    def greatest(self):
        return _max_key(self._root)


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _max_key(node: _Node):
    return _max_key(node.right) if node.right else node.key


def _make_node(left: _Node | None, key, right: _Node | None) -> _Node:
    return _Node(left, key, right, max(_height(left), _height(right)) + 1)


def _rebalance(left: _Node | None, key, right: _Node | None) -> _Node:
    """Build a node, rotating if the subtree heights differ by two (the maximum supported)."""
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, pivot, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), pivot, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, pivot, outer),
        )
    return _make_node(left, key, right)


def _insert(node: _Node | None, key) -> _Node:
    if not node:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return (
        _rebalance(node.left, node.key, _insert(node.right, key))
        if key > node.key
        else node
    )


def _delete(node: _Node, key) -> _Node | None:
    if key < node.key:
        return _rebalance(_delete(node.left, key), node.key, node.right)
    if key > node.key:
        return _rebalance(node.left, node.key, _delete(node.right, key))
    if not node.left:
        return node.right
    predecessor = _max_key(node.left)
    return _rebalance(_delete(node.left, predecessor), predecessor, node.right)
