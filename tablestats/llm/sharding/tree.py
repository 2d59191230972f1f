"""A balanced binary search tree implemented as a treap. Random priorities give logarithmic expected depth."""

import random
from dataclasses import dataclass


@dataclass(slots=True)
class _Node:
    key: tuple
    priority: float
    left: "_Node | None" = None
    right: "_Node | None" = None


def _split(node: _Node | None, key: tuple) -> tuple[_Node | None, _Node | None]:
    """Split a tree into two subtrees: keys less than `key`, and keys greater than or equal to it."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _merge(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge(left.right, right)
        return left
    right.left = _merge(left, right.left)
    return right


def _pop_min(node: _Node) -> tuple[tuple, _Node | None]:
    if node.left is None:
        return node.key, node.right
    key, node.left = _pop_min(node.left)
    return key, node


class SearchTree:
    def __init__(self):
        self._root = None
        self._priorities = random.Random(0)

    def insert(self, key: tuple) -> None:
        left, right = _split(self._root, key)
        self._root = _merge(_merge(left, _Node(key, self._priorities.random())), right)

    def pop_at_least(self, key: tuple) -> tuple | None:
        """Remove and return the smallest key greater than or equal to `key`, or None if no such key exists."""
        left, right = _split(self._root, key)
        ceiling_key, right = _pop_min(right) if right else (None, None)
        self._root = _merge(left, right)
        return ceiling_key
