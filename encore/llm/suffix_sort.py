"""Sorting byte strings with long common prefixes: shallow by multikey quicksort, deep by blind tries."""

from __future__ import annotations

import numpy as np

SHALLOW = 8  # bytes that quicksort looks at before a group of strings is left to a trie
_END = -1


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:  # equal before low, different before high
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def _byte(text: bytes, at: int) -> int:
    return text[at] if at < len(text) else _END


class BlindTrie:
    """A trie of branching bytes only: strings are compared once when inserted, at the leaf where a blind descent ends."""

    def __init__(self, texts: list[bytes]) -> None:
        self.texts = texts

    def sort(self, ids: list[int]) -> list[tuple[int, int]]:
        """The strings `ids` in order, each with its common prefix with the one before."""
        root: list | tuple = (ids[0],)  # a leaf is a tuple of equal strings, an inner node [depth, {byte: child}]
        for i in ids[1:]:
            root = self._insert(root, i)
        return self._walk(root)

    def _insert(self, root: list | tuple, i: int) -> list | tuple:
        text, node = self.texts[i], root
        while isinstance(node, list):
            node = node[1].get(_byte(text, node[0])) or next(iter(node[1].values()))
        other = self.texts[node[0]]
        shared = common_prefix(text, other)
        parent, edge, node = None, _END, root
        while isinstance(node, list) and node[0] < shared:
            parent, edge = node, _byte(text, node[0])
            node = node[1][edge]
        if isinstance(node, list) and node[0] == shared:
            child = node[1].get(_byte(text, shared))
            node[1][_byte(text, shared)] = (*child, i) if child else (i,)
            return root
        if isinstance(node, tuple) and len(text) == len(other) == shared:
            new: list | tuple = (*node, i)
        else:
            new = [shared, {_byte(other, shared): node, _byte(text, shared): (i,)}]
        if parent is None:
            return new
        parent[1][edge] = new
        return root

    def _walk(self, node: list | tuple) -> list[tuple[int, int]]:
        if isinstance(node, tuple):
            return [(i, len(self.texts[i])) for i in node]
        out = []
        for byte in sorted(node[1]):
            first, *rest = self._walk(node[1][byte])
            out += [(first[0], node[0]), *rest]
        return out


def deep_shallow_sort(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The order of the strings, and the common prefix of each with the one before it in that order."""
    trie = BlindTrie(texts)

    def sort(ids: list[int], depth: int) -> list[tuple[int, int]]:
        if len(ids) < 2:
            return [(i, depth) for i in ids]
        if depth == SHALLOW:
            return trie.sort(ids)
        pivot = _byte(texts[ids[len(ids) // 2]], depth)
        less, same, more = [], [], []
        for i in ids:
            byte = _byte(texts[i], depth)
            (less if byte < pivot else more if byte > pivot else same).append(i)
        parts = [sort(less, depth), [(i, depth) for i in same] if pivot == _END else sort(same, depth + 1), sort(more, depth)]
        return [pair for part in parts if part for pair in [(part[0][0], depth), *part[1:]]]

    ranked = sort(list(range(len(texts))), 0)
    return np.array([i for i, _ in ranked], np.int64), np.array([shared for _, shared in ranked], np.int64)


def common_prefixes(texts: list[bytes]) -> np.ndarray:
    """The common prefix of every two strings, from their order: the least one between neighbours on the way."""
    order, shared = deep_shallow_sort(texts)
    n = len(texts)
    upper = np.triu(np.ones((n, n), bool), 1)
    least = np.minimum.accumulate(np.where(upper, shared[None, :], np.iinfo(np.int32).max), 1)
    least = np.where(upper, least, 0)
    out = np.empty((n, n), np.int32)
    out[np.ix_(order, order)] = least + least.T
    return out
