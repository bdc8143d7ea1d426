"""Vocabulary tries as numpy tables, walked by many texts at once."""

from __future__ import annotations

import numpy as np


class Trie:
    """Byte strings numbered by their place in ``pieces``.

    ``step`` leads to the next node or 0; the root is node 1.  Only nodes that branch have a
    row in ``table``; they come first, and all others share one empty row.  Most nodes
    have one child, ``child[node]``, behind the byte ``only[node]``.
    ``piece[node]`` is the number of the string that ends there, or -1.
    """

    def __init__(self, pieces: list[bytes]):
        steps: dict[int, int] = {}
        size, ends = 2, {}
        for number, piece in enumerate(pieces):
            node = 1
            for byte in piece:
                key = node << 8 | byte
                following = steps.get(key)
                if following is None:
                    following = steps[key] = size
                    size += 1
                node = following
            ends[node] = number
        keys, values = np.fromiter(steps, np.int64, len(steps)), np.fromiter(steps.values(), np.int64, len(steps))
        children = np.bincount(keys >> 8, minlength=size)
        branches = children > 1
        branches[:2] = True
        renumbered = np.empty(size, np.int64)
        renumbered[np.argsort(~branches, kind="stable")] = np.arange(size)
        self.size, self.branching = size, int(branches.sum())
        inside, single = branches[keys >> 8], ~branches[keys >> 8]
        self.table = np.zeros((self.branching + 1) << 8, np.int32)
        self.table[renumbered[keys[inside] >> 8] << 8 | keys[inside] & 255] = renumbered[values[inside]]
        self.only, self.child = np.full(size, -1, np.int16), np.zeros(size, np.int32)
        self.only[renumbered[keys[single] >> 8]] = keys[single] & 255
        self.child[renumbered[keys[single] >> 8]] = renumbered[values[single]]
        self.parent = np.zeros(size, np.int64)
        self.parent[renumbered[values]] = renumbered[keys >> 8]
        self.byte = np.zeros(size, np.int64)
        self.byte[renumbered[values]] = keys & 255
        self.piece = np.full(size, -1, np.int32)
        self.piece[renumbered[np.fromiter(ends, np.int64, len(ends))]] = np.fromiter(ends.values(), np.int32, len(ends))

    def step(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        return np.where(self.only[nodes] == data, self.child[nodes], self.table[np.minimum(nodes, self.branching) << 8 | data])

    def longest(self, data: np.ndarray, until: np.ndarray) -> np.ndarray:
        """The longest string that begins at each byte and ends by ``until``; -1 where none does."""
        found = np.full(len(data), -1, np.int32)
        at, nodes, length = np.arange(len(data)), np.ones(len(data), np.int64), 0
        while len(at):
            inside = at + length < until[at]
            at, nodes = at[inside], nodes[inside]
            nodes = self.step(nodes, data[at + length]).astype(np.int64)
            alive = nodes > 0
            at, nodes, length = at[alive], nodes[alive], length + 1
            ends = self.piece[nodes]
            found[at[ends >= 0]] = ends[ends >= 0]
        return found
