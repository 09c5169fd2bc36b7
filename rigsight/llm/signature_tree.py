"""Find linked sets in memory with a tree of signatures.

A signature is a bitmap with a bit for each element's hash. The leaves of the tree hold
sets in an order that puts similar ones side by side; a node holds the bits of all sets
below it and the range of their sizes. Two nodes are compared only as far as their sets
could still overlap enough, and not at all once all their sets belong together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS = 1024
LEAF_SETS = 32
CHILDREN = 8


def linked(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union for two ascending arrays without repeats."""
    both = np.concatenate([left, right])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


@dataclass
class Node:
    """The sets from ``start`` to ``end`` in the tree's order."""

    start: int
    end: int
    bits: np.ndarray
    smallest: int
    largest: int
    needed: int  # bits that each set needs to find in a partner, at least
    children: list[Node]


class SignatureTree:
    """Components of sets under the similarity ``percent``; sets are ascending arrays of hashes, none empty."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        # similar sets often share their smallest elements
        self.order = sorted(range(len(sets)), key=lambda at: tuple(sets[at][:3].tolist()))
        self.sets = [sets[at] for at in self.order]
        self.sizes = np.array([len(found) for found in self.sets])
        bitmaps = np.zeros((len(sets), BITS), bool)
        for row, found in enumerate(self.sets):
            bitmaps[row, (found % np.uint64(BITS)).astype(np.int64)] = True
        self.bits = np.packbits(bitmaps, axis=1).view(np.uint64)
        # a partner may lack this many elements of a set, and so no more than this many of its bits
        self.spare = self.sizes * (100 - percent) // 100
        self.needed = bitmaps.sum(axis=1) - self.spare
        self.component = np.arange(len(sets))

    def _node(self, start: int, end: int, children: list[Node]) -> Node:
        part = slice(start, end)
        bits = np.bitwise_or.reduce(self.bits[part])
        return Node(start, end, bits, int(self.sizes[part].min()), int(self.sizes[part].max()), int(self.needed[part].min()), children)

    def _build(self) -> tuple[list[Node], Node]:
        leaves = [self._node(at, min(at + LEAF_SETS, len(self.sets)), []) for at in range(0, len(self.sets), LEAF_SETS)]
        level = leaves
        while len(level) > 1:
            groups = [level[at : at + CHILDREN] for at in range(0, len(level), CHILDREN)]
            level = [self._node(group[0].start, group[-1].end, group) for group in groups]
        return leaves, level[0]

    def _joined(self, left: Node, right: Node) -> bool:
        """Whether all sets of two nodes belong to one component."""
        first = self.component[left.start]
        return bool((self.component[left.start : left.end] == first).all() and (self.component[right.start : right.end] == first).all())

    def _apart(self, left: Node, right: Node) -> bool:
        """Whether no set of one node can be linked with one of the other."""
        if 100 * left.largest < self.percent * right.smallest or 100 * right.largest < self.percent * left.smallest:
            return True
        return int(np.bitwise_count(left.bits & right.bits).sum()) < max(left.needed, right.needed)

    def _compare(self, left: Node, right: Node) -> None:
        """Compare the sets of two leaves one by one, where their signatures allow a link."""
        rows, columns = slice(left.start, left.end), slice(right.start, right.end)
        a, b = self.bits[rows, None], self.bits[None, columns]
        possible = (np.bitwise_count(a & ~b).sum(axis=2) <= self.spare[rows, None]) & (np.bitwise_count(b & ~a).sum(axis=2) <= self.spare[None, columns])
        for x, y in np.argwhere(possible & (self.component[rows, None] != self.component[None, columns])):
            x, y = x + left.start, y + right.start
            ours, theirs = self.component[x], self.component[y]
            if ours != theirs and linked(self.sets[x], self.sets[y], self.percent):
                self.component[self.component == max(ours, theirs)] = min(ours, theirs)

    def components(self) -> np.ndarray:
        """For each set, in the order given, the place of the set that names its component."""
        if self.sets:
            leaves, root = self._build()
            # neighbours first: what they join is then skipped as a whole
            for at, leaf in enumerate(leaves):
                for other in leaves[at : at + 2]:
                    self._compare(leaf, other)
            pending = [(root, root)]
            while pending:
                left, right = pending.pop()
                if self._joined(left, right) or self._apart(left, right):
                    continue
                if not left.children and not right.children:
                    self._compare(left, right)
                    continue
                for one in left.children or [left]:
                    for other in right.children or [right]:
                        if one.start <= other.start or left is not right:
                            pending.append((one, other))
        order = np.array(self.order, np.int64)
        found = np.empty(len(order), np.int64)
        found[order] = order[self.component]
        return found
