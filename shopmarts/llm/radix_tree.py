"""An adaptive radix tree: byte strings by their common beginnings.

A node has up to 256 children, one for each next byte. Small nodes keep a short row of
bytes, larger ones an index of all 256, and the largest a place for every byte; a node
changes its layout as it grows. A run of bytes without a branch is kept as the path of a
single node.
"""

from __future__ import annotations

from collections.abc import Iterator

SMALL, INDEXED = 16, 48  # most children of a node with a row of bytes, and of one with an index
_NONE = 255


class Node:
    """The bytes since its parent, its children by their first byte, and which keys end here and come through here first."""

    __slots__ = ("path", "slots", "children", "key", "sample")

    def __init__(self, path: bytes, sample: int):
        self.path = path
        self.slots = bytearray()
        self.children: list[Node | None] = []
        self.key: int | None = None
        self.sample = sample

    def child(self, byte: int) -> Node | None:
        if len(self.children) == 256:
            return self.children[byte]
        at = self.slots[byte] if len(self.slots) == 256 else self.slots.find(byte)
        return None if at in (-1, _NONE) else self.children[at]

    def put(self, byte: int, node: Node) -> None:
        """Adds a child, or replaces that of the same first byte."""
        if len(self.children) == 256:
            self.children[byte] = node
            return
        indexed = len(self.slots) == 256
        at = self.slots[byte] if indexed else self.slots.find(byte)
        if at not in (-1, _NONE):
            self.children[at] = node
            return
        if len(self.children) == (INDEXED if indexed else SMALL):
            self._grow()
            self.put(byte, node)
            return
        if indexed:
            self.slots[byte] = len(self.children)
        else:
            self.slots.append(byte)
        self.children.append(node)

    def _grow(self) -> None:
        if len(self.slots) == SMALL:
            index = bytearray([_NONE]) * 256
            for at, byte in enumerate(self.slots):
                index[byte] = at
            self.slots = index
        else:
            self.children = [None if at == _NONE else self.children[at] for at in self.slots]
            self.slots = bytearray()

    def each_child(self) -> Iterator[Node]:
        return (c for c in self.children if c is not None)


class RadixTree:
    """Keys are told apart by the numbers they are added with."""

    def __init__(self) -> None:
        self.root = Node(b"", 0)

    def add(self, key: bytes, number: int) -> None:
        node, at = self.root, 0
        while at < len(key):
            below = node.child(key[at])
            if below is None:
                leaf = Node(key[at:], number)
                node.put(key[at], leaf)
                leaf.key = number
                return
            same = _common(below.path, key, at)
            if same < len(below.path):
                fork = Node(below.path[:same], below.sample)
                below.path = below.path[same:]
                fork.put(below.path[0], below)
                node.put(key[at], fork)
                below = fork
            node, at = below, at + same
        node.key = number


def _common(path: bytes, key: bytes, at: int) -> int:
    """How many bytes of the path stand in the key from `at` on."""
    if key.startswith(path, at):
        return len(path)
    return next(i for i in range(len(path)) if at + i == len(key) or path[i] != key[at + i])
