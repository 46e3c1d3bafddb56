"""A compressed radix (Patricia) trie of byte strings that spills whole subtrees to stay within a memory budget."""

from collections.abc import Iterator
from dataclasses import dataclass

# Approximate Python memory overhead of a leaf, its terminal and its parent branch node.
_BYTES_PER_STRING = 700


@dataclass
class Terminal:
    """Metadata for one distinct string: its smallest identifier, occurrence count and contributing members."""

    owner: tuple
    copies: int
    members: list

    def absorb(self, other: "Terminal") -> None:
        self.owner = min(self.owner, other.owner)
        self.copies += other.copies
        self.members += other.members


class _Node:
    """A trie node. ``children`` is None once the subtree has been spilled. ``size`` is the subtree's size in bytes."""

    __slots__ = ("edge", "children", "terminal", "size")

    def __init__(self, edge: bytes, size: int = 0):
        self.edge = edge
        self.children = {}
        self.terminal = None
        self.size = size


def _common_prefix_length(a: bytes, b: bytes) -> int:
    length = min(len(a), len(b))
    differing_bits = int.from_bytes(a[:length], "big") ^ int.from_bytes(
        b[:length], "big"
    )
    return length - (differing_bits.bit_length() + 7) // 8


def _iter_terminals(root: _Node, prefix: bytes) -> Iterator[tuple[bytes, Terminal]]:
    path = bytearray(prefix)
    stack = [(root, len(prefix))]
    while stack:
        node, depth = stack.pop()
        path[depth:] = node.edge
        if node.terminal:
            yield bytes(path), node.terminal
        stack += [(child, len(path)) for child in (node.children or {}).values()]


class PatriciaTrie:
    """A trie for exact deduplication: strings share a terminal only if they are byte-for-byte identical."""

    def __init__(self) -> None:
        self._root = _Node(b"")

    @property
    def size(self) -> int:
        return self._root.size

    def __iter__(self) -> Iterator[tuple[bytes, Terminal]]:
        return _iter_terminals(self._root, b"")

    def insert(self, string: bytes, terminal: Terminal) -> bool:
        """Insert a string or merge it with its duplicate. Return False and store nothing if its subtree was spilled."""
        path, depth, new_bytes = [self._root], 0, 0
        while depth < len(string):
            siblings = path[-1].children
            node = siblings.get(string[depth])
            if node is None:
                node = _Node(string[depth:])
                new_bytes = len(string) - depth
            elif node.children is None:
                return False
            elif not string.startswith(node.edge, depth):
                prefix_length = _common_prefix_length(
                    node.edge, string[depth : depth + len(node.edge)]
                )
                child = node
                node = _Node(node.edge[:prefix_length], node.size)
                child.edge, child.size = (
                    child.edge[prefix_length:],
                    child.size - prefix_length,
                )
                node.children[child.edge[0]] = child
            siblings[string[depth]] = node
            path.append(node)
            depth += len(node.edge)

        if path[-1].terminal:
            path[-1].terminal.absorb(terminal)
        else:
            path[-1].terminal = terminal
            for node in path:
                node.size += new_bytes + _BYTES_PER_STRING
        return True

    def spill(self) -> Iterator[tuple[bytes, Terminal]]:
        """Evict the largest subtree at the first branching node and return its entries.

        Later inserts into that subtree are rejected. The last remaining string is never evicted.
        """
        path = [self._root]
        while nonempty_children := [
            child for child in path[-1].children.values() if child.size
        ]:
            largest = max(nonempty_children, key=lambda child: child.size)
            if len(nonempty_children) > 1 or path[-1].terminal:
                tombstone = path[-1].children[largest.edge[0]] = _Node(largest.edge[:1])
                tombstone.children = None
                for node in path:
                    node.size -= largest.size
                return _iter_terminals(largest, b"".join(node.edge for node in path))
            path.append(largest)
        return iter(())
