"""Signature trees over a bounded number of sets, with dual-tree traversal.

A set's signature is a bitmap with one bit set per element hash. Each tree node stores the bitwise OR of the bitmaps in
its subtree and the range of their set sizes. This gives an upper bound on the overlap between the sets of two subtrees,
so pairs of subtrees that cannot reach the similarity threshold are pruned.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np


def build_bitmap_signature(elements: np.ndarray, bits_per_element: int) -> bytes:
    """Build the signature of a set of 64-bit hashes. Its width is a power of two that grows with the set size."""
    bits = np.zeros(
        max(64, 1 << (len(elements) * bits_per_element - 1).bit_length()), bool
    )
    bits[elements.view(np.int64) & len(bits) - 1] = True
    return np.packbits(bits, bitorder="little").tobytes()


@dataclass(slots=True)
class Node:
    """A signature tree node.

    ``hidden`` is the maximum number of bit collisions (set size minus bits set) of any set in the subtree. ``member``
    is the index of a representative set, and ``united`` is true once all sets in the subtree are known to be connected.
    """

    bitmap: int
    width: int
    smallest: int
    largest: int
    hidden: int
    member: int
    children: tuple["Node", ...] = ()
    united: bool = True

    def widened(self, width: int) -> int:
        """Return the bitmap tiled to ``width``, which sets every bit its elements could map to at that width."""
        bitmap, current_width = self.bitmap, self.width
        while current_width < width:
            bitmap = bitmap | bitmap << current_width
            current_width = 2 * current_width
        return bitmap


def make_leaf(member: int, size: int, signature: bytes) -> Node:
    bitmap = int.from_bytes(signature, "little")
    return Node(
        bitmap, 8 * len(signature), size, size, size - bitmap.bit_count(), member
    )


def build_tree(leaves: Sequence[Node]) -> Node:
    """Build a binary tree with leaves sorted by set size, then bitmap, so that adjacent leaves are similar."""
    level = sorted(leaves, key=lambda node: (node.smallest, node.bitmap))
    while len(level) > 1:
        level = [_make_parent(*pair) for pair in zip(level[::2], level[1::2])] + level[
            len(level) // 2 * 2 :
        ]
    return level[0]


def may_reach_threshold(left: Node, right: Node, threshold: Fraction) -> bool:
    """Return False only if no pair of sets across the two subtrees can reach the Jaccard similarity threshold."""
    shared_bits = (left.widened(right.width) & right.widened(left.width)).bit_count()
    overlap = min(
        shared_bits + min(left.hidden, right.hidden), left.largest, right.largest
    )
    union = max(left.smallest, overlap) + max(right.smallest, overlap) - overlap
    return overlap * threshold.denominator >= union * threshold.numerator


class Traversal:
    """Union-find over zero-indexed members, merging pairs that pass the signature filter and ``confirm``.

    Only connected components are needed, so node pairs that are already connected are pruned too. A cluster of
    near-duplicates therefore costs about one comparison per member.
    """

    def __init__(
        self, n_members: int, threshold: Fraction, confirm: Callable[[int, int], bool]
    ):
        self._parents = list(range(n_members))
        self._threshold = threshold
        self._confirm = confirm

    def root(self, member: int) -> int:
        """Return the lowest index in this member's connected component."""
        parents = self._parents
        while parents[member] != member:
            parents[member] = parents[parents[member]]
            member = parents[member]
        return member

    def within(self, node: Node) -> None:
        if node.children:
            for child in node.children:
                self.within(child)
            self.between(*node.children)
            self._note_if_united(node)

    def between(self, left: Node, right: Node) -> None:
        if self._connected(left, right) or not may_reach_threshold(
            left, right, self._threshold
        ):
            return
        if left.children:
            # Swap the arguments to descend the two trees alternately.
            for child in left.children:
                self.between(right, child)
            self._note_if_united(left)
        elif right.children:
            for child in right.children:
                self.between(child, left)
            self._note_if_united(right)
        elif self._confirm(left.member, right.member):
            low, high = sorted((self.root(left.member), self.root(right.member)))
            self._parents[high] = low

    def _connected(self, left: Node, right: Node) -> bool:
        return (
            left.united
            and right.united
            and self.root(left.member) == self.root(right.member)
        )

    def _note_if_united(self, node: Node) -> None:
        node.united = node.united or self._connected(*node.children)


def _make_parent(left: Node, right: Node) -> Node:
    return Node(
        bitmap=left.widened(right.width) | right.widened(left.width),
        width=max(left.width, right.width),
        smallest=min(left.smallest, right.smallest),
        largest=max(left.largest, right.largest),
        hidden=max(left.hidden, right.hidden),
        member=left.member,
        children=(left, right),
        united=False,
    )
