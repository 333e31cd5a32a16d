"""A set similarity join within one group of sets, using a trie of their ordered elements.

The group's elements are numbered in their global order, so each set and each edge label is stored
as an integer bitmask. Sets with a common prefix share a path, and a probe's overlap with that path
is computed once for all of them.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_

import numpy as np


@dataclass(slots=True, eq=False)
class _Node:
    """A trie node. All sets in its subtree share the same prefix: the bits below ``end``."""

    parent: "_Node | None"
    edge: int
    end: int
    most_remaining: int
    smallest_size: int
    ending_here: list[int] = field(default_factory=list)
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """Indexes sets by their sorted ``elements`` to find those similar to a probe set.

    Elements unique to one set may be omitted, as long as ``sizes`` counts them.
    """

    def __init__(
        self, elements: Sequence[np.ndarray], sizes: Sequence[int], min_percent: int
    ):
        self._masks = _bit_masks(elements)
        self._sizes = sizes
        self._percent = min_percent
        self._top = _Node(None, 0, 0, 0, 0)
        self._ends: dict[int, _Node] = {}
        pending = [(self._top, list(range(len(sizes))))]
        for parent, members in pending:
            pending.extend(self._branch(parent, members))

    def _branch(
        self, parent: _Node, members: list[int]
    ) -> list[tuple[_Node, list[int]]]:
        """Add an edge for the common prefix of ``members`` and group them by their next element."""
        masks = [self._masks[member] for member in members]
        intersection = reduce(and_, masks)
        union = reduce(or_, masks)
        end = (
            _lowest_bit(union ^ intersection)
            if union != intersection
            else union.bit_length()
        )
        edge = (intersection & ((1 << end) - 1)) >> parent.end << parent.end
        max_remaining = max((mask >> end).bit_count() for mask in masks)
        min_size = min(self._sizes[member] for member in members)
        node = _Node(parent, edge, end, max_remaining, min_size)
        parent.children.append(node)
        by_next_element = defaultdict(list)
        for member, mask in zip(members, masks):
            (
                by_next_element[_lowest_bit(mask >> end)]
                if mask >> end
                else node.ending_here
            ).append(member)
        self._ends.update(dict.fromkeys(node.ending_here, node))
        return [(node, group) for group in by_next_element.values()]

    def similar(self, probe: int) -> list[int]:
        """Return the stored sets whose Jaccard similarity to set ``probe`` meets the threshold."""
        mask = self._masks[probe]
        size = self._sizes[probe]
        min_percent = self._percent
        matches, pending = [], [(self._top, 0)]
        for parent, parent_overlap in pending:
            for node in parent.children:
                overlap = parent_overlap + (mask & node.edge).bit_count()
                max_overlap = overlap + min(
                    (mask >> node.end).bit_count(), node.most_remaining
                )
                if 100 * max_overlap < min_percent * (
                    size + max(node.smallest_size - max_overlap, 0)
                ):
                    continue
                for member in node.ending_here:
                    if 100 * overlap >= min_percent * (
                        size + self._sizes[member] - overlap
                    ):
                        matches.append(member)
                pending.append((node, overlap))
        return matches

    def __contains__(self, member: int) -> bool:
        return member in self._ends

    def remove(self, member: int) -> None:
        """Remove a set and prune any branches left empty. The set can still be used as a probe."""
        node = self._ends.pop(member)
        node.ending_here.remove(member)
        while node.parent and not (node.ending_here or node.children):
            node.parent.children.remove(node)
            node = node.parent


def all_links(
    elements: Sequence[np.ndarray], sizes: Sequence[int], min_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield each pair of similar sets once, with the lower index first."""
    tree = PrefixTree(elements, sizes, min_percent)
    for probe in range(len(sizes)):
        tree.remove(probe)
        yield from ((probe, match) for match in tree.similar(probe))


def spanning_links(
    elements: Sequence[np.ndarray], sizes: Sequence[int], min_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield pairs of similar sets that form a spanning forest of the similarity graph."""
    tree = PrefixTree(elements, sizes, min_percent)
    for root in (member for member in range(len(sizes)) if member in tree):
        tree.remove(root)
        frontier = [root]
        for probe in frontier:
            for match in tree.similar(probe):
                tree.remove(match)
                frontier.append(match)
                yield probe, match


def _lowest_bit(mask: int) -> int:
    return (mask & -mask).bit_length() - 1


def _bit_masks(elements: Sequence[np.ndarray]) -> list[int]:
    universe, element_ids = np.unique(np.concatenate(elements), return_inverse=True)
    masks = []
    for bit_positions in np.split(
        element_ids, np.cumsum([len(values) for values in elements[:-1]], dtype=int)
    ):
        is_present = np.zeros(len(universe), bool)
        is_present[bit_positions] = True
        masks.append(
            int.from_bytes(np.packbits(is_present, bitorder="little"), "little")
        )
    return masks
