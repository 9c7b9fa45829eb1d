"""Set-similarity join of one group of sets over a prefix tree."""

from __future__ import annotations

import numpy as np


def common_order(sets: list[np.ndarray]) -> tuple[list[np.ndarray], int]:
    """The sets as ascending ranks, most frequent item first, so that similar sets begin alike."""
    items, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    ranks = np.empty(len(items), np.int64)
    ranks[np.lexsort((items, -counts))] = np.arange(len(items))
    return [np.sort(part) for part in np.split(ranks[inverse], np.cumsum([len(x) for x in sets])[:-1])], len(items)


class _Node:
    __slots__ = ("items", "depth", "first", "end", "smallest", "largest", "children", "one")

    def __init__(self, items, depth, first, end, smallest, largest):
        self.items, self.depth, self.first, self.end = items, depth, first, end
        self.smallest, self.largest, self.children, self.one = smallest, largest, [], -1


def _build(paths: list[np.ndarray]) -> _Node:
    """Tree over lexicographically sorted, distinct paths; a node holds the items its paths share below its parent."""
    sizes = np.array([len(x) for x in paths])
    shared = [0]
    for left, right in zip(paths, paths[1:]):
        least = min(len(left), len(right))
        differ = left[:least] != right[:least]
        shared.append(int(differ.argmax()) if differ.any() else least)
    shared = np.array(shared)
    root = _Node(paths[0][:0], 0, 0, len(paths), int(sizes.min()), int(sizes.max()))
    todo = [root]
    while todo:
        node = todo.pop()
        cuts = node.first + 1 + np.flatnonzero(shared[node.first + 1:node.end] == node.depth)
        for first, end in zip([node.first, *cuts.tolist()], [*cuts.tolist(), node.end]):
            depth = len(paths[first]) if end - first == 1 else int(shared[first + 1:end].min())
            child = _Node(paths[first][node.depth:depth], depth, first, end, int(sizes[first:end].min()), int(sizes[first:end].max()))
            node.children.append(child)
            if end - first > 1:
                todo.append(child)
            else:
                child.one = first
    return root


def linking_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs that connect all sets whose Jaccard similarity is ``percent`` or more, directly or over others.

    Every set walks the tree with its overlap so far, which all sets below a
    node share.  A subtree is left when even its remaining length cannot give
    the overlap that is needed, or when all its sets are already connected to
    the walking one; links are therefore spanning, not all pairs.  Sets must be
    distinct, not empty and free of repeated items.
    """
    if len(sets) < 2:
        return []
    paths, width = common_order(sets)
    order = sorted(range(len(paths)), key=lambda at: paths[at].astype(">u4").tobytes())
    paths = [paths[at] for at in order]
    root, above, found = _build(paths), list(range(len(paths))), []

    def top(at: int) -> int:
        while above[at] != at:
            above[at] = above[above[at]]
            at = above[at]
        return at

    present = np.zeros(width, np.int64)
    before = np.zeros(width + 1, np.int64)
    for own, path in enumerate(paths):
        present[path] = 1
        np.cumsum(present, out=before[1:])
        size = len(path)
        todo = [(root, 0)]
        while todo:
            node, overlap = todo.pop()
            if node.end <= own + 1 or (node.one >= 0 and top(node.one) == top(own)):
                continue
            if node.largest * 100 < percent * size or size * 100 < percent * node.smallest:
                continue
            if len(node.items):
                overlap += int(present[node.items].sum())
                rest = size - int(before[node.items[-1] + 1])
            else:
                rest = size
            most = overlap + min(rest, node.largest - node.depth)
            if most * (100 + percent) < percent * (size + node.smallest):
                continue
            if node.end - node.first == 1:
                above[top(node.first)] = top(own)
                found.append((order[own], order[node.first]))
                continue
            if node.one < 0 and all(child.one >= 0 for child in node.children):
                tops = {top(child.one) for child in node.children}
                if len(tops) == 1:
                    node.one = node.first
            todo += [(child, overlap) for child in node.children]
        present[path] = 0
    return found
