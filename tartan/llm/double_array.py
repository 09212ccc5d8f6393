"""A double-array trie (Aoe 1989) over sequences of dense integer codes, for use inside a task.

Each node is a slot in the arrays, and the root is slot 0. The child of node s for code c is slot t = BASE[s] + c, and
exists if CHECK[t] = s. CHECK therefore also serves as each node's parent pointer.
"""

from collections.abc import Iterator

import numpy as np

from tartan.llm.text import is_run_start

FREE_SLOT = -1
# Probe TRIAL_BASES bases at a time, or fewer if a node has so many children that the probe would exceed TRIAL_SLOTS.
TRIAL_BASES, TRIAL_SLOTS = 64, 1 << 16


def _levels(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth from 1, yield the indices of sequences that reach it and the positions of their codes there."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    for depth, n_longer in enumerate(
        (len(lengths) - np.cumsum(np.bincount(lengths)))[:-1].tolist()
    ):
        yield longest_first[:n_longer], offsets[longest_first[:n_longer]] + depth


def _build_trie_edges(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent and code of each non-root node, numbered breadth-first from 1 with siblings sorted by code."""
    n_codes = int(codes.max(initial=0)) + 1
    current_nodes = np.zeros(len(offsets) - 1, dtype=np.int64)
    edges, n_nodes = [np.empty(0, dtype=np.int64)], 1
    for sequences, positions in _levels(offsets):
        level_edges, inverse = np.unique(
            current_nodes[sequences] * n_codes + codes[positions], return_inverse=True
        )
        current_nodes[sequences], n_nodes = n_nodes + inverse, n_nodes + len(
            level_edges
        )
        edges.append(level_edges)
    return np.divmod(np.concatenate(edges), n_codes)


def _allocate_slots(parents: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Assign a slot to each edge's child, so that sibling slots have the same spacing as their codes.

    Sibling groups are placed first-fit, largest first, resuming the search from the previous group of the same size
    class. Nodes without siblings fit anywhere, so they fill the remaining gaps.
    """
    starts = np.flatnonzero(is_run_start(parents))
    stops = np.append(starts, len(parents))[1:]
    slots = np.empty_like(codes)
    occupied = np.ones(1, dtype=bool)
    search_starts = {}
    has_siblings = stops - starts > 1
    sibling_groups = np.argsort(starts - stops, kind="stable")[: has_siblings.sum()]
    for start, stop in zip(
        starts[sibling_groups].tolist(), stops[sibling_groups].tolist()
    ):
        child_offsets = codes[start:stop] - codes[start]
        size_class = (stop - start).bit_length()
        first_slot = search_starts.get(size_class, 1)
        probe_offsets = (
            np.arange(min(TRIAL_BASES, TRIAL_SLOTS // len(child_offsets) + 1))[:, None]
            + child_offsets
        )
        while True:
            if (required_size := first_slot + probe_offsets[-1, -1] + 1) > len(
                occupied
            ):
                occupied = np.pad(occupied, (0, 2 * required_size - len(occupied)))
            if not (
                collisions := occupied[first_slot + probe_offsets].any(axis=1)
            ).all():
                break
            first_slot += len(probe_offsets)
        first_slot = search_starts[size_class] = first_slot + int(collisions.argmin())
        slots[start:stop] = first_slot + child_offsets
        occupied[first_slot + child_offsets] = True
    singletons = starts[~has_siblings]
    slots[singletons] = np.flatnonzero(~np.pad(occupied, (0, len(singletons))))[
        : len(singletons)
    ]
    return slots


class DoubleArrayTrie:
    """A trie built from sequences stored as a flat array of zero-based `codes`, delimited by `offsets`."""

    def __init__(self, codes: np.ndarray, offsets: np.ndarray):
        parents, edge_codes = _build_trie_edges(codes, offsets)
        slots = np.append(0, _allocate_slots(parents, edge_codes))
        self.base = np.zeros(slots.max() + 1, dtype=np.int64)
        self.check = np.full(slots.max() + 1, FREE_SLOT)
        self.base[slots[parents]], self.check[slots[1:]] = (
            slots[1:] - edge_codes,
            slots[parents],
        )

    def children(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding code, or `FREE_SLOT` if there is none."""
        slots = self.base[nodes] + codes
        exists = (
            (nodes != FREE_SLOT)
            & (slots < len(self.check))
            & (self.check.take(slots, mode="clip") == nodes)
        )
        return np.where(exists, slots, FREE_SLOT)

    def walk(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the node reached after each code of each sequence, or `FREE_SLOT` from the first mismatch onward."""
        current_nodes = np.zeros(len(offsets) - 1, dtype=np.int64)
        visited = np.empty(len(codes), dtype=np.int64)
        for sequences, positions in _levels(offsets):
            current_nodes[sequences] = visited[positions] = self.children(
                current_nodes[sequences], codes[positions]
            )
        return visited

    def subtree_sums(self, values: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Sum each slot's row of `values` with those of all its descendants. Free slots must have depth 0."""
        sums = values.copy()
        by_depth = np.argsort(depths, kind="stable")
        for level in np.split(by_depth, np.cumsum(np.bincount(depths))[:-1])[:0:-1]:
            np.add.at(sums, self.check[level], sums[level])
        return sums
