"""A prefix tree over weighted token sets that matches many probe sets in a single traversal."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from plumbline.llm.arrays import (
    sizes_to_offsets,
    row_sums,
    offsets_to_row_indices,
    concat_ranges,
)

_CELLS_PER_TRAVERSAL = 1 << 22


class Sets(NamedTuple):
    """Token sets in CSR layout: set i is `tokens[offsets[i]:offsets[i + 1]]`, sorted ascending.

    A token's weight is the number of elements it represents. `sizes` also includes elements that
    are unique to a set.
    """

    tokens: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> "Sets":
        """Return the sets at `indices`, in the given order."""
        lengths = np.diff(self.offsets)[indices]
        positions = concat_ranges(self.offsets[indices], lengths)
        return Sets(
            self.tokens[positions],
            self.weights[positions],
            sizes_to_offsets(lengths),
            self.sizes[indices],
        )

    def lists(self) -> list[np.ndarray]:
        """Return one token array per set."""
        return np.split(self.tokens, self.offsets[1:-1])


class _Node(NamedTuple):
    """A path-compressed trie node.

    `rows` holds the sets in its subtree; `remaining` is their maximum total weight after this node.
    """

    label: slice
    rows: np.ndarray
    smallest: int
    largest: int
    remaining: int
    children: list


class SetTrie:
    """A trie in which sets with a common prefix share a path, so its overlap is computed once."""

    def __init__(self, sets: Sets):
        keys = [tokens.astype(">i8").tobytes() for tokens in sets.lists()]
        self._rows = np.array(sorted(range(len(keys)), key=keys.__getitem__))
        self._sets = sets.take(self._rows)
        self._alphabet, self._letters = np.unique(
            self._sets.tokens, return_inverse=True
        )
        self._root = self._build()

    def similar(
        self, probes: Sets, percent: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (stored set, probe) indices with Jaccard similarity >= `percent`, in batches."""
        batch_size = max(
            _CELLS_PER_TRAVERSAL // max(len(self._alphabet), 8 * len(self._rows)), 1
        )
        for start in range(0, len(probes.sizes), batch_size):
            batch_indices = np.arange(start, min(start + batch_size, len(probes.sizes)))
            matches = list(self._traverse(probes.take(batch_indices), percent))
            if matches:
                set_indices = np.concatenate(
                    [np.repeat(rows, len(hits)) for rows, hits in matches]
                )
                probe_indices = np.concatenate(
                    [np.tile(hits, len(rows)) for rows, hits in matches]
                )
                yield set_indices, batch_indices[probe_indices]

    def _build(self) -> _Node:
        sets = self._sets
        prefix_lengths = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(sets.lists())], int
        )
        total_weights = row_sums(sets.weights, sets.offsets)
        cum_weights = sizes_to_offsets(sets.weights)
        roots: list[_Node] = []
        stack = [(0, len(sets.sizes), 0, roots)]
        while stack:
            low, high, depth, siblings = stack.pop()
            start = sets.offsets[low]
            sizes = sets.sizes[low:high]
            branch_depth = prefix_lengths[low : high - 1].min(
                initial=sets.offsets[low + 1] - start
            )
            remaining = total_weights[low:high].max() - (
                cum_weights[start + branch_depth] - cum_weights[start]
            )
            label = slice(start + depth, start + branch_depth)
            node = _Node(
                label, self._rows[low:high], sizes.min(), sizes.max(), remaining, []
            )
            siblings.append(node)
            if high - low > 1:
                splits = (
                    low
                    + 1
                    + np.flatnonzero(prefix_lengths[low : high - 1] == branch_depth)
                )
                stack += [
                    (*bounds, branch_depth, node.children)
                    for bounds in pairwise([low, *splits, high])
                ]
        return roots[0]

    def _traverse(
        self, probes: Sets, percent: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse depth-first with the active probes, yielding (subtree sets, matching probes).

        For overlap o and set sizes a and b, o / (a + b - o) >= p / 100 is equivalent to
        (100 + p) * o >= p * (a + b). A probe matches a whole subtree once this holds for its largest
        set, and is pruned when the remaining weight on either side cannot satisfy it for the
        smallest.
        """
        token_weights = self._shares(probes)
        suffix_sums = np.cumsum(token_weights[::-1], axis=0, dtype=np.int32)[::-1]
        probe_indices = np.arange(len(probes.sizes))
        stack = [(self._root, probe_indices, np.zeros(len(probe_indices), np.int64))]
        while stack:
            node, active, overlap = stack.pop()
            token_indices = self._letters[node.label]
            overlap = (
                overlap
                + token_weights[token_indices].sum(axis=0, dtype=np.int32)[active]
            )
            probe_remaining = suffix_sums[
                token_indices[-1] + 1 if len(token_indices) else 0, active
            ]
            max_overlap = overlap + np.minimum(probe_remaining, node.remaining)
            sizes = probes.sizes[active]
            is_match = (100 + percent) * overlap >= percent * (sizes + node.largest)
            is_candidate = (100 + percent) * max_overlap >= percent * (
                sizes + node.smallest
            )
            if is_match.any():
                yield node.rows, active[is_match]
            if (is_undecided := is_candidate & ~is_match).any():
                active, overlap = active[is_undecided], overlap[is_undecided]
                stack += [(child, active, overlap) for child in node.children]

    def _shares(self, probes: Sets) -> np.ndarray:
        """Build the (trie token, probe) matrix of overlap weights, with a trailing row of zeros."""
        token_indices = np.searchsorted(self._alphabet, probes.tokens).clip(
            max=len(self._alphabet) - 1
        )
        in_trie = self._alphabet[token_indices] == probes.tokens
        token_weights = np.zeros((len(self._alphabet) + 1, len(probes.sizes)), np.int32)
        token_weights[
            token_indices[in_trie], offsets_to_row_indices(probes.offsets)[in_trie]
        ] = probes.weights[in_trie]
        return token_weights


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length
