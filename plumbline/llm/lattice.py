"""Subword segmentation lattices, with the forward-backward algorithm vectorised across words."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from plumbline.llm.arrays import offsets_to_row_indices, runs
from plumbline.llm.text import to_utf8


class PieceTrie(NamedTuple):
    """A byte-level trie of vocabulary pieces, rooted at node 0.

    Link i is keyed by parent node * 256 + byte and leads to node i + 1. `pieces[i]` is the ID of
    the piece that ends with link i, or -1 if there is none.
    """

    links: pd.Index
    pieces: np.ndarray

    @classmethod
    def of(cls, vocabulary: Sequence[bytes]) -> "PieceTrie":
        """Build a trie. The vocabulary must have every single byte so any text can be segmented."""
        if len({piece for piece in vocabulary if len(piece) == 1}) < 256:
            raise ValueError("The vocabulary must contain all 256 single bytes")
        transitions, terminal_nodes = {}, []
        for piece in vocabulary:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        pieces = np.full(len(transitions) + 1, -1, np.int32)
        pieces[terminal_nodes] = np.arange(len(vocabulary))
        return cls(pd.Index(list(transitions)), pieces[1:])


class Lattice:
    """A graph with a node at every byte boundary of each word and an edge per matching piece.

    Edge i is a match of `pieces[i]` in `words[i]`. Edges are grouped into steps by position and
    length. No two edges in a step share a node, so one array operation advances all words.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = to_utf8(words)
        word_indices = offsets_to_row_indices(offsets)
        starts, lengths, pieces = _find_matches(data, offsets[word_indices + 1], trie)
        positions = starts - offsets[word_indices[starts]]
        sort_indices = np.argsort(
            positions.astype(np.min_scalar_type(positions.max(initial=0))),
            kind="stable",
        )
        starts = starts[sort_indices]
        lengths = lengths[sort_indices]
        self.pieces = pieces[sort_indices]
        self.words = word_indices[starts]
        self._sources = starts + self.words
        self._targets = self._sources + lengths
        self._steps = runs(positions[sort_indices], lengths).tolist()
        node_offsets = offsets + np.arange(len(offsets))
        self._firsts = node_offsets[:-1]
        self._lasts = node_offsets[1:] - 1
        self._points = node_offsets[-1]

    def log_likelihoods(self, log_p: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood, marginalised over segmentations, per `log_p` column."""
        return self._forward(log_p.take(self.pieces, axis=0))[self._lasts]

    def edge_shares(self, edge_log_p: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each edge is part of its word's segmentation."""
        log_alpha = self._forward(edge_log_p)
        steps = reversed(list(pairwise(self._steps)))
        log_beta = self._sweep(
            edge_log_p, self._lasts, self._targets, self._sources, steps
        )
        log_joint = log_alpha[self._sources] + edge_log_p + log_beta[self._targets]
        return np.exp(log_joint - log_alpha[self._lasts][self.words])

    def _forward(self, edge_log_p: np.ndarray) -> np.ndarray:
        steps = pairwise(self._steps)
        return self._sweep(
            edge_log_p, self._firsts, self._sources, self._targets, steps
        )

    def _sweep(self, edge_log_p, start_nodes, sources, targets, steps) -> np.ndarray:
        node_log_p = np.full((self._points, *edge_log_p.shape[1:]), -np.inf)
        node_log_p[start_nodes] = 0
        for start, stop in steps:
            incoming_log_p = (
                node_log_p.take(sources[start:stop], axis=0) + edge_log_p[start:stop]
            )
            step_targets = targets[start:stop]
            node_log_p[step_targets] = np.logaddexp(
                node_log_p.take(step_targets, axis=0), incoming_log_p
            )
        return node_log_p


def _find_matches(
    data: np.ndarray, word_ends: np.ndarray, trie: PieceTrie
) -> list[np.ndarray]:
    """Return each match's start, length and piece ID, walking the trie from all bytes at once."""
    starts = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    matches = [(starts[:0], np.zeros(0, np.int16), trie.pieces[:0])]
    length = 0
    while len(starts):
        links = trie.links.get_indexer(nodes * 256 + data[starts + length])
        length += 1
        starts = starts[links >= 0]
        links = links[links >= 0]
        pieces = trie.pieces[links]
        is_piece = pieces >= 0
        matches.append(
            (
                starts[is_piece],
                np.full(is_piece.sum(), length, np.int16),
                pieces[is_piece],
            )
        )
        has_next_byte = starts + length < word_ends[starts]
        starts = starts[has_next_byte]
        nodes = links[has_next_byte] + 1
    return [np.concatenate(column) for column in zip(*matches)]
