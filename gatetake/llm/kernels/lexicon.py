"""Fuzzy matching of words against a lexicon, by intersecting Levenshtein automata with a trie of the terms.

Each word has its own bit-parallel automaton (Wu and Manber, 1992): bit i of state d is set if the word's first i
characters are within d edits of the current trie prefix. All automata traverse the trie together, one level at a
time, and each prunes a branch as soon as no term below it can match.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from gatetake.llm.kernels.arrays import sizes_to_offsets, parent_indices, ranges
from gatetake.llm.kernels.words import to_code_points

MAX_TERM_LETTERS = 48

# Minimum term lengths at which one edit and two edits are allowed.
EDIT_LENGTHS = (5, 9)

_CHUNK_WORDS = 2048


class LexiconTrie:
    """Array-backed trie. Nodes are numbered by depth, then lexicographically, so siblings are contiguous."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_LETTERS for term in terms):
            raise ValueError(f"a term must have 1 to {MAX_TERM_LETTERS} letters")
        prefixes = {""} | {
            term[:end] for term in terms for end in range(1, len(term) + 1)
        }
        node_ids = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda text: (len(text), text))
            )
        }
        nonempty_prefixes = list(node_ids)[1:]
        self._alphabet, letters = np.unique(
            [ord(prefix[-1]) for prefix in nonempty_prefixes], return_inverse=True
        )
        self._letter = np.append(0, letters)
        parents = np.array(
            [node_ids[prefix[:-1]] for prefix in nonempty_prefixes], np.int64
        )
        self._n_children = np.bincount(parents, minlength=len(node_ids))
        self._first_child = 1 + sizes_to_offsets(self._n_children)
        self._term = np.full(len(node_ids), -1)
        self._term[[node_ids[term] for term in terms]] = np.arange(len(terms))
        self._edits = np.searchsorted(
            EDIT_LENGTHS, [len(term) for term in terms], "right"
        )

        # Per node and word length, the maximum edits any term in the subtree allows; -1 if none is close in length.
        self._budget = np.full(
            (len(node_ids), MAX_TERM_LETTERS + len(EDIT_LENGTHS) + 2), -1, np.int8
        )
        for term, edits in zip(terms, self._edits):
            path = [node_ids[term[:end]] for end in range(len(term) + 1)]
            length_range = slice(len(term) - edits, len(term) + edits + 1)
            self._budget[path, length_range] = np.maximum(
                self._budget[path, length_range], edits
            )

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (-1 if none matches) and edit distance. Ties go to the first term."""
        terms = np.full(len(words), -1)
        distances = np.zeros(len(words), np.int64)
        for start in range(0, len(words), _CHUNK_WORDS):
            for distance, term, word in sorted(
                self._intersect(words.slice(start, _CHUNK_WORDS)), reverse=True
            ):
                terms[start + word], distances[start + word] = term, distance
        return terms, distances

    def _letter_masks(
        self, offsets: np.ndarray, code_points: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Build a bitmask per word and alphabet letter. Bit i + 1 is set if the word has that letter at position i."""
        lengths = np.diff(offsets)[word_ids]
        code_points = code_points[ranges(offsets[word_ids], lengths)]
        positions = ranges(1, lengths)
        in_alphabet = np.isin(code_points, self._alphabet)
        masks = np.zeros((len(offsets) - 1) * len(self._alphabet), np.int64)
        indices = word_ids[parent_indices(lengths)] * len(
            self._alphabet
        ) + np.searchsorted(self._alphabet, code_points)
        np.add.at(masks, indices[in_alphabet], 1 << positions[in_alphabet])
        return masks

    def _intersect(self, words: pa.Array) -> list[tuple[int, int, int]]:
        """Return (distance, term index, word index) for every term accepted by a word's automaton."""
        offsets, code_points = to_code_points(words, lead="")
        lengths = np.minimum(np.diff(offsets), self._budget.shape[1] - 1)
        word = np.flatnonzero(self._budget[0, lengths] >= 0)
        masks = self._letter_masks(offsets, code_points, word)
        node = np.zeros(len(word), np.int64)
        matches = []
        states = np.repeat(
            (2 << np.arange(len(EDIT_LENGTHS) + 1))[:, None] - 1, len(word), axis=1
        )
        while len(word):
            parent = parent_indices(self._n_children[node])
            node = ranges(self._first_child[node], self._n_children[node])
            max_edits = self._budget[node, lengths[word[parent]]]
            viable = np.flatnonzero(max_edits >= 0)
            word = word[parent[viable]]
            node = node[viable]
            max_edits = max_edits[viable]
            prev_states = states.take(parent[viable], axis=1)

            states = (
                prev_states << 1
                & masks[word * len(self._alphabet) + self._letter[node]]
            )
            for edits in range(1, len(states)):
                states[edits] |= (
                    prev_states[edits - 1]
                    | (prev_states[edits - 1] | states[edits - 1]) << 1
                )
            states &= (2 << lengths[word]) - 1
            active = np.flatnonzero(states[max_edits, np.arange(len(word))])
            word = word[active]
            node = node[active]
            states = states.take(active, axis=1)

            terminal = np.flatnonzero(self._term[node] >= 0)
            term = self._term[node[terminal]]
            distance = (states[:, terminal] >> lengths[word[terminal]] == 0).sum(axis=0)
            is_match = distance <= self._edits[term]
            matches.extend(
                zip(
                    distance[is_match].tolist(),
                    term[is_match].tolist(),
                    word[terminal[is_match]].tolist(),
                )
            )
        return matches
