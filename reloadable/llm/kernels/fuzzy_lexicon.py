"""Vectorized exact and fuzzy matching of words against a lexicon.

The terms are stored in a trie. Intersecting it with a word's Levenshtein automaton gives states of
the form (trie node, edit count). Sets of these become the states of a single deterministic
automaton, built lazily as transitions are needed. After a short warm-up, each letter costs one
table lookup regardless of the lexicon size.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

from reloadable.llm.common.words import TokenizedTexts

# Shorter terms must match exactly, because they are one edit away from too many ordinary words.
MIN_FUZZY_LETTERS = 4

_DEAD, _START, _UNKNOWN = 0, 1, -1

_State = frozenset[tuple[int, int]]


class FuzzyLexicon:
    """A matcher for lowercase ``terms`` within a Levenshtein distance of ``max_edits``."""

    def __init__(self, terms: Sequence[str], max_edits: int):
        self.terms = list(terms)
        self._max_edits = max_edits
        alphabet = sorted({ord(letter) for term in terms for letter in term})
        # Letters outside the alphabet map to symbol 0. The last entry covers clipped lookups.
        self._symbols = np.zeros(max(alphabet, default=0) + 2, np.int32)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self._children: list[dict[int, int]] = [{}]
        self._term_at = {
            self._add_to_trie(term): index for index, term in enumerate(terms)
        }

        self._states: list[_State] = []
        self._numbers: dict[_State, int] = {}
        self._table = np.empty((0, len(alphabet) + 1), np.int32)
        self._accepted = np.empty((0, 2), np.int32)
        self._number(frozenset())
        self._number(self._with_deletions([(0, 0)]))

    def matches(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, edit distance and nearest term index of each match.

        Ties resolve to the first term in the lexicon.
        """
        final_states = np.full(len(words.starts), _DEAD)
        active = np.arange(len(words.starts))
        positions = words.starts
        states = np.full(len(active), _START)
        while len(active):
            states = self._step(
                states, self._symbols.take(words.folded[positions], mode="clip")
            )
            positions = positions + 1
            at_word_end = words.folded[positions] == 0
            final_states[active[at_word_end]] = states[at_word_end]
            remaining = np.flatnonzero(~at_word_end & (states != _DEAD))
            active = active[remaining]
            positions = positions[remaining]
            states = states[remaining]
        matched = np.flatnonzero(self._accepted[final_states, 0] != _UNKNOWN)
        return matched, *self._accepted[final_states[matched]].T

    def _add_to_trie(self, term: str) -> int:
        node = 0
        for letter in term:
            symbol = int(self._symbols[ord(letter)])
            node = self._children[node].setdefault(symbol, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = self._table[states, symbols]
        cache_misses = np.flatnonzero(next_states == _UNKNOWN)
        states = states[cache_misses]
        symbols = symbols[cache_misses]
        for state, symbol in set(zip(states.tolist(), symbols.tolist(), strict=True)):
            next_state = self._number(self._after(self._states[state], symbol))
            self._table[state, symbol] = next_state
        next_states[cache_misses] = self._table[states, symbols]
        return next_states

    def _after(self, state: _State, symbol: int) -> _State:
        pairs = []
        for node, edits in state:
            if symbol in self._children[node]:
                pairs.append((self._children[node][symbol], edits))
            if edits < self._max_edits:
                pairs += [
                    (target, edits + 1)
                    for target in (node, *self._children[node].values())
                ]
        return self._with_deletions(pairs)

    def _with_deletions(self, pairs: Iterable[tuple[int, int]]) -> _State:
        """Add the nodes reachable by deleting term letters, keeping the minimum edits per node."""
        min_edits, stack = {}, list(pairs)
        while stack:
            node, edits = stack.pop()
            if edits < min_edits.get(node, self._max_edits + 1):
                min_edits[node] = edits
                if edits < self._max_edits:
                    stack += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        return frozenset(min_edits.items())

    def _number(self, state: _State) -> int:
        if state not in self._numbers:
            state_id = self._numbers[state] = len(self._states)
            self._states.append(state)
            if state_id == len(self._table):
                padding = ((0, state_id + 1), (0, 0))
                self._table = np.pad(self._table, padding, constant_values=_UNKNOWN)
                self._accepted = np.pad(
                    self._accepted, padding, constant_values=_UNKNOWN
                )
            self._accepted[state_id] = min(self._terms_in(state), default=_UNKNOWN)
        return self._numbers[state]

    def _terms_in(self, state: _State) -> Iterable[tuple[int, int]]:
        for node, edits in state:
            term_id = self._term_at.get(node)
            if term_id is not None and (
                not edits or len(self.terms[term_id]) >= MIN_FUZZY_LETTERS
            ):
                yield edits, term_id
