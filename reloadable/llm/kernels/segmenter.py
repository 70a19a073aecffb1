"""Segment concatenated names into their most probable words under a unigram model."""

from __future__ import annotations

import math
from collections.abc import Mapping

MAX_WORD_LETTERS = 24

# Per-letter penalty for an out-of-vocabulary span, added to the cost of a word seen only once.
_UNKNOWN_LETTER_NATS = math.log(10)


class Segmenter:
    """A word segmenter backed by a unigram model of the given word counts."""

    def __init__(self, counts: Mapping[str, float]):
        self._rarest = math.log(sum(counts.values()) + 2)
        self._costs = {
            word: self._rarest - math.log(count) for word, count in counts.items()
        }

    def knows(self, word: str) -> bool:
        return word in self._costs

    def split(self, name: str) -> list[str]:
        """Return the minimum-cost split of ``name`` in linear time using the Viterbi algorithm."""
        # For each prefix, store the cost of its best split and the start of that split's last word.
        best = [(0.0, 0)]
        unknown = (math.inf, 0)
        for end in range(1, len(name) + 1):
            cost, start = min(unknown, (best[-1][0] + self._rarest, end - 1))
            unknown = (cost + _UNKNOWN_LETTER_NATS, start)
            known = (
                (best[start][0] + self._costs[name[start:end]], start)
                for start in range(max(end - MAX_WORD_LETTERS, 0), end)
                if name[start:end] in self._costs
            )
            best.append(min([unknown, *known]))
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return words[::-1]
