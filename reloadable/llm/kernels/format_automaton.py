"""Learn credential formats as probabilistic automata (Carrasco and Oncina, 1994).

The examples form a prefix tree that branches by character class. States whose suffix distributions
do not differ significantly are merged. The result has a chain of states for a fixed prefix and
loops for a random body, with a probability distribution over characters in each state.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase, digits

# Characters that formats treat as interchangeable. Any other character forms its own class.
_CHAR_CLASSES = (
    digits,
    ascii_lowercase[:6],
    ascii_lowercase[6:],
    ascii_uppercase[:6],
    ascii_uppercase[6:],
)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}

_END = ""
_END_SMOOTHING = 0.01


@dataclass(eq=False)
class _State:
    """An automaton state. ``seen`` counts next characters, their classes and end-of-string."""

    visits: int = 0
    seen: Counter[str] = field(default_factory=Counter)
    children: dict[str, _State] = field(default_factory=dict)


@dataclass(frozen=True)
class FormatAutomaton:
    """A probabilistic automaton over characters.

    For each state, ``moves`` maps a character to its next state and log-probability, and ``stops``
    holds the log-probability of the string ending there.
    """

    moves: list[dict[str, tuple[int, float]]]
    stops: list[float]

    @classmethod
    def learn(
        cls, examples: Iterable[str], significance: float = 0.01
    ) -> FormatAutomaton:
        """Fit by merging states, most visited first, unless they differ at ``significance``."""
        states = [_build_prefix_tree(examples)]
        tolerance = math.sqrt(math.log(2 / significance) / 2)
        while frontier := [
            (parent, char_class, child)
            for parent in states
            for char_class, child in parent.children.items()
            if child not in states
        ]:
            parent, char_class, state = max(frontier, key=lambda edge: edge[2].visits)
            if compatible := [
                other for other in states if _are_compatible(other, state, tolerance)
            ]:
                parent.children[char_class] = min(
                    compatible,
                    key=lambda other: _max_frequency_difference(other, state),
                )
                _merge_subtree(state, into=parent.children[char_class])
            else:
                states.append(state)
        stop_probs = [
            (state.seen[_END] + _END_SMOOTHING) / (state.visits + _END_SMOOTHING)
            for state in states
        ]
        return cls(
            [_compute_transitions(state, states) for state in states],
            [math.log(prob) for prob in stop_probs],
        )

    def log_likelihood(self, candidate: str) -> float:
        """Return the log-probability of generating ``candidate``, or ``-inf`` if impossible."""
        state, total = 0, 0.0
        for char in candidate:
            if char not in self.moves[state]:
                return -math.inf
            state, log_prob = self.moves[state][char]
            total += log_prob
        return total + self.stops[state]


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for char in example:
            char_class = _CHAR_TO_CLASS.get(char, char)
            state.visits += 1
            state.seen.update({char, char_class})
            state = state.children.setdefault(char_class, _State())
        state.visits += 1
        state.seen[_END] += 1
    return root


def _max_frequency_difference(left: _State, right: _State) -> float:
    events = left.seen.keys() | right.seen.keys()
    return max(
        abs(left.seen[event] / left.visits - right.seen[event] / right.visits)
        for event in events
    )


def _are_compatible(target: _State, subtree: _State, tolerance: float) -> bool:
    """Apply Hoeffding's test to both states and to all state pairs reached by the same input."""
    pairs = [(target, subtree)]
    while pairs:
        left, right = pairs.pop()
        if tolerance >= math.sqrt(right.visits):
            continue
        if _max_frequency_difference(left, right) > tolerance * (
            left.visits**-0.5 + right.visits**-0.5
        ):
            return False
        shared = left.children.keys() & right.children.keys()
        pairs += [
            (left.children[char_class], right.children[char_class])
            for char_class in shared
        ]
    return True


def _merge_subtree(subtree: _State, into: _State) -> None:
    pairs = [(into, subtree)]
    while pairs:
        target, source = pairs.pop()
        target.visits += source.visits
        target.seen.update(source.seen)
        for char_class, child in source.children.items():
            if target.children.setdefault(char_class, child) is not child:
                pairs.append((target.children[char_class], child))


def _compute_transitions(
    state: _State, states: list[_State]
) -> dict[str, tuple[int, float]]:
    transitions = {}
    for char_class, child in state.children.items():
        class_prob = state.seen[char_class] / (state.visits + _END_SMOOTHING)
        for char in char_class:
            conditional_prob = (state.seen[char] + 1) / (
                state.seen[char_class] + len(char_class)
            )
            transitions[char] = (
                states.index(child),
                math.log(class_prob * conditional_prob),
            )
    return transitions
