"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Tiles are common substrings of two sequences that do not overlap in either. They are matched longest
first, regardless of position, so reordering the sentences of a passage does not reduce coverage.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_MODULUS = 2**61 - 1
_BASE = 0x9E3779B97F4A7C15 % _MODULUS

# None marks a position that cannot match: a gap, or a token already covered by a tile.
Tokens = list[int | None]


class Tile(NamedTuple):
    in_pattern: int
    in_text: int
    length: int


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int | None], min_length: int
) -> list[Tile]:
    """Repeatedly select the longest tile until none of at least ``min_length`` tokens remains.

    Ties are broken by the earliest position in the pattern, then by the earliest position in the
    text.
    """
    pattern = list(pattern)
    text = list(text)
    tiles = []
    length = min(len(pattern), len(text))
    while length := _longest_match_length(pattern, text, min_length, length):
        for tile in _find_matches(pattern, text, length):
            pattern[tile.in_pattern : tile.in_pattern + length] = [None] * length
            text[tile.in_text : tile.in_text + length] = [None] * length
            tiles.append(tile)
        length -= 1
    return tiles


def _longest_match_length(
    pattern: Tokens, text: Tokens, min_length: int, max_length: int
) -> int:
    """Binary search for the longest common substring length within the bounds, or return 0."""
    best_length, length = 0, min_length
    while min_length <= max_length:
        if next(_find_matches(pattern, text, length), None):
            best_length, min_length = length, length + 1
        else:
            max_length = length - 1
        length = (min_length + max_length + 1) // 2
    return best_length


def _find_matches(pattern: Tokens, text: Tokens, length: int) -> Iterator[Tile]:
    """Yield common substrings of ``length``, skipping tokens the caller marks during iteration."""
    offsets_by_hash = defaultdict(deque)
    for offset, fingerprint in _rolling_hashes(text, length):
        offsets_by_hash[fingerprint].append(offset)
    for start, fingerprint in list(_rolling_hashes(pattern, length)):
        candidates = offsets_by_hash.get(fingerprint)
        # A tile of this length that overlaps a window must cover its first or last token.
        while candidates and pattern[start] is not None:
            offset = candidates.popleft()
            is_unmarked = (
                text[offset] is not None and text[offset + length - 1] is not None
            )
            if (
                is_unmarked
                and text[offset : offset + length] == pattern[start : start + length]
            ):
                yield Tile(start, offset, length)


def _rolling_hashes(tokens: Tokens, length: int) -> Iterator[tuple[int, int]]:
    """Yield the start and hash of every window of ``length`` unmarked tokens, in O(1) each."""
    outgoing_weight = pow(_BASE, length, _MODULUS)
    fingerprint = n_unmarked = 0
    for offset, token in enumerate(tokens):
        if token is None:
            fingerprint = n_unmarked = 0
            continue
        n_unmarked += 1
        outgoing_term = (
            tokens[offset - length] * outgoing_weight if n_unmarked > length else 0
        )
        fingerprint = (fingerprint * _BASE + token - outgoing_term) % _MODULUS
        if n_unmarked >= length:
            yield offset - length + 1, fingerprint
