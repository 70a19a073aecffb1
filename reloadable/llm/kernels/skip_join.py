"""An exact Jaccard join with set-relation skipping (Wang et al., PVLDB 2017), for one tile.

Tokens are sorted in one global order, by ascending frequency. Similar sets must share a prefix
token, so only prefixes are indexed. Work is then skipped at two levels:

* Index level: each posting list is split into blocks of equal set size, sorted by token position.
  A length filter skips whole blocks, and a position filter ends the scan of a block early.
* Answer level: only a few pivots probe the index. A pivot's neighbors (highly similar sets) reuse
  its matches and adjust the overlaps for the few tokens in which they differ from the pivot.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from reloadable.llm.common.ragged import RaggedArray, ragged_ranges
from reloadable.llm.kernels.overlaps import (
    meets_jaccard_threshold,
    overlap_matrix,
    ceil_fraction_of,
)

# Packs two integers below 2**31 into a composite key that sorts by the first, then the second.
_STRIDE = 2**32


class SkipJoin:
    """A Jaccard similarity join over the sets of one tile, backed by an inverted prefix index.

    ``tokens`` may omit leading tokens that are unique to a set; ``sizes`` still includes them.
    """

    def __init__(self, tokens: RaggedArray, sizes: np.ndarray, threshold: Fraction):
        vocabulary, token_ids = np.unique(tokens.values, return_inverse=True)
        self._tokens = tokens.with_values(token_ids)
        self._sizes = sizes
        self._n_private = sizes - tokens.lengths
        self._place_in_pivot = np.full(len(vocabulary), -1, np.int32)
        # Neighbors have similarity >= _kinship to the pivot. Jaccard distance obeys the triangle
        # inequality, so any match of a neighbor has similarity >= _reach to the pivot.
        self._threshold = threshold
        self._kinship = 1 - threshold / 4
        self._reach = threshold - (1 - self._kinship)
        self._build_index()

    def links(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of similar pairs for the set indices ``left`` and ``right``."""
        n_sets = len(self._sizes)
        adjacency = np.zeros((n_sets, n_sets), bool)
        is_pending, is_target = np.zeros((2, n_sets), bool)
        is_pending[left] = is_target[right] = True
        # Sets with few unshared tokens are central to their cluster and have the most neighbors.
        for pivot in left[self._n_private[left].argsort()]:
            if is_pending[pivot]:
                is_pending[pivot] = False
                group, candidates, overlaps = self._answer_family(
                    pivot, is_pending, is_target
                )
                total_sizes = self._sizes[group, None] + self._sizes[candidates]
                adjacency[group[:, None], candidates] = meets_jaccard_threshold(
                    overlaps, total_sizes, self._threshold
                )
                is_pending[group] = False
        return adjacency[left[:, None], right]

    def _build_index(self) -> None:
        set_ids = self._tokens.owners
        sizes = self._sizes[set_ids]
        positions = self._tokens.positions + self._n_private[set_ids]
        prefix_indices = np.flatnonzero(
            positions <= sizes - ceil_fraction_of(sizes, self._reach)
        )
        block_keys = (
            self._tokens.values[prefix_indices] * _STRIDE + sizes[prefix_indices]
        )
        self._blocks, block_ids = np.unique(block_keys, return_inverse=True)
        entries = block_ids * _STRIDE + positions[prefix_indices]
        order = entries.argsort()
        self._entries, self._set_of_entry = (
            entries[order],
            set_ids[prefix_indices[order]],
        )
        self._block_starts = self._entries.searchsorted(
            np.arange(len(self._blocks)) * _STRIDE
        )

    def _answer_family(
        self, pivot: int, is_pending: np.ndarray, is_target: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pivot with its neighbors, their candidate matches and the overlap matrix."""
        pivot_tokens = self._tokens[pivot]
        self._place_in_pivot[pivot_tokens] = np.arange(len(pivot_tokens))
        neighbors, _ = self._search(pivot, self._kinship, is_pending)
        candidates, overlaps = self._search(
            pivot, self._reach if len(neighbors) else self._threshold, is_target
        )
        overlaps = np.tile(overlaps, (1 + len(neighbors), 1))
        if len(neighbors) and len(candidates):
            deltas = overlap_matrix(
                self._differences(pivot_tokens, neighbors),
                self._tokens.take(candidates),
            )
            overlaps[1:] += deltas[: len(neighbors)] - deltas[len(neighbors) :]
        self._place_in_pivot[pivot_tokens] = -1
        return np.append(pivot, neighbors), candidates, overlaps

    def _differences(
        self, pivot_tokens: np.ndarray, neighbors: np.ndarray
    ) -> RaggedArray:
        """Diff neighbors against the pivot: all added-token sets, then all missing-token sets."""
        neighbor_tokens = self._tokens.take(neighbors)
        positions = self._place_in_pivot[neighbor_tokens.values]
        is_missing = np.ones((len(neighbors), len(pivot_tokens)), bool)
        is_missing[
            neighbor_tokens.owners[positions >= 0], positions[positions >= 0]
        ] = False
        missing = RaggedArray.of_lengths(
            pivot_tokens[is_missing.nonzero()[1]], is_missing.sum(axis=1)
        )
        return RaggedArray.stacked([neighbor_tokens.where(positions < 0), missing])

    def _search(
        self, pivot: int, threshold: Fraction, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sets in ``mask`` that match the pivot at ``threshold``, and their overlaps."""
        candidates = (
            self._candidates(pivot, threshold, mask) if mask.any() else np.arange(0)
        )
        if not len(candidates):
            return candidates, candidates
        tokens = self._tokens.take(candidates)
        overlaps = tokens.with_values(self._place_in_pivot[tokens.values] >= 0).sums(
            np.int64
        )
        is_match = meets_jaccard_threshold(
            overlaps, self._sizes[pivot] + self._sizes[candidates], threshold
        )
        return candidates[is_match], overlaps[is_match]

    def _candidates(
        self, pivot: int, threshold: Fraction, mask: np.ndarray
    ) -> np.ndarray:
        """Return the sets in ``mask`` that pass the pivot's prefix, length and position filters."""
        size = int(self._sizes[pivot])
        n_unshared = int(self._n_private[pivot])
        min_size = ceil_fraction_of(size, threshold)
        n_remaining = np.arange(size - n_unshared, min_size - 1, -1)
        token_keys = self._tokens[pivot][: len(n_remaining)] * _STRIDE
        overlap_ratio = threshold / (1 + threshold)
        max_sizes = (
            n_remaining * overlap_ratio.denominator // overlap_ratio.numerator - size
        )
        blocks = ragged_ranges(
            self._blocks.searchsorted(token_keys + min_size),
            self._blocks.searchsorted(
                token_keys + np.minimum(max_sizes, _STRIDE - 1), side="right"
            ),
        ).values
        candidate_sizes = self._blocks[blocks] % _STRIDE
        max_positions = candidate_sizes - ceil_fraction_of(
            size + candidate_sizes, overlap_ratio
        )
        ends = self._entries.searchsorted(
            blocks * _STRIDE + max_positions, side="right"
        )
        is_candidate = np.zeros_like(mask)
        is_candidate[
            self._set_of_entry[ragged_ranges(self._block_starts[blocks], ends).values]
        ] = True
        return np.flatnonzero(is_candidate & mask)
