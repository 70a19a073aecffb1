"""Pairwise intersection sizes between two groups of sets, and exact Jaccard threshold checks."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from reloadable.llm.common.ragged import RaggedArray

_COLUMN_BATCH_SIZE = 2048


def exact_threshold(similarity: float) -> Fraction:
    """Convert a threshold to a fraction without floating-point error, so that 4/5 meets 0.8."""
    if not 0 < similarity <= 1:
        raise ValueError(f"a threshold must be above 0 and at most 1, not {similarity}")
    return Fraction(similarity).limit_denominator(10**6)


def ceil_fraction_of(sizes: np.ndarray | int, fraction: Fraction) -> np.ndarray | int:
    """Multiply each size by ``fraction`` and round up."""
    return -(-sizes * fraction.numerator // fraction.denominator)


def meets_jaccard_threshold(
    overlaps: np.ndarray, total_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether pairs with these overlaps and summed sizes meet the Jaccard ``threshold``."""
    return overlaps >= ceil_fraction_of(total_sizes, threshold / (1 + threshold))


def overlap_matrix(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the intersection size of each set in ``left`` with each set in ``right``."""
    common = np.intersect1d(left.values, right.values)
    overlaps = np.zeros((len(left), len(right)), np.int32)
    if not len(common):
        return overlaps
    entries = [_entries(sets, common) for sets in (left, right)]
    for start in range(0, len(common), _COLUMN_BATCH_SIZE):
        width = min(_COLUMN_BATCH_SIZE, len(common) - start)
        blocks = [np.zeros((len(sets), width), np.float32) for sets in (left, right)]
        for block, (rows, columns) in zip(blocks, entries, strict=True):
            batch = slice(*columns.searchsorted([start, start + width]))
            block[rows[batch], columns[batch] - start] = 1
        overlaps += (blocks[0] @ blocks[1].T).astype(np.int32)
    return overlaps


def _entries(sets: RaggedArray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the set index and position in ``common`` of each shared value, sorted by position."""
    positions = np.minimum(common.searchsorted(sets.values), len(common) - 1)
    matched = np.flatnonzero(common[positions] == sets.values)
    matched = matched[positions[matched].argsort()]
    return sets.owners[matched], positions[matched]
