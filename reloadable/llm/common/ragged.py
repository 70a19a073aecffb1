"""Ragged arrays: variable-length rows stored in one flat array for vectorized NumPy operations."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows. Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> RaggedArray:
        lengths = pc.list_value_length(list_array).fill_null(0)
        return cls.of_lengths(
            pc.list_flatten(list_array).to_numpy(), lengths.to_numpy()
        )

    @classmethod
    def stacked(cls, arrays: Iterable[RaggedArray]) -> RaggedArray:
        values, lengths = zip(
            *((array.values, array.lengths) for array in arrays), strict=True
        )
        return cls.of_lengths(np.concatenate(values), np.concatenate(lengths))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.bounds[1:] - self.bounds[:-1]

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return self.spread(np.arange(len(self)))

    @property
    def positions(self) -> np.ndarray:
        """The zero-based index of each value within its row."""
        return np.arange(len(self.values)) - self.spread(self.bounds[:-1])

    @property
    def remaining(self) -> np.ndarray:
        """The number of values from each value (inclusive) to the end of its row."""
        return self.spread(self.bounds[1:]) - np.arange(len(self.values))

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``per_row`` once for every value in the corresponding row."""
        return per_row.repeat(self.lengths)

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.bounds)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean ``mask``, preserving rows that become empty."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], indices.searchsorted(self.bounds))

    def take(self, rows: np.ndarray) -> RaggedArray:
        indices = ragged_ranges(self.bounds[rows], self.bounds[rows + 1])
        return indices.with_values(self.values[indices.values])

    def sums(self, dtype: type | None = None) -> np.ndarray:
        """Return the sum of each row. Integers wrap around on overflow."""
        totals = np.zeros(len(self), dtype or self.values.dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def distinct(self) -> RaggedArray:
        """Return each row's distinct values in ascending order."""
        sorted_rows = self.with_values(self.values.copy())
        for row in range(len(self)):
            sorted_rows[row].sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.bounds] = True
        return sorted_rows.where(is_first[:-1])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), pa.array(self.values)
        )


def ragged_ranges(starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
    """Build one row of consecutive integers for each ``[start, end)`` range."""
    lengths = np.maximum(ends - starts, 0)
    indices = RaggedArray.of_lengths(np.arange(lengths.sum()), lengths)
    return indices.with_values(
        indices.values + indices.spread(starts - indices.bounds[:-1])
    )
