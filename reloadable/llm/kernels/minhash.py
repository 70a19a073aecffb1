"""MinHash signatures with LSH banding, so similar sets share a band key with high probability."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reloadable.llm.common.ragged import RaggedArray
from reloadable.llm.common.words import hash_multipliers, splitmix64


@dataclass(frozen=True)
class Banding:
    """An LSH banding scheme with ``bands`` keys per set, each a hash of ``rows`` MinHash values."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding with at least ``recall`` for pairs at ``threshold``.

        More rows per band reduce false positives, but require more bands.
        """
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, sets: RaggedArray) -> np.ndarray:
        """Return a matrix with one row of band keys per set of hashes. Sets must be non-empty."""
        values = sets.values.astype(np.uint32)
        factors = hash_multipliers(self.bands * self.rows).reshape(
            self.bands, self.rows
        )
        keys = np.zeros((self.bands, len(sets)), np.int64)
        for (band, _), factor in np.ndenumerate(factors):
            # Multiplying by an odd number permutes the hashes, which are already random.
            min_hashes = np.minimum.reduceat(
                values * factor.astype(np.uint32), sets.bounds[:-1]
            )
            keys[band] += min_hashes * factor
        return splitmix64(keys).T
