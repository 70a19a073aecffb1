"""Exact score-at-a-time search in one shard of an impact-ordered index.

A segment lists the vectors that share a value (the impact) in one dimension. A query scans segments
in descending order of maximum contribution, updating an accumulator per vector. A vector is in
only one segment per dimension, so its remaining score is bounded by the contributions of the next
segments. This upper bound safely prunes vectors; the scan stops when only a few candidates remain,
and those are scored exactly.
"""

from __future__ import annotations

import numpy as np

from reloadable.llm.common.ragged import RaggedArray

# Stop scanning once at most this fraction of the shard, beyond the top k, remains as candidates.
_RESCORED_SHARE = 1 / 16


class ImpactShard:
    """An index shard built from per-segment ``dimensions``, ``impacts`` and ``members`` ids."""

    def __init__(
        self, dimensions: np.ndarray, impacts: np.ndarray, members: RaggedArray
    ):
        order = np.lexsort((-np.abs(impacts), dimensions))
        dimensions = dimensions[order]
        impacts = impacts[order]
        members = members.take(order)
        self.ids, self._slots = np.unique(members.values, return_inverse=True)
        self._impacts = members.spread(impacts)
        self._vectors = np.zeros((len(self.ids), dimensions.max() + 1), np.int64)
        self._vectors[self._slots, members.spread(dimensions)] = self._impacts

        impacts_by_dim = RaggedArray.of_lengths(
            np.abs(impacts), np.bincount(dimensions)
        )
        self._first_segments = impacts_by_dim.bounds[:-1]
        self._segment_starts = members.bounds
        self._magnitudes = np.zeros(
            (len(impacts_by_dim), impacts_by_dim.lengths.max() + 1), np.int64
        )
        self._magnitudes[dimensions, impacts_by_dim.positions] = impacts_by_dim.values
        self.postings_read = 0

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores by inner product, breaking ties by smaller id."""
        n_dims = self._vectors.shape[1]
        query = np.concatenate(
            [query[:n_dims], np.zeros(max(n_dims - len(query), 0), np.int64)]
        )
        candidates = self._possible_members(query, min(k, len(self.ids)))
        scores = self._vectors[candidates] @ query
        top_k = np.argsort(-scores, kind="stable")[:k]
        return self.ids[candidates[top_k]], scores[top_k]

    def _possible_members(self, query: np.ndarray, k: int) -> np.ndarray:
        contributions = self._magnitudes * np.abs(query)[:, None]
        scores = np.zeros(len(self.ids), np.int64)
        read_to = self._segment_starts[self._first_segments]
        # Pruning is ineffective until most of the query's weight has been processed.
        cutoff = contributions.max() // 16
        while True:
            n_read = (contributions > cutoff).sum(axis=1)
            read_from = read_to
            read_to = self._segment_starts[self._first_segments + n_read]
            self._accumulate(scores, query, read_from, read_to)
            max_remaining = sum(contributions[np.arange(len(query)), n_read].tolist())
            # The minimum of any k exact scores is a lower bound on the k-th highest score.
            lower_bound = int(
                (self._vectors[np.argpartition(scores, -k)[-k:]] @ query).min()
            )
            candidates = np.flatnonzero(scores >= lower_bound - max_remaining)
            if not max_remaining or len(candidates) <= k + _RESCORED_SHARE * len(
                scores
            ):
                return candidates
            cutoff //= 2

    def _accumulate(
        self,
        scores: np.ndarray,
        query: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        for weight, start, end in zip(
            query.tolist(), starts.tolist(), ends.tolist(), strict=True
        ):
            if start < end:
                np.add.at(
                    scores, self._slots[start:end], weight * self._impacts[start:end]
                )
                self.postings_read += end - start
