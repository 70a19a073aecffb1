from __future__ import annotations

import math

import numpy as np
import pytest

from reloadable.llm.common.ragged import RaggedArray
from reloadable.llm.kernels.impact_shard import ImpactShard
from reloadable.llm.top_k import ImpactIndex, quantise_vectors
from tests.llm.support import add_conflicting_columns
from tests.support import bag

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_top_k(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    impacts = {
        vec_id: [math.floor(64 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(impacts[query_id], vector, strict=False))
            for vec_id, vector in impacts.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


@pytest.mark.parametrize("shard_postings", [2**21, 1_500])
def test_search_matches_brute_force_with_duplicate_vectors(spark, shard_postings):
    matrix = np.random.default_rng(1).normal(0, 0.1, (600, 12))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist(), start=-100))
    quantised_df = quantise_vectors(
        spark.createDataFrame(list(vectors.items()), VECTORS_SCHEMA)
    )
    result_df = ImpactIndex.build(quantised_df, shard_postings).search(
        quantised_df.where("vec_id % 20 = 0"), k=20
    )
    assert bag(result_df) == bag(
        brute_force_top_k(vectors, list(range(-100, 500, 20)), 20)
    )


def test_shard_search_terminates_early_with_exact_results():
    matrix = np.floor(np.random.default_rng(2).normal(0, 8, (4_000, 16))).astype(int)
    segments = [(d, impact) for d in range(16) for impact in np.unique(matrix[:, d])]
    posting_lists = [np.flatnonzero(matrix[:, d] == impact) for d, impact in segments]
    postings = RaggedArray.of_lengths(
        np.concatenate(posting_lists), [len(vec_ids) for vec_ids in posting_lists]
    )
    shard = ImpactShard(*np.array(segments).T, postings)
    for query in matrix[:100]:
        ids, _ = shard.best(query, 10)
        assert ids.tolist() == np.argsort(-matrix @ query, kind="stable")[:10].tolist()
    assert shard.postings_read < 0.6 * 100 * matrix.size


def test_edge_case_vectors(spark):
    valid_vectors = {
        1: [0.5, -0.001],
        2: [0.0, 0.0],
        3: [],
        4: [-0.5],
        5: [1e6, 0.25, 1.0],
        6: [0.5, -0.001],
    }
    invalid_rows = [
        (7, None),
        (8, [None, 1.0]),
        (9, [math.nan]),
        (10, [-math.inf]),
        (11, [1e30]),
        (None, [1.0]),
    ]
    rows = [*valid_vectors.items(), *invalid_rows, (1, valid_vectors[1]), (4, [0.75])]
    quantised_df = quantise_vectors(
        add_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    )
    result_df = ImpactIndex.build(quantised_df).search(quantised_df, k=20)
    assert bag(result_df) == bag(
        brute_force_top_k(valid_vectors, list(valid_vectors), 20)
    )


def test_external_queries_and_empty_inputs(spark):
    quantised_df = quantise_vectors(
        spark.createDataFrame([(1, [0.5]), (2, [0.25])], VECTORS_SCHEMA)
    )
    index = ImpactIndex.build(quantised_df)
    empty_df = quantised_df.limit(0)
    external_df = quantise_vectors(
        spark.createDataFrame([(1, [1.0, 9.0])], VECTORS_SCHEMA)
    )
    assert bag(index.search(external_df, k=1, skip_own_id=False)) == bag(
        [(1, 1, 1, 64 * 32)]
    )
    assert index.search(empty_df, k=1).isEmpty()
    assert ImpactIndex.build(empty_df).search(quantised_df, k=1).isEmpty()
