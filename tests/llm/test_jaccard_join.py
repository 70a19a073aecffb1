from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reloadable.llm.common.ragged import RaggedArray
from reloadable.llm.jaccard_join import drop_near_duplicates, jaccard_components
from reloadable.llm.kernels.skip_join import SkipJoin
from tests.llm.support import (
    TextGenerator,
    reference_connected_components,
    make_id_text_df,
    shingles,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import bag


def meets_jaccard_threshold(left: set, right: set, threshold: Fraction) -> bool:
    return bool(left) and len(left & right) >= threshold * len(left | right)


def brute_force_clusters(
    texts: list, threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    shingle_sets = [shingles(text) for text in texts]
    ids = range(len(shingle_sets))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], threshold)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = reference_connected_components(ids, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id], degrees[doc_id], 1)
        for doc_id in ids
    ]


def make_skip_join(token_sets: list[set], threshold: Fraction) -> SkipJoin:
    counts = Counter(token for token_set in token_sets for token in token_set)
    rows = [
        sorted((t for t in token_set if counts[t] > 1), key=lambda t: (counts[t], t))
        for token_set in token_sets
    ]
    tokens = RaggedArray.of_lengths(
        np.array(sum(rows, []), int), [len(row) for row in rows]
    )
    return SkipJoin(
        tokens, np.array([len(token_set) for token_set in token_sets]), threshold
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 34), max_size=7), min_size=2, max_size=14),
    st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(9, 10), Fraction(1)]),
)
def test_skip_join_matches_pairwise_jaccard(changes, threshold):
    token_sets = [set(range(20)) ^ change for change in changes]
    indices = np.arange(len(token_sets))
    adjacency = make_skip_join(token_sets, threshold).links(indices, indices)
    for i, j in combinations(indices, 2):
        assert (
            adjacency[i, j]
            == adjacency[j, i]
            == meets_jaccard_threshold(token_sets[i], token_sets[j], threshold)
        )


def test_near_duplicates_share_one_index_probe(monkeypatch):
    join = make_skip_join(
        [set(range(100)) - {token} for token in range(50)], Fraction(4, 5)
    )
    probed_pivots = set()
    original_search = join._search
    monkeypatch.setattr(
        join,
        "_search",
        lambda pivot, *args: probed_pivots.add(pivot) or original_search(pivot, *args),
    )
    assert join.links(np.arange(50), np.arange(50)).all()
    assert len(probed_pivots) == 1


@pytest.mark.parametrize(
    ("threshold", "cell_load"), [(0.8, 2**19), (0.8, 900), (0.55, 2_000)]
)
def test_join_matches_brute_force_with_skew_and_boilerplate(
    spark, threshold, cell_load
):
    generator = TextGenerator(3)
    base_text = generator.text(120)
    boilerplate = generator.text(30)
    edit_chain = [generator.text(100)]
    for _ in range(25):
        edit_chain.append(generator.edited(edit_chain[-1], 1))
    texts = [
        generator.edited(base_text, generator.randint(0, 5)) for _ in range(90)
    ] + edit_chain
    texts += [
        f"{boilerplate}\n{generator.text(generator.randint(0, 12))}" for _ in range(40)
    ]
    texts += [boilerplate] * 60 + [
        generator.text(generator.randint(1, 80)) for _ in range(30)
    ]
    generator.shuffle(texts)
    docs = make_documents_df(spark, texts)
    expected = brute_force_clusters(texts, Fraction(str(threshold)))
    assert bag(jaccard_components(docs, threshold, cell_load=cell_load)) == bag(
        expected
    )
    no_link_counts_df = jaccard_components(
        docs, threshold, cell_load=cell_load, count_links=False
    )
    assert bag(no_link_counts_df) == bag([(*row[:3], row[4]) for row in expected])


def test_handles_edge_case_texts_and_similarity_at_threshold(spark):
    generator = TextGenerator(4)
    long_text = generator.text(120_000)
    texts = [
        None,
        "",
        " \n",
        None,
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += [
        "a b c d e f g h i",
        "a b c d e f g h",
        "a b c d e f g",
        long_text,
        generator.edited(long_text, 500),
    ]
    expected = brute_force_clusters(texts)
    assert [row[2] for row in expected[-5:]] == [11, 11, 13, 14, 14]
    assert bag(
        jaccard_components(add_conflicting_columns(make_documents_df(spark, texts)))
    ) == bag(expected)


DUPLICATE_ID_ROWS = [
    (1, "a b"),
    (1, "a b"),
    (2, "a b"),
    (3, "c"),
    (4, "c"),
    (4, "d"),
    (5, "d"),
    (None, "c"),
]


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    expected = [
        (1, 1, 1, 1, 2),
        (2, 1, 1, 1, 1),
        (3, 1, 3, 1, 1),
        (4, 1, 3, 1, 2),
        (5, 1, 3, 1, 1),
    ]
    assert bag(jaccard_components(make_id_text_df(spark, DUPLICATE_ID_ROWS))) == bag(
        expected
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = add_conflicting_columns(
        make_id_text_df(spark, [*DUPLICATE_ID_ROWS, (6, None), (7, None)])
    )
    deduplicated_df = drop_near_duplicates(docs)
    expected = [(1, "a b"), (3, "c"), (None, "c"), (6, None), (7, None)]
    assert bag(deduplicated_df) == bag(
        add_conflicting_columns(make_id_text_df(spark, expected))
    )
    assert deduplicated_df.columns == docs.columns


def test_empty_table(spark):
    assert jaccard_components(make_documents_df(spark, [])).isEmpty()
