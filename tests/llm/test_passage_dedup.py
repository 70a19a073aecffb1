from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np
import pytest

from reloadable.llm.common.ragged import RaggedArray
from reloadable.llm.common.words import splitmix64
from reloadable.llm.kernels.minhash import Banding
from reloadable.llm.passage_dedup import PassageRule, remove_duplicate_passages
from tests.llm.support import (
    TextGenerator,
    collect_by_id,
    reference_connected_components,
    make_id_text_df,
    shingles,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import bag


@pytest.mark.parametrize("n_shared", [80, 40])
def test_lsh_band_collision_rate_matches_expected_probability(n_shared):
    banding = Banding.tuned(0.8, recall=0.999, max_hashes=96)
    assert banding == Banding(bands=18, rows=5)
    unions = splitmix64(np.arange(400_000)).reshape(-1, 100)
    set_size = (100 + n_shared) // 2
    left_keys, right_keys = (
        banding.keys(
            RaggedArray.of_lengths(subsets.ravel(), np.full(len(subsets), set_size))
        )
        for subsets in (unions[:, :set_size], unions[:, -set_size:])
    )
    expected = banding.collision_chance(n_shared / 100)
    tolerance = 4 * (expected * (1 - expected) / len(unions)) ** 0.5
    assert (left_keys == right_keys).any(axis=1).mean() == pytest.approx(
        expected, abs=tolerance
    )


def test_invalid_settings_raise_value_error():
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.tuned(0.1, recall=0.999, max_hashes=8)
    with pytest.raises(ValueError, match="ascending"):
        PassageRule(min_words=20)


@pytest.mark.parametrize("cell_load", [2**19, 3_000])
def test_paragraph_deduplication_matches_brute_force_clustering(spark, cell_load):
    generator, paragraphs = TextGenerator(5), []
    for base_words in (generator.words(96) for _ in range(4)):
        for _ in range(20):
            # Every 50-word window contains the unique word at index 48, so none is an exact duplicate.
            edit_positions = {
                48,
                *generator.sample(range(96), generator.choice([0, 0, 1, 1, 3])),
            }
            paragraphs.append(
                " ".join(
                    f"v{len(paragraphs)}" if i in edit_positions else base_words[i]
                    for i in range(96)
                )
            )
    generator.shuffle(paragraphs)
    shingle_sets = [shingles(paragraph) for paragraph in paragraphs]
    ids = range(len(paragraphs))
    pairs = combinations(ids, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = reference_connected_components(ids, edges)
    assert 10 < len(set(component_ids.values())) < 60

    templates = [f"{generator.text(20)}\n{{}}\n{generator.text(70)}" for _ in ids]
    docs = make_documents_df(spark, map(str.format, templates, paragraphs))
    results = collect_by_id(
        remove_duplicate_passages(docs, PassageRule(window_words=50), cell_load)
    )
    for doc_id in ids:
        assert results[doc_id].text == templates[doc_id].format(
            paragraphs[doc_id] * (component_ids[doc_id] == doc_id)
        )
        assert results[doc_id].shares_passage == any(doc_id in edge for edge in edges)


def test_removes_duplicates_within_and_across_paragraphs_but_keeps_short_passages(
    spark,
):
    generator = TextGenerator(6)
    passage = f"{generator.text(25)}\n{generator.text(25)}"
    short_passage = generator.text(35)
    contexts = [
        (generator.text(generator.randint(1, 200)), generator.text(90))
        for _ in range(60)
    ]
    texts = [
        f"{a}{i} {passage if i < 40 else short_passage} {i}{b}"
        for i, (a, b) in enumerate(contexts)
    ]
    results = collect_by_id(remove_duplicate_passages(make_documents_df(spark, texts)))
    assert [results[doc_id].shares_passage for doc_id in range(60)] == [True] * 40 + [
        False
    ] * 20
    assert all(results[doc_id].text == texts[doc_id] for doc_id in [0, *range(40, 60)])
    for doc_id in range(1, 40):
        ((start, end),) = results[doc_id].removed
        assert (
            texts[doc_id][start:end] in passage
            and len(texts[doc_id][start:end].split()) >= 36
        )
        assert results[doc_id].text == texts[doc_id][:start] + texts[doc_id][end:]
        assert results[doc_id].n_removed_chars == end - start


def test_removes_near_duplicates_in_short_lines_and_isolated_short_paragraphs(spark):
    generator, pairs = TextGenerator(8), []
    for line_breaks in ([30], [45], [15, 30, 45]):
        words = generator.words(60)
        lines = [slice(*bounds) for bounds in pairwise([0, *line_breaks, 60])]
        versions = (words, [*words[:30], "changed", *words[31:]])
        pairs.append(
            [
                "\n".join(" ".join(version[line]) for line in lines)
                for version in versions
            ]
        )
    exact_duplicate = generator.text(20)
    common_prefix = generator.text(30)
    pairs += [
        [exact_duplicate, exact_duplicate],
        [f"{common_prefix} one", f"{common_prefix} other"],
    ]
    passages = [passage for pair in pairs for passage in pair]
    templates = [
        f"Read more\n{generator.text(17)}\n{{}}\n{generator.text(40)}" for _ in passages
    ]
    results = collect_by_id(
        remove_duplicate_passages(
            make_documents_df(spark, map(str.format, templates, passages))
        )
    )
    for doc_id, passage in enumerate(passages):
        assert results[doc_id].text == templates[doc_id].format(
            "" if doc_id % 2 else passage
        )


def test_removes_only_duplicate_lines_from_a_list(spark):
    generator = TextGenerator(9)
    lines = [generator.text(2) for _ in range(200)]
    texts = ["\n".join(lines[:30]), "\n".join(lines), "\n".join(lines)]
    results = collect_by_id(remove_duplicate_passages(make_documents_df(spark, texts)))
    assert [results[doc_id].text for doc_id in range(3)] == [
        texts[0],
        texts[1][len(texts[0]) :],
        "",
    ]


def test_handles_edge_case_rows(spark):
    generator = TextGenerator(7)
    shared = "😀 " + generator.text(60)
    unshared = generator.text(60)
    long_text = generator.text(100_000)
    rows = [
        (1, shared),
        (1, shared),
        (2, shared),
        (2, shared),
        (None, shared),
        (3, None),
        (4, ""),
    ]
    rows += [
        (5, f"{unshared}\n{unshared}"),
        (6, f"{long_text}\n{shared}"),
        (6, "x" * len(long_text)),
    ]
    expected = [
        (1, shared),
        (1, shared),
        (2, ""),
        (2, ""),
        *rows[4:8],
        (6, f"{long_text}\n"),
        rows[9],
    ]
    result_df = remove_duplicate_passages(
        add_conflicting_columns(make_id_text_df(spark, rows))
    )
    assert bag(result_df.select("doc_id", "text")) == bag(expected)


def test_empty_table(spark):
    assert remove_duplicate_passages(make_documents_df(spark, [])).isEmpty()
