from __future__ import annotations

import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reloadable.llm.decontamination import drop_contaminated, find_leaks
from reloadable.llm.kernels.string_tiling import greedy_tiles
from tests.llm.support import (
    TextGenerator,
    collect_by_id,
    make_id_text_df,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import bag

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def brute_force_tiles(pattern: list, text: list, min_length: int) -> list[tuple]:
    pattern = [*pattern, None]
    text = [*text, None]
    tiles = []
    while True:
        longest = (0, 0, 0)
        for i, j in product(range(len(pattern)), range(len(text))):
            length = 0
            while (
                pattern[i + length] is not None
                and pattern[i + length] == text[j + length]
            ):
                length += 1
            longest = (i, j, length) if length > longest[2] else longest
        i, j, length = longest
        if length < min_length:
            return tiles
        pattern[i : i + length] = text[j : j + length] = [None] * length
        tiles.append(longest)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.integers(-1, 1), max_size=25),
    st.lists(st.sampled_from([-1, 0, 1, 0, 1, None]), max_size=25),
    st.integers(1, 3),
)
def test_tiling_matches_brute_force(pattern, text, min_length):
    assert greedy_tiles(pattern, text, min_length) == brute_force_tiles(
        pattern, text, min_length
    )


def test_leaks_match_brute_force_with_shuffled_partial_and_common_passages(spark):
    generator = TextGenerator(14)
    common_prefix = generator.text(7)
    item_sentences = [
        [common_prefix, *(generator.text(generator.randint(2, 8)) for _ in range(4))]
        for _ in range(8)
    ]
    items = [". ".join(sentences) for sentences in item_sentences]
    texts = []
    for _ in range(70):
        passages = generator.sample(
            generator.choice(item_sentences), generator.randint(0, 5)
        )
        passages += generator.choice(item_sentences)[: generator.choice([1, 1, 1, 5])]
        texts.append(
            " ".join(
                f"{passage.upper()}, {generator.text(generator.randint(0, 2))}"
                for passage in passages
            )
        )
    results = collect_by_id(
        find_leaks(
            make_documents_df(spark, texts),
            spark.createDataFrame(enumerate(items), ITEMS_SCHEMA),
        )
    )

    patterns = [re.findall(r"\w+", item) for item in items]
    for doc_id, text in enumerate(texts):
        words, row = re.findall(r"\w+", text.lower()), results[doc_id]
        coverages = [
            sum(t[2] for t in brute_force_tiles(p, words, 4)) / len(p) for p in patterns
        ]
        assert row.n_items == sum(coverage >= 0.5 for coverage in coverages)
        if row.contaminated:
            assert (row.item_id, row.coverage) == (
                coverages.index(max(coverages)),
                max(coverages),
            )
            matched_words = re.findall(
                r"\w+", " ".join(text[start:end] for start, end in row.tiles)
            )
            assert len(matched_words) / len(patterns[row.item_id]) == row.coverage
    assert {row.n_items for row in results.values()} == {0, 1, 2}


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    item, half_item = "a b c d e f g h", "e f g h"
    items = [
        (2, item),
        (2, item),
        (1, item),
        (3, None),
        (4, ""),
        (5, "a b"),
        (None, "x " * 20),
    ]
    benchmark_df = add_conflicting_columns(spark.createDataFrame(items, ITEMS_SCHEMA))
    clean_rows = [(1, None), (2, ""), (3, "a b"), (4, "a b c e f g"), (None, "fine")]
    contaminated_rows = [
        (4, half_item),
        (4, half_item),
        (None, f"{TextGenerator(15).text(100_000)} {item}"),
        (6, "x " * 30_000),
    ]
    docs = add_conflicting_columns(
        make_id_text_df(spark, clean_rows + contaminated_rows)
    )
    expected = [(doc_id, False, 0, None, 0.0) for doc_id, _ in clean_rows]
    expected += [(4, True, 2, 1, 0.5)] * 2 + [
        (None, True, 2, 1, 1.0),
        (6, True, 1, None, 1.0),
    ]
    assert bag(find_leaks(docs, benchmark_df).drop("tiles")) == bag(expected)
    assert bag(drop_contaminated(docs, benchmark_df)) == bag(
        add_conflicting_columns(make_id_text_df(spark, clean_rows))
    )


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "a b c d")]), (["a b c d"], [])]
)
def test_empty_documents_or_benchmark(spark, texts, items):
    result_df = find_leaks(
        make_documents_df(spark, texts), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert [row.contaminated for row in result_df.collect()] == [False] * len(texts)
