from __future__ import annotations

from collections import Counter
from itertools import accumulate, cycle

import pytest

from reloadable.llm.mixing import plan_fair_mix, compute_document_sizes
from reloadable.llm.queries import plan_training_mix
from tests.llm.support import (
    TextGenerator,
    tokenize_on_whitespace,
    add_conflicting_columns,
)
from tests.support import bag, get_final_plan

SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def corpus() -> list[tuple]:
    """Build rows with a dominant source, small sources that hit their cap, and edge-case names and texts."""
    generator = TextGenerator(10)
    sources = (
        ["hot"] * 200 + ["Z"] * 60 + ["é"] * 50 + [None] * 40 + ["😀", "\uffff", ""] * 3
    )
    rows = [
        (i, generator.text(generator.randint(1, 30)), source)
        for i, source in enumerate(sources)
    ]
    edge_case_rows = [
        (-1, None, "hot"),
        (-2, " \n", "void"),
        (None, " a\xa0b\tc ", "Z"),
    ]
    return [*rows, *edge_case_rows, (-3, generator.text(5_000), "long")]


def compute_expected_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([3, 1, 2])))
    targets = {}
    while True:
        remaining_budget = 1.5 * sizes.total() - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def docs(spark):
    return add_conflicting_columns(
        spark.createDataFrame(corpus() + corpus()[:5], SCHEMA)
    )


@pytest.fixture(scope="module")
def mix(docs):
    return plan_training_mix(docs)


def test_each_source_meets_its_target_using_documents_at_most_twice(mix):
    sizes, sampled_word_counts = Counter(), Counter()
    for _, text, source in corpus():
        sizes[source] += len(tokenize_on_whitespace(text))
    targets = compute_expected_targets(sizes)
    report = mix.per_document().collect()
    assert (
        0 < sum(targets[source] == 2 * sizes[source] for source in sizes) < len(sizes)
    )
    assert bag([row[:2] for row in report]) == bag(
        [(i, len(tokenize_on_whitespace(t))) for i, t, _ in corpus()]
    )
    for row in report:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_word_counts[row.source] += row.taken
    assert all(
        abs(sampled_word_counts[source] - targets[source]) <= 0.5 for source in sizes
    )


def test_stream_contains_planned_words_in_order(mix, docs):
    stream_df = mix.of(docs)
    texts = {doc_id: text for doc_id, text, _ in corpus()}
    rows = stream_df.collect()
    assert [row.position for row in rows] == [
        0,
        *accumulate(row.n_words for row in rows[:-1]),
    ]
    assert all(len(tokenize_on_whitespace(row.text)) == row.n_words for row in rows)
    truncated_rows = [row for row in rows if row.text != texts[row.doc_id]]
    assert truncated_rows and all(
        texts[row.doc_id].startswith(row.text) for row in truncated_rows
    )
    assert len({row.source for row in truncated_rows}) == len(truncated_rows)
    assert stream_df.columns.count("position") == 1 and rows[0]["size"] == "extra"
    assert "Python" not in get_final_plan(stream_df)


def test_mix_is_independent_of_input_order_and_partitioning(spark, mix):
    reordered_mix = plan_training_mix(
        spark.createDataFrame(corpus()[::-1], SCHEMA).repartition(7)
    )
    assert bag(reordered_mix.stream) == bag(mix.stream)


def test_stream_interleaves_sources_in_target_proportions(spark):
    rows = [(i, "one two", "abc"[i % 3]) for i in range(300)]
    weights_df = spark.createDataFrame(
        [("a", 3.0), ("b", 1.0)], "source STRING, weight DOUBLE"
    )
    sizes_df = compute_document_sizes(spark.createDataFrame(rows, SCHEMA))
    stream_rows = (
        plan_fair_mix(sizes_df, weights_df, budget=160)
        .stream.orderBy("position")
        .collect()
    )
    assert "".join(row.source for row in stream_rows) == "aaab" * 20
    assert [row.doc_id for row in stream_rows] != sorted(
        row.doc_id for row in stream_rows
    )
    full_stream_df = plan_fair_mix(sizes_df, weights_df, budget=10_000).stream
    assert bag(full_stream_df.groupBy("source").sum("n_words")) == bag(
        [("a", 200), ("b", 200)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_or_null_input_produces_empty_mix(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = plan_training_mix(docs)
    assert mix.of(docs).isEmpty()
    assert bag(mix.per_document()) == bag([(1, 0, 0, 0.0, 0, None)] * len(rows))
