"""Tests for the operators that split large groups, checked against plain Python equivalents."""

from __future__ import annotations

import random
import statistics
from datetime import timedelta
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from reloadable import LoadError
from reloadable.operators.chains import trace_to_roots
from reloadable.operators.intervals import find_overlapping_pairs, with_session_number
from reloadable.operators.ordered import (
    OrderedGroups,
    lower_median,
    with_global_row_number,
)
from reloadable.plans.status_history import build_status_periods
from reloadable.queries.summaries import ORDER_STATUS_HISTORY_SQL
from reloadable.sources.datasets import read_dataset
from reloadable.sources.inline import create_inline_df
from tests.support import MAY_1, bag, run_duckdb_query

KEYS = ["hot"] * 12 + ["a", "z", None]
PARAMETRIZE_MAX_GROUP_ROWS = pytest.mark.parametrize(
    "max_group_rows", [10_000, 5], ids=["whole", "sliced"]
)


@pytest.fixture
def dice():
    return random.Random(11)


@PARAMETRIZE_MAX_GROUP_ROWS
def test_running_sum_lag_and_lead_cross_slice_boundaries(spark, dice, max_group_rows):
    rows = [
        (dice.choice(KEYS), position, dice.choice([None, -3, 0, 5]))
        for position in range(200)
    ]
    rows += [("only nulls", position, None) for position in range(60)]
    rows += [
        ("trailing nulls", position, None if position else 1) for position in range(150)
    ]
    groups = OrderedGroups(["key"], ["place"], max_group_rows)

    def add_window_columns(slice_df):
        summed = groups.with_running_sum(slice_df, F.col("value"), "total")
        return groups.with_next(
            groups.with_previous(summed, "value", "before"), "value", "after"
        )

    df = create_inline_df(spark, rows, "key STRING, place INT, value BIGINT")
    expected = []
    for key in {row[0] for row in rows}:
        group = [row for row in rows if row[0] == key]
        padded = [None, *(row[2:] for row in group), None]
        sums = accumulate(row[2] or 0 for row in group)
        expected += [
            (*row, *rest) for row, *rest in zip(group, sums, padded, padded[2:])
        ]
    assert bag(groups.transform(df, add_window_columns)) == bag(expected)


def test_hot_key_is_distributed_evenly_across_slices(spark):
    df = spark.range(20_000).selectExpr("'hot' AS key", "id")
    sizes = OrderedGroups(["key"], ["id"], max_group_rows=100).transform(
        df, lambda slice_df: slice_df.groupBy(slice_df.drop("id").columns).count()
    )
    assert max(size for _, size in sizes.collect()) < 20_000 / 2


def test_rows_are_numbered_in_order_without_gaps(spark, dice):
    texts = [
        dice.choice([None, "", "B", "a", "a", "a", "a10", "a9", "Ｋ", "𝒦"])
        for _ in range(500)
    ]
    numbered = with_global_row_number(
        create_inline_df(spark, zip(texts), "text STRING"), ["text"]
    ).collect()
    sorted_texts = sorted(texts, key=lambda text: (text is not None, text or ""))
    assert [tuple(row) for row in numbered] == list(enumerate(sorted_texts, start=1))


def test_identical_rows_are_numbered_across_multiple_partitions(spark):
    numbered = with_global_row_number(
        spark.range(50_000).selectExpr("'same' AS text"), ["text"]
    )
    assert numbered.select(F.spark_partition_id()).distinct().count() > 1
    assert numbered.selectExpr("count(DISTINCT row_no)", "max(row_no)").first() == (
        50_000,
        50_000,
    )


@PARAMETRIZE_MAX_GROUP_ROWS
def test_median_is_the_lower_middle_value(spark, dice, max_group_rows):
    rows = [(dice.choice(KEYS), dice.randrange(40)) for _ in range(200)] + [
        ("two", 1),
        ("two", 9),
    ]
    df = create_inline_df(spark, [*rows, ("two", None)], "key STRING, value INT")
    expected = [
        (key, statistics.median_low(value for k, value in rows if k == key))
        for key in dict(rows)
    ]
    assert bag(lower_median(df, ["key"], "value", "median", max_group_rows)) == bag(
        expected
    )


@PARAMETRIZE_MAX_GROUP_ROWS
def test_overlapping_pairs_match_brute_force(spark, dice, max_group_rows):
    starts = [dice.randrange(60) for _ in range(120)]
    lengths = [-1, 0, 1, 2, 40]
    rows = [
        (dice.choice(KEYS), n, s, s + dice.choice(lengths))
        for n, s in enumerate(starts)
    ]
    df = create_inline_df(spark, rows, "key STRING, id INT, start INT, stop INT")
    pairs = find_overlapping_pairs(df, ["key"], "id", "start", "stop", max_group_rows)
    expected = [
        (a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and max(a[2], b[2]) < min(a[3], b[3])
    ]
    assert bag(
        pairs.selectExpr("least(id, later_id)", "greatest(id, later_id)")
    ) == bag(expected)


def test_long_interval_in_large_group_avoids_join_explosion(spark):
    intervals = spark.range(150_000).selectExpr(
        "'hot' AS key", "id", "id AS start", "IF(id = 0, 150000, id + 1) AS stop"
    )
    pairs = find_overlapping_pairs(intervals, ["key"], "id", "start", "stop")
    summary = pairs.selectExpr("count(*)", "count(DISTINCT later_id)", "max(id)")
    assert bag(summary) == bag([(149_999, 149_999, 0)])


@PARAMETRIZE_MAX_GROUP_ROWS
def test_new_session_starts_only_when_gap_exceeds_threshold(
    spark, dice, max_group_rows
):
    gaps = [dice.choice([0, 1, 59_999_999, 60_000_000, 60_000_001]) for _ in range(150)]
    times = [MAY_1 + timedelta(microseconds=micros) for micros in accumulate(gaps)]
    session_numbers = accumulate((gap > 60_000_000 for gap in gaps[1:]), initial=1)
    df = create_inline_df(
        spark, [("hot", time) for time in times], "key STRING, at TIMESTAMP"
    )
    sessions = with_session_number(df, ["key"], "at", 60, "burst", max_group_rows)
    assert bag(sessions.drop("key")) == bag(list(zip(times, session_numbers)))


def test_status_periods_are_the_same_when_orders_are_sliced(spark, odd_data):
    changes = (
        read_dataset(spark, odd_data, "order_feed")
        .where("order_id IS NOT NULL")
        .distinct()
    )
    expected = run_duckdb_query(odd_data, ORDER_STATUS_HISTORY_SQL)
    assert bag(build_status_periods(changes, max_group_rows=2)) == bag(expected)


def test_long_and_branching_chains_resolve_to_roots(spark, dice):
    parents = {node: node - 1 if node else None for node in range(700)}
    parents |= {
        node: dice.choice([None, 3, dice.randrange(node)]) for node in range(700, 1000)
    }
    expected = {}
    for node, parent in parents.items():
        expected[node] = (
            (node, 0)
            if parent is None
            else (expected[parent][0], expected[parent][1] + 1)
        )
    edges = create_inline_df(spark, parents.items(), "node BIGINT, parent BIGINT")
    assert bag(trace_to_roots(edges)) == bag(
        [(node, *root_and_depth) for node, root_and_depth in expected.items()]
    )


def test_parent_cycle_raises_load_error(spark):
    with pytest.raises(LoadError, match="cycle"):
        trace_to_roots(
            create_inline_df(spark, [(1, 2), (2, 3), (3, 1)], "node INT, parent INT")
        )
