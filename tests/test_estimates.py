"""Tests that compare fingerprints, samples and sketches with exact results."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reloadable.operators import sketches
from reloadable.operators.compare import compute_group_fingerprints
from reloadable.plans.customer_reach import (
    estimate_rolling_customers,
    write_daily_sketches,
)
from reloadable.queries import duplicates, estimates
from reloadable.queries.merges import MERGE_CLASSIFY_SQL
from reloadable.queries.repairs import REPAIR_MISMATCHED_DATES_SQL
from reloadable.sources.inline import create_inline_df
from tests.support import (
    JAN_14,
    JAN_15,
    JAN_16,
    THREE_DAY_ROWS,
    bag,
    create_ledger_df,
    run_duckdb_query,
)


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_by_key(rows):
    return {row[0]: row[1:] for row in bag(rows)}


def near(estimate, true):
    return abs(estimate - true) <= max(2, 0.05 * true)


def test_fingerprints_distinguish_multisets_and_ignore_row_order(spark):
    a, b = ("x", "y"), ("z", None)
    groups = [
        [a, b],
        [b, a],
        [a, a, b],
        [a, b, b],
        [a, a],
        [b, b],
        [a, b] * 2,
        [a, b] * 3,
    ]
    groups += [
        [("x", None), ("z", "y")],
        [a, ("z", "")],
        [a, (None, "z")],
        [("xy", ""), b],
    ]
    rows = [
        (group_id, *row)
        for group_id, group_rows in enumerate(groups)
        for row in group_rows
    ]
    df = create_inline_df(spark, rows, "bag INT, one STRING, two STRING")
    fingerprints = dict(
        compute_group_fingerprints(df, ["bag"], ["one", "two"]).drop("n_rows").collect()
    )
    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints.values())) == len(groups) - 1


def test_partition_fingerprints_agree_with_row_comparison(spark, data_dir):
    verdicts = collect_by_key(run_duckdb_query(data_dir, REPAIR_MISMATCHED_DATES_SQL))
    actual = collect_by_key(duplicates.partition_fingerprints(spark, data_dir))
    assert actual.keys() == verdicts.keys()
    for date, (target, source, is_match) in actual.items():
        verdict = verdicts[date][0]
        assert (target is None, source is None) == (
            verdict == "missing",
            verdict == "orphan",
        )
        assert is_match == (verdict == "equal") == (target == source)
        assert len(target or source) <= 128


def test_sampled_reconciliation_is_unbiased_and_deterministic(spark, data_dir):
    verdict_expr = """CASE WHEN target_copies = 0 THEN 'missing' WHEN kind = 'target_only' THEN 'orphan'
                      WHEN target_copies > 1 THEN 'duplicated'
                      WHEN kind = 'matched_equal' THEN 'equal' ELSE 'different' END"""
    query = (
        f"SELECT order_id, target_copies, {verdict_expr} FROM ({MERGE_CLASSIFY_SQL})"
    )
    population = bag(run_duckdb_query(data_dir, f"{query} WHERE order_id IS NOT NULL"))
    sample = bag(duplicates.sampled_reconciliation(spark, data_dir))
    assert sample <= population
    assert sample == bag(duplicates.sampled_reconciliation(spark, data_dir))
    for verdict, size in Counter(row[2] for row in population).items():
        assert (
            abs(sum(row[2] == verdict for row in sample) - size / 20)
            <= 5 * math.sqrt(size / 20) + 1
        )


def test_approx_duplicate_check_is_within_tolerance(spark, data_dir):
    query = """SELECT order_date, count(*), count(DISTINCT order_id) FROM loaded_orders
                   WHERE order_id IS NOT NULL GROUP BY order_date"""
    exact = collect_by_key(run_duckdb_query(data_dir, query))
    approx = collect_by_key(estimates.approx_duplicate_screen(spark, data_dir))
    assert approx.keys() == exact.keys()
    for date, (n_rows, estimate, is_suspect) in approx.items():
        assert 1 <= estimate <= n_rows == exact[date][0] and near(
            estimate, exact[date][1]
        )
        assert is_suspect == (n_rows >= 1.25 * estimate)


def test_hll_sketch_stays_small_and_accurate_for_a_million_values(spark):
    sketch_df = spark.range(1_000_000).agg(
        sketches.distinct_sketch("id").alias("sketch")
    )
    size, estimate = sketch_df.selectExpr(
        "length(sketch)", "hll_sketch_estimate(sketch)"
    ).first()
    assert size < 20_000 and near(estimate, 1_000_000)


def test_rolling_customer_estimates_are_within_tolerance(spark, data_dir):
    query = """
        SELECT order_date, count(DISTINCT customer_id),
               (SELECT count(DISTINCT customer_id) FROM loaded_orders past
                WHERE today.order_date::DATE - past.order_date::DATE BETWEEN 0 AND 89)
        FROM loaded_orders today WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY order_date"""
    exact = collect_by_key(run_duckdb_query(data_dir, query))
    approx = collect_by_key(estimates.approx_rolling_customers(spark, data_dir))
    assert approx.keys() == exact.keys()
    assert all(all(map(near, approx[date], exact[date])) for date in exact)


def test_reloading_a_date_replaces_its_sketch(spark, table):
    write_daily_sketches(table, create_ledger_df(spark, THREE_DAY_ROWS))
    write_daily_sketches(
        table, create_ledger_df(spark, [("O9", "C1", 1.0, JAN_15)] * 3)
    )
    assert collect_by_key(estimate_rolling_customers(table.read(), days=2)) == {
        JAN_14: (2, 2),
        JAN_15: (1, 2),
        JAN_16: (2, 3),
    }


def test_delay_quantiles_are_within_their_rank_error(spark, data_dir):
    query = """
        SELECT date_trunc('week', make_timestamp(epoch_us(changed_at)))::DATE::VARCHAR,
               list_sort(list((epoch_us(received_at) - epoch_us(changed_at)) / 1e6))
        FROM (SELECT DISTINCT change_seq, changed_at, received_at FROM order_feed)
        WHERE changed_at IS NOT NULL GROUP BY 1"""
    exact = collect_by_key(run_duckdb_query(data_dir, query))
    approx = collect_by_key(estimates.approx_arrival_delay(spark, data_dir))
    assert approx.keys() == exact.keys()
    for week, (n, *quantiles) in approx.items():
        (delays,) = exact[week]
        assert n == len(delays)
        for q, estimate in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = math.floor((q - 0.002) * n)
            max_rank = math.ceil((q + 0.002) * n) + 1
            assert (
                delays[max(min_rank, 1) - 1] <= estimate <= delays[min(max_rank, n) - 1]
            )


def test_hot_keys_are_exactly_those_above_one_percent(spark, data_dir):
    query = " UNION ALL ".join(
        f"""SELECT '{column}', {column}, count(*) AS n, (SELECT count(*) FROM order_feed) AS total
            FROM order_feed GROUP BY {column} HAVING 100 * n > total"""
        for column in ("order_id", "customer_id", "product", "order_date")
    )
    assert bag(estimates.approx_hot_keys(spark, data_dir)) == bag(
        run_duckdb_query(data_dir, query)
    )


def test_frequent_values_are_found_in_high_cardinality_column(spark):
    df = spark.range(200_000, numPartitions=9).selectExpr(
        "CASE WHEN id < 2100 THEN -1 WHEN id % 95 != 0 THEN id END AS value"
    )
    frequent_values = sketches.find_frequent_values(df, ["value"], min_share=0.01)
    assert bag(frequent_values.select("key_value")) == bag([("-1",), (None,)])


def test_key_membership_check_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    query = """SELECT DISTINCT order_id, order_id IN (SELECT order_id FROM order_book)
                   FROM order_feed WHERE order_id IS NOT NULL"""
    exact = collect_by_key(run_duckdb_query(data_dir, query))
    approx = collect_by_key(estimates.approx_new_key_screen(spark, data_dir))
    assert approx.keys() == exact.keys()
    confusion_matrix = Counter(exact[key] + approx[key] for key in exact)
    assert confusion_matrix[True, False] == 0
    assert confusion_matrix[False, True] <= 0.02 * confusion_matrix[False, False] + 1


def test_bloom_filter_false_positive_rate_is_about_one_in_a_thousand(spark):
    bloom_filter = sketches.build_bloom_filter(spark.range(100_000), ["id"])
    flagged_df = sketches.with_bloom_match(
        spark.range(200_000), bloom_filter, ["id"], "maybe"
    )
    match_counts = dict(
        flagged_df.where("maybe").groupBy(F.col("id") < 100_000).count().collect()
    )
    assert match_counts[True] == 100_000 and match_counts[False] < 200
