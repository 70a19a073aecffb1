"""Detect duplicate orders and the runs that wrote them."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reloadable.functions import money
from reloadable.functions.sql import quoted, struct_of
from reloadable.operators.compare import classify_keys
from reloadable.operators.intervals import with_session_number
from reloadable.operators.joins import broadcast_if_small, find_hot_keys, lookup_join
from reloadable.operators.latest import first_per_key
from reloadable.operators.sketches import distinct_sketch, in_key_sample
from reloadable.orders import DATE, KEY, LEDGER_VALUES, LOADED_AT
from reloadable.sources.changes import get_earliest_changes
from reloadable.storage import leaves_one_copy, written

PURCHASE_COLUMNS = ("customer_id", "product", "qty", "unit_price")

_ROWS_PER_TASK = 200_000


def audit_duplicates(
    target: DataFrame, source: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compare row counts and revenue between target and source, per group or overall.

    ``multiple`` is the target row count divided by the source row count, rounded down.
    ``looks_correct`` is true when the counts match.
    """
    group_cols = quoted(by)
    combined = target.selectExpr(
        *group_cols, "true AS is_loaded", "amount", "NULL AS expected"
    ).union(source.selectExpr(*group_cols, "false", "NULL", "amount"))
    return (
        combined.groupBy(*group_cols)
        .agg(
            F.expr("count_if(is_loaded) AS n_rows"),
            money.total("amount").alias("revenue"),
            F.expr("count_if(NOT is_loaded) AS expected_rows"),
            money.total("expected").alias("expected_revenue"),
        )
        .selectExpr(
            "*",
            "n_rows DIV nullif(expected_rows, 0) AS multiple",
            "n_rows = expected_rows AS looks_correct",
        )
    )


def screen_for_duplicates(target: DataFrame, suspect_ratio: float = 1.25) -> DataFrame:
    """Compare each date's count of non-null keys with its approximate distinct order count.

    Requires neither the source nor a shuffle by key. A date is flagged as ``suspect`` when it has
    at least ``suspect_ratio`` rows per order.
    """
    approx_orders = F.hll_sketch_estimate(distinct_sketch(KEY))
    return (
        target.where(f"{KEY} IS NOT NULL")
        .groupBy(DATE)
        .agg(
            F.count("*").alias("n_rows"),
            F.least(approx_orders, F.count("*")).alias("est_orders"),
        )
        .withColumn("suspect", F.col("n_rows") >= F.col("est_orders") * suspect_ratio)
    )


def find_duplicate_orders(target: DataFrame) -> DataFrame:
    """Return each duplicated order with its counts of rows, loads and distinct versions.

    Most orders have one or two rows, so map-side aggregation would save little and hold a whole
    file in memory. Rows are instead repartitioned by key into bounded partitions, then aggregated.
    Only hot keys are partially aggregated across many tasks and then combined.
    """
    orders = target.where(f"{KEY} IS NOT NULL").select(KEY, LOADED_AT, *LEDGER_VALUES)
    parallelism = orders.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil(target.count() / _ROWS_PER_TASK), parallelism)
    hot_keys = written(find_hot_keys(orders, [KEY]))
    if hot_keys.isEmpty():
        return _aggregate_duplicate_orders(orders.repartition(n_partitions, KEY))
    hot_keys = broadcast_if_small(hot_keys)
    non_skewed_rows = lookup_join(orders, hot_keys, [KEY], "left_anti").repartition(
        n_partitions, KEY
    )
    skewed_rows = lookup_join(orders, hot_keys, [KEY], "left_semi").repartition(
        n_partitions
    )
    return _aggregate_duplicate_orders(non_skewed_rows).union(
        _aggregate_duplicate_orders(skewed_rows)
    )


def _aggregate_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Count the rows, distinct loads and distinct versions of each duplicated order.

    Unlike two distinct counts, this avoids another shuffle if the input is partitioned by order id.
    """
    stack_expr = f"stack(2, {LOADED_AT}, NULL, NULL, {struct_of(LEDGER_VALUES)}) AS (load, version)"
    return (
        orders.selectExpr(KEY, stack_expr)
        .groupBy(KEY, "load", "version")
        .agg(F.expr("count(version) AS n_rows"))
        .groupBy(KEY)
        .agg(
            F.expr("sum(n_rows) AS n_copies"),
            F.expr("count(load) AS n_loads"),
            F.expr("count(version) AS n_versions"),
            F.expr("min(load) AS first_loaded_at"),
            F.expr("max(load) AS last_loaded_at"),
        )
        .where("n_copies > 1")
    )


def summarize_duplicates_by_trigger(target: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate duplicate rows, orders and revenue by the trigger kind of the run that wrote them.

    An order's first row is the original and the rest are duplicates. Ranking the rows would sort
    a hot key in a single task, so this counts all rows and then subtracts the originals.
    """
    orders = target.where(f"{KEY} IS NOT NULL").select(
        KEY, LOADED_AT, "run_id", "amount"
    )
    with_null_flags = orders.selectExpr(
        "*", "run_id IS NULL AS no_run", "amount IS NULL AS no_amount"
    )
    originals = first_per_key(
        with_null_flags, [KEY], [LOADED_AT, "no_run", "run_id", "no_amount", "amount"]
    )
    signed_rows = orders.selectExpr(KEY, "run_id", "amount", "1 AS sign").union(
        originals.selectExpr(KEY, "run_id", "-amount", "-1")
    )
    duplicate_totals = (
        signed_rows.groupBy(KEY, "run_id")
        .agg(
            F.expr("sum(sign) AS n_rows"),
            F.expr("sum(IF(amount IS NULL, 0, sign)) AS n_amounts"),
            money.sum_money("amount").alias("revenue"),
        )
        .where("n_rows > 0")
    )
    return (
        lookup_join(duplicate_totals, runs.select("run_id", "trigger_kind"), ["run_id"])
        .groupBy("trigger_kind")
        .agg(
            F.expr("sum(n_rows) AS surplus_rows"),
            F.expr(f"count(DISTINCT {KEY}) AS n_orders"),
            F.expr("double(sum(IF(n_amounts > 0, revenue, NULL))) AS surplus_revenue"),
        )
    )


@leaves_one_copy
def resubmitted_purchases(feed: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Find purchases resubmitted under new order ids within ``max_gap_seconds``.

    A merge on the order id cannot detect these duplicates. Each order is returned with its group's
    ``first_order_id`` and ``group_size``.
    """
    columns = [KEY, *PURCHASE_COLUMNS, "changed_at", "change_seq"]
    orders = written(get_earliest_changes(feed, columns).dropna())
    sessionized = written(
        with_session_number(
            orders, PURCHASE_COLUMNS, "changed_at", max_gap_seconds, "burst"
        )
    )
    session_keys = [*PURCHASE_COLUMNS, "burst"]
    sessions = sessionized.groupBy(*session_keys).agg(
        F.expr(f"min_by({KEY}, struct(changed_at, change_seq)) AS first_order_id"),
        F.expr("count(*) AS group_size"),
    )
    duplicates = lookup_join(
        sessionized, sessions.where("group_size > 1"), session_keys, "inner"
    )
    return duplicates.select(KEY, "first_order_id", "group_size")


def reconcile_sample(
    target: DataFrame, source: DataFrame, fraction: float
) -> DataFrame:
    """Reconcile target and source on a deterministic sample of order ids.

    The same sample filter is applied to both sides before any shuffle.
    ``verdict`` is ``missing``, ``orphan``, ``duplicated``, ``different`` or ``equal``.
    """
    in_sample = F.col(KEY).isNotNull() & in_key_sample([KEY], fraction)
    verdict = """CASE WHEN kind = 'source_only' THEN 'missing'
                      WHEN kind = 'target_only' THEN 'orphan'
                      WHEN target_copies > 1 THEN 'duplicated'
                      WHEN kind = 'matched_changed' THEN 'different'
                      ELSE 'equal' END AS verdict"""
    classified = classify_keys(
        target.where(in_sample), source.where(in_sample), [KEY], LEDGER_VALUES
    )
    return classified.selectExpr(KEY, "target_copies", verdict)
