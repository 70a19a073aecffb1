from __future__ import annotations

import pytest

from reloadable import create_if_absent, merge_into
from reloadable.plans import summaries
from reloadable.plans.summaries import CustomerTotals
from tests.support import bag

ORDERS_SCHEMA = "order_id STRING, customer_id STRING, amount DOUBLE, order_date STRING"
CHANGES_SCHEMA = f"change_seq BIGINT, {ORDERS_SCHEMA}, is_deleted BOOLEAN"

JANUARY = "2024-01-10"
FEBRUARY = "2024-02-10"
MARCH = "2024-03-10"
LEDGER_ROWS = [
    ("O1", "C1", None, JANUARY),
    ("O2", "C1", 0.1, FEBRUARY),
    ("O3", "C2", 2.0, FEBRUARY),
    ("O4", None, 0.2, JANUARY),
    ("O5", "C3", 5.0, None),
    ("O6", "C4", 6.0, FEBRUARY),
]
CHANGE_BATCH = [
    (1, "O2", None, None, None, True),
    (2, "O3", None, 0.1, MARCH, False),
    (3, "O5", "C3", 0.0, None, False),
    (4, "O7", "C5", None, MARCH, False),
]
TOTALS_BEFORE = [
    ("C1", 2, 0.1, FEBRUARY),
    ("C2", 1, 2.0, FEBRUARY),
    (None, 1, 0.2, JANUARY),
    ("C3", 1, 5.0, None),
    ("C4", 1, 6.0, FEBRUARY),
]
TOTALS_AFTER = [
    ("C1", 1, None, JANUARY),
    (None, 2, 0.3, MARCH),
    ("C3", 1, 0.0, None),
    ("C4", 1, 6.0, FEBRUARY),
    ("C5", 1, None, MARCH),
]


@pytest.fixture
def totals(spark, table) -> CustomerTotals:
    create_if_absent(
        table,
        spark.createDataFrame(LEDGER_ROWS, ORDERS_SCHEMA),
        partition_by=["order_date"],
    )
    return CustomerTotals(table, table.namespace.table("totals"))


def test_retracting_last_date_and_amount_reads_only_changed_partitions(
    spark, totals, monkeypatch
):
    input_files_per_merge = []

    def spy_merge_into(table, source, rule):
        input_files_per_merge.append(" ".join(source.inputFiles()))
        assert "C4" not in {row.customer_id for row in source.collect()}
        return merge_into(table, source, rule)

    monkeypatch.setattr(summaries, "merge_into", spy_merge_into)
    assert bag(totals.read()) == bag(TOTALS_BEFORE)
    for _ in range(2):
        totals.apply(spark.createDataFrame(CHANGE_BATCH, CHANGES_SCHEMA))
        assert bag(totals.read()) == bag(TOTALS_AFTER)
    (files,) = input_files_per_merge
    assert FEBRUARY in files and JANUARY not in files


@pytest.mark.parametrize(
    ("retried", "expected"), [(CHANGE_BATCH, TOTALS_AFTER), ([], TOTALS_BEFORE)]
)
def test_recovers_from_crash_between_totals_and_ledger_writes(
    spark, totals, monkeypatch, retried, expected
):
    def merge_then_fail(table, source, rule):
        merge_into(table, source, rule)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(summaries, "merge_into", merge_then_fail)
        totals.apply(spark.createDataFrame(CHANGE_BATCH, CHANGES_SCHEMA))
    totals.apply(spark.createDataFrame(retried, CHANGES_SCHEMA))
    assert bag(totals.read()) == bag(expected)


def test_totals_are_rebuilt_after_ledger_is_dropped_and_reloaded(spark, table, totals):
    table.drop()
    create_if_absent(
        table,
        spark.createDataFrame(LEDGER_ROWS[:1], ORDERS_SCHEMA),
        partition_by=["order_date"],
    )
    reopened = CustomerTotals(table, table.namespace.table("totals"))
    assert bag(reopened.read()) == bag([("C1", 1, None, JANUARY)])
