"""Tests for audits and repairs, using cases small enough to verify by hand."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from reloadable import DateRange, create_if_absent, overwrite_table
from reloadable.audits.duplicates import summarize_duplicates_by_trigger
from reloadable.audits.feed import (
    compute_lookback_coverage,
    summarize_late_data_by_date,
    find_missed_corrections,
)
from reloadable.audits.replay import check_idempotency
from reloadable.audits.runs import find_unloaded_date_ranges
from reloadable.operators.compare import classify_keys
from reloadable.operators.totals import compute_load_totals
from reloadable.orders import LEDGER_VALUES, STAMPED_BOOK_COLUMNS, STAMPED_LEDGER_SCHEMA
from reloadable.plans.book_repairs import apply_corrections, backfill_gaps
from reloadable.plans.daily_orders import BOOK_TABLE, load_day
from reloadable.plans.quarantine import fix_date_spelling, replay_quarantine, split_feed
from reloadable.sources.inline import create_inline_df
from tests.support import (
    JAN_14,
    JAN_15,
    JAN_16,
    MAY_1,
    MAY_2,
    ONE_DAY_ROWS,
    bag,
    feed,
    create_ledger_df,
)


def january_timestamp(day: int, hour: int) -> datetime:
    return datetime(2024, 1, day, hour, tzinfo=timezone.utc)


def test_idempotency_check_detects_changed_value_with_same_row_count(spark, table):
    def increment_one_amount():
        new_amount = F.expr("amount + int(order_id = 'O001')")
        overwrite_table(table, table.read().withColumn("amount", new_amount))

    create_if_absent(table, create_ledger_df(spark, ONE_DAY_ROWS))
    assert bag(check_idempotency(table, increment_one_amount, 2)) == bag(
        [(1, 3, 0, True), (2, 3, 2, False)]
    )
    report_ignoring_amount = check_idempotency(
        table, increment_one_amount, 2, ignore=["amount"]
    )
    assert bag(report_ignoring_amount) == bag([(1, 3, 0, True), (2, 3, 0, True)])


def test_dry_run_classifies_key_as_changed_if_any_duplicate_differs(spark):
    target = [("same", None, 1.0, JAN_15)] * 2 + [("gone", "C", 1.0, JAN_15)]
    target += [("mixed", "C", amount, JAN_15) for amount in (1.0, None, 1.0)]
    source = [
        ("same", None, 1.0, JAN_15),
        ("mixed", "C", 1.0, JAN_15),
        ("new", None, None, None),
    ]
    classified_df = classify_keys(
        create_ledger_df(spark, target),
        create_ledger_df(spark, source),
        ["order_id"],
        LEDGER_VALUES,
    )
    assert set(bag(classified_df)) == {
        ("same", "matched_equal", 2),
        ("mixed", "matched_changed", 3),
        ("gone", "target_only", 1),
        ("new", "source_only", 0),
    }


def test_totals_distinguish_null_date_from_grand_total(spark):
    rows = [("A", None, 0.1, JAN_15, MAY_1), ("A", None, 0.2, JAN_15, MAY_2)]
    rows += [("B", None, None, None, MAY_2)]
    assert set(
        bag(
            compute_load_totals(
                create_inline_df(spark, rows, STAMPED_LEDGER_SCHEMA), "order_date"
            )
        )
    ) == {
        (False, JAN_15, 2, 0.3, MAY_1, MAY_2),
        (False, None, 1, None, MAY_2, MAY_2),
        (True, None, 3, 0.3, MAY_1, MAY_2),
    }


def test_unloaded_date_ranges_split_at_successful_runs(spark):
    runs = [(1, JAN_14, "failed"), (1, JAN_15, "failed"), (1, JAN_15, "succeeded")]
    runs += [(1, JAN_16, None), (1, JAN_16, "evicted"), (2, "2024-03-01", "succeeded")]
    runs_df = create_inline_df(
        spark, runs, "shop_id INT, load_date STRING, outcome STRING"
    )
    end_date = "2024-01-17"
    expected = [
        (1, JAN_14, JAN_14, 1, 1),
        (1, JAN_16, end_date, 2, 2),
        (2, JAN_14, end_date, 4, 0),
    ]
    assert bag(find_unloaded_date_ranges(runs_df, DateRange(JAN_14, end_date))) == bag(
        expected
    )


def test_duplicates_after_first_occurrence_are_attributed_to_their_run(spark):
    rows = [
        ("A", 5.0, MAY_1, 1),
        ("A", 6.0, MAY_2, 2),
        ("A", 7.0, MAY_2, 2),
        ("B", 1.0, MAY_1, 2),
    ]
    rows += [("B", None, MAY_2, 9), (None, 8.0, MAY_1, 1), (None, 8.0, MAY_2, 1)]
    loaded_df = create_inline_df(
        spark, rows, "order_id STRING, amount DOUBLE, _loaded_at TIMESTAMP, run_id INT"
    )
    runs_df = create_inline_df(
        spark, [(1, "schedule"), (2, "auto_retry")], "run_id INT, trigger_kind STRING"
    )
    assert bag(summarize_duplicates_by_trigger(loaded_df, runs_df)) == bag(
        [("auto_retry", 2, 1, 13.0), (None, 1, 1, None)]
    )


def test_late_data_summary_and_lookback_coverage(spark):
    changes_df = create_inline_df(
        spark,
        [
            (1, "prompt", 1, "PENDING", january_timestamp(15, 9)),
            (2, "corrected", 2, "PENDING", january_timestamp(16, 1)),
            (3, "corrected", 4, "SHIPPED", january_timestamp(17, 3)),
            (4, "just late", 8, "PENDING", january_timestamp(16, 2)),
        ],
        "change_seq BIGINT, order_id STRING, qty BIGINT, status STRING, received_at TIMESTAMP",
    ).withColumns({"unit_price": F.lit(1.5), "order_date": F.lit(JAN_15)})
    assert bag(summarize_late_data_by_date(changes_df)) == bag(
        [(JAN_15, 2, 3, 1, 4.5, 19.5, january_timestamp(17, 3))]
    )
    expected = [(0, 3, 1, 1), (1, 3, 0, 1), (2, 3, 0, 0)]
    assert bag(compute_lookback_coverage(changes_df, [0, 1, 2])) == bag(expected)


def test_missed_corrections_and_date_gaps_are_detected_and_repaired(spark, namespace):
    loaded_rows = [
        (1, "A", "C", "hub", 1, 2.0, "NEW", JAN_14),
        (2, "B", "C", "hub", 1, 2.0, "NEW", JAN_14),
    ]
    late_updates = [
        (3, "A", "C", "hub", 3, 2.0, "SENT", JAN_16),
        (4, "B", "C", "hub", 1, 2.0, "SENT", JAN_14),
    ]
    missed_row = (5, "M", "C", "cap", 1, 1.0, "NEW", JAN_15)
    changes_df = feed(spark, [*loaded_rows, *late_updates, missed_row])
    book_table = namespace.table(BOOK_TABLE)
    load_day(namespace, feed(spark, loaded_rows), JAN_14, MAY_1)
    assert bag(find_missed_corrections(book_table.read(), changes_df)) == bag(
        [("A", "qty,order_date", 2.0, 6.0)]
    )

    backfilled_dates = [
        backfill_gaps(namespace, changes_df, JAN_14, JAN_16, MAY_2) for _ in range(2)
    ]
    update_counts = [
        apply_corrections(namespace, changes_df, MAY_2).updated for _ in range(2)
    ]
    assert (backfilled_dates, update_counts) == ([[JAN_15], []], [1, 0])
    expected = [
        ("A", "C", "hub", 3, 2.0, "NEW", JAN_16, MAY_2),
        (*loaded_rows[1][1:], MAY_1),
    ]
    assert bag(book_table.read().select(*STAMPED_BOOK_COLUMNS)) == bag(
        [*expected, (*missed_row[1:], MAY_2)]
    )


def test_replay_releases_only_valid_rows_and_rerun_does_not_requarantine_them(
    spark, namespace
):
    dates = [
        JAN_14,
        "15/01/2024",
        f" {JAN_16} ",
        "31/02/2024",
        "15/01/2024\n",
        "15/01/2024",
    ]
    rows = [
        (n, "A", None, None, None if n == 5 else 1, 1.0, None, d)
        for n, d in enumerate(dates)
    ]
    changes_df = feed(spark, rows * 2).withColumn("received_at", F.lit(MAY_1))
    accepted_table = namespace.table("accepted")
    quarantine_table = namespace.table("held")
    for n_released in (2, 0):
        split_feed(changes_df, accepted_table, quarantine_table)
        assert (
            replay_quarantine(accepted_table, quarantine_table, fix_date_spelling)
            == n_released
        )
    expected_accepted = [(JAN_14, False), (JAN_15, True), (JAN_16, True)]
    assert bag(accepted_table.read().select("order_date", "released")) == bag(
        expected_accepted
    )
    assert bag(quarantine_table.read().select("order_date")) == bag(
        list(zip(dates[3:]))
    )
