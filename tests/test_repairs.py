"""Tests for the data that repair and validation jobs persist, beyond the reports they return."""

from __future__ import annotations

import pytest

from reloadable import MergeCounts, create_if_absent
from reloadable.plans.incremental import load_arrivals
from reloadable.plans.quarantine import split_feed
from reloadable.plans.repairs import reload_mismatched_dates
from reloadable.plans.resends import publish_valid_dates
from reloadable.queries.common import utc_midnight
from reloadable.queries.recovery import DrillStop, CrashMidRewriteTable
from reloadable.queries.sql import build_latest_per_order_sql
from reloadable.sources.datasets import STREAM_SCHEMAS, read_dataset
from reloadable.sources.inline import create_inline_df
from tests.support import (
    JAN_14,
    JAN_15,
    JAN_16,
    ONE_DAY_ROWS,
    THREE_DAY_ROWS,
    bag,
    list_data_files,
    create_ledger_df,
    run_duckdb_query,
    read_ledger_rows,
)


def test_reconciles_table_by_reloading_only_mismatched_dates(spark, table):
    swapped = [("O002", "C2", 180.0, JAN_15), ("O005", "C5", 200.0, JAN_15)]
    corrupted_rows = [
        THREE_DAY_ROWS[0],
        THREE_DAY_ROWS[3],
        *swapped,
        ("O009", "C9", 1.0, None),
    ]
    create_if_absent(table, create_ledger_df(spark, corrupted_rows), ["order_date"])
    valid_files = list_data_files(table, JAN_14)
    first, second = (
        reload_mismatched_dates(table, create_ledger_df(spark, THREE_DAY_ROWS))
        for _ in range(2)
    )
    assert dict(first.select("order_date", "verdict").collect()) == {
        JAN_14: "equal",
        JAN_15: "different",
        JAN_16: "missing",
        None: "orphan",
    }
    assert bag(second.select("verdict")) == bag([("equal",)] * 3)
    assert read_ledger_rows(table) == bag(THREE_DAY_ROWS)
    assert list_data_files(table, JAN_14) == valid_files


def test_quarantined_date_keeps_existing_rows_until_valid_resend(
    spark, namespace, table
):
    def try_publish(rows):
        resent = create_inline_df(spark, rows, STREAM_SCHEMAS["resent_orders"])
        return publish_valid_dates(table, quarantine, resent).first().verdict

    quarantine = namespace.table("held_back")
    create_if_absent(table, create_ledger_df(spark, ONE_DAY_ROWS * 2), ["order_date"])
    initial_files = list_data_files(table)
    assert try_publish([(*ONE_DAY_ROWS[0], 1)]) == "too_few"
    assert list_data_files(table) == initial_files
    assert read_ledger_rows(quarantine) == bag(ONE_DAY_ROWS[:1])

    assert (
        try_publish(
            [(*ONE_DAY_ROWS[0], 1), (*ONE_DAY_ROWS[0], 2), (*ONE_DAY_ROWS[1], 2)]
        )
        == "published"
    )
    assert read_ledger_rows(table) == bag(ONE_DAY_ROWS[:2])
    assert quarantine.read().isEmpty()


def test_every_change_is_either_accepted_or_quarantined_once(
    spark, namespace, odd_data
):
    feed = read_dataset(spark, odd_data, "order_feed")
    accepted = namespace.table("accepted")
    quarantine = namespace.table("quarantine")
    for batch in (feed.where("change_seq < 0"), feed):
        split_feed(batch, accepted, quarantine)
    stored = (
        accepted.read()
        .select(feed.columns)
        .union(quarantine.read().select(feed.columns))
    )
    assert bag(stored) == bag(feed.distinct())


def test_watermark_advances_only_after_merge_and_never_regresses(
    spark, table, odd_data
):
    feed = read_dataset(spark, odd_data, "order_feed")
    cutoff = utc_midnight("2025-01-01")
    with pytest.raises(DrillStop):
        load_arrivals(CrashMidRewriteTable(table), feed, cutoff)
    assert load_arrivals(table, feed, cutoff).rows_taken == feed.count()
    for rerun_cutoff in (utc_midnight("2024-02-01"), cutoff):
        report = load_arrivals(table, feed, rerun_cutoff)
        assert (report.rows_taken, report.counts) == (0, MergeCounts())
    latest_records = run_duckdb_query(
        odd_data, f"FROM {build_latest_per_order_sql('order_feed')}"
    )
    assert bag(table.read().select(feed.columns)) == bag(latest_records)
