"""Tests for recovery after a job crashes at any step."""

from __future__ import annotations

import threading
from functools import partial

import pytest

from reloadable import (
    MergeRule,
    Namespace,
    append,
    create_if_absent,
    merge_into,
    scratch_namespace,
)
from reloadable.operators.compaction import compact
from reloadable.orders import LEDGER_SCHEMA
from reloadable.plans.resumable import ResumableReload
from reloadable.plans.status_history import StatusHistory
from reloadable.plans.summaries import CustomerTotals, DailyRevenue
from reloadable.queries.recovery import DrillStop, CrashMidRewriteTable
from reloadable.session import run_concurrently
from reloadable.sources.inline import create_inline_df
from reloadable.storage import StoragePath
from tests.support import (
    JAN_14,
    JAN_15,
    JAN_16,
    ONE_DAY_ROWS,
    THREE_DAY_ROWS,
    bag,
    list_data_files,
    create_failing_ledger_df,
    create_ledger_df,
    read_ledger_rows,
)

PARAMETRIZE_PARTITION_BY = pytest.mark.parametrize(
    "partition_by", [[], ["order_date"]], ids=["flat", "dated"]
)
AMOUNT_ONLY_MERGE_RULE = MergeRule(["order_id"], update=["amount"])
SOURCE_ROWS = [
    ("O001", None, 1.0, None),
    ("O002", None, 2.0, None),
    ("O007", "C7", 7.0, None),
]
EXPECTED_MERGED_ROWS = [
    ("O001", "C1", 1.0, JAN_14),
    ("O002", "C2", 2.0, JAN_15),
    *THREE_DAY_ROWS[2:],
    SOURCE_ROWS[2],
]


@pytest.fixture
def after_every_stop(spark, monkeypatch):
    """Return a helper that crashes a job at each failure point and then reruns it.

    Every publish step begins or ends with a rename, so each trial injects a crash at a different
    rename. The helper returns the namespace of each trial.
    """
    state = threading.local()
    original_rename = StoragePath.rename

    def rename_or_crash(source, destination):
        state.renames = getattr(state, "renames", 0) + 1
        if state.renames == getattr(state, "stop_at", None):
            raise DrillStop
        original_rename(source, destination)

    def set_up_trial(prepare, stop_at):
        namespace, state.stop_at = scratch_namespace(spark), None
        prepare(namespace)
        state.renames, state.stop_at = 0, stop_at
        return namespace

    def run_trial(prepare, job, stop_at):
        namespace = set_up_trial(prepare, stop_at)
        with pytest.raises(DrillStop):
            job(namespace)
        job(namespace)
        return namespace

    def run_trials(prepare, job):
        job(set_up_trial(prepare, stop_at=None))
        steps = range(1, state.renames + 1)
        assert len(steps) >= 4
        return run_concurrently(
            spark, [partial(run_trial, prepare, job, step) for step in steps]
        )

    monkeypatch.setattr(StoragePath, "rename", rename_or_crash)
    return run_trials


def create_orders(namespace, partition_by=("order_date",), rows=THREE_DAY_ROWS):
    create_if_absent(
        namespace.table("orders"), create_ledger_df(namespace.spark, rows), partition_by
    )


@PARAMETRIZE_PARTITION_BY
def test_merge_recovers_from_crash_at_any_step(after_every_stop, partition_by):
    def merge(namespace):
        merge_into(
            namespace.table("orders"),
            create_ledger_df(namespace.spark, SOURCE_ROWS),
            AMOUNT_ONLY_MERGE_RULE,
        )

    for namespace in after_every_stop(
        partial(create_orders, partition_by=partition_by), merge
    ):
        assert read_ledger_rows(namespace.table("orders")) == bag(EXPECTED_MERGED_ROWS)


def create_in_single_rows(namespace, partition_by):
    df = create_ledger_df(namespace.spark, THREE_DAY_ROWS)
    create_if_absent(namespace.table("orders"), df, partition_by, max_file_rows=1)


@PARAMETRIZE_PARTITION_BY
def test_file_level_merge_recovers_from_crash_at_any_step(
    after_every_stop, partition_by
):
    def merge(namespace):
        merge_into(
            namespace.table("orders"),
            create_ledger_df(namespace.spark, SOURCE_ROWS),
            AMOUNT_ONLY_MERGE_RULE,
        )

    prepare = partial(create_in_single_rows, partition_by=partition_by)
    for namespace in after_every_stop(prepare, merge):
        assert read_ledger_rows(namespace.table("orders")) == bag(EXPECTED_MERGED_ROWS)


def test_direct_read_after_interrupted_merge_misses_only_affected_files(
    spark, namespace, table
):
    create_in_single_rows(namespace, partition_by=[])
    with pytest.raises(DrillStop):
        merge_into(
            CrashMidRewriteTable(table),
            create_ledger_df(spark, SOURCE_ROWS),
            AMOUNT_ONLY_MERGE_RULE,
        )
    assert bag(spark.table(table.identifier)) == bag(THREE_DAY_ROWS[2:])


@PARAMETRIZE_PARTITION_BY
def test_compaction_preserves_rows_after_crash_at_any_step(
    after_every_stop, partition_by
):
    prepare = partial(create_in_single_rows, partition_by=partition_by)
    for namespace in after_every_stop(
        prepare, lambda ns: compact(ns.table("orders"), 9)
    ):
        assert read_ledger_rows(namespace.table("orders")) == bag(THREE_DAY_ROWS)
        assert {len(files) for files in namespace.table("orders").files().values()} == {
            1
        }


@PARAMETRIZE_PARTITION_BY
def test_create_writes_batch_exactly_once_after_crash_at_any_step(
    after_every_stop, partition_by
):
    create = partial(create_orders, partition_by=partition_by)
    for namespace in after_every_stop(Namespace.ensure, create):
        assert read_ledger_rows(namespace.table("orders")) == bag(THREE_DAY_ROWS)


@PARAMETRIZE_PARTITION_BY
def test_next_write_completes_interrupted_merge_first(spark, table, partition_by):
    create_if_absent(table, create_ledger_df(spark, THREE_DAY_ROWS), partition_by)
    with pytest.raises(DrillStop):
        merge_into(
            CrashMidRewriteTable(table),
            create_ledger_df(spark, SOURCE_ROWS),
            AMOUNT_ONLY_MERGE_RULE,
        )
    assert (
        spark.table(table.identifier)
        .where("order_id IN ('O001', 'O002', 'O007')")
        .isEmpty()
    )
    append(table, create_ledger_df(spark, ONE_DAY_ROWS))
    assert read_ledger_rows(table) == bag(EXPECTED_MERGED_ROWS + ONE_DAY_ROWS)


def test_read_never_returns_partially_published_table(spark, table):
    create_if_absent(table, create_ledger_df(spark, THREE_DAY_ROWS), ["order_date"])
    with pytest.raises(DrillStop):
        merge_into(
            CrashMidRewriteTable(table),
            create_ledger_df(spark, SOURCE_ROWS),
            AMOUNT_ONLY_MERGE_RULE,
        )
    assert read_ledger_rows(table) == bag(EXPECTED_MERGED_ROWS)


def test_interrupted_merge_is_not_applied_to_recreated_table(spark, table):
    create_if_absent(table, create_ledger_df(spark, THREE_DAY_ROWS))
    with pytest.raises(DrillStop):
        merge_into(
            CrashMidRewriteTable(table),
            create_ledger_df(spark, SOURCE_ROWS),
            AMOUNT_ONLY_MERGE_RULE,
        )
    spark.sql(f"DROP TABLE {table}")
    table.ensure(LEDGER_SCHEMA)
    append(table, create_ledger_df(spark, ONE_DAY_ROWS))
    assert read_ledger_rows(table) == bag(ONE_DAY_ROWS)


def test_resumed_reload_skips_completed_dates(spark, table):
    create_if_absent(table, create_ledger_df(spark, THREE_DAY_ROWS * 2), ["order_date"])
    source = create_ledger_df(spark, THREE_DAY_ROWS).where(f"order_date != '{JAN_16}'")
    with pytest.raises(Exception, match="source lost"):
        ResumableReload(table, "fix", dates_per_step=1).run(
            create_failing_ledger_df(source), JAN_14, JAN_16
        )
    finished_files = list_data_files(table, JAN_14)

    resumed = ResumableReload(table, "fix")
    assert resumed.run(source, JAN_14, JAN_16) == [JAN_15, JAN_16]
    assert resumed.run(source, JAN_14, JAN_16) == []
    assert bag(resumed.finished()) == bag([(JAN_14, 1), (JAN_15, 2), (JAN_16, 2)])
    assert read_ledger_rows(table) == bag(source)
    assert list_data_files(table, JAN_14) == finished_files
    assert ResumableReload(table, "another fix").run(source, JAN_14, JAN_14) == [JAN_14]


def test_late_change_splits_period_after_crash_at_any_step(spark, after_every_stop):
    def load(namespace, changes):
        schema = (
            "order_id STRING, change_seq BIGINT, status STRING, changed_at TIMESTAMP"
        )
        df = create_inline_df(
            spark, [("A", *change, None) for change in changes], schema
        )
        StatusHistory(namespace.table("history")).load(df)

    on_time = [(1, "PENDING"), (3, "PENDING")]
    late = [(2, "ON_HOLD")]
    for namespace in after_every_stop(
        partial(load, changes=on_time), partial(load, changes=late)
    ):
        periods = namespace.table("history").read().select("period_no", "status")
        assert bag(periods) == bag(on_time + late)


@pytest.mark.parametrize("summary_type", [DailyRevenue, CustomerTotals])
def test_summary_matches_rebuild_after_crash_at_any_step(
    namespace, after_every_stop, summary_type
):
    def create_summary(ns):
        return summary_type(ns.table("orders"), ns.table("summary"))

    def prepare(ns):
        create_orders(ns)
        create_summary(ns)

    updated_row = ("O001", "C2", 5.0, JAN_16)
    changes = create_inline_df(
        namespace.spark,
        [(1, *updated_row, False), (2, "O004", None, None, None, True)],
        f"change_seq BIGINT, {LEDGER_SCHEMA}, is_deleted BOOLEAN",
    )
    expected_rows = [updated_row, *(row for row in THREE_DAY_ROWS if row[3] != JAN_14)]
    create_orders(namespace, rows=expected_rows)
    expected_summary = bag(create_summary(namespace).read())
    for trial_ns in after_every_stop(
        prepare, lambda ns: create_summary(ns).apply(changes)
    ):
        assert read_ledger_rows(trial_ns.table("orders")) == bag(expected_rows)
        assert bag(create_summary(trial_ns).read()) == expected_summary
