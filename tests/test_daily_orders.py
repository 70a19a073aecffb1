from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from reloadable import (
    ColumnMismatchError,
    DateRange,
    IncompleteFeedError,
    InvalidDateError,
    create_if_absent,
    scratch_namespace,
)
from reloadable.audits.feed import require_complete_feed
from reloadable.orders import BOOK_COLUMNS, STAMPED_BOOK_COLUMNS
from reloadable.plans.daily_orders import BOOK_TABLE, REJECTED_TABLE, backfill, load_day
from reloadable.plans.daily_tasks import DailyTasks
from reloadable.plans.incremental import load_arrivals
from reloadable.plans.quarantine import split_feed
from reloadable.plans.restate import (
    get_order_changes_for_dates,
    restate,
    restate_amounts,
)
from reloadable.queries.concurrency import double_trigger_load
from reloadable.queries.daily import DAILY_ORDERS_JOB_SQL
from reloadable.queries.recovery import DrillStop, CrashMidRewriteTable
from reloadable.sources.datasets import read_dataset
from tests.support import (
    JAN_14,
    JAN_15,
    JAN_16,
    MAY_1,
    MAY_2,
    THREE_DAY_ROWS,
    bag,
    list_data_files,
    feed,
    create_ledger_df,
    run_duckdb_query,
    read_ledger_rows,
)

FIVE_ORDERS_PER_DAY = [
    (10 * day + n, f"ORD-{date}-00{n}", f"C{n}", "kettle", 2, 49.5, "PENDING", date)
    for day, date in enumerate([JAN_14, JAN_15, JAN_16])
    for n in range(1, 6)
]


def read_order_book(namespace):
    return namespace.table(BOOK_TABLE).read().select(*STAMPED_BOOK_COLUMNS)


def test_reloading_a_date_preserves_row_counts(spark, namespace):
    for date in (JAN_14, JAN_15, JAN_16):
        reports = [
            load_day(namespace, feed(spark, FIVE_ORDERS_PER_DAY), date)
            for _ in range(2)
        ]
        assert [report.rows_by_date for report in reports] == [{date: 5}] * 2
        assert [report.counts.inserted for report in reports] == [5, 0]
    assert read_order_book(namespace).count() == 15


def test_existing_order_updates_only_status_and_run_timestamp(spark, namespace):
    placed = (1, "A", "C1", "hub", 2, 5.0, "PENDING", JAN_15)
    corrected = (2, "A", "C2", "cap", 9, 6.0, "SHIPPED", JAN_16)
    load_day(namespace, feed(spark, [placed]), JAN_15, MAY_1)
    load_day(namespace, feed(spark, [corrected]), JAN_16, MAY_2)
    assert bag(read_order_book(namespace)) == bag(
        [("A", "C1", "hub", 2, 5.0, "SHIPPED", JAN_15, MAY_2)]
    )


def test_date_without_orders_still_creates_the_table(spark, namespace):
    report = load_day(namespace, feed(spark, []), JAN_15)
    assert report.created_table and report.rows_by_date == {JAN_15: 0}


def test_null_key_rows_are_quarantined_once_even_if_feed_adds_a_column(
    spark, namespace
):
    null_key_row = (99, None, "C1", "hub", 1, 5.0, "PENDING", JAN_15)
    backfill(
        namespace, feed(spark, [*FIVE_ORDERS_PER_DAY, null_key_row]), JAN_14, JAN_16
    )
    load_day(
        namespace,
        feed(spark, [*FIVE_ORDERS_PER_DAY, null_key_row]).selectExpr("*", "1 coupon"),
        JAN_15,
    )
    assert bag(
        namespace.table(REJECTED_TABLE).read().select("change_seq", *BOOK_COLUMNS)
    ) == bag([null_key_row])


def test_rejected_and_staged_rows_preserve_all_feed_columns(spark, namespace, odd_data):
    changes = read_dataset(spark, odd_data, "order_feed")
    daily_changes = changes.where(f"order_date = '{JAN_15}'")
    load_day(namespace, changes, JAN_15)
    rejected_rows = bag(namespace.table(REJECTED_TABLE).read().select(changes.columns))
    assert rejected_rows and rejected_rows == bag(
        daily_changes.where("order_id IS NULL")
    )
    tasks = DailyTasks(namespace, JAN_15)
    tasks.stage(changes)
    assert bag(tasks.outputs["staged"].read().select(changes.columns)) == bag(
        daily_changes
    )


@pytest.mark.parametrize(
    "load",
    [
        lambda namespace, df: load_day(namespace, df, JAN_15),
        lambda namespace, df: DailyTasks(namespace, JAN_15).run(df),
        lambda namespace, df: load_arrivals(namespace.table(BOOK_TABLE), df, MAY_2),
        lambda namespace, df: split_feed(
            df, namespace.table(BOOK_TABLE), namespace.table("held")
        ),
    ],
    ids=["day", "tasks", "arrivals", "split"],
)
def test_type_mismatch_creates_nothing_and_valid_feed_then_loads(
    spark, namespace, load
):
    valid_df = feed(spark, FIVE_ORDERS_PER_DAY[5:10]).withColumn(
        "received_at", F.lit(MAY_1)
    )
    with pytest.raises(ColumnMismatchError, match="'qty' is string"):
        load(namespace, valid_df.withColumn("qty", F.col("qty").cast("string")))
    assert not spark.catalog.databaseExists(namespace.schema)
    load(namespace, valid_df)
    assert namespace.table(BOOK_TABLE).read().count() == 5


def test_restate_tracks_moved_orders_and_skips_unrelated_orders(spark, table):
    dates_by_order = {
        "in": (JAN_14, JAN_15),
        "out": (JAN_15, JAN_16),
        "stays": (JAN_15, JAN_15),
    }
    dates_by_order |= {"other": (JAN_14, JAN_16), None: (JAN_15, JAN_15)}
    changes = feed(
        spark,
        [
            (n, key, "C", "hub", n, 2.0, None, day)
            for key in dates_by_order
            for n, day in enumerate(dates_by_order[key])
        ],
    )
    relevant_changes = get_order_changes_for_dates(changes, DateRange(JAN_15, JAN_15))
    assert bag(relevant_changes.select("order_id")) == bag(
        [("in",), ("out",), ("stays",)] * 2
    )
    stale_df = create_ledger_df(spark, [("out", "C", 9.0, JAN_15)]).withColumn(
        "_loaded_at", F.lit(MAY_1)
    )
    create_if_absent(table, stale_df, ["order_date"])
    restate_amounts(table, changes, JAN_15, JAN_15, F.expr("qty * unit_price"))
    assert read_ledger_rows(table) == bag(
        [("in", "C", 2.0, JAN_15), ("stays", "C", 2.0, JAN_15)]
    )


def test_backfill_equals_daily_loads_in_date_order(spark, odd_data):
    changes = read_dataset(spark, odd_data, "order_feed")
    date_range = DateRange(JAN_14, "2024-01-17")
    backfill_ns = scratch_namespace(spark)
    daily_ns = scratch_namespace(spark)
    backfill(backfill_ns, changes, date_range.first, date_range.last, MAY_1)
    matched_counts = [
        load_day(daily_ns, changes, date, MAY_1).counts.matched
        for date in date_range.dates()
    ]
    assert sum(matched_counts) > 0
    assert bag(read_order_book(backfill_ns)) == bag(read_order_book(daily_ns))


def test_invalid_arguments_are_rejected_before_anything_is_created(spark, namespace):
    orders = feed(spark, FIVE_ORDERS_PER_DAY)
    with pytest.raises(InvalidDateError):
        load_day(namespace, orders, "")
    with pytest.raises(InvalidDateError):
        backfill(namespace, orders, JAN_16, JAN_14)
    with pytest.raises(ColumnMismatchError, match="unit_price"):
        load_day(namespace, orders.drop("unit_price"), JAN_15)
    assert not spark.catalog.databaseExists(namespace.schema)


def test_feed_check_reports_all_missing_columns_and_dates_below_min_rows(spark):
    orders = feed(spark, FIVE_ORDERS_PER_DAY[1:] + FIVE_ORDERS_PER_DAY[1:2])
    require_complete_feed(orders, JAN_15, JAN_16, min_rows=5)
    with pytest.raises(
        IncompleteFeedError, match="2024-01-13 has 0, 2024-01-14 has 4$"
    ):
        require_complete_feed(orders, "2024-01-13", JAN_16, min_rows=5)
    with pytest.raises(ColumnMismatchError, match="'qty'.*'status'"):
        require_complete_feed(orders.drop("qty", "status"), JAN_15, JAN_16, min_rows=5)


def test_failed_task_stops_downstream_tasks(spark, namespace):
    tasks = DailyTasks(namespace, JAN_15)
    tasks.outputs["merged"] = CrashMidRewriteTable(tasks.outputs["merged"])
    with pytest.raises(DrillStop):
        tasks.run(feed(spark, FIVE_ORDERS_PER_DAY))
    existing_outputs = [name for name, table in tasks.outputs.items() if table.exists()]
    assert existing_outputs == ["staged", "rejected", "merged"]


def test_restate_clears_dates_with_no_output_and_preserves_dates_outside_range(
    spark, table
):
    def apply_correction(df):
        return df.where(f"order_date != '{JAN_16}'").withColumn("amount", df.amount * 2)

    create_if_absent(table, create_ledger_df(spark, THREE_DAY_ROWS), ["order_date"])
    untouched_files = list_data_files(table, JAN_14)
    for _ in range(2):
        restate(
            table,
            create_ledger_df(spark, THREE_DAY_ROWS),
            JAN_15,
            JAN_16,
            apply_correction,
        )
    doubled_rows = [("O002", "C2", 400.0, JAN_15), ("O005", "C5", 360.0, JAN_15)]
    assert read_ledger_rows(table) == bag(
        [THREE_DAY_ROWS[0], THREE_DAY_ROWS[3], *doubled_rows]
    )
    assert list_data_files(table, JAN_14) == untouched_files


def test_double_trigger_result_matches_one_of_the_two_runs(spark, odd_data):
    first_run_rows = list(
        bag(run_duckdb_query(odd_data, DAILY_ORDERS_JOB_SQL)).elements()
    )
    batch_keys_sql = f"SELECT order_id FROM order_feed WHERE order_date = '{JAN_15}'"
    batch_keys = bag(run_duckdb_query(odd_data, batch_keys_sql))
    second_run_at = MAY_1 + timedelta(minutes=1)
    second_run_rows = [
        (*row[:-1], second_run_at) if row[:1] in batch_keys else row
        for row in first_run_rows
    ]
    assert bag(double_trigger_load(spark, odd_data)) in (
        bag(first_run_rows),
        bag(second_run_rows),
    )
