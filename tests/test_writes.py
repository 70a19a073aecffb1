from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reloadable import ColumnMismatchError, InvalidDateError, LoadError, UnsafeKeysError
from reloadable.operators import writes
from reloadable.operators.swaps import SwappedTable
from reloadable.operators.totals import totals
from reloadable.orders import LEDGER_SCHEMA
from reloadable.plans import ledger_loads
from reloadable.sources.dated_folders import DatedFolders
from tests.support import (
    JAN_14,
    JAN_15,
    JAN_16,
    MAY_1,
    MAY_2,
    ONE_DAY_ROWS,
    THREE_DAY_ROWS,
    bag,
    list_data_files,
    create_failing_ledger_df,
    create_ledger_df,
    read_ledger_rows,
)

OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"
OTHER_DAY_ROWS = [row for row in THREE_DAY_ROWS if row[3] != JAN_15]


def overwrite_jan_15(table, rows):
    writes.overwrite_partition(table, rows.drop("order_date"), {"order_date": JAN_15})


OVERWRITE_FUNCTIONS = [
    writes.overwrite_table,
    writes.overwrite_partitions,
    overwrite_jan_15,
]


@pytest.fixture
def dated(spark, table):
    writes.create_if_absent(
        table, create_ledger_df(spark, THREE_DAY_ROWS), ["order_date"]
    )
    return table


def test_append_rerun_duplicates_rows_and_revenue(spark, table):
    audits = [
        ledger_loads.append_orders(table, create_ledger_df(spark, ONE_DAY_ROWS))
        for _ in range(3)
    ]
    assert [(a.n_rows, a.revenue, a.multiple, a.looks_correct) for a in audits] == [
        (3, 450.0, 1, True),
        (6, 900.0, 2, False),
        (9, 1350.0, 3, False),
    ]


def test_overwrite_table_replaces_all_partitions(spark, dated):
    writes.overwrite_table(
        dated,
        create_ledger_df(spark, THREE_DAY_ROWS).where(F.col("order_date") == JAN_16),
    )
    assert bag(totals(dated.read())) == bag([(2, 320.0)])
    assert dated.partitions() == {(JAN_16,)}


def test_date_overwrite_updates_loaded_at_only_in_target_partition(spark, table):
    ledger_loads.overwrite_order_dates(
        table, create_ledger_df(spark, THREE_DAY_ROWS), MAY_1
    )
    files_before = list_data_files(table, JAN_14, JAN_15)
    reload_df = create_ledger_df(spark, THREE_DAY_ROWS).where(
        F.col("order_date") == JAN_16
    )
    assert ledger_loads.overwrite_order_dates(table, reload_df, MAY_2) == {JAN_16}
    assert bag(totals(table.read(), ["order_date", "_loaded_at"])) == bag(
        [
            (JAN_14, MAY_1, 2, 220.0),
            (JAN_15, MAY_1, 2, 380.0),
            (JAN_16, MAY_2, 2, 320.0),
        ]
    )
    assert list_data_files(table, JAN_14, JAN_15) == files_before


def test_insert_overwrite_date_is_idempotent(table):
    table.ensure(LEDGER_SCHEMA, ["order_date"])
    seed_sql = "VALUES ('O901', 'C9', 90.0, :day), ('O902', 'C9', 95.0, :day)"
    writes.insert_sql(table, seed_sql, {"day": JAN_14})
    query = " UNION ALL ".join(
        f"SELECT {order_id!r}, {customer_id!r}, {amount}"
        for order_id, customer_id, amount, _ in ONE_DAY_ROWS
    )
    assert [
        ledger_loads.insert_overwrite_date(table, JAN_15, query) for _ in range(3)
    ] == [3, 3, 3]
    daily_totals_df = totals(table.read(), ["order_date"])
    assert bag(daily_totals_df) == bag([(JAN_14, 2, 185.0), (JAN_15, 3, 450.0)])


def test_insert_overwrite_date_rejects_invalid_date_or_column_count(table):
    with pytest.raises(InvalidDateError):
        ledger_loads.insert_overwrite_date(
            table, "2024-01-15') --", "SELECT 'a', 'b', 1.0"
        )
    assert not table.exists()
    with pytest.raises(LoadError, match="takes 3 columns"):
        ledger_loads.insert_overwrite_date(table, JAN_15, "SELECT 'a', 'b'")


@pytest.mark.parametrize("mode", ["static", "dynamic"])
@pytest.mark.parametrize(
    ("overwrite", "kept"),
    [*zip(OVERWRITE_FUNCTIONS, [[], OTHER_DAY_ROWS, OTHER_DAY_ROWS])],
)
def test_overwrites_ignore_and_preserve_session_overwrite_mode(
    spark, dated, mode, overwrite, kept
):
    table = dated.namespace.in_new_session().table(dated.name)
    table.spark.conf.set(OVERWRITE_MODE_KEY, mode)
    conf_before = table.spark.conf.getAll
    for _ in range(2):
        overwrite(table, create_ledger_df(table.spark, ONE_DAY_ROWS))
    assert read_ledger_rows(table) == bag(kept + ONE_DAY_ROWS)
    assert table.spark.conf.getAll == conf_before


@pytest.mark.parametrize(
    ("overwrite", "kept"),
    [*zip(OVERWRITE_FUNCTIONS, [[], THREE_DAY_ROWS, OTHER_DAY_ROWS])],
)
def test_empty_batch_clears_only_explicit_overwrite_target(
    spark, dated, overwrite, kept
):
    for _ in range(2):
        overwrite(dated, create_ledger_df(spark, []))
    assert read_ledger_rows(dated) == bag(kept)
    assert dated.partitions() == {(row[3],) for row in kept}


@pytest.mark.parametrize("write", [writes.append, *OVERWRITE_FUNCTIONS])
def test_failed_write_preserves_existing_rows(spark, dated, write):
    with pytest.raises(Exception, match="source lost"):
        write(dated, create_failing_ledger_df(create_ledger_df(spark, ONE_DAY_ROWS)))
    assert read_ledger_rows(dated) == bag(THREE_DAY_ROWS)


def test_unpartitioned_table_survives_failed_write_and_supports_self_overwrite(
    spark, table
):
    writes.create_if_absent(table, create_ledger_df(spark, THREE_DAY_ROWS))
    with pytest.raises(Exception, match="source lost"):
        writes.overwrite_table(
            table, create_failing_ledger_df(create_ledger_df(spark, ONE_DAY_ROWS))
        )
    with pytest.raises(LoadError, match="has no partitions"):
        writes.overwrite_partitions(table, create_ledger_df(spark, ONE_DAY_ROWS))
    writes.overwrite_table(table, table.read().where(F.col("order_date") != JAN_15))
    assert read_ledger_rows(table) == bag(OTHER_DAY_ROWS)


@pytest.mark.parametrize("write", [writes.append, *OVERWRITE_FUNCTIONS])
def test_schema_mismatch_is_rejected_and_reported_per_column(spark, dated, write):
    mismatched_df = create_ledger_df(spark, ONE_DAY_ROWS).selectExpr(
        "order_id", "int(amount)", "order_date", "1 coupon"
    )
    with pytest.raises(ColumnMismatchError) as exc_info:
        write(dated, mismatched_df)
    assert set(exc_info.value.problems) == {"customer_id", "amount", "coupon"}
    assert read_ledger_rows(dated) == bag(THREE_DAY_ROWS)


def test_columns_are_matched_by_name(spark, dated):
    reordered_df = create_ledger_df(spark, ONE_DAY_ROWS).select(
        "order_date", "customer_id", "amount", "order_id"
    )
    writes.overwrite_partitions(dated, reordered_df)
    assert read_ledger_rows(dated) == bag(OTHER_DAY_ROWS + ONE_DAY_ROWS)


def test_null_date_is_written_to_separate_partition(spark, dated):
    for amount in (1.0, 2.0):
        writes.overwrite_partitions(
            dated, create_ledger_df(spark, [("O9", None, amount, None)])
        )
    assert read_ledger_rows(dated) == bag([*THREE_DAY_ROWS, ("O9", None, 2.0, None)])


def test_empty_string_partition_value_is_rejected(spark, dated):
    with pytest.raises(Exception, match="would become null"):
        writes.append(dated, create_ledger_df(spark, [("O9", "C9", 1.0, "")]))


def test_replace_partitions_rejects_rows_outside_target_partitions(spark, dated):
    with pytest.raises(Exception, match="outside the named partitions"):
        writes.replace_partitions(
            dated,
            create_ledger_df(spark, ONE_DAY_ROWS + OTHER_DAY_ROWS[:1]),
            [(JAN_15,)],
        )
    assert read_ledger_rows(dated) == bag(THREE_DAY_ROWS)


def test_only_the_first_successful_batch_creates_a_table(spark, table):
    with pytest.raises(Exception, match="source lost"):
        writes.create_if_absent(
            table, create_failing_ledger_df(create_ledger_df(spark, THREE_DAY_ROWS))
        )
    assert writes.create_if_absent(table, create_ledger_df(spark, ONE_DAY_ROWS))
    assert not writes.create_if_absent(table, create_ledger_df(spark, THREE_DAY_ROWS))
    assert read_ledger_rows(table) == bag(ONE_DAY_ROWS)


def test_append_new_inserts_new_keys_once_without_rewriting_files(spark, dated):
    files_before = list_data_files(dated)
    new_rows = [("O007", "C7", 1.0, JAN_15), ("", "C8", 2.0, JAN_15)]
    for _ in range(2):
        writes.append_new(
            dated, create_ledger_df(spark, ONE_DAY_ROWS + new_rows * 2), ["order_id"]
        )
    with pytest.raises(UnsafeKeysError):
        writes.append_new(
            dated, create_ledger_df(spark, [(None, "C8", 2.0, JAN_15)]), ["order_id"]
        )
    assert read_ledger_rows(dated) == bag(THREE_DAY_ROWS + new_rows)
    assert files_before < list_data_files(dated)


def test_append_batches_once_skips_only_fully_written_batches(spark, table):
    with pytest.raises(Exception, match="source lost"):
        writes.append_batches_once(
            table,
            create_failing_ledger_df(create_ledger_df(spark, ONE_DAY_ROWS[:1])),
            ["order_date"],
        )
    for rows in (ONE_DAY_ROWS * 2, THREE_DAY_ROWS, THREE_DAY_ROWS):
        writes.append_batches_once(table, create_ledger_df(spark, rows), ["order_date"])
    assert read_ledger_rows(table) == bag(ONE_DAY_ROWS * 2 + OTHER_DAY_ROWS)


def test_read_started_before_swap_sees_previous_snapshot(spark, namespace):
    table = SwappedTable(namespace, "orders", LEDGER_SCHEMA, by="order_date")
    table.swap_in(create_ledger_df(spark, [*THREE_DAY_ROWS, ("O9", None, None, None)]))
    pre_swap_rdd = table.read().where("order_date IS NOT NULL").rdd
    assert pre_swap_rdd.getNumPartitions() > 0
    with pytest.raises(Exception, match="source lost"):
        table.swap_in(create_failing_ledger_df(create_ledger_df(spark, ONE_DAY_ROWS)))
    table.swap_in(
        create_ledger_df(spark, ONE_DAY_ROWS), clear=[(JAN_14,), (JAN_16,), (None,)]
    )
    assert bag(pre_swap_rdd.collect()) == bag(THREE_DAY_ROWS)
    assert bag(table.read()) == bag(ONE_DAY_ROWS)


def test_dated_folder_is_replaced_atomically(spark, tmp_path):
    folders = DatedFolders(spark, str(tmp_path / "export"), LEDGER_SCHEMA, "order_date")
    folders.write(create_ledger_df(spark, THREE_DAY_ROWS))
    with pytest.raises(Exception, match="source lost"):
        folders.replace_date(
            JAN_15,
            create_failing_ledger_df(create_ledger_df(spark, ONE_DAY_ROWS)).drop(
                "order_date"
            ),
        )
    assert bag(folders.read()) == bag(THREE_DAY_ROWS)
    edge_case_rows = [
        ("", ' "a"\n', None, JAN_15),
        (None, None, None, JAN_15),
        ("青🌿", "\\", -0.5, JAN_15),
    ]
    folders.replace_date(
        JAN_15, create_ledger_df(spark, edge_case_rows).drop("order_date")
    )
    assert bag(folders.read()) == bag(OTHER_DAY_ROWS + edge_case_rows)
    folders.replace_date(JAN_15, create_ledger_df(spark, []).drop("order_date"))
    assert bag(folders.read()) == bag(OTHER_DAY_ROWS)
