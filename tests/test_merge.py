from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reloadable import (
    ColumnMismatchError,
    LoadError,
    MergeCounts,
    MergeRule,
    UnsafeKeysError,
    create_if_absent,
    merge_into,
    merged,
    merging,
    scratch_namespace,
)
from reloadable.operators.deletes import delete_matching, delete_older_duplicates
from reloadable.orders import LEDGER_SCHEMA
from reloadable.plans.ledger_loads import upsert_orders
from reloadable.sources.inline import create_inline_df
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

ORDER_ID_MERGE_RULE = MergeRule(["order_id"])


@pytest.fixture
def dated(spark, table):
    create_if_absent(table, create_ledger_df(spark, THREE_DAY_ROWS), ["order_date"])
    return table


def test_repeated_upsert_preserves_row_count_and_revenue(spark, table):
    reports = [
        tuple(upsert_orders(table, create_ledger_df(spark, ONE_DAY_ROWS)))
        for _ in range(3)
    ]
    assert reports == [(3, 450.0)] * 3


def test_target_duplicates_are_retained_and_overwritten_by_source_nulls(spark, table):
    create_if_absent(table, create_ledger_df(spark, ONE_DAY_ROWS * 3))
    rows_with_nulls = [(key, None, None, date) for key, _, _, date in ONE_DAY_ROWS]
    assert merge_into(
        table, create_ledger_df(spark, rows_with_nulls), ORDER_ID_MERGE_RULE
    ) == MergeCounts(updated=9)
    assert read_ledger_rows(table) == bag(rows_with_nulls * 3)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20], ids=["shuffled", "broadcast"])
def test_moving_all_rows_out_of_a_partition_drops_it(
    spark, dated, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "reloadable.operators.keys.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    untouched_files = list_data_files(dated, JAN_16)
    moved_rows = [("O001", "C1", 100.0, JAN_15), ("O004", "C4", 120.0, None)]
    merge_into(dated, create_ledger_df(spark, moved_rows), ORDER_ID_MERGE_RULE)
    assert read_ledger_rows(dated) == bag(
        [row for row in THREE_DAY_ROWS if row[3] != JAN_14] + moved_rows
    )
    assert dated.partitions() == {(JAN_15,), (JAN_16,), (None,)}
    assert list_data_files(dated, JAN_16) == untouched_files


def test_unchanged_partitions_are_not_rewritten(spark, dated):
    untouched_files = list_data_files(dated, JAN_14, JAN_16)
    counts = merge_into(
        dated,
        create_ledger_df(spark, [*THREE_DAY_ROWS, ("O007", "C7", 1.0, JAN_15)]),
        ORDER_ID_MERGE_RULE,
    )
    assert counts == MergeCounts(inserted=1, unchanged=6)
    assert list_data_files(dated, JAN_14, JAN_16) == untouched_files
    assert dated.staging_folder.names() == []


@pytest.mark.parametrize(
    "extra", [(None, "C9", 1.0, JAN_15), ONE_DAY_ROWS[0]], ids=["null", "repeat"]
)
def test_source_with_null_or_duplicate_key_is_rejected(spark, dated, extra):
    original_files = list_data_files(dated)
    with pytest.raises(UnsafeKeysError):
        merge_into(
            dated, create_ledger_df(spark, [*ONE_DAY_ROWS, extra]), ORDER_ID_MERGE_RULE
        )
    assert list_data_files(dated) == original_files


def test_null_is_key_enables_null_safe_matching(spark, dated):
    rule = MergeRule(["order_id"], null_is_key=True)
    for amount in (1.0, 2.0):
        merge_into(dated, create_ledger_df(spark, [(None, "C9", amount, JAN_15)]), rule)
    assert read_ledger_rows(dated) == bag([*THREE_DAY_ROWS, (None, "C9", 2.0, JAN_15)])


@pytest.mark.parametrize(
    "update", [{"order_date": "'2030-01-01'"}, ["order_id"], ["coupon"]]
)
def test_unsafe_update_is_rejected(spark, dated, update):
    with pytest.raises(LoadError):
        merge_into(
            dated,
            create_ledger_df(spark, ONE_DAY_ROWS),
            MergeRule(["order_id"], update=update),
        )
    assert read_ledger_rows(dated) == bag(THREE_DAY_ROWS)


def test_schema_mismatch_or_source_failure_leaves_table_unchanged(spark, dated):
    with pytest.raises(ColumnMismatchError, match="'order_id' is missing"):
        merge_into(
            dated,
            create_ledger_df(spark, ONE_DAY_ROWS).drop("order_id"),
            ORDER_ID_MERGE_RULE,
        )
    with pytest.raises(Exception, match="source lost"):
        merge_into(
            dated,
            create_failing_ledger_df(create_ledger_df(spark, ONE_DAY_ROWS)),
            ORDER_ID_MERGE_RULE,
        )
    assert read_ledger_rows(dated) == bag(THREE_DAY_ROWS)


def test_prepared_merge_is_not_committed_if_with_block_raises(spark, dated):
    source = create_ledger_df(spark, [("O001", "C1", 5.0, JAN_14)])
    with pytest.raises(RuntimeError), merging(
        dated, source, ORDER_ID_MERGE_RULE
    ) as merge:
        assert merge.partitions == {(JAN_14,)}
        assert bag(merge.new_rows()) == bag(
            [("O001", "C1", 5.0, JAN_14), THREE_DAY_ROWS[3]]
        )
        raise RuntimeError
    assert read_ledger_rows(dated) == bag(THREE_DAY_ROWS)


def test_update_can_use_expressions_and_a_condition(spark):
    rule = MergeRule(
        ["order_id"],
        update={"amount": "source.amount + target.amount"},
        update_when="target.amount < 175",
    )
    result = merged(
        create_ledger_df(spark, ONE_DAY_ROWS),
        create_ledger_df(spark, ONE_DAY_ROWS),
        rule,
    )
    assert bag(result.select("amount")) == bag([(200.0,), (200.0,), (300.0,)])


def test_maps_and_nested_nulls_are_preserved_and_detected_as_changes(spark, table):
    schema = "id INT, tags MAP<STRING, INT>, box STRUCT<items: ARRAY<STRING>>"
    versions = [
        (1, None, None),
        (1, [], None),
        (1, [("a", None)], None),
        (1, [("a", None)], (None,)),
        (1, [("a", None)], ([None],)),
    ]
    table.ensure(schema)
    for version in versions:
        merge_into(table, create_inline_df(spark, [version], schema), MergeRule(["id"]))
        assert bag(table.read()) == bag([version])


def test_delete_by_key_rewrites_only_affected_partitions(spark, dated):
    untouched_files = list_data_files(dated, JAN_16)
    keys_to_delete = create_inline_df(
        spark, [("C1",), ("C4",), ("C2",), ("C2",), (None,)], "customer_id STRING"
    )
    assert delete_matching(dated, keys_to_delete, ["customer_id"]) == 3
    assert delete_matching(dated, keys_to_delete, ["customer_id"]) == 0
    assert dated.partitions() == {(JAN_15,), (JAN_16,)}
    assert list_data_files(dated, JAN_16) == untouched_files


def test_older_duplicates_are_deleted_across_partitions(spark, table):
    newer_row = ("O001", "C1", 999.0, JAN_15)
    null_key_row = (None, "C9", 1.0, JAN_15)
    create_if_absent(
        table,
        create_ledger_df(
            spark, [*THREE_DAY_ROWS, newer_row, null_key_row, null_key_row]
        ),
        ["order_date"],
    )
    untouched_files = list_data_files(table, JAN_16)
    assert delete_older_duplicates(table, ["order_id"], ["amount"]) == 1
    files_after_dedup = list_data_files(table)
    assert delete_older_duplicates(table, ["order_id"], ["amount"]) == 0
    assert untouched_files < files_after_dedup == list_data_files(table)
    assert read_ledger_rows(table) == bag(
        [*THREE_DAY_ROWS[1:], newer_row, null_key_row, null_key_row]
    )


def merge_row_by_row(target, source, amount_only, delete_missing):
    """Compute the expected merge in Python; ``source`` maps a key to its values and delete flag."""
    result = []
    for row in target:
        key, customer_id, _, date = row
        if key not in source:
            if not (delete_missing and date == JAN_15):
                result.append(row)
        elif not source[key][3]:
            values = (
                (customer_id, source[key][1], date) if amount_only else source[key][:3]
            )
            result.append((key, *values))
    target_keys = {row[0] for row in target}
    inserts = [
        (key, *change[:3])
        for key, change in source.items()
        if key not in target_keys and not change[3]
    ]
    return result + inserts


KEY_STRATEGY = st.sampled_from(["a", "A", "a ", "", "b"])
VALUES = [
    st.sampled_from(v) for v in (["C1", None], [1.0, 2.5, None], [JAN_14, JAN_15, None])
]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20], ids=["shuffled", "broadcast"])
@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(
    target=st.lists(st.tuples(st.none() | KEY_STRATEGY, *VALUES), max_size=12),
    source=st.dictionaries(
        KEY_STRATEGY, st.tuples(*VALUES, st.sampled_from([False, None, True]))
    ),
    amount_only=st.booleans(),
    delete_missing=st.booleans(),
    partition_by=st.sampled_from([["order_date"], [], ["customer_id", "order_date"]]),
)
def test_merge_matches_python_reference(
    spark, broadcast_bytes, target, source, amount_only, delete_missing, partition_by
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes - 1)
    table = scratch_namespace(spark).table("orders")
    create_if_absent(
        table, create_ledger_df(spark, target), partition_by, max_file_rows=2
    )
    source_rows = [(key, *values) for key, values in source.items()]
    rule = MergeRule(
        ["order_id"],
        update=["amount"] if amount_only else None,
        delete_flag="gone",
        delete_missing=F.col("order_date") == JAN_15 if delete_missing else None,
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("reloadable.operators.keys.MAX_BROADCAST_BYTES", broadcast_bytes)
        counts = merge_into(
            table,
            create_inline_df(spark, source_rows, f"{LEDGER_SCHEMA}, gone BOOLEAN"),
            rule,
        )
    expected = merge_row_by_row(target, source, amount_only, delete_missing)
    assert read_ledger_rows(table) == bag(expected)
    assert len(target) + counts.inserted - counts.deleted == len(expected)
